"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on row order or partitioning, so a task retried after
executor loss produces the same values.
"""

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *keys: str) -> str:
    """Generate 64 pseudo-random bits. Different salts give independent values.

    xxHash64 is a bijection on 64-bit integers, so rows that differ only in the last key never
    collide: sorting by the hash gives a random permutation without ties.
    """
    bigint_keys = ", ".join(f"bigint({key})" for key in keys)
    return f"xxhash64(bigint({int(seed)}), '{salt}', {bigint_keys})"


def random_int_below(limit: int, seed: int, salt: str, *keys: str) -> str:
    """Generate a uniformly distributed integer in [0, ``limit``)."""
    return f"pmod({random_bits(seed, salt, *keys)}, {limit}L)"


def random_uniform(seed: int, salt: str, *keys: str) -> str:
    """Generate a uniformly distributed double in [0, 1)."""
    bits = random_bits(seed, salt, *keys)
    return f"shiftrightunsigned({bits}, {64 - _MANTISSA_BITS}) / {2**_MANTISSA_BITS}D"
