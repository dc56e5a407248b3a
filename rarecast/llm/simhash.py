"""Near-duplicate detection with SimHash fingerprints, linked through anchor points."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.anchors import (
    FINGERPRINT_BITS,
    choose_optimal_blocks,
    find_spanning_edges,
)
from rarecast.llm.batches import map_texts
from rarecast.llm.columns import named, text_or_empty, unique_column_name
from rarecast.llm.components import (
    find_component_roots,
    with_min_id,
    with_component_root,
)
from rarecast.llm.joins import Lookup, document_key, without
from rarecast.sources.scratch import checkpoint

HASH_SEED = 42

_BYTES_PER_STEP = 2**22
_HASHES_PER_VOTE = 2**16 - 1


def simhash(text_col: str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count every
    time. A text with fewer than ``shingle_words`` words is a single shingle; a null text or one
    without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(
        text_or_empty(text_col).cast("binary"), compute, "bigint", _BYTES_PER_STEP
    )


def find_simhash_components(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the minimum id in the row's connected component.

    Null texts and texts without words have fingerprint 0 and are linked like any other. Duplicate
    rows are preserved. Null ids are passed through, and ``component_id`` is null only if every id
    in the component is null. Empty input produces empty output.
    """
    keys = [named(id_col).alias("id")]
    members = _assign_components(documents, keys, text_col, shingle_words, max_distance)
    components = with_min_id(members, "component_id")
    return components.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_simhash_components`` component.

    The row with the minimum id is kept; null ids sort last, and a hash of the text breaks ties.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    doc_key = document_key(id_col, text_col)
    keys = [named(id_col).alias("id"), doc_key.alias("identity")]
    members = _assign_components(documents, keys, text_col, shingle_words, max_distance)
    canonical_key = F.min(F.struct(F.isnull("id"), "id", "identity"))["identity"]
    components = members.groupBy("root").agg(
        canonical_key.alias("keeper"), F.count("*").alias("n_members")
    )
    duplicates = Lookup.of(components.filter("n_members > 1").drop("n_members")).join(
        members, "inner"
    )
    keys_to_remove = checkpoint(
        duplicates.groupBy("identity", F.expr("identity = keeper AS keeps"))
        .count()
        .filter("NOT keeps OR count > 1")
    )
    deduplicated = without(documents, doc_key, keys_to_remove.select("identity"))

    key_col = unique_column_name(documents, "identity")
    keys_to_restore = Lookup.of(
        keys_to_remove.filter("keeps").select(F.col("identity").alias(key_col))
    )
    if keys_to_restore.is_empty:
        return deduplicated
    exact_duplicates = keys_to_restore.join(
        documents.withColumn(key_col, doc_key), "left_semi"
    )
    return deduplicated.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))


def _assign_components(
    documents: DataFrame,
    keys: list[Column],
    text_col: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's keys, ``fingerprint`` and ``root``, searching only distinct fingerprints."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    rows = checkpoint(documents.select(*keys, fingerprint))
    distinct_fingerprints = checkpoint(rows.select("fingerprint").distinct())
    blocks = choose_optimal_blocks(distinct_fingerprints.count(), max_distance)
    roots = find_component_roots(
        find_spanning_edges(distinct_fingerprints, max_distance, blocks)
    )
    return with_component_root(rows, "fingerprint", roots)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for bits, text in zip(fingerprint_bits, texts.to_pylist()):
        hashes = _hash_shingles(text.lower().split(), shingle_words)
        n_hashes = 0
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _HASHES_PER_VOTE), np.uint64)):
            n_hashes += len(batch)
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, dtype=np.uint16)
            )
        bits[:] = 2 * bit_counts > n_hashes
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _hash_shingles(words: list[bytes], shingle_words: int) -> Iterator[int]:
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    return map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
