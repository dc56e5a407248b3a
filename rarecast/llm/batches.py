"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_ROW = 64
_MAX_REMEMBERED_BYTES = 48 * 2**20
_MAX_REMEMBERED_WORDS = 800_000
_MAX_CHUNKS = 256


def iter_bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about ``max_bytes``, releasing unused memory after each one.

    Arrow's allocator and the system allocator (used by NumPy and tokenizers) would otherwise
    retain freed memory, even while the worker is idle between stages.
    """
    for chunk_slice in iter_bounded_slices(texts, max_bytes):
        yield texts[chunk_slice]
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``compute`` to a non-null text column in chunks of about ``max_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in iter_text_chunks(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return the words in order and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_no = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_no)
        if non_empty.all()
        else (words.filter(non_empty), text_no[non_empty])
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class WordCache:
    """Memoize an expensive per-word function in each Python worker, across tasks.

    A full cache stops accepting words instead of evicting, since frequent words appear early. Each
    call hashes only the requested words and appends misses as a chunk, so it uses little memory.
    """

    def __init__(
        self, spark: SparkSession, compute: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._compute = compute
        # A worker deserializes a broadcast value once and keeps it while its tasks reference it.
        self._memory = spark.sparkContext.broadcast({})

    def __call__(self, words: pa.Array) -> pa.Array:
        cache = self._memory.value
        encoded = words.dictionary_encode()
        cached = cache["known"] if cache else self._entries(encoded.dictionary[:0])
        hits = cached.filter(pc.is_in(cached["word"], encoded.dictionary))
        is_miss = pc.invert(pc.is_in(encoded.dictionary, hits["word"]))
        new_entries = self._entries(encoded.dictionary.filter(is_miss))
        cache["known"] = _extend_cache(cached, new_entries)
        entries = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(encoded.dictionary, entries["word"]).take(encoded.indices)
        return entries["result"].combine_chunks().take(indices)

    def _entries(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "result": self._compute(words)})


def _extend_cache(cached: pa.Table, new_entries: pa.Table) -> pa.Table:
    """Append new entries to the cached ones, staying within the word and byte limits."""
    n_added = min(len(new_entries), _MAX_REMEMBERED_WORDS - len(cached))
    while (
        n_added and cached.nbytes + new_entries[:n_added].nbytes > _MAX_REMEMBERED_BYTES
    ):
        n_added //= 2
    if not n_added:
        return cached
    # Copy with take(), since a zero-copy slice would keep the excluded entries in memory.
    extended = pa.concat_tables([cached, new_entries.take(np.arange(n_added))])
    return (
        extended.combine_chunks()
        if extended["word"].num_chunks > _MAX_CHUNKS
        else extended
    )
