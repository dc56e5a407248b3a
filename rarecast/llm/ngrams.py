"""TF-IDF vectors of hashed character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.batches import to_code_points, unique_with_counts, iter_text_chunks

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
N_BUCKETS = 2**BUCKET_BITS
BYTES_PER_STEP = 2**17

_HASH_MULTIPLIER = np.uint32(2654435761)
_CHARS_PER_WINDOW = 2**20


class SparseRows(NamedTuple):
    """A sparse matrix in a CSR-like layout. Every row has at least one entry."""

    starts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def count_ngrams(texts: Sequence[str]) -> SparseRows:
    """Count n-grams per hash bucket in each full text, lowercased and padded with spaces."""
    rows = [_count_buckets(f" {text.lower()} ") for text in texts]
    buckets, counts = zip(*rows)
    starts = np.cumsum([0, *map(len, buckets[:-1])])
    return SparseRows(
        starts, np.concatenate(buckets, dtype=np.int64), np.concatenate(counts)
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
    starts, buckets, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    values /= np.repeat(norms, np.diff(starts, append=len(values)))
    return SparseRows(starts, buckets, values)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed IDF over a single-column DataFrame of non-null texts."""
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(N_BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each bucket. An extra bucket holds the total document count."""
    counts = np.zeros(N_BUCKETS + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in iter_text_chunks(batch[0], BYTES_PER_STEP):
            np.add.at(counts, count_ngrams(texts.to_pylist()).buckets, 1)
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": used_buckets, "count": counts[used_buckets]})


def _count_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    if len(text) <= _CHARS_PER_WINDOW:
        return unique_with_counts(_hash_ngrams(text))
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(text), _CHARS_PER_WINDOW):
        np.add.at(
            counts,
            _hash_ngrams(
                text[start : start + _CHARS_PER_WINDOW + MAX_NGRAM_LENGTH - 1]
            ),
            1,
        )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(window: str) -> np.ndarray:
    """Return the bucket of each n-gram starting in the first ``_CHARS_PER_WINDOW`` characters."""
    code_points = to_code_points(window)
    hashes_by_length = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
        )
    return np.concatenate(
        [hashes[:_CHARS_PER_WINDOW] for hashes in hashes_by_length]
    ) >> (32 - BUCKET_BITS)
