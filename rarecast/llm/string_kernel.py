"""A gap-weighted subsequence kernel for words (Lodhi et al.) and its Nyström approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.llm.batches import (
    iter_bounded_slices,
    to_code_points,
    concat_ranges,
    find_run_starts,
)

_BYTES_PER_STEP = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each occurrence is bit-packed into one sort key: word index, subsequence hash and gap count.
_GAP_BITS, _HASH_BITS = 4, 44


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity over two words' ``length``-character subsequences, raised to ``power``.

    A subsequence may skip up to ``max_gaps`` characters, each of which multiplies its weight by
    ``decay``, so an inserted character weakens a match but does not break it. The start and end
    markers of a word count as characters. The exponent keeps the many weakly similar words in a
    sentence from adding up to a high score.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.85
    power: int = 4

    def __post_init__(self) -> None:
        if min(self.length, self.power) < 1 or not 0 <= self.max_gaps < 2**_GAP_BITS:
            raise ValueError(
                "length and power must be positive, and max_gaps from 0 to 15"
            )

    def subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalised word vectors as (word indices, subsequence hashes, weights)."""
        code_points = to_code_points(
            "".join(f"<{word}>" for word in words.to_pylist())
        ).astype(np.uint64)
        char_word_no = np.arange(len(words), dtype=np.uint64).repeat(
            pc.utf8_length(words).to_numpy() + 2
        )
        keys = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            span = max(offsets, default=0)
            n_starts = max(len(code_points) - span, 0)
            hashes = code_points[:n_starts] * _HASH_MULTIPLIER
            for offset in offsets:
                hashes = (
                    hashes ^ code_points[offset : offset + n_starts]
                ) * _HASH_MULTIPLIER
            feature_keys = char_word_no[span:] << _HASH_BITS | hashes >> (
                64 - _HASH_BITS
            )
            n_gaps = span - self.length + 1
            keys.append(
                (feature_keys << _GAP_BITS | n_gaps)[
                    char_word_no[:n_starts] == char_word_no[span:]
                ]
            )
        sorted_keys = np.sort(np.concatenate(keys).view(np.int64))
        starts = find_run_starts(sorted_keys >> _GAP_BITS)
        gap_weights = (self.decay ** np.arange(2**_GAP_BITS)).take(
            sorted_keys & (2**_GAP_BITS - 1)
        )
        weights = np.add.reduceat(gap_weights, starts)
        distinct_keys = sorted_keys[starts] >> _GAP_BITS
        word_no = distinct_keys >> _HASH_BITS
        norms = np.sqrt(np.bincount(word_no, weights * weights))
        return word_no, distinct_keys & (2**_HASH_BITS - 1), weights / norms[word_no]


class LandmarkIndex:
    """An inverted subsequence index of a few hundred landmark words spanning the feature space."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self.kernel, self.words = kernel, words
        landmark_no, hashes, weights = kernel.subsequences(words)
        order = np.argsort(hashes, kind="stable")
        self._starts = find_run_starts(hashes[order])
        self._sizes = np.diff(self._starts, append=len(order))
        self._hashes = pa.array(hashes[order][self._starts])
        self._landmark_no = landmark_no[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of a few hundred rows."""
        n_landmarks = len(self.words)
        yield np.empty((0, n_landmarks))
        for batch in iter_bounded_slices(words, _BYTES_PER_STEP):
            word_no, hashes, weights = self.kernel.subsequences(words[batch])
            hash_indices = (
                pc.index_in(pa.array(hashes), self._hashes).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(hash_indices >= 0)
            sizes = self._sizes[hash_indices[matched]]
            postings = concat_ranges(self._starts[hash_indices[matched]], sizes)
            flat_indices = (
                np.repeat(word_no[matched] * n_landmarks, sizes)
                + self._landmark_no[postings]
            )
            products = np.repeat(weights[matched], sizes) * self._weights[postings]
            shape = batch.stop - batch.start, n_landmarks
            block = cosines = np.bincount(
                flat_indices, products, shape[0] * shape[1]
            ).reshape(shape)
            for _ in range(self.kernel.power - 1):
                block = block * cosines
            yield block

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps landmark similarities to Nyström features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.similarities(self.words)))
        )
        is_stable = eigenvalues > 1e-8
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of landmark similarities."""
        blocks = self.similarities(words)
        return np.concatenate(
            [np.einsum("wl,l->w", block, coefficients) for block in blocks]
        )
