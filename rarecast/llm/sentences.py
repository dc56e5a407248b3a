"""Sentence splitting and word normalisation, with the results stored in flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.llm.batches import (
    unique_with_counts,
    concat_ranges,
    find_run_starts,
    split_words,
)

MAX_SENTENCE_WORDS = 24
MAX_WORD_LETTERS = 32

_MIN_SPELLED_LETTERS = 4


@dataclass(frozen=True, eq=False)
class Sentences:
    """Sorted, distinct (``sentence_no``, ``word_no``) pairs, plus each sentence's text index."""

    words: pa.Array
    sentence_no: np.ndarray
    word_no: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at newlines, at terminal punctuation and after ``MAX_SENTENCE_WORDS`` words.

        Words are lowercased and stripped to letters and digits, which undoes obfuscation such as
        "i.d.i.o.t". A run of single letters is also emitted as one merged word, and very long words
        are split into overlapping chunks.
        """
        tokens, text_no = split_words(pc.replace_substring(texts, "\n", " . "))
        encoded = tokens.dictionary_encode()
        form_no = encoded.indices.to_numpy()
        raw_forms = encoded.dictionary
        forms = pc.replace_substring_regex(pc.utf8_lower(raw_forms), r"[^\pL\pN]+", "")
        is_sentence_end = pc.match_substring_regex(raw_forms, "[.!?。]$").to_numpy(
            zero_copy_only=False
        )

        is_sentence_start = np.roll(is_sentence_end[form_no], 1)
        is_sentence_start[find_run_starts(text_no)] = True
        starts = np.flatnonzero(is_sentence_start)
        is_sentence_start = (
            concat_ranges(0, np.diff(starts, append=len(is_sentence_start)))
            % MAX_SENTENCE_WORDS
            == 0
        )
        sentence_no = np.cumsum(is_sentence_start) - 1

        is_letter = (pc.utf8_length(forms).to_numpy() == 1)[form_no]
        run_starts, merged_words = _merge_spelled_out_words(
            forms, form_no, np.where(is_letter, text_no, -1)
        )
        form_no = np.concatenate([form_no, len(forms) + np.arange(len(run_starts))])
        sentence_no = np.concatenate([sentence_no, sentence_no[run_starts]])

        chunks, chunk_offsets, n_chunks = _split_word_forms(
            pa.concat_arrays([forms, merged_words])
        )
        words = chunks.dictionary_encode()
        word_no = words.indices.to_numpy()[
            concat_ranges(chunk_offsets[form_no], n_chunks[form_no])
        ]
        pairs, _ = unique_with_counts(
            np.repeat(sentence_no, n_chunks[form_no]) << 32 | word_no
        )
        return cls(
            words.dictionary,
            pairs >> 32,
            pairs & (2**32 - 1),
            text_no[is_sentence_start],
            len(texts),
        )

    def __len__(self) -> int:
        return len(self.text_no)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the distinct words of each sentence."""
        return np.bincount(self.sentence_no, word_values[self.word_no], len(self))

    def greatest_per_text(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value for each text, floored at 0."""
        max_values = np.zeros(self.n_texts)
        np.maximum.at(max_values, self.text_no, sentence_values)
        return max_values

    def sum_of_greatest(self, sentence_values: np.ndarray, top_k: int) -> np.ndarray:
        """Sum the ``top_k`` largest sentence values for each text, ignoring negative values."""
        sorted_values = sentence_values[np.lexsort((-sentence_values, self.text_no))]
        rank = concat_ranges(0, np.bincount(self.text_no))
        return np.bincount(
            self.text_no, sorted_values.clip(0) * (rank < top_k), self.n_texts
        )


def _merge_spelled_out_words(
    forms: pa.Array, form_no: np.ndarray, letter_text_no: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge runs of single letters into words, returning the run start indices and the words."""
    starts = find_run_starts(letter_text_no)
    lengths = np.diff(starts, append=len(form_no))
    is_spelled_out = (letter_text_no[starts] >= 0) & (lengths >= _MIN_SPELLED_LETTERS)
    starts = starts[is_spelled_out]
    lengths = lengths[is_spelled_out]
    letters = forms.take(form_no[concat_ranges(starts, lengths)])
    runs = pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), letters)
    return starts, pc.binary_join(runs, "")


def _split_word_forms(forms: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunk long forms and drop empty ones; return the words and each form's offset and count."""
    lengths = pc.utf8_length(forms).to_numpy()
    stride = MAX_WORD_LETTERS // 2
    is_long = lengths > MAX_WORD_LETTERS
    is_single_chunk = ~is_long & (lengths > 0)
    n_chunks = np.where(is_long, (lengths - 1) // stride, is_single_chunk)
    chunks = [
        form[start : start + MAX_WORD_LETTERS]
        for form in forms.filter(is_long).to_pylist()
        for start in range(0, len(form) - stride, stride)
    ]
    ends = np.where(
        is_long,
        is_single_chunk.sum() + np.cumsum(n_chunks * is_long),
        np.cumsum(is_single_chunk),
    )
    words = pa.concat_arrays(
        [forms.filter(is_single_chunk), pa.array(chunks, forms.type)]
    )
    return words, ends - n_chunks, n_chunks
