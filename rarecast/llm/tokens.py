"""Tokenise documents and split the token ids into pieces that fit in a training sequence."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarecast.llm.batches import (
    WordCache,
    iter_bounded_slices,
    map_texts,
    concat_ranges,
    split_words,
)
from rarecast.llm.columns import named, text_or_empty
from rarecast.sources.files import HadoopFileSystem

TOKEN_ID_DTYPE = np.dtype("<u4")

_WHITESPACE_PROBE = " It's  a test,\n\nof 12 spaced\twords . "
_BYTES_PER_STEP = 3 * 2**20
_BYTES_PER_CALL = 2**14


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split it into pieces of up to ``max_tokens``.

    Returns the id, ``piece`` (zero-based index), ``start`` (token offset within the document),
    ``length`` and ``ids`` (packed as little-endian uint32). The tokenizer's JSON file can be on any
    file system that Spark can read. If the tokenizer ignores whitespace, each worker caches word
    encodings so that it encodes a word only once.

    A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and null ids
    are preserved. Empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_str(HadoopFileSystem(spark).read_text(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    if _ignores_whitespace(tokenizer):
        encode = partial(
            _encode_by_word,
            WordCache(spark, partial(_encode_words, broadcast_tokenizer)),
        )
    else:
        encode = partial(_encode_full_texts, broadcast_tokenizer)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        return _pieces(*encode(texts), max_tokens, eos_id)

    pieces = map_texts(
        text_or_empty(text_col), encode_and_split, "array<binary>", _BYTES_PER_STEP
    )
    rows = documents.select(named(id_col).alias("id"), pieces.alias("pieces"))
    return rows.select("id", F.posexplode_outer("pieces").alias("piece", "ids")).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("bigint") * max_tokens).alias("start"),
        F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length"),
        "ids",
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, for a packing plan that a data loader fills and verifies."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    per_word_ids = chain.from_iterable(
        _encode_text(tokenizer, word) for word in _WHITESPACE_PROBE.split()
    )
    return _encode_text(tokenizer, _WHITESPACE_PROBE) == list(per_word_ids)


def _encode_full_texts(
    tokenizer: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encoded = [
        np.array(_encode_text(tokenizer.value, text), TOKEN_ID_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_by_word(memo: WordCache, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, text_no = split_words(texts)
    encoded = memo(words)
    word_offsets = np.searchsorted(text_no, np.arange(len(texts) + 1))
    return encoded.flatten().to_numpy(), np.diff(
        encoded.offsets.to_numpy()[word_offsets]
    )


def _encode_words(tokenizer: Broadcast, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Encoding words as one text is twice as fast as one by one."""
    ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], [[0]]
    for batch in iter_bounded_slices(words, _BYTES_PER_CALL):
        joined = " ".join(words[batch].to_pylist())
        encoding = tokenizer.value.encode(joined, add_special_tokens=False)
        word_ends = np.cumsum(pc.utf8_length(words[batch]).to_numpy() + 1)
        token_ends = [end for _, end in encoding.offsets]
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        counts.append(np.diff(np.searchsorted(token_ends, word_ends), prepend=0))
    offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _pieces(
    ids: np.ndarray, counts: np.ndarray, max_tokens: int, eos_id: int
) -> pa.Array:
    """Return a list of pieces for each text, as zero-copy views of a single buffer."""
    ids = np.insert(ids, np.cumsum(counts), eos_id)
    n_pieces = counts // max_tokens + 1
    text_starts = np.cumsum(counts + 1) - counts - 1
    starts = np.repeat(text_starts, n_pieces) + concat_ranges(0, n_pieces) * max_tokens
    offsets = (np.append(starts, len(ids)) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.ListArray.from_arrays(np.cumsum([0, *n_pieces], dtype=np.int32), pieces)
