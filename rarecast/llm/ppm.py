"""A byte-level language model using prediction by partial matching (Cleary and Witten; Moffat).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model escapes (backs off) to the next shorter one, with an escape count equal to the
number of distinct bytes that did (method C). Those bytes are then excluded, since they would have
been coded already. After the empty context, the model falls back to a uniform distribution over
the remaining bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import named, text_or_empty
from rarecast.llm.joins import Lookup
from rarecast.llm.units import UnitTokenizer, count_units, sum_over_units
from rarecast.operators.combining import compute_size_bytes, with_shuffle_hint
from rarecast.sources.scratch import checkpoint

MAX_ORDER = 6
ALPHABET_SIZE = 256

# This byte never appears in UTF-8, so it is safe as both left padding and the end-of-text marker.
BOUNDARY_BYTE = b"\xff"

_BYTES_PER_STEP = 2**21


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model whose ``trie`` is an unpruned table with one row per context.

    A ``context`` is encoded as an integer: a leading 1 followed by its bytes. Each row holds the
    ``symbols`` that followed the context, their ``counts``, the total ``mass`` (symbol counts plus
    the escape count), and the log10 ``escape`` weight, which includes the renormalisation from
    excluding those symbols in the backoff context.
    """

    trie: DataFrame
    order: int
    fold_case: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        order: int = 4,
        fold_case: bool = False,
    ) -> "PpmModel":
        """Fit contexts of up to ``order`` bytes on the full text of all rows, including duplicates.

        Null texts are treated as empty. Empty input gives a uniform model. With ``fold_case``,
        ASCII letters are lowercased during both fitting and scoring.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
        texts = documents.select(text_or_empty(text_col).alias("text"))
        contexts = checkpoint(
            _explode_contexts(
                count_units(texts, _byte_ngram_tokenizer(order, fold_case)), order
            )
            .groupBy("context", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("context")
            .agg(
                F.collect_list(F.struct("symbol", "count")).alias("seen"),
                F.sum(F.col("count") + 1).alias("mass"),
            )
            .selectExpr(
                "context", "seen.symbol AS symbols", "seen.count AS counts", "mass"
            )
        )
        return cls(checkpoint(_join_backoff_context(contexts)), order, fold_case)

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``score`` and ``bits_per_byte``.

        ``score`` is the log10 probability of the text and its end-of-text marker, so a null or
        empty text is scored on the marker alone. Each row is scored independently, including
        duplicates and rows with a null id. Empty input gives an empty result.
        """
        longest_contexts = self.trie.filter(
            F.col("context") >= ALPHABET_SIZE**self.order
        )
        seen_ngrams = longest_contexts.selectExpr(
            "*", "inline(arrays_zip(symbols, counts)) AS (symbol, count)"
        )
        log_probs = seen_ngrams.selectExpr(
            f"(context - {ALPHABET_SIZE**self.order}) * {ALPHABET_SIZE} + symbol AS unit",
            "count",
            "log10(count / mass) AS value",
        )
        texts = documents.select(
            named(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        tokenizer = _byte_ngram_tokenizer(self.order, self.fold_case)
        return sum_over_units(
            texts, tokenizer, log_probs, -log10(ALPHABET_SIZE), self._escaping
        ).select(
            F.col("id").alias(id_col),
            F.col("total").alias("score"),
            F.expr("-total / log10(2) / n_units AS bits_per_byte"),
        )

    def _escaping(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's log10 probability with backoff.

        Sums the escape weights of the contexts that never preceded its last byte, then adds that
        byte's log probability in the longest context that did.
        """
        log_prob = "log10(get(counts, int(place) - 1) / mass)"
        escape_sum = "nvl(sum(escape) FILTER (WHERE place = 0), 0)"
        matched_log_prob = (
            f"nvl(max_by({log_prob}, context) FILTER (WHERE place > 0), 0)"
        )
        return (
            Lookup(self.trie, compute_size_bytes(self.trie))
            .join(_explode_contexts(ngrams, self.order), "inner")
            .withColumn("place", F.array_position("symbols", F.col("symbol")))
            .groupBy("unit")
            .agg(F.expr(f"{escape_sum} + {matched_log_prob} AS value"))
        )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``context`` length, with its last byte as ``symbol``."""
    moduli = (ALPHABET_SIZE**length for length in range(order + 1))
    contexts = ", ".join(
        f"{modulus}L + shiftright(unit, 8) % {modulus}L" for modulus in moduli
    )
    symbol = f"unit % {ALPHABET_SIZE} AS symbol"
    return ngrams.selectExpr("*", symbol, f"explode(array({contexts})) AS context")


def _join_backoff_context(contexts: DataFrame) -> DataFrame:
    """Join each context to its backoff context (one byte shorter) to compute the escape weight.

    At most 256 contexts share a backoff context, so the join has no hot keys.
    """
    modulus = "shiftleft(1L, 4 * (length(hex(context)) - 3))"
    backoff_contexts = contexts.toDF(
        "shorter", "shorter_symbols", "shorter_counts", "shorter_mass"
    )
    backoff_count = "shorter_counts[int(array_position(shorter_symbols, symbol)) - 1]"
    excluded_mass = (
        f"aggregate(symbols, 0L, (total, symbol) -> total + {backoff_count})"
    )
    uniform_prob = f"1 / greatest({ALPHABET_SIZE} - size(symbols), 1)"
    exclusion_factor = (
        f"nvl(shorter_mass / (shorter_mass - {excluded_mass}), {uniform_prob})"
    )
    return (
        contexts.selectExpr(
            "*", f"if(context = 1, NULL, {modulus} + context % {modulus}) AS shorter"
        )
        .join(with_shuffle_hint(backoff_contexts), "shorter", "left")
        .selectExpr(
            *contexts.columns,
            f"log10(size(symbols) / mass * {exclusion_factor}) AS escape",
        )
    )


def _byte_ngram_tokenizer(order: int, fold_case: bool) -> UnitTokenizer:
    return UnitTokenizer(
        "bigint",
        partial(_split_byte_ngrams, order=order, fold_case=fold_case),
        _BYTES_PER_STEP,
    )


def _split_byte_ngrams(
    texts: pa.Array, order: int, fold_case: bool
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Encode each byte and its ``order`` preceding bytes as an integer, using a strided view."""
    views = []
    for text in texts.cast(pa.binary()).to_pylist():
        padded = (
            BOUNDARY_BYTE * 7 + (text.lower() if fold_case else text) + BOUNDARY_BYTE
        )
        views.append(np.ndarray(len(text) + 1, ">i8", padded, strides=(1,)))
    if len(views) == 1:
        chunks = [
            [part]
            for part in np.array_split(views[0], len(views[0]) // _BYTES_PER_STEP + 1)
        ]
    else:
        chunks = [views]
    for chunk in chunks:
        ngrams = np.concatenate(chunk, dtype=np.int64)
        ngrams &= ALPHABET_SIZE ** (order + 1) - 1
        yield pa.array(ngrams), np.cumsum([0, *map(len, chunk[:-1])])
