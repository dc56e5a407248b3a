"""A unigram model with add-one (Laplace) smoothing, used as a baseline for language models."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.batches import split_words
from rarecast.llm.columns import named, text_or_empty
from rarecast.llm.units import UnitTokenizer, count_units, sum_over_units
from rarecast.sources.scratch import checkpoint

# This token cannot collide with a word, since A-Z is lowercased in all words.
_END_TOKEN = "END"


def _split_tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words, text_idx = split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    )
    yield words, np.searchsorted(text_idx, np.arange(len(texts)))


_WORD_TOKENIZER = UnitTokenizer("string", _split_tokens, 6 * 2**20)


@dataclass(frozen=True)
class UnigramModel:
    """Token counts. Texts are ASCII-lowercased, split on ASCII whitespace and given an end token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame, text_col: str = "text") -> "UnigramModel":
        """Count the tokens of all rows, including duplicates. Null texts are treated as empty."""
        counts_df = checkpoint(
            count_units(
                documents.select(text_or_empty(text_col).alias("text")), _WORD_TOKENIZER
            )
        )
        return cls(
            counts_df, *counts_df.selectExpr("nvl(sum(count), 0)", "count(*)").first()
        )

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` and log10 probability ``base_score``."""
        denominator = self.n_tokens + self.n_distinct + 1
        log_probs_df = self.counts.withColumn(
            "value", F.log10((F.col("count") + 1) / denominator)
        )
        texts_df = documents.select(
            named(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        return sum_over_units(
            texts_df, _WORD_TOKENIZER, log_probs_df, -log10(denominator)
        ).select(
            F.col("id").alias(id_col),
            F.col("n_units").alias("n_tokens"),
            F.expr("n_units - n_default AS n_known"),
            F.col("total").alias("base_score"),
        )
