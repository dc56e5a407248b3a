"""Size-limited samples of labelled texts for training the classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarecast.llm.columns import named, text_or_empty
from rarecast.llm.joins import Lookup
from rarecast.operators.combining import with_shuffle_hint, union_by_name

_BYTES_PER_ROW = 64


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows_per_class: int = 20_000,
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_rows_per_class`` documents per class (0 and 1).

    Ids are sampled first to avoid shuffling the texts. Null ids and other labels are ignored, and
    a document that has both labels is treated as 1.
    """
    texts = documents.select(named(id_col).alias("id"), named(text_col).alias("text"))
    valid_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).try_cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(with_shuffle_hint(texts.select("id").distinct()), "id")
    )
    sampled_labels = union_by_name(
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"))
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    return Lookup.of(sampled_labels).join(texts, "inner").drop("id")


def collect_training_sample(
    df: DataFrame, text_col: str, label_col: str, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of distinct (``text``, ``label``) pairs, up to ``max_bytes``.

    The byte budget is split equally across labels. Sampling and ordering are deterministic, based
    on a hash of the text. Rows with a null label are dropped. Texts are never truncated, so any
    text larger than the per-label budget is dropped too.
    """
    sized_rows = (
        df.select(
            named(label_col).alias("label"), text_or_empty(text_col).alias("text")
        )
        .filter("label IS NOT NULL")
        .withColumn("n_bytes", F.octet_length("text").cast("bigint") + _BYTES_PER_ROW)
    )
    bytes_per_label = max_bytes // max(sized_rows.select("label").distinct().count(), 1)
    sized_rows = sized_rows.filter(F.col("n_bytes") <= bytes_per_label)
    label_totals = Lookup.of(
        sized_rows.groupBy("label").agg(F.sum("n_bytes").alias("total"))
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = (
        label_totals.join(sized_rows.withColumn("draw", uniform_hash), "inner")
        .filter(f"draw * total < 1.5 * {bytes_per_label}")
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= bytes_per_label)
        .select("text", "label", "draw")
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
