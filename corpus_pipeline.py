"""Filter raw documents and build a packing plan for training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES WORKSPACE

Each stage takes a session, the previous stage's output, and the input table directory.
The four filter stages return input rows unchanged, including any extra columns. Every stage
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rarecast.llm.decontamination import drop_contaminated
from rarecast.llm.language import fit_language_id, filter_by_language
from rarecast.llm.packing import pack_pieces
from rarecast.llm.sampling import sample_labelled_documents
from rarecast.llm.simhash import drop_near_duplicates
from rarecast.llm.tables import read_corpus_table, resolve_tokenizer_path
from rarecast.llm.tokens import tokenize_into_pieces, with_checksum
from rarecast.llm.toxicity import drop_toxic, fit_toxicity
from rarecast.session import create_session
from rarecast.sources.published import publish_table
from rarecast.sources.scratch import new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those scoring 0.3 or more.

    Null and empty texts are kept. Nothing is dropped if the labels contain only one class.
    """
    labelled_df = sample_labelled_documents(
        docs, read_corpus_table(spark, sf_dir, "labels"), "toxic"
    )
    return drop_toxic(docs, fit_toxicity(labelled_df))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    A match requires a probability of at least 0.5. The ``lang`` column may be null or incorrect.
    If it is null for every row, no model can be trained and nothing is dropped.
    """
    model = fit_language_id(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into 2048-token sequences, treating null as empty."""
    return pack_pieces(
        with_checksum(tokenize_into_pieces(docs, resolve_tokenizer_path()))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under the stage name.

    If no workspace is given, one is created in the session's checkpoint directory.
    """
    workspace = workspace or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{workspace}/{name}", "rows")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("workspace", help="where each stage's result is stored")
    args = parser.parse_args()
    run_pipeline(create_session("corpus pipeline"), args.tables, args.workspace).show()


if __name__ == "__main__":
    main()
