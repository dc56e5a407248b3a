import pytest

import corpus_pipeline
from rarecast.sources.published import get_latest_version
from tests.llm.helpers import with_conflicting_columns
from tests.llm.test_toxicity import make_non_toxic_text

CLEAN, TOXIC = range(40), range(100, 120)
UNREADABLE = (200, 201, 202)
COPIES = (300, 301)
LEAKED = 400


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with documents for each filter to remove, and return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = make_non_toxic_text(999, 2)
    texts = {
        doc_id: make_non_toxic_text(doc_id, 8 if doc_id else 400) for doc_id in CLEAN
    }
    texts |= {
        n: f"{make_non_toxic_text(n, 4)} idiot {make_non_toxic_text(n + 50, 1)}"
        for n in TOXIC
    }
    texts |= zip(
        (*UNREADABLE, *COPIES),
        (None, "", "1 2 3", texts[1].upper(), texts[0] + " more"),
    )
    texts[LEAKED] = f"{make_non_toxic_text(LEAKED, 9)} {benchmark_text}"
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx") for doc_id, text in texts.items()
    ]
    documents = spark.createDataFrame(
        [*rows, rows[2]], "doc_id bigint, text string, lang string"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN[:30], *TOXIC[:15])]
    tables = {
        "documents": with_conflicting_columns(documents, "score", "identity", "length"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, workspace):
    packed_df = corpus_pipeline.run_pipeline(spark, corpus_dir, workspace)
    columns = spark.read.parquet(f"{corpus_dir}/documents.parquet").columns
    expected = {
        "toxicity": [*CLEAN, 2, *UNREADABLE, *COPIES, LEAKED],
        "language_id": [*CLEAN, 2, *COPIES, LEAKED],
        "simhash_near_dedup": [*CLEAN, LEAKED],
        "decontamination": CLEAN,
    }
    for name, expected_ids in expected.items():
        stage_df = spark.read.parquet(
            f"{get_latest_version(spark, f'{workspace}/{name}')}/rows"
        )
        assert stage_df.columns == columns
        assert sorted(
            row.doc_id for row in stage_df.select("doc_id").collect()
        ) == sorted(expected_ids)
    assert sorted(
        row.doc_id for row in packed_df.filter("piece = 0").collect()
    ) == list(CLEAN)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id < 0"
    )
    assert stage(spark, documents, corpus_dir).collect() == []


def test_language_filter_keeps_documents_when_corpus_is_unlabelled(spark, corpus_dir):
    unlabelled_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "lang IS NULL"
    )
    assert (
        corpus_pipeline.remove_unidentified(spark, unlabelled_df, corpus_dir).count()
        == 1
    )
