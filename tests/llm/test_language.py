import numpy as np
import pytest

from rarecast.llm import ngrams
from rarecast.llm.ftrl import FtrlProximal, fit_temperature, softmax
from rarecast.llm.language import fit_language_id, filter_by_language, with_language
from rarecast.llm.queries import document_languages
from rarecast.llm.sampling import collect_training_sample
from tests.llm.helpers import random_text, with_conflicting_columns

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "αβγδεζ"}
LABELLED_SCHEMA = "text string, lang string"


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    texts = [random_text(1, 300), "", "É"]
    expected = ngrams.count_ngrams(texts)
    monkeypatch.setattr(ngrams, "_CHARS_PER_WINDOW", 101)
    assert all(map(np.array_equal, expected, ngrams.count_ngrams(texts)))


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    examples = [
        (np.array([n % 2, rng.integers(2, 200)]), np.array([1, 0.1]), n % 2)
        for n in range(400)
    ]
    weights = FtrlProximal(l1=0.2).fit(examples, (200, 2))
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [0, 1]
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 6, (4000, 3))
    classes = np.array([rng.choice(3, p=probs) for probs in softmax(logits / 3)])
    assert fit_temperature(logits, classes) == pytest.approx(3, rel=0.1)


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    rows = [(random_text(n, 20), "common" if n % 50 else "rare") for n in range(400)]
    df = spark.createDataFrame(
        [*rows, ("x" * 9000, "rare"), ("text", None)], LABELLED_SCHEMA
    )
    sample = collect_training_sample(df, "text", "lang", 8000)
    assert sample.equals(
        collect_training_sample(df.repartition(3), "text", "lang", 8000)
    )
    assert 2000 < sum(map(len, sample["text"].to_pylist())) <= 8000
    assert sample["label"].to_pylist().count("rare") == 8


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (random_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(12)
    ]
    train_df = spark.createDataFrame(
        [*rows, (None, "aa"), ("abc", None)], LABELLED_SCHEMA
    ).coalesce(2)
    model = fit_language_id(with_conflicting_columns(train_df, "label", "draw"))
    prefix = random_text(0, 2000, ALPHABETS["aa"])
    body = random_text(0, 10**5, ALPHABETS["cc"])
    edge_cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?", "und"),
        ("HIGH", "bb"),
        ("HIGH", "bb"),
    ]
    edge_cases.append((f"{prefix} {body} {body}", "cc"))
    documents = with_conflicting_columns(
        spark.createDataFrame(edge_cases, LABELLED_SCHEMA).coalesce(1),
        "score",
        "language",
    )
    for row in with_language(documents, model).drop("text").collect():
        assert row.lang_pred == row.lang
        assert row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
    filtered_rows = filter_by_language(documents, model, ["bb"]).collect()
    assert filtered_rows == [("HIGH", "bb", "extra", "extra")] * 2
    assert with_language(documents.limit(0), model).collect() == []
    untrained_predictions = with_language(documents, fit_language_id(train_df.limit(0)))
    assert set(untrained_predictions.select("lang_pred", "score").collect()) == {
        ("und", 0)
    }


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, medium_dir).join(documents, "doc_id").toPandas()
    )
    assert len(predictions) == documents.count()
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.97
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.03)
