import random
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest

from rarecast.llm.queries import toxicity_scores
from rarecast.llm.sampling import sample_labelled_documents
from rarecast.llm.sentences import Sentences
from rarecast.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from rarecast.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    drop_toxic,
    fit_from_examples,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# The toxic texts and their obfuscated variants are synthetic test data.
INSULTS = ("idiot", "stupid", "worthless")
VOCABULARY = random_words(0, 500)


def make_non_toxic_text(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(
        " ".join(rng.choices(VOCABULARY, k=8)) + "." for _ in range(n_sentences)
    )


@pytest.fixture(scope="module")
def model():
    clean_texts = [make_non_toxic_text(n, 6) for n in range(150)]
    toxic_texts = [
        f"{make_non_toxic_text(-n, 3)} {INSULTS[n % 3]} {make_non_toxic_text(n + 500, 3)}"
        for n in range(200, 290)
    ]
    return fit_from_examples(
        pa.array(toxic_texts + clean_texts), np.arange(240) < len(toxic_texts)
    )


def reference_kernel(left, right, kernel):
    def vectorize(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), kernel.length):
            n_gaps = positions[-1] - positions[0] + 1 - kernel.length
            if n_gaps <= kernel.max_gaps:
                weights[tuple(f"<{word}>"[pos] for pos in positions)] += (
                    kernel.decay**n_gaps
                )
        return weights

    def dot(x, y):
        return sum(weight * y[subsequence] for subsequence, weight in x.items())

    a, b = vectorize(left), vectorize(right)
    return (dot(a, b) / sqrt(dot(a, a) * dot(b, b))) ** kernel.power


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5, 1)]
)
def test_kernel_matches_reference_and_landmark_features_reconstruct_it(kernel):
    words = ["a", "banana", "bandana", "ananas", "größe", "grüße", "aaaaaaa"]
    landmarks = LandmarkIndex(kernel, pa.array(words))
    actual = np.vstack(list(landmarks.similarities(pa.array(words))))
    expected = np.array(
        [[reference_kernel(a, b, kernel) for b in words] for a in words]
    )
    assert actual == pytest.approx(expected)
    features = actual @ landmarks.whitening()
    assert features @ features.T == pytest.approx(actual, abs=1e-9)


def test_sentences_cover_every_word():
    long_word = "".join(random_words(1, 30))[:49]
    texts = ["Go, go! A-way\nnow", "", f"w o r d {long_word}", "ab " * 50]
    sentences = Sentences.of(pa.array(texts))
    words_by_sentence = [set() for _ in range(len(sentences))]
    for sentence_idx, word_idx in zip(sentences.sentence_no, sentences.word_no):
        words_by_sentence[sentence_idx].add(sentences.words[word_idx].as_py())
    expected_tokens = {
        *"word",
        "word",
        long_word[:32],
        long_word[16:48],
        long_word[32:],
    }
    assert words_by_sentence == [
        {"go"},
        {"away"},
        {"now"},
        expected_tokens,
        {"ab"},
        {"ab"},
        {"ab"},
    ]
    assert sentences.text_no.tolist() == [0, 0, 0, 2, 3, 3, 3]


def test_sums_top_k_sentence_scores_per_text():
    sentences = Sentences.of(pa.array(["aa. bb. cc. dd.", "", "ee. ff.", ""]))
    scores = np.array([1.0, 4.0, 2.0, 2.0, -1.0, 0.5])
    assert sentences.sum_of_greatest(scores, 2).tolist() == [6, 0, 0.5, 0]
    assert Sentences.of(pa.array([""])).sum_of_greatest(np.empty(0), 2).tolist() == [0]


def predict_probabilities(model, *texts):
    sentences = Sentences.of(pa.array(texts))
    return model.chances(sentences, model.word_values(sentences.words))


def test_mild_word_is_flagged_only_when_repeated():
    def make_text_with_mentions(seed, n_mentions):
        return " rubbish ".join(
            make_non_toxic_text(10 * seed + n, 2) for n in range(n_mentions + 1)
        )

    # With fewer sentences than landmarks, the model could overfit by memorizing each one.
    mention_counts = np.repeat([3, 1, 0], [400, 400, 200])
    texts = [make_text_with_mentions(seed, n) for seed, n in enumerate(mention_counts)]
    model = fit_from_examples(pa.array(texts), mention_counts > 1)
    single_score, repeated_score = predict_probabilities(
        model, make_text_with_mentions(900, 1), make_text_with_mentions(901, 3)
    )
    assert single_score < DEFAULT_TOXICITY_THRESHOLD < repeated_score


def test_single_insult_is_flagged_when_labelled_toxic_in_training(model):
    assert model.slopes[0] > 0 == model.slopes[1]
    scores = predict_probabilities(
        model, *(f"{make_non_toxic_text(7, 3)} {'idiot. ' * n}" for n in range(5))
    )
    assert scores[0] < DEFAULT_TOXICITY_THRESHOLD < scores[1]
    assert (np.diff(scores) >= 0).all()


def test_drops_obfuscated_and_long_toxic_texts_and_keeps_clean_edge_cases(spark, model):
    long_text = make_non_toxic_text(1000, 20_000)
    obfuscated_insults = [
        "IDIOT!!",
        "i.d.i.o.t",
        "i d i o t",
        "idxiot",
        "stuupid",
        "wortthleess",
    ]
    toxic_texts = [
        f"{make_non_toxic_text(1001, 2)} {word} {make_non_toxic_text(1002, 2)}"
        for word in obfuscated_insults
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "a studio"),
        (None, "a studio"),
    ]
    rows = [*clean_rows, *enumerate([*toxic_texts, f"{long_text} stupid"], start=10)]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score"
    )
    filtered_df = drop_toxic(documents, model).select("doc_id", "score")
    assert collect_sorted_tuples(filtered_df) == [
        (doc_id, "extra") for doc_id, _ in clean_rows
    ]
    assert with_toxicity(documents.limit(0), model).collect() == []


def test_handles_edge_case_labels_and_degenerate_training_data(spark):
    documents = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (None, "d")], DOCUMENTS_SCHEMA
    )
    rows = [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (9, 1)]
    labels = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int"), "text", "label"
    )
    labelled_df = sample_labelled_documents(documents, labels, "toxic")
    assert collect_sorted_tuples(labelled_df) == [("a", 1), (None, 0)]
    for train_df in (labelled_df, labelled_df.limit(0)):
        scores = with_toxicity(documents.coalesce(1), fit_toxicity(train_df)).collect()
        assert all(0 <= row.score < DEFAULT_TOXICITY_THRESHOLD for row in scores)


def test_query_detects_held_out_toxic_documents(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    assert len(scores) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert scores.score.between(0, 1).all()
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    held_out = scores[scores.held_out].merge(labels)
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert 2 * true_positives / (held_out.predicted.sum() + held_out.toxic.sum()) > 0.7
