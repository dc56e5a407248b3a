import random
import re

import pytest
from pyspark.sql import functions as F

from rarecast.llm import spotsigs
from rarecast.llm.queries import spot_signature_classes
from rarecast.llm.spotsigs import (
    SpotSigsConfig,
    is_near_duplicate,
    jaccard_similarity,
    cluster_by_signatures,
    with_signatures,
)
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    brute_force_connected_components,
    random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def plain_signatures(text, rule=SpotSigsConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    skip_words = {*rule.anchors, *rule.stop_words}

    def build_chain(remaining_words):
        content_words = [word for word in remaining_words if word not in skip_words]
        return tuple(
            content_words[rule.distance - 1 :: rule.distance][: rule.chain_length]
        )

    anchored_signatures = {
        (word, *build_chain(words[n:]))
        for n, word in enumerate(words)
        if word in rule.anchors
    }
    starts = (
        [0]
        if anchored_signatures
        else [n for n, word in enumerate(words) if word not in skip_words]
    )
    return anchored_signatures | {("", *build_chain(words[n:])) for n in starts} or set(
        words
    )


def reference_jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def make_near_duplicates(seed, n_variants):
    """Yield variants of a synthetic text, each with up to three words changed and four truncated."""
    rng = random.Random(seed)
    base_words = random_words(seed, rng.randrange(8, 60))
    for _ in range(n_variants):
        changed_indices = rng.sample(range(len(base_words)), rng.randrange(4))
        words = [
            word + "x" * (n in changed_indices) for n, word in enumerate(base_words)
        ]
        yield " the ".join(words[: len(base_words) - rng.randrange(5)])


@pytest.mark.parametrize(
    "rule", [SpotSigsConfig(), SpotSigsConfig(chain_length=3, distance=2)]
)
def test_jaccard_similarity_matches_reference(spark, rule):
    texts = [
        None,
        "",
        "?!",
        "of and",
        "red green blue",
        "The Cat, of the old house, is on a mat",
    ]
    texts += ["the cat of the old house is on a mat today", *make_near_duplicates(1, 6)]
    documents = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA), "spot_words"
    )
    signatures_df = with_signatures(documents, rule=rule)
    assert signatures_df.columns == [*documents.columns, "signatures"]
    signatures = dict(signatures_df.select("doc_id", "signatures").collect())
    rows = [
        (a, b, signatures[a], signatures[b]) for a in signatures for b in signatures
    ]
    pairs = spark.createDataFrame(
        rows, "a int, b int, x array<bigint>, y array<bigint>"
    )
    signature_cols = F.col("x"), F.col("y")
    similarity_df = pairs.select(
        "a",
        "b",
        jaccard_similarity(*signature_cols),
        is_near_duplicate(*signature_cols),
    )
    for a, b, similarity, is_match in similarity_df.collect():
        expected = reference_jaccard(
            plain_signatures(texts[a], rule), plain_signatures(texts[b], rule)
        )
        assert (similarity, is_match) == (pytest.approx(expected), expected >= 0.8)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spotsigs, "SETS_PER_TILE", 4)
    texts = [text for seed in range(20) for text in make_near_duplicates(seed, 15)] + [
        None,
        "",
    ]
    roots = brute_force_connected_components(
        [*map(plain_signatures, texts)], lambda a, b: reference_jaccard(a, b) >= 0.8
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "signatures", "root", "id"
    )
    actual = collect_sorted_tuples(
        cluster_by_signatures(documents).select("doc_id", "class_id")
    )
    assert actual == sorted([*enumerate(roots), (0, 0), (None, 0)], key=repr)


def test_query_matches_brute_force(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids, texts = zip(*sorted(documents.select("doc_id", "text").collect()))
    signatures = list(map(plain_signatures, texts))
    roots = brute_force_connected_components(
        signatures, lambda a, b: reference_jaccard(a, b) >= 0.8
    )
    expected = [(ids[n], len(signatures[n]), ids[roots[n]]) for n in range(len(ids))]
    assert (
        sorted(map(tuple, spot_signature_classes(spark, small_dir).collect()))
        == expected
    )


def test_handles_long_text_without_truncation_and_empty_input(spark):
    text = " ".join(f"the w{n}" for n in range(100_000))
    documents = spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA)
    signatures_hex = (
        with_signatures(documents)
        .select(spotsigs.signatures_to_hex(F.col("signatures")))
        .first()[0]
    )
    assert len(signatures_hex) == 16 * 100_001
    assert cluster_by_signatures(documents.limit(0)).collect() == []
