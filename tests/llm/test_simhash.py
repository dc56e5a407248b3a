import random
import re

import pytest
import xxhash

from rarecast.llm import anchors
from rarecast.llm.queries import simhash_components
from rarecast.llm.simhash import drop_near_duplicates, simhash, find_simhash_components
from rarecast.llm.tables import read_corpus_table
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    brute_force_connected_components,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [None, "", " \t\n", "One", "ÉA\xa0b\x1cC\x0bd", "a b c d e", "a b c d " * 3]
    texts.append(random_text(0, 70_000))
    fingerprints_df = spark.createDataFrame(
        [*enumerate(texts)], DOCUMENTS_SCHEMA
    ).select("doc_id", simhash("text"))
    actual = [value % 2**64 for _, value in sorted(fingerprints_df.collect())]
    assert actual == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("n_blocks, distance", [(3, 4), (2, 4), (2, 0), (4, 7)])
def test_spanning_edges_preserve_connected_components(
    spark, monkeypatch, n_blocks, distance
):
    monkeypatch.setattr(anchors, "RESIDENTS_PER_TILE", 16)
    monkeypatch.setattr(anchors, "VISITORS_PER_TILE", 16)
    monkeypatch.setattr(anchors, "_ROWS_PER_COMPARISON", 1)
    monkeypatch.setattr(anchors, "_MAX_PENDING_LINKS", 50)
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(12) << 7 for _ in range(150)}
    for _ in range(300):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = [value - 2**63 for value in fingerprints]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    blocks = anchors.split_into_blocks(n_blocks, distance)
    edges = set(
        map(frozenset, anchors.find_spanning_edges(df, distance, blocks).collect())
    )
    actual = brute_force_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == brute_force_connected_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_large_corpora_use_fewer_more_selective_blocks():
    assert len(anchors.choose_optimal_blocks(10**6, 4)) == 3
    assert len(anchors.choose_optimal_blocks(10**10, 4)) == 2


def test_query_matches_brute_force(spark, small_dir):
    documents = read_corpus_table(spark, small_dir, "documents")
    ids, texts = zip(*sorted(documents.select("doc_id", "text").collect()))
    fingerprints = list(map(plain_fingerprint, texts))
    roots = brute_force_connected_components(fingerprints, within_hamming_distance(4))
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[roots[n]]) for n in range(len(ids))
    ]
    assert (
        sorted(map(tuple, simhash_components(spark, small_dir).collect())) == expected
    )
    assert len(set(roots)) < len(ids)


@pytest.fixture
def odd_documents(spark):
    text_a, text_b, text_c = (random_text(seed, 900) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, None),
        (9, ""),
    ]
    rows += [(None, text_c), (3, "same id, other text")]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    return with_conflicting_columns(documents, "fingerprint", "identity", "root", "a.b")


def test_components_handle_nulls_and_duplicates(odd_documents):
    components = collect_sorted_tuples(
        find_simhash_components(odd_documents).select("doc_id", "component_id")
    )
    expected_with_id = [(3, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert components == [*expected_with_id, (None, 3), (None, None)]


def test_deduplication_keeps_one_row_per_component(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "root")) == [
        (n, "extra") for n in (3, 3, 7, 8, None)
    ]


def test_handles_empty_input(spark):
    assert (
        find_simhash_components(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )
