import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

from rarecast.llm import ppm, units
from rarecast.llm.ppm import PpmModel
from rarecast.llm.queries import language_model_scores
from rarecast.llm.unigrams import UnigramModel
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def byte_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [(data[n - order : n], data[n]) for n in range(order, len(data))]


def build_reference_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in byte_ngrams(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    return trie


def reference_probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for counts in filter(
        None, (trie[context[start:]] for start in range(len(context) + 1))
    ):
        total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
            counts
        )
        if symbol in counts:
            return escape_prob * counts[symbol] / total
        escape_prob *= len(counts) / total
        excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


def tokenize_words(text):
    return [*(text or "").encode().lower().split(), None]


def test_reference_probabilities_sum_to_one():
    trie = build_reference_trie(["abracadabra", "cabaret"], 2)
    for context in (b"ab", b"ra", b"za", b"zz"):
        assert sum(
            reference_probability(trie, context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_query_matches_reference_models_when_most_units_are_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(units, "MAX_COPIED_UNITS", 40)
    monkeypatch.setattr(units, "_MAX_PENDING_COUNTS", 300)
    monkeypatch.setattr(ppm, "_BYTES_PER_STEP", 1000)
    texts = [f"the {random_text(n, n, 'abcÉ')} {chr(0x3B1 + n)}{n}" for n in range(40)]
    texts += [
        None,
        "",
        " \t",
        "END end",
        "x" * 80,
        "x" * 80,
        "x" * 81,
        random_text(0, 2000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "unit", "key", "id"
    )
    documents.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    trie = build_reference_trie(train_texts, 4)
    counts = Counter(t for text in train_texts for t in tokenize_words(text))
    actual = language_model_scores(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows) > len(train_texts)
    for row in actual:
        text = dict(rows)[row.doc_id]
        token_counts = [counts[token] for token in tokenize_words(text)]
        n_known = sum(map(bool, token_counts))
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(token_counts),
            n_known,
            counts.total(),
        )
        unigram_score = sum(
            log10((n + 1) / (counts.total() + len(counts) + 1)) for n in token_counts
        )
        ppm_score = sum(
            log10(reference_probability(trie, *ngram)) for ngram in byte_ngrams(text, 4)
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, ppm_score), rel=1e-9
        )


def test_models_handle_empty_input(spark):
    documents = spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA).coalesce(1)
    model = PpmModel.fit(documents.limit(0))
    assert model.score(documents).first().bits_per_byte == pytest.approx(8)
    assert model.score(documents.limit(0)).collect() == []
    assert collect_sorted_tuples(
        UnigramModel.fit(documents.limit(0)).score(documents)
    ) == [(1, 3, 0, 0.0)]
