import random
import re

import pytest

from rarecast.llm import decontamination
from rarecast.llm.decontamination import drop_contaminated, find_contamination
from rarecast.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    random_text,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text, items, containment):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        for window in filter(
            None, (item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1)))
        ):
            shingle_size = min(5, len(window))
            for start in range(len(words) - len(window) + 1):
                shingle_matches = [
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in range(len(window) - shingle_size + 1)
                ]
                if sum(shingle_matches) >= containment * len(shingle_matches):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("containment, is_large", [(1.0, False), (0.5, True)])
def test_contamination_matches_brute_force(
    spark, request, monkeypatch, containment, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
        monkeypatch.setattr(decontamination, "SIEVE_BLOCKS", 2)
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice(["a ", "A, ", "b-", "b\n", "É "]) for _ in range(n_words)
        )

    items = [
        (i, make_text(length)) for i, length in enumerate([3, 4, 5, 7, 10, 11, 25])
    ]
    items += [
        items[-1],
        (20, items[-1][1]),
        (21, None),
        (22, "?!"),
        (23, "é"),
        (None, "solo"),
    ]
    texts = [make_text(rng.randrange(50)) for _ in range(40)] + [None, "", "é", "SOLO."]
    texts += [make_text(4) + text + make_text(2) for _, text in items[:7]] + [
        items[5][1]
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(texts)], DOCUMENTS_SCHEMA), "words", "id"
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "doc_id", "shingle"
    )
    rows = find_contamination(
        documents_df, benchmark_df, containment=containment
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = {
            position for span in row.hit_spans for position in range(*span)
        }
        expected = reference_contamination(texts[row.doc_id], items, containment)
        assert (row.n_words, hit_positions, row.item_ids) == expected
        assert row.n_hit == len(hit_positions)


def test_query_matches_reference_sql(spark, small_dir):
    result = collect_sorted_tuples(benchmark_leaks(spark, small_dir))
    assert result == run_duckdb_query(
        BENCHMARK_LEAKS_SQL, small_dir, "documents", "benchmark"
    )
    assert any(row[-1] for row in result)


def test_filters_long_null_and_duplicate_rows_independently(spark):
    item_text = random_text(1, 12)
    rows = [
        (1, f"{random_text(2, 200_000)} {item_text}"),
        (None, item_text),
        (None, "clean"),
        (2, None),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[1:], DOCUMENTS_SCHEMA), "identity"
    )
    clean_df = drop_contaminated(
        documents_df, spark.createDataFrame([(1, item_text)], ITEMS_SCHEMA)
    )
    assert (
        collect_sorted_tuples(clean_df)
        == [(2, None, "extra")] * 2 + [(None, "clean", "extra")] * 2
    )


def test_handles_empty_tables(spark):
    documents_df = spark.createDataFrame([(1, "two words")], DOCUMENTS_SCHEMA)
    benchmark_df = documents_df.toDF("item_id", "text")
    assert collect_sorted_tuples(
        find_contamination(documents_df, benchmark_df.limit(0))
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
