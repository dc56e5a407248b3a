import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from rarecast.llm import batches
from rarecast.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from rarecast.llm.packing import assemble_sequences, pack_pieces
from rarecast.llm.queries import packed_pieces
from rarecast.llm.tables import resolve_tokenizer_path
from rarecast.llm.tokens import tokenize_into_pieces
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@cache
def fewest_bins(sizes, capacity, room=0):
    if not sizes:
        return 0
    return min(
        (
            fewest_bins(rest, capacity, room - size)
            if size <= room
            else 1 + fewest_bins(rest, capacity, capacity - size)
        )
        for size, rest in (
            (sizes[n], sizes[:n] + sizes[n + 1 :]) for n in range(len(sizes))
        )
    )


def reference_chunks(documents, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks, key=repr)


def sequence_lengths(packed_rows):
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return lengths


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(1)
    items_per_fixed_bin = Counter()
    for _ in range(300):
        sizes = tuple(sorted(rng.randint(4, 22) for _ in range(rng.randint(1, 8))))
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), 30)
        remaining_sizes = tuple(sorted(Counter(remaining_counts).elements()))
        assert sum(pattern.n_bins for pattern in fixed_patterns) + fewest_bins(
            remaining_sizes, 30
        ) == fewest_bins(sizes, 30)
        items_per_fixed_bin.update(
            sum(dict(pattern.contents).values()) for pattern in fixed_patterns
        )
    assert items_per_fixed_bin.keys() == {1, 2, 3}


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(50):
        sizes, free_space = rng.choices(rng.sample(range(1, 41), 8), k=120), []
        for size in sorted(sizes, reverse=True):
            free_space.append(40)
            free_space[
                free_space.index(min(free for free in free_space if free >= size))
            ] -= size
        actual = [
            free
            for free, _, n in best_fit_decreasing(Counter(sizes), 40)
            for _ in range(n)
        ]
        assert sorted(actual) == sorted(free for free in free_space if free < 40)


def test_plan_for_trillions_of_pieces_is_compact_and_complete():
    counts = {size: 10**9 + size**3 % 1009 * 10**6 for size in range(1, 2049)}
    patterns = plan_bins(counts, 2048)
    packed_counts = Counter()
    for free, contents, n_bins in patterns:
        assert sum(size * count for size, count in contents) == 2048 - free <= 2048
        for size, count in contents:
            packed_counts[size] += count * n_bins
    assert packed_counts == counts and len(patterns) < 4 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packed_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(batches, "_MAX_REMEMBERED_WORDS", 50)
    texts = [
        None,
        "",
        " \n",
        "İt's é ́a ΟΔΟΣ 🙂\xa0 \xa0 \x1c 12.5",
        "a<|endoftext|>b",
    ]
    texts += ["a " * 63, "a " * 64, random_text(1, 3000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "length", "ids", "piece"
    )
    pieces = tokenize_into_pieces(
        documents.coalesce(2), resolve_tokenizer_path(name), 64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces, "offset", "row_no"), 64)
    assert collect_sorted_tuples(packed_df.select(pieces.columns)) == reference_chunks(
        rows, resolve_tokenizer_path(name), 64
    )
    packed_rows = packed_df.collect()
    assert max(sequence_lengths(packed_rows).values()) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_query_sequence_count_is_near_lower_bound(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = reference_chunks(documents.collect(), resolve_tokenizer_path(), 2048)
    packed_rows = packed_pieces(spark, small_dir).collect()
    assert {row[:5] for row in packed_rows} == {
        (*row[:4], zlib.crc32(row[4])) for row in expected
    }
    lengths = sequence_lengths(packed_rows)
    assert max(lengths.values()) <= 2048
    assert len(lengths) <= math.ceil(lengths.total() / 2048) + 1


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    documents = spark.createDataFrame(
        [(1, "one two three")], DOCUMENTS_SCHEMA
    ).coalesce(1)
    pieces = tokenize_into_pieces(documents, resolve_tokenizer_path())
    assert pack_pieces(pieces.limit(0)).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 2"):
        pack_pieces(pieces, 2)
