import pyarrow as pa
import pytest

from rarecast.llm import batches
from rarecast.llm.batches import WordCache
from tests.llm.helpers import random_words


def spelled(words):
    return pa.array(
        [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.uint8())
    )


def test_cached_word_is_computed_once(spark):
    computed_words = []

    def encode_spy(words):
        computed_words.extend(words.to_pylist())
        return spelled(words)

    cache = WordCache(spark, encode_spy)
    for words in (["b", "a", "b"], [], ["c", "a"], ["a", "b", "c"]):
        batch = pa.array(words, pa.string())
        assert cache(batch) == spelled(batch)
    assert computed_words == ["b", "a", "c"]


@pytest.mark.parametrize(
    "limit, value",
    [("_MAX_REMEMBERED_WORDS", 25), ("_MAX_REMEMBERED_BYTES", 300), ("_MAX_CHUNKS", 2)],
)
def test_results_are_independent_of_cache_limits(spark, monkeypatch, limit, value):
    monkeypatch.setattr(batches, limit, value)
    cache = WordCache(spark, spelled)
    for seed, n_words in enumerate([0, 10, 200, 0, 1, 200, 50]):
        batch = pa.array(random_words(seed, n_words, "aé"), pa.string())
        assert cache(batch) == spelled(batch)
