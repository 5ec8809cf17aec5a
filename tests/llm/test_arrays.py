import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.arrays import iter_matching_index_pairs, stable_argsort
from fleetlens.llm.hash_arrays import ShardedHashTable, assign_shards
from fleetlens.llm.words import Words, hash_strings
from tests.llm.corpus import split_words

hypothesis_settings = settings(database=None, deadline=None, max_examples=60)


@hypothesis_settings
@given(st.lists(st.text(" \n\tab\0é\x1c", max_size=30), min_size=1, max_size=6))
def test_words_split_matches_regex_tokenizer(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [split_words(text) for text in texts]


@hypothesis_settings
@given(st.lists(st.text("a\0é", max_size=20), max_size=30))
def test_hashes_match_only_for_equal_strings(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


@hypothesis_settings
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(2**64 - 9, 2**64 - 1))))
def test_stable_argsort_matches_numpy(keys):
    keys = np.array(keys, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@hypothesis_settings
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_yields_all_index_pairs_with_equal_keys(probes, keys):
    pairs = [
        pair
        for chunk in iter_matching_index_pairs(
            np.array(probes), np.array(keys), limit=3
        )
        for pair in zip(*chunk)
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if probe == key
    ]


def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path):
    rng = np.random.default_rng(1)
    hashes, missing_hashes = rng.integers(2**64, size=(2, 5000), dtype=np.uint64)
    values = rng.integers(1, [[4], [2**40]], size=(2, 5000), dtype=np.uint64)
    table = ShardedHashTable(f"file:{tmp_path}/table", shards=3, fields=2)
    for shard in range(3):
        shard_mask = assign_shards(hashes, 3) == shard
        table.write(shard, hashes[shard_mask], values[:, shard_mask])
    assert np.array_equal(table.look_up(hashes), values)
    assert not table.look_up(missing_hashes).any()
