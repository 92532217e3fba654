"""Test the array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays, shards, words
from tests.llm.support import WORD_PATTERN, lower_ascii

TEXTS = st.lists(st.none() | st.text("aAbÉéß\0 \t\v\xa0,“İ😀", max_size=40), max_size=8)


def first_occurrence_indices(values):
    return [values.index(value) for value in values]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_token_hashes_match_only_for_equal_tokens(texts):
    hashes, counts = words.hash_whitespace_tokens(pa.array(texts, pa.string()))
    expected = [WORD_PATTERN.findall(lower_ascii(text)) for text in texts]
    assert counts.tolist() == [len(tokens) for tokens in expected]
    assert first_occurrence_indices(hashes.tolist()) == first_occurrence_indices(
        sum(expected, [])
    )


@settings(deadline=None)
@given(TEXTS | st.lists(st.text(max_size=30), max_size=4))
def test_normalized_words_match_regex_tokenization(texts):
    actual = words.hash_normalized_words([(text or "").encode() for text in texts])
    expected = [
        [w.casefold() for w in words.NORMALIZED_WORD.findall(text or "")]
        for text in texts
    ]
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    assert first_occurrence_indices(actual.hashes.tolist()) == first_occurrence_indices(
        sum(expected, [])
    )


def test_long_token_hashes_depend_on_all_bytes_and_chunk_order():
    x, y, z = (letter * 8 for letter in "xyz")
    texts = ["x" * 999 + "a", "x" * 999 + "b", x + y + z, x + z + y]
    assert len(set(words.hash_whitespace_tokens(pa.array(texts))[0])) == 4


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5), max_size=50))
def test_sort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, sort_indices = arrays.sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(values)


def test_key_packing_preserves_low_bytes():
    keys = np.sort(arrays.mix64(np.arange(1000, dtype=np.uint64)))
    shard_ids, sizes = shards.route_to_shards(keys, 7)
    truncated_keys, counts = shards.unpack_keys(shards.pack_keys(keys, sizes, 5)[1:], 5)
    assert shard_ids.tolist() == list(range(7))
    assert counts.tolist() == sizes[1:].tolist()
    assert truncated_keys.tolist() == (keys[sizes[0] :] << np.uint64(24)).tolist()


def test_rebatch_preserves_rows_and_limits_batch_size():
    input_table = pa.table({"text": [str(i).ljust(100) for i in range(1000)]})
    batches = list(shards.rebatch(iter(input_table.to_batches(700)), 5000))
    assert pa.concat_tables(batches) == input_table
    assert max(batch.nbytes for batch in batches) < 7000
