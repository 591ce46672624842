"""The array structures that tasks use, against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthledger.llm import arrays, coding
from hearthledger.llm.fm_index import FMIndex, build_suffix_array
from hearthledger.llm.lsh_forest import ForestConfig, compute_region_depths
from hearthledger.llm.substring_dedup import group_equal_suffixes
from tests.llm.corpora import plain_words, spaced_words

hypothesis_settings = settings(max_examples=150, deadline=None, database=None)
sequences = st.lists(st.integers(1, 3), min_size=1, max_size=200)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aZ9 _\n\x0b\x1cé", max_size=20), max_size=6))
def test_words_are_those_of_the_patterns(texts):
    splitters = {arrays.WHITESPACE: spaced_words, arrays.NOT_ALPHANUMERIC: plain_words}
    for separators, expected in splitters.items():
        words = arrays.split_words(
            pa.array(["cut off", *texts], pa.string())[1:], separators
        )
        spelt = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
        found = [
            spelt[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert found == list(map(expected, texts))


@hypothesis_settings
@given(st.lists(st.integers(0, 2**60), min_size=1, max_size=60))
def test_golomb_round_trip(values):
    message = coding.golomb_encode(np.sort(values))
    assert coding.golomb_decode(message, len(values)).tolist() == sorted(values)


def test_golomb_code_is_close_to_the_entropy():
    values = np.unique(np.random.default_rng(0).integers(10_000 * 1000, size=10_000))
    assert 8 * len(coding.golomb_encode(values)) / len(values) < np.log2(1000) + 1.6


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=40))
def test_varint_round_trip(values):
    data, _ = coding.varint_encode(np.array(values, np.uint64))
    assert coding.varint_decode(data).tolist() == values


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3), max_size=40))
def test_byte_planes_round_trip(values):
    message = coding.planes_encode(np.array(values, np.uint64))
    assert coding.planes_decode(message).tolist() == values


def test_byte_planes_are_close_to_the_entropy():
    gaps = np.diff(np.sort(np.random.default_rng(0).integers(2**60, size=2**16)))
    assert 8 * len(coding.planes_encode(gaps)) / len(gaps) < 44 + 2


@hypothesis_settings
@given(sequences)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@hypothesis_settings
@given(sequences, st.lists(st.integers(0, 3), min_size=1, max_size=5))
def test_fm_index_locates_every_occurrence(symbols, phrase):
    index = FMIndex(np.array([*symbols, 3]))
    length = np.array([len(phrase)])
    found = index.locate(
        arrays.concat_ranges(*index.search(np.array(phrase), length, length))
    )
    text = [*symbols, 3]
    assert sorted(found) == [
        i for i in range(len(text)) if text[i : i + len(phrase)] == phrase
    ]


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 255]), min_size=30, max_size=200),
    st.integers(1, 25),
)
def test_radix_groups_are_the_repeated_windows_in_order(values, depth):
    positions = np.arange(len(values) - depth + 1)
    order, opens = group_equal_suffixes(
        np.array(values, np.uint8), positions, 0 * positions, depth
    )
    windows = {}
    for start in positions.tolist():
        windows.setdefault(bytes(values[start : start + depth]), []).append(start)
    expected = [starts for _, starts in sorted(windows.items()) if len(starts) > 1]
    assert [order[part].tolist() for part in arrays.iter_run_slices(opens)] == expected


def test_crowded_regions_are_searched_deeper():
    prefixes = np.array([0, 6, 0, 9, 9, 12, 5])
    assert compute_region_depths(
        prefixes, ForestConfig(0.8, neighbours=2)
    ).tolist() == [5, 5, 5, 9, 9, 9, 9, 5]


def test_touching_spans_merge_within_their_row():
    spans = np.array([(1, 5, 7), (0, 0, 9), (1, 0, 5), (1, 8, 9), (0, 2, 3)]).T
    assert np.transpose(arrays.merge_spans(*spans)).tolist() == [
        [0, 0, 9],
        [1, 0, 7],
        [1, 8, 9],
    ]
