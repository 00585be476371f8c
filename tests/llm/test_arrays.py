"""Property-based tests comparing the executor-side NumPy helpers with pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import ragged
from orderloom.llm.shingles import compute_shingle_sets
from orderloom.llm.substring_dedup import find_segments
from orderloom.llm.suffixes import sort_suffixes
from orderloom.llm.texts import WHITE_SPACE, Words, iter_batch_slices
from tests.llm.corpus import spaced_words

deterministic = settings(derandomize=True, database=None, deadline=None)
texts = st.lists(st.none() | st.text("aAbé \n\x00", max_size=30), max_size=6)


@deterministic
@given(texts)
def test_tokenization_returns_words_and_byte_offsets(input_texts):
    words = Words.of(pa.array(["skipped", *input_texts], pa.string())[1:], WHITE_SPACE)
    actual = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert actual == [word for text in input_texts for word in spaced_words(text)]
    assert words.counts.tolist() == [len(spaced_words(text)) for text in input_texts]
    spans = zip(ragged.parent_indices(words.offsets), words.starts, words.ends)
    assert [
        input_texts[text_index].encode()[start:end].lower().decode()
        for text_index, start, end in spans
    ] == actual


@deterministic
@given(texts, st.integers(1, 40))
def test_batch_slices_cover_each_text_exactly_once(input_texts, size):
    slices = iter_batch_slices(pa.array(input_texts, pa.string()), size)
    assert [
        text for batch_slice in slices for text in input_texts[batch_slice]
    ] == input_texts


@deterministic
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))))
def test_ranges_to_mask_marks_union_of_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= position < start + length for start, length in spans)
        for position in range(30)
    ]
    assert ragged.ranges_to_mask(starts, starts + lengths, 30).tolist() == expected


@deterministic
@given(texts, st.integers(1, 4))
def test_shingle_sets_have_one_hash_per_distinct_shingle(input_texts, length):
    expected_sets = [
        {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, bool(words)))
        }
        for words in map(spaced_words, input_texts)
    ]
    hashes, offsets = compute_shingle_sets(pa.array(input_texts, pa.string()), length)
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected_sets]
    assert len(set(hashes)) == len(set().union(*expected_sets))


@deterministic
@given(st.text("ab\x00", max_size=80), st.integers(1, 20))
def test_radix_sort_orders_and_groups_suffixes_by_prefix(text, depth):
    data = (text * 2).encode()
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, group_offsets = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts)
    assert prefixes == sorted(prefixes)
    assert [prefixes[offset] for offset in group_offsets[:-1]] == sorted(set(prefixes))


@deterministic
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=4), st.integers(1, 30))
def test_duplicate_windows_share_a_repeated_anchor(input_texts, min_bytes):
    segments = find_segments(pa.array(input_texts), min_bytes)
    anchors_by_window = {}
    for text_index, start, end, anchor in zip(
        segments["text"], segments["start"], segments["end"], segments["anchor"]
    ):
        for position in range(start, end):
            anchors_by_window.setdefault(
                input_texts[text_index][position : position + min_bytes], []
            ).append(anchor)
    assert sum(map(len, anchors_by_window.values())) == sum(
        max(len(text) - min_bytes + 1, 0) for text in input_texts
    )
    for window, anchors in anchors_by_window.items():
        assert len(window) == min_bytes and len(set(anchors)) == 1
        assert (
            len(anchors) == 1
            or segments["sightings"][segments["anchor"] == anchors[0]].sum() > 1
        )
