import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fungo.llm import repeated_spans
from fungo.llm.fragments import extract_fragments
from fungo.llm.ragged import RaggedArray
from fungo.llm.repeated_spans import find_repeats, bytes_outside_spans, remove_repeats
from fungo.llm.suffix_levels import SuffixLevels
from fungo.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text


def find_repeats_brute_force(texts, min_length):
    """Return the repeated spans of each text and the bytes outside those spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[offset : offset + min_length]
        for text in encoded_texts
        for offset in range(len(text) - min_length + 1)
    )
    results = []
    for text in encoded_texts:
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if window_counts[text[offset : offset + min_length]] > 1:
                repeat_mask[offset : offset + min_length] = b"x" * min_length
        remainder = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], remainder)
        )
    return results


def collect_repeated_spans(docs_df, *options):
    spans_df = find_repeats(docs_df, *options)
    rows = sorted(
        spans_df.select("doc_id", "spans", bytes_outside_spans(spans_df)).collect()
    )
    return [
        ([tuple(span) for span in spans], bytes(remainder))
        for _, spans, remainder in rows
    ]


def test_spans_match_brute_force(spark):
    passage = generate_text(1, 300).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{passage[:200]}{delimiter}{passage[300:499]}{delimiter}"
            for delimiter in "<>"
        ),
        passage[600:800] + passage[900:1100],
        f"1{passage[600:800]}2{passage[900:1100]}3",
        "cut " + passage[1200:1300],
        passage[1300:1400] + " here",
        passage[1200:1400],
        f"{generate_text(3, 50)} once more {generate_text(3, 50)}",
        *(("period " * 40)[:size] for size in (199, 200, 206)),
        ("rhythm." * 40)[:207],
        "z" * 200,
        "y" * 201,
        "spam and eggs " * 10_000,
        long_text,
        long_text[:70_000] + "é" + long_text[70_050:140_000],
        *[generate_text(4, 60)] * 3,
    ]
    assert collect_repeated_spans(
        create_documents_df(spark, texts)
    ) == find_repeats_brute_force(texts, 200)


@pytest.mark.parametrize(("length", "batches"), [(24, 1), (60, 7)])
def test_spans_match_brute_force_with_skewed_keys_and_many_shards(
    spark, monkeypatch, length, batches
):
    monkeypatch.setattr(repeated_spans, "FRAGMENTS_PER_KEY", 16)
    monkeypatch.setattr(repeated_spans, "SUFFIXES_PER_SHARD", 1000)
    shared_texts = [generate_text(0, 30), generate_text(1, 30)[: length - 4]]
    texts = [
        f"{generate_text(n + 2, n % 9)}{shared_texts[n % 2]}{generate_text(n // 3 + 500, n % 14)}"
        for n in range(400)
    ]
    assert collect_repeated_spans(
        create_documents_df(spark, texts), length, batches
    ) == find_repeats_brute_force(texts, length)


def test_equal_size_suffix_levels_merge_and_remain_searchable(spark):
    def create_batch_df(doc_id, text):
        return create_small_df(
            spark,
            [(0, doc_id, 0, text)],
            "key long, doc_id long, place long, text binary",
        )

    with SuffixLevels(shards=2, depth=8) as levels:
        for doc_id, expected_sizes in enumerate([[1], [2], [1, 2], [4]]):
            assert levels.add(
                create_batch_df(doc_id, f"{doc_id}abcd{doc_id}efgh{doc_id}".encode())
            ).isEmpty()
            assert levels.sizes == expected_sizes
        assert sorted(
            map(tuple, levels.add(create_batch_df(9, b"xxbcd1efgh1")).collect())
        ) == [(1, 2, 9), (9, 2, 9)]
    assert levels.sizes == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"ab" * 9, b"c" * 20])).map(b"".join)
    ),
    st.integers(8, 16),
)
def test_fragments_cover_all_windows_and_equal_windows_share_a_key(
    texts, anchor_length
):
    key_by_window, covered_positions = {}, set()
    for row, start, size, key, is_periodic in zip(
        *extract_fragments(RaggedArray.of_bytes(texts), 16, anchor_length)
    ):
        windows = {
            (row, offset): texts[row][offset : offset + 16]
            for offset in range(start, start + size - 15)
        }
        covered_positions.update(windows)
        assert all(
            (count > 1) == is_periodic for count in Counter(windows.values()).values()
        )
        assert all(
            key_by_window.setdefault(window, key) == key for window in windows.values()
        )
    assert covered_positions == {
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 15)
    }


def test_remove_repeats_preserves_rows_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    rows = [
        (1, f"a é{shared_text}é b"),
        (1, f"c ĩ{shared_text}è d"),
        (None, unique_text),
        (0, None),
        (2, unique_text[::-1]),
        (2, unique_text[::-1]),
    ]
    rows = [(n, *row, "clash") for n, row in enumerate(rows)]
    docs_df = create_small_df(
        spark, rows, "n int, doc_id long, text string, spans string"
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "a  b",
        "c  d",
        unique_text,
        None,
        "",
        "",
    ]
    assert remove_repeats(docs_df.limit(0)).collect() == []
