"""Tests for passage deduplication against a naive suffix sort and sliding-window counts."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from claimtrail.llm.passages import mark_repeated_passages, remove_repeated_passages
from claimtrail.llm.suffix_array import sort_suffixes
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
)

fragment_strategy = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"ab" * 30, b"the same old phrase " * 2]
)
short_text_strategy = st.lists(fragment_strategy, min_size=1, max_size=10).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(short_text_strategy, min_size=1, max_size=5), *[st.integers(1, 7)] * 3)
def test_suffix_and_lcp_arrays_match_naive_sort(
    texts, min_length, trigger_bytes, phrase_bytes
):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = sorted(
        (suffix, offset)
        for offset, suffix in enumerate(suffixes)
        if len(suffix) >= min_length
    )
    suffix_array, lcp_array = sort_suffixes(
        texts, min_length, trigger_bytes, phrase_bytes
    )
    assert suffix_array.tolist() == [offset for _, offset in expected]
    sorted_suffixes = [suffix for suffix, _ in expected]
    assert lcp_array.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


def assert_duplicate_spans_marked(spark, docs, min_bytes, **options):
    def get_byte_windows(text):
        text_bytes = (text or "").encode()
        return [
            text_bytes[offset : offset + min_bytes]
            for offset in range(len(text_bytes) - min_bytes + 1)
        ]

    window_counts = Counter(
        window for doc in docs for window in get_byte_windows(doc.text)
    )
    marked_df = mark_repeated_passages(
        create_docs_df(spark, docs, True), min_bytes=min_bytes, **options
    )
    rows = assert_columns_preserved(marked_df, ("spans", "kept"))
    assert Counter(Doc(*list(row.values())[:4]) for row in rows) == Counter(docs)
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        duplicate_mask = bytearray(len(text_bytes))
        for offset, window in enumerate(get_byte_windows(row["text"])):
            if window_counts[window] > 1:
                duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
        assert row["spans"] == [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
        assert row["kept"] == bytes(
            byte
            for byte, is_duplicate in zip(text_bytes, duplicate_mask)
            if not is_duplicate
        )


def test_handles_edge_case_documents_and_repeats_near_threshold(spark):
    at_threshold, below_threshold, split_passage = (
        generate_text(seed, 200, "ta ko ri men")[:400] for seed in (20, 21, 22)
    )
    cross_chunk_passage = (
        EDGE_CASE_DOCS[-1].text.encode()[65_300:66_000].decode(errors="ignore")
    )
    texts = [
        f"1{at_threshold}2{below_threshold[:399]}3",
        f"4{at_threshold}5{below_threshold[:399]}6",
        split_passage,
        split_passage[:200],
        split_passage[200:],
        "a" * 400,
        "b" * 401,
        "xyz" * 50_000,
        f"{generate_text(23, 80)} and {generate_text(23, 80)}",
        cross_chunk_passage,
    ]
    assert_duplicate_spans_marked(
        spark, [*EDGE_CASE_DOCS, *(Doc(*pair) for pair in enumerate(texts, 100))], 400
    )


@pytest.mark.parametrize("sort_bytes", [1 << 20, 1000])
def test_handles_skew_from_frequent_passage(spark, caplog, sort_bytes):
    """The shared passage is just under the threshold, so matches depend on adjacent random bytes."""
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(60)))

    shared_passage = generate_text(30, 20, "ta ko ri men")[:54]
    docs = [
        Doc(
            n,
            generate_noise()
            + (shared_passage if n % 3 == 0 else generate_noise())
            + generate_noise(),
        )
        for n in range(600)
    ]
    with caplog.at_level("INFO", "claimtrail"):
        assert_duplicate_spans_marked(spark, docs, 60, sort_bytes=sort_bytes)
    assert ("salted" in caplog.text) == (sort_bytes == 1000)


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    # In UTF-8, é and © share their last byte; ä and ö share their first.
    shared_passage = "this is said twice"
    texts = [
        f"1é{shared_passage}ä1",
        f"2©{shared_passage}ö2",
        f" {shared_passage}\n",
        "said once",
        "",
        None,
    ]
    docs_df = create_docs_df(
        spark, [Doc(*pair) for pair in enumerate(texts)], clashing=True
    )
    rows = assert_columns_preserved(remove_repeated_passages(docs_df, min_bytes=12))
    assert {row["doc_id"]: row["text"] for row in rows} == {
        0: "1é1",
        1: "2©2",
        3: "said once",
        4: "",
        5: None,
    }


def test_pipeline_removes_fifty_word_repeats_below_byte_threshold(spark):
    fifty_words = generate_text(40, 50, "a b é")
    forty_nine_words = generate_text(41, 49, "a b é")
    long_passage = generate_text(42, 120)
    long_words = " ".join(word * 9 for word in generate_text(43, 20).split())
    cross_chunk_passage = " ".join(EDGE_CASE_DOCS[-1].text.split()[10_900:10_950])
    assert len(fifty_words.encode()) < 400 <= len(long_words.encode())
    expected_by_input = {
        f"one {fifty_words} two": "one  two",
        "three\t" + fifty_words.replace(" ", "\n ") + " four": "three\t four",
        fifty_words: None,
        f"x{fifty_words}": f"x{fifty_words}",
        f"five {forty_nine_words} six": f"five {forty_nine_words} six",
        f"seven {forty_nine_words} eight": f"seven {forty_nine_words} eight",
        f"1{long_passage}1 {fifty_words} 1{long_words}1": "11  11",
        f"2{long_passage}2{long_words}2": "222",
        f"nine {cross_chunk_passage}\nten": "nine \nten",
    }
    docs_df = create_docs_df(
        spark,
        [EDGE_CASE_DOCS[-1], *(Doc(*pair) for pair in enumerate(expected_by_input))],
        clashing=True,
    )
    rows = assert_columns_preserved(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    )
    text_by_id = {row["doc_id"]: row["text"] for row in rows}
    assert [text_by_id.get(doc_id) for doc_id in range(len(expected_by_input))] == list(
        expected_by_input.values()
    )
    assert text_by_id[EDGE_CASE_DOCS[-1].doc_id] == EDGE_CASE_DOCS[-1].text.replace(
        cross_chunk_passage, ""
    )


def test_handles_empty_input(spark):
    assert mark_repeated_passages(create_docs_df(spark, [])).count() == 0
