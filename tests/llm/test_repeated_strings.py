import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.anchors import Anchoring
from gridtally.llm.queries import report_repeated_string_removal
from gridtally.llm.repeated_strings import remove_repeated_strings
from gridtally.llm.run_index import RunLengthIndex
from tests.llm import corpora

STRINGS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab", b"a" * 20])).map(
        b"".join
    )
)


def brute_force(rows, min_bytes):
    """Return the expected (doc_id, removed spans, kept bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in corpora.deduplicate_and_sort_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = doc_id, spans, kept_bytes
    return [results[row] for row in rows]


def assert_matches_brute_force(result, rows, min_bytes):
    actual = [
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force(rows, min_bytes))


@settings(deadline=None)
@given(STRINGS, STRINGS)
def test_matching_statistics_match_brute_force(texts, patterns):
    def get_longest_match_length(suffix):
        lengths = range(1, len(suffix) + 1)
        return sum(any(suffix[:length] in text for text in texts) for length in lengths)

    actual = RunLengthIndex(corpora.make_ragged(texts)).matching_statistics(
        corpora.make_ragged(patterns)
    )
    assert corpora.ragged_to_lists(actual) == [
        [get_longest_match_length(p[i:]) for i in range(len(p))] for p in patterns
    ]


def test_duplicate_texts_add_few_runs_to_index():
    text = corpora.make_random_text(0, 100).encode()
    baseline_runs, duplicated_runs = (
        RunLengthIndex(corpora.make_ragged([text] * n)).n_runs for n in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 2


@settings(deadline=None)
@given(STRINGS, st.integers(1, 30), st.integers(0, 29))
def test_pieces_cover_each_window_once_and_equal_windows_share_a_key(
    texts, window_size, size_delta
):
    pieces = Anchoring(window_size, max(window_size - size_delta, 1)).cut(
        corpora.make_ragged(texts)
    )
    positions, key_by_window = [], {}
    for text_index, start, n_windows, key, is_periodic in zip(*pieces):
        windows = [
            texts[text_index][pos : pos + window_size]
            for pos in range(start, start + n_windows)
        ]
        positions += [(text_index, pos) for pos in range(start, start + n_windows)]
        assert is_periodic or len(set(windows)) == len(windows)
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
    assert positions == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]


def test_edge_case_documents(spark):
    passage = corpora.make_random_text(7, 60)
    rows = corpora.make_edge_case_documents() + [
        (20, "a" * 100),
        (21, "b" * 5_000),
        (22, "ab " * 400 + "abc" * 90),
        (
            23,
            f"<{passage[:99]}> [{passage[:99]}] ({passage[100:200]}) {{{passage[100:200]}}}",
        ),
        (24, passage[:60]),
        (25, passage[60:130]),
    ]
    docs = corpora.with_clashing_columns(corpora.documents(spark, rows), "spans")
    result = remove_repeated_strings(docs)
    corpora.assert_preserves_clashing_columns(result)
    assert_matches_brute_force(result, rows, 100)
    assert result.where("doc_id = 1").first().text is None


def test_partial_utf8_character_is_dropped_from_text(spark):
    docs = corpora.documents(spark, [(1, "shared é"), (2, "> shared è!")])
    row = remove_repeated_strings(docs, min_bytes=8).where("doc_id = 2").first()
    assert (row.text, bytes(row.kept_bytes), row.n_removed) == ("> !", b"> \xa8!", 8)


@pytest.mark.parametrize("length", [3, 24])
def test_matches_brute_force_when_anchors_span_shards(spark, monkeypatch, length):
    monkeypatch.setattr("gridtally.llm.repeated_strings.PIECES_PER_ANCHOR", 25)
    monkeypatch.setattr("gridtally.llm.repeated_strings.SHARD_BYTES", 4_000)
    rng = random.Random(0)
    parts = [
        "all rights are reserved",
        corpora.make_random_text(0, 9),
        "é" * 20,
        *"abcdefg",
    ]
    rows = [
        (rng.getrandbits(40), "".join(rng.choices(parts, k=12))) for _ in range(300)
    ]
    result = remove_repeated_strings(corpora.documents(spark, rows), length)
    assert_matches_brute_force(result, rows, length)


def test_skewed_doc_ids_with_shuffle_joins(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr("gridtally.llm.sharing.FAN_OUT", 8)
    rows = [
        (
            (None, 0, n)[n % 3],
            f"{n} {corpora.make_random_text(n, 30 + n)} {corpora.make_random_text(n % 5 + 500, 40)}",
        )
        for n in range(90)
    ]
    # Order is undefined for texts with the same id, so put their shared substrings in a lower id.
    rows.append((-1, "|".join(text[-220:] for _, text in rows)))
    assert_matches_brute_force(
        remove_repeated_strings(corpora.documents(spark, rows)), rows, 100
    )


def test_empty_table(spark):
    assert remove_repeated_strings(corpora.documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_tables):
    rows = corpora.read_sample_documents(sample_tables)
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sorted(
        report_repeated_string_removal(spark, sample_tables).collect()
    ) == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force(rows, 100)
    )
