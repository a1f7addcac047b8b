import re
import unicodedata
from collections import Counter

import pytest

from gridtally.llm.queries import report_repeated_line_removal
from gridtally.llm.repeated_units import remove_repeated_units
from tests.llm import corpora


def brute_force(rows):
    first_seen, results = {}, {}
    for doc_id, text in corpora.deduplicate_and_sort_documents(rows):
        kept_lines, spans, start = [], [], 0
        for line in re.split("(?<=\n)", text or ""):
            normalized = " ".join(unicodedata.normalize("NFC", line).lower().split())
            end = start + len(line.encode())
            if normalized and normalized in first_seen:
                spans.append((start, end, *first_seen[normalized]))
            else:
                first_seen[normalized] = doc_id, start
                kept_lines.append(line)
            start = end
        results[doc_id, text] = doc_id, text and "".join(kept_lines), tuple(spans)
    return Counter(results[row] for row in rows)


def brute_force_passages(rows, width=50):
    first_seen, results = {}, {}
    for doc_id, text in corpora.deduplicate_and_sort_documents(rows):
        words, bounds, units, offset = [], [], [], 0
        for line in re.split("(?<=\n)", text or ""):
            line_start, n_words_before = offset, len(words)
            for token in re.findall(r"\s+|\S+", line):
                start = offset
                offset = offset + len(token.encode())
                if not token.isspace():
                    words.append(unicodedata.normalize("NFC", token).lower())
                    bounds.append((start, offset))
            if len(words) > n_words_before:
                units.append(
                    (line_start, "whole line", offset, n_words_before, len(words))
                )
        for i in range(len(words) - width + 1):
            units.append(
                (bounds[i][0], "passage", bounds[i + width - 1][1], i, i + width)
            )

        intervals = []
        for start, kind, end, word_start, word_end in sorted(units):
            source = first_seen.setdefault(
                (kind, *words[word_start:word_end]), (doc_id, start, text)
            )
            if source == (doc_id, start, text):
                continue
            if intervals and word_start <= intervals[-1][1]:
                word_start, prev_word_end, (start, prev_end, *source) = intervals.pop()
                word_end, end = max(word_end, prev_word_end), max(end, prev_end)
            intervals.append((word_start, word_end, (start, end, *source[:2])))
        spans = [
            span
            for word_start, word_end, span in intervals
            if word_end - word_start >= min(width, len(words))
        ]
        kept_bytes = bytearray((text or "").encode())
        for start, end, *_ in reversed(spans):
            del kept_bytes[start:end]
        results[doc_id, text] = doc_id, text and kept_bytes.decode(), tuple(spans)
    return Counter(results[row] for row in rows)


def collect_result_counts(result):
    return Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in result.collect()
    )


def test_edge_case_documents(spark, without_broadcasts):
    line = "Un caf\xe9 noir, s'il vous pla\xeet"
    rows = corpora.make_edge_case_documents() + [
        (20, f"short\nshort\n{line}\n\n  {line.upper()}\r\nend"),
        (21, unicodedata.normalize("NFD", line)),
    ]
    docs = corpora.with_clashing_columns(corpora.documents(spark, rows), "spans")
    result = remove_repeated_units(docs)
    corpora.assert_preserves_clashing_columns(result)
    assert collect_result_counts(result) == brute_force(rows)


def test_removes_repeated_short_lines_and_preserves_blank_lines(spark):
    menu = "Home\nNews\n\n \n*\n"
    rows = [(1, menu), (2, f"{menu}Shop\nSHOP")]
    result = remove_repeated_units(corpora.documents(spark, rows))
    spans = (0, 5, 1, 0), (5, 10, 1, 5), (13, 15, 1, 13), (20, 24, 2, 15)
    expected = Counter([(1, menu, ()), (2, "\n \nShop\n", spans)])
    assert collect_result_counts(result) == expected == brute_force(rows)


def test_deduplicates_whole_paragraphs_ignoring_line_wrapping(spark):
    rows = [(2, "é\n \none\ntwo three\n\n\none\n\nfour"), (1, "one two\nthree")]
    result = remove_repeated_units(
        corpora.documents(spark, rows), "paragraph", min_chars=0
    )
    assert set(collect_result_counts(result)) == {
        (1, "one two\nthree", ()),
        (2, "é\n \none\n\nfour", ((5, 21, 1, 0),)),
    }


def test_deduplicates_passages_across_line_breaks_and_preserves_short_phrases(
    spark, tmp_path
):
    passage = corpora.make_random_text(1, 50)
    too_short = corpora.make_random_text(2, 49)
    multiline = passage.upper().replace(" ", "\n")
    rows = [
        (1, f"one {passage} two\nRead more\n{too_short}"),
        (2, f"three {passage} four"),
        (3, f"five {multiline} six"),
        (4, f"{corpora.make_random_text(3, 80)}\nRead more\nseven {too_short} eight"),
        (5, "Read more"),
        (6, f"nine\n{too_short}\nRead more\nten"),
    ]
    corpora.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = {
        row.doc_id: row
        for row in report_repeated_line_removal(spark, str(tmp_path)).collect()
    }
    expected = dict(rows) | {2: "three  four", 3: "five  six", 5: "", 6: "nine\nten"}
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    assert [result[doc_id].n_removed for doc_id in (1, 2, 3, 4)] == [
        0,
        len(passage),
        len(multiline),
        0,
    ]
    assert result[2].spans == [(6, 6 + len(passage), 1, 4)]


def test_passage_dedup_on_edge_case_and_repetitive_documents(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("gridtally.operators.skew._SAMPLE_SHARE", 0.5)
    monkeypatch.setattr("gridtally.operators.skew._MAX_HOT_KEYS", 2)
    repetitive = [
        corpora.make_random_text(seed % 40, 30, vocabulary=3) for seed in range(60)
    ]
    edge_cases = corpora.make_edge_case_texts(200)
    overlapping = [" ".join(edge_cases[i : i + 20]) for i in range(0, 200, 7)]
    texts = [
        *repetitive,
        *overlapping,
        unicodedata.normalize("NFD", overlapping[0]),
        "la " * 99,
    ]
    rows = corpora.make_edge_case_documents() + list(enumerate(texts, 100)) * 2
    docs = corpora.with_clashing_columns(corpora.documents(spark, rows), "spans")
    result = remove_repeated_units(docs, passage_words=7)
    corpora.assert_preserves_clashing_columns(result)
    assert collect_result_counts(result) == brute_force_passages(rows, 7)


def test_passage_dedup_handles_empty_table_and_rejects_zero_passage_words(spark):
    docs = corpora.documents(spark, [])
    assert remove_repeated_units(docs, passage_words=50).collect() == []
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeated_units(docs, passage_words=0)


def test_empty_table(spark):
    assert remove_repeated_units(corpora.documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_tables):
    expected = brute_force_passages(corpora.read_sample_documents(sample_tables))
    assert (
        collect_result_counts(report_repeated_line_removal(spark, sample_tables))
        == expected
    )
