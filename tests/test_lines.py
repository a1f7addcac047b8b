"""Test line splitting and line metrics against hand-computed results."""

from gridtally.operators import lines
from gridtally.sources.generated import from_rows
from tests.comparing import collect_sorted_rows

# Each case is (line, expected fields, first three fields joined with commas).
SPLIT_CASES = [
    ("a,b,c,d", ["a", "b", "c", "d"], "a,b,c"),
    ("a,,b,,", ["a", "", "b"], "a,,b"),
    ("a,b,,", ["a", "b"], "a,b"),
    (",a", ["", "a"], ",a"),
    ('"a,b", ', ['"a', 'b"', " "], '"a,b", '),
    (",,", [], ""),
    ("", [""], ""),
]


def table(spark, texts):
    return from_rows(spark, enumerate(texts), "file_id int, line string")


def test_splitting_drops_only_trailing_empty_fields(spark):
    lines_df = table(spark, [line for line, _, _ in SPLIT_CASES])
    indexed_cases = list(enumerate(SPLIT_CASES))

    assert collect_sorted_rows(lines.split_fields(lines_df)) == [
        (i, fields, len(fields)) for i, (_, fields, _) in indexed_cases
    ]
    assert collect_sorted_rows(lines.flatten_fields(lines_df)) == [
        (i, *field)
        for i, (_, fields, _) in indexed_cases
        for field in enumerate(fields)
    ]
    assert collect_sorted_rows(lines.extract_leading_fields(lines_df)) == [
        (i, *[*fields, None, None, None][:3], joined)
        for i, (_, fields, joined) in indexed_cases
    ]


def test_length_counts_utf16_code_units(spark):
    lines_at_limit = ["x" * 20, "é" * 20, "\U0001f512" * 10]
    filtered_df = lines.filter_longer_than(
        table(spark, lines_at_limit + [f"{line} " for line in lines_at_limit])
    )
    assert [file_id for file_id, _ in collect_sorted_rows(filtered_df)] == [3, 4, 5]


def test_field_frequencies_count_each_line_once_per_field(spark):
    lines_df = from_rows(
        spark, [(1, "a,b,a,,"), (1, "a"), (2, ",a")], "file_id int, line string"
    )
    assert collect_sorted_rows(lines.count_field_frequencies(lines_df)) == [
        ("a", 4, 3, 2),
        ("b", 1, 1, 1),
    ]
