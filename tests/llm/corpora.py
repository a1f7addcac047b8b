"""Small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.arrays import RaggedArray
from gridtally.sources.generated import from_rows

# The operators' internal column names, plus names that need escaping or are duplicated.
CLASHING_NAMES = (
    *(
        "rank",
        "tag",
        "count",
        "row",
        "digest",
        "first",
        "site",
        "lines",
        "stratum",
        "best",
        "size",
    ),
    *("_in0", "_in1", "_0", "_word", "a.b", "back`tick", "twice", "twice"),
)

# Text fragments that tokenizers often handle differently.
EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 15,
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\u2003",
        "\x1c",
        "\x85",
        "\0",
    ),
    *(
        "a",
        "aa",
        "the",
        "ing",
        "A",
        "Σ",
        "İ",
        "\xe9",
        "e\u0301",
        "中文",
        "😀",
        "\u0378",
        "\u2581",
    ),
    *("'", "'s", "ll", "re", "1", "23", ".", "!!", "-" * 9),
    *("<s>", "<|endoftext|>", "<|startoftext|>"),
)


def make_random_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(np.base_repr(word_id + 1_300, 36).lower() for word_id in word_ids)


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Cover null and duplicate ids, duplicate rows, and null, empty, blank and very long texts."""
    passage = make_random_text(1, 60)
    other_passage = make_random_text(2, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, passage),
        (4, passage),
        (5, passage.upper()),
        (6, other_passage),
        (6, make_random_text(3, 70)),
        (None, other_passage),
        (None, None),
        (-7, "Zwei Wörter"),
        (8, "zwei  Wörter"),
        (9, "ZWEI WÖRTER"),
        (2**62, f"{make_random_text(4, 40_000)}\n{passage}\n{make_random_text(5, 10)}"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_rows(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_preserves_clashing_columns(df: DataFrame) -> None:
    first_row = df.first()
    values = [
        value for name, value in zip(df.columns, first_row) if name in CLASHING_NAMES
    ]
    assert values == ["extra"] * len(CLASHING_NAMES)


def read_sample_documents(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def deduplicate_and_sort_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def make_ragged(strings: list) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(strings, pa.large_binary()))


def ragged_to_lists(sequences: RaggedArray) -> list[list[int]]:
    return sequences.to_lists().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
