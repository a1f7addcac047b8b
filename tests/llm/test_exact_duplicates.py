import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.llm.exact_duplicates import (
    mark_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


@pytest.mark.parametrize(
    ("keep", "empty", "passage"), [("largest", 2, 5), ("smallest", 1, 4)]
)
def test_edge_case_documents(spark, without_broadcasts, keep, empty, passage):
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.make_edge_case_documents()), "kept"
    )
    marked_df = mark_exact_duplicates(docs, keep=keep)
    corpora.assert_preserves_clashing_columns(marked_df)
    assert Counter(
        collect_sorted_rows(marked_df.select("doc_id", "keep_id", "group_size"))
    ) == Counter(
        [(1, empty, 3), (2, empty, 3), (None, empty, 3), (6, 6, 2), (None, 6, 2)]
        + [(4, passage, 3), (4, passage, 3), (5, passage, 3)]
        + [(doc_id, doc_id, 1) for doc_id in (3, 6, -7, 8, 9, 2**62)]
    )
    kept_rows = marked_df.where("kept").collect()
    assert sorted(row.doc_id for row in kept_rows) == sorted(
        [empty, passage, 3, 6, 6, -7, 8, 9, 2**62]
    )
    for row in kept_rows:
        assert (
            row.text_sha256
            == hashlib.sha256((row.text or "").encode().lower()).hexdigest()
        )


@pytest.mark.parametrize(
    ("filter_bytes", "most_suspects"),
    [(2**25, 700), (2**13, 1_500), (20_300 // 8, 3_000)],
)
def test_filter_has_no_false_negatives_and_few_false_positives(
    spark, filter_bytes, most_suspects
):
    df = spark.range(20_000).union(spark.range(300))
    candidates_df = flag_duplicate_candidates(df, F.xxhash64("id"), filter_bytes).where(
        "maybe_repeated"
    )
    assert candidates_df.where("id < 300").count() == 600
    assert candidates_df.count() < most_suspects


def test_empty_table(spark):
    assert mark_exact_duplicates(corpora.documents(spark, [])).collect() == []
