import pytest
from pyspark.sql import functions as F

from gridtally.llm.frames import (
    ARROW_BATCH_BYTES,
    DOCUMENT_KEY,
    AliasedTable,
    join_documents,
    map_slices,
)
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    def get_effective_batch_size():
        map_slices(spark.range(1), lambda ids: {"id": ids}, "id bigint")
        return spark.conf.get(ARROW_BATCH_BYTES_KEY)

    spark.conf.set(ARROW_BATCH_BYTES_KEY, "16m")
    try:
        assert get_effective_batch_size() == "16m"
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    assert get_effective_batch_size() == str(ARROW_BATCH_BYTES)


@pytest.mark.parametrize(
    ("keys", "how"),
    [(["tag"], "inner"), (DOCUMENT_KEY, "left"), (DOCUMENT_KEY, "left_anti")],
)
def test_join_documents_spreads_hot_keys_across_partitions(
    spark, without_broadcasts, without_adaptive_execution, keys, how
):
    ids_df = spark.range(24_000, numPartitions=32).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS doc_id"
    )
    docs = AliasedTable(ids_df.selectExpr("doc_id", "string(doc_id) AS text")).keyed()
    lookup_df = (
        docs.where("rank % 2 = 0")
        .select(*keys, F.col("rank").alias("found"))
        .distinct()
    )

    joined_df = join_documents(docs, lookup_df, how)
    expected_df = docs.join(lookup_df, keys, how)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert collect_sorted_rows(
        joined_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_join_documents_skips_salting_without_skew(spark, monkeypatch):
    monkeypatch.setattr("gridtally.operators.skew.BROADCAST_BYTES", -1)
    docs = AliasedTable(
        spark.range(90_000).selectExpr("NULL AS doc_id", "string(id) AS text")
    ).keyed()
    assert "_salt" not in corpora.get_executed_plan(
        join_documents(docs, docs.select(*DOCUMENT_KEY))
    )
