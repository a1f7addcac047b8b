from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.llm import sharing
from gridtally.llm.arrays import mixed


def get_shared_key_labels(df):
    def build_records(keys, labels):
        return {"key": mixed(keys.to_numpy()), "label": labels.to_numpy()}

    return sharing.find_records_with_shared_key(
        df, build_records, "label bigint", expected_records=0
    )


@pytest.mark.parametrize(
    "fan_out", [4_096, 8, 4], ids=["one hop", "two hops", "three hops"]
)
def test_finds_all_shared_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(sharing, "FAN_OUT", fan_out)
    # A third of the records share a hot key. Other keys are unique or paired across two partitions.
    df = spark.range(0, 9_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id % 6000)", "id"
    )
    # Duplicate two records: one has its own key, the other shares its key with exactly one record.
    duplicates_df = spark.range(0, 40, numPartitions=1).selectExpr(
        "4000 * (id % 2)", "-1 - id % 2"
    )
    df = df.union(duplicates_df)

    distinct_rows = set(df.collect())
    key_counts = Counter(key for key, _ in distinct_rows)
    expected = {label for key, label in distinct_rows if key_counts[key] > 1}
    assert {-2, 4_000} <= expected and -1 not in expected
    assert {row.label for row in get_shared_key_labels(df).collect()} == expected


def test_multi_stage_shuffle_merges_batches_and_prunes_hot_key_records(
    spark, monkeypatch
):
    monkeypatch.setattr(sharing, "per_group", lambda batches, *_: batches)
    df = spark.range(0, 16 * 20, numPartitions=16).selectExpr(
        "if(id % 20 < 7, -1, id)", "id"
    )

    def count_batches_and_keys(fan_out):
        monkeypatch.setattr(sharing, "FAN_OUT", fan_out)
        batches = [
            row[0] for row in get_shared_key_labels(df).select(F.hex("key")).collect()
        ]
        key_counts = Counter(
            batch[i : i + 8] for batch in batches for i in range(0, len(batch), 8)
        )
        return len(batches), key_counts

    n_direct_batches, direct_key_counts = count_batches_and_keys(32)
    n_multi_stage_batches, multi_stage_key_counts = count_batches_and_keys(16)
    ((hot_key, n_records),) = direct_key_counts.most_common(1)
    assert n_records == 16 * 7
    assert 1 <= multi_stage_key_counts[hot_key] < 16
    assert n_multi_stage_batches < n_direct_batches / 2
