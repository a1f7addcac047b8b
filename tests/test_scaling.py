"""Test scalability properties: physical plans, partition balance and hot key handling."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from gridtally.jobs.transaction_store import TransactionStore
from gridtally.jobs.validation import validate_points
from gridtally.operators.audits import count_transaction_faults
from gridtally.operators.customers import (
    build_customer_profiles,
    find_rare_high_purchases,
)
from gridtally.operators.medians import compute_exact_medians
from gridtally.operators.ranking import (
    top_n_per_group,
    with_descending_rank,
    with_global_row_number,
)
from gridtally.operators.skew import (
    join_lookup,
    join_summary,
    salted_join,
    split_by_keys,
)
from gridtally.operators.transactions import compute_band_totals
from gridtally.plans import all_queries
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe
from gridtally.sources.tables import read_table
from tests.comparing import collect_sorted_rows

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Yield a function that runs a query and sums a shuffle metric, including checkpointed steps."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def sum_metric(node, metric):
        children = node.children()
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(children.apply(n), metric) for n in range(children.size())
        )

    def measure_shuffle(result_df, metric="shuffleRecordsWritten"):
        result_df.collect()
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in [*checkpointed_dfs, result_df]
        ]
        checkpointed_dfs.clear()
        return sum(sum_metric(plan, metric) for plan in plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield measure_shuffle
    spark.conf.unset("spark.sql.adaptive.enabled")


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def get_scan_row_counts(df):
    """Execute the DataFrame and return the output row count of each scan in its plan."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    try:
        df.collect()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("txn_at_least_200", 0),
        ("lines_flatten_fields", 0),
        ("lines_head", 0),
        ("points_assign_cells", 0),
        ("points_touching_cells", 0),
        ("txn_amount_stats_by_items", 1),
        ("txn_compare_customer_counts", 1),
        ("txn_top_per_customer", 1),
        ("txn_threshold_sweep", 2),
        ("txn_validation_summary", 2),
        ("grid_density_coarse", 2),
        ("grid_density_smoothing", 2),
        ("hotspots_shared_borders", 2),
        ("location_radius_counts", 2),
    ],
)
def test_query_plan_has_single_scan_and_no_joins(
    spark, sample_tables, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("Join|CartesianProduct|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables, plan_of):
    plan = plan_of(QUERIES["points_in_box"](spark, sample_tables))
    assert "GreaterThanOrEqual(x,2000.0), LessThan(x,4001.0)" in plan
    plan = plan_of(QUERIES["txn_compare_customer_counts"](spark, sample_tables))
    assert "ReadSchema: struct<cust_id:string,transaction_amount:string>" in plan


@pytest.mark.parametrize("name", ["txn_top_per_customer", "points_sample_per_cell"])
def test_window_group_limit_applies_before_shuffle(spark, sample_tables, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_tables))
    )


def test_large_top_n_prefilters_each_partition(spark, plan_of):
    df = spark.range(20_000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], 1001, [F.desc("id")])
    assert count_plan_nodes(plan_of(top_df), "Window") == 2
    assert collect_sorted_rows(top_df.drop("key")) == [
        (i, 10_000 - i // 2) for i in range(17_998, 20_000)
    ]


def test_hot_key_is_spread_across_partitions(
    spark, without_broadcasts, unmerged_partitions
):
    df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key"
    )
    summary_df = (
        df.groupBy("key").count().withColumn("count", F.expr("if(key = 0, count, 1)"))
    )
    matched_df, unmatched_df = split_by_keys(df, spark.range(500).toDF("key"))

    assert get_max_partition_fraction(df.join(summary_df, "key")) > 0.5
    assert (
        get_max_partition_fraction(join_summary(df, summary_df, "key", "count")) < 0.25
    )
    assert get_max_partition_fraction(matched_df) < 0.25
    assert (matched_df.count(), unmatched_df.count()) == tuple(
        df.where(predicate).count() for predicate in ("key < 500", "key >= 500")
    )


def test_hot_customer_key_is_salted_even_if_filtered_out(
    spark, without_broadcasts, plan_of
):
    skewed_df = spark.range(25_000).selectExpr(
        "'walk-in' AS cust_id", "'700' AS transaction_amount"
    )
    purchases_df = find_rare_high_purchases(checkpoint_dataframe(skewed_df))
    assert re.search(r"walk-in.* AS _salt", plan_of(purchases_df))
    assert purchases_df.isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = from_rows(
        spark, zip(["hot"] * 20 + ["lost"] * 9 + ["cold", None]), "key string"
    )
    lookup_df = from_rows(
        spark, [("hot", 1), ("cold", 2), (None, 3)], "key string, value int"
    )
    salted_df = salted_join(df, lookup_df, "key", ["hot", "lost"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_broadcast_size_includes_string_key_length(
    spark, plan_of, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("gridtally.operators.skew.BROADCAST_BYTES", 1000)
    for length, is_broadcast in [(10, True), (2000, False)]:
        keys_df = from_rows(spark, [("k" * length,)], "key string")
        assert (
            "Broadcast" in plan_of(split_by_keys(keys_df, keys_df)[0])
        ) == is_broadcast


def test_ranks_are_global_across_partitions(spark, unmerged_partitions):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 50, id * 7 % 101) AS value")
    values = dict(df.collect())
    sorted_ids = sorted(values, key=lambda key: (-values[key], key))

    ranked_df = with_global_row_number(df, [F.desc("value"), "id"])
    assert collect_sorted_rows(ranked_df.select("rank", "id")) == list(
        enumerate(sorted_ids, start=1)
    )
    assert get_max_partition_fraction(ranked_df) < 0.25
    sorted_values = [values[key] for key in sorted_ids]
    assert collect_sorted_rows(with_descending_rank(df, "value", "id")) == [
        (key, value, sorted_values.index(value) + 1) for key, value in values.items()
    ]


def test_medians_of_large_groups_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)] for size in range(1, 60)
    }
    groups[100] = [-1000] * 50 + [1001] * 50
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = from_rows(spark, pairs, "key int, value bigint")
    sizes_df = from_rows(spark, zip(groups, groups), "key int, size bigint")
    assert collect_sorted_rows(
        compute_exact_medians(df, sizes_df, max_gathered=3, band_width=8)
    ) == [(key, statistics.median(values)) for key, values in groups.items()]


def test_profiles_shuffle_each_purchase_once(spark, shuffled):
    txn_df = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id % 500) AS cust_id", "string(id) AS transaction_amount"
    )
    assert shuffled(build_customer_profiles(txn_df)) < 1.2 * 20_000


@pytest.mark.parametrize("salted", [False, True])
def test_profile_is_exact_for_hot_customer_key(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    txn_df = spark.range(60_003, numPartitions=4).selectExpr(
        "if(id < 60000, 'walk-in', 'other') AS cust_id",
        "string(id % 1000) AS transaction_amount",
    )
    assert collect_sorted_rows(build_customer_profiles(txn_df)) == [
        ("other", 3, 0, 0, 3, 1.0, 2),
        ("walk-in", 60_000, 48_000, 24_000, 60 * sum(range(1000)), 499.5, 1),
    ]


def test_profile_preaggregates_hot_customer_key_before_shuffle(spark, shuffled):
    txn_df = spark.range(60_000, numPartitions=4).selectExpr(
        "'walk-in' AS cust_id", "string(id % 100) AS transaction_amount"
    )
    assert shuffled(build_customer_profiles(txn_df)) < 1000


def test_band_totals_preaggregate_customer_bands_before_shuffle(spark, shuffled):
    # Each of the 2,000 customers has transactions for two basket sizes in all three amount bands.
    txn_df = spark.range(12_000, numPartitions=4).selectExpr(
        "string(id div 6) AS cust_id",
        "string(1 + id % 2) AS num_of_items",
        "string(id % 3 * 300) AS transaction_amount",
    )
    assert shuffled(compute_band_totals(txn_df)) < 2.1 * 4000


def test_duplicate_check_shuffles_less_than_grouping_by_all_columns(
    spark, sample_tables, shuffled
):
    txn_df = read_table(spark, sample_tables, "txn_records")
    baseline_bytes = shuffled(txn_df.groupBy(*txn_df.columns).count(), "dataSize")
    assert (
        shuffled(count_transaction_faults(txn_df), "dataSize") < 0.75 * baseline_bytes
    )


@pytest.mark.parametrize(
    "operator", [build_customer_profiles, compute_band_totals, validate_points]
)
def test_operator_reads_input_once_including_eager_steps(
    spark, sample_tables, tmp_path, operator
):
    takes_points = operator is validate_points
    input_df = read_table(
        spark, sample_tables, "xy_points" if takes_points else "txn_records"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    quarantine_args = [str(tmp_path / "quarantine")] if takes_points else []
    operator(
        input_df.mapInArrow(count_rows, input_df.schema), *quarantine_args
    ).collect()
    assert rows_read.value == input_df.count()


def test_skewed_basin_lookup_is_spread_across_partitions(
    spark, without_broadcasts, unmerged_partitions
):
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 9 = 0, id, 7) AS target"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS target", "id + 1 AS next_target")
    assert (
        get_max_partition_fraction(join_lookup(skewed_df, lookup_df, "target")) < 0.25
    )


def test_broadcast_size_includes_nested_values(
    spark, plan_of, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("gridtally.operators.skew.BROADCAST_BYTES", 1000)
    for length, is_broadcast in [(10, True), (200, False)]:
        lookup_df = spark.range(1).selectExpr(
            "id", f"map(1, struct(sequence(1, {length}))) AS held"
        )
        assert (
            "Broadcast" in plan_of(join_lookup(spark.range(9), lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize("salted", [False, True])
def test_read_after_merge_scans_base_rows_once(
    spark, sample_tables, tmp_path, request, salted
):
    if salted:
        request.getfixturevalue("without_broadcasts")
    txn_df = read_table(spark, sample_tables, "txn_records")
    store = TransactionStore(spark, str(tmp_path))
    store.load(txn_df)
    store.merge(read_table(spark, sample_tables, "txn_feed").limit(100))
    assert (
        0 < sum(get_scan_row_counts(store.transactions())) - txn_df.count() <= 3 * 100
    )
