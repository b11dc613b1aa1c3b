"""Tests for the query plan properties that determine scalability on a large cluster."""

import re
from collections import Counter
from contextlib import ExitStack
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from barflow.analytics import comovement, risk
from barflow.operators import cleaning, merge
from barflow.operators.bars import compute_half_hour_volumes
from barflow.operators.joins import hot_keys, lookup_join, salted_join
from barflow.operators.responses import explode_records
from barflow.plans import daily_runs, intraday, layout
from barflow.queries import QUERIES
from barflow.schema import KEY_COLUMNS
from barflow.session import estimated_bytes, run_together, setting, spread
from barflow.sources import tables
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import DatedTable
from tests.support import (
    DAY,
    NEXT_DAY,
    assert_same_table,
    make_bar,
    make_element,
    get_final_plan,
    make_df,
    get_physical_plan,
    make_response,
    run_reference_sql,
)


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, value))
        yield


def test_responses_are_parsed_once_and_cleaned_in_single_stage(spark, sample_dir):
    records_df = explode_records(read_dataset(spark, sample_dir, "api_responses"))
    with setting(spark, "spark.sql.debug.maxToStringFields", "1000"):
        plan = get_final_plan(cleaning.clean_records(records_df))
    assert "Exchange" not in plan and "Python" not in plan
    assert (plan.count("from_json"), plan.count("RLIKE")) == (1, 11)


def test_load_parses_bodies_once_without_shuffling_them(spark, store, sample_dir):
    plans = []

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))

    with mock.patch.object(DatedTable, "append_unseen", staticmethod(capture_plan)):
        intraday.extract_bars(
            read_dataset(spark, sample_dir, "api_responses"), store, capture_plan
        )
    assert len(plans) == 3
    for plan in plans:
        downstream_plan, parse_plan = plan.split("InMemoryRelation")
        assert "Exchange" in downstream_plan and not re.search(
            "body#|FileScan", downstream_plan
        )
        assert "Exchange" not in parse_plan
        assert parse_plan.count("from_json(StructField(items,ArrayType(ArrayType") == 1


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    df = spark.range(100, numPartitions=2)
    assert spread(df) is df
    assert (
        spread(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def count_responses_per_task(spark, store, rows):
    """Load ``DAY`` from eight input partitions and return the number of responses parsed per task."""
    schema = make_df(spark, [], "api_responses").schema
    responses_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 8), schema
    )
    with mock.patch.object(
        daily_runs, "extract_bars", wraps=intraday.extract_bars
    ) as extract_spy:
        daily_runs.load_day(responses_df, store, DAY)
    return extract_spy.call_args.args[0].rdd.glom().map(len).collect()


def test_day_skewed_into_one_partition_is_parsed_on_all_cores(spark, store):
    day_rows = [
        make_response(n, [make_element()], ticker=f"T{n}")
        for n in [*range(20), *[0] * 20]
    ]
    next_day_rows = [
        make_response(n, [make_element()], run_date=NEXT_DAY) for n in range(40, 320)
    ]
    assert count_responses_per_task(spark, store, day_rows + next_day_rows) == [10] * 4
    assert daily_runs.read_ledger(store).collect() == [(DAY, 20, 0, 20, 20, 0, 20)]


def test_evenly_partitioned_day_is_not_shuffled(spark, store):
    rows = [
        make_response(n, [make_element()], run_date=NEXT_DAY if n % 2 else DAY)
        for n in range(80)
    ]
    assert count_responses_per_task(spark, store, rows) == [5] * 8


def test_bodies_are_parsed_before_concurrent_writes_start(spark, store):
    read_count = spark.sparkContext.accumulator(0)
    counts_at_start = []
    counting_udf = udf(lambda body: read_count.add(1) or body).asNondeterministic()
    responses_df = make_df(
        spark, [make_response(n, [make_element()]) for n in range(8)], "api_responses"
    )

    def start_writes(*args):
        counts_at_start.append(read_count.value)
        return run_together(*args)

    with mock.patch.object(intraday, "run_together", start_writes):
        intraday.extract_bars(
            responses_df.withColumn("body", counting_udf("body")), store, store.stage
        )
    assert (counts_at_start, read_count.value) == ([8], 8)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    ids_df = spark.range(90_000, numPartitions=8)
    return ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "hash(id) AS v")


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_applies_to_lookup_between_aggregations(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), ["k"])
    assert "Join(skew=true)" in get_final_plan(
        joined_df.groupBy("k").agg(F.max("v"), F.max("count"))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_hot_keys_bypass_shuffle_without_changing_result(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 500).selectExpr("int(id) AS k", "id + 1 AS w")
    joined_df = lookup_join(skewed, lookup_df, ["k"], how, bypass_hot=True)
    assert re.findall(r"\w+Join", get_physical_plan(joined_df)) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]
    assert_same_table(joined_df.toArrow(), skewed.join(lookup_df, "k", how).toArrow())


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(200_000).selectExpr("if(id % 200 = 0, 0, id) AS k", "id AS salt")
    assert not hot_keys(df, ["k"])
    with setting(spark, "spark.sql.shuffle.partitions", "2000"):
        assert list(hot_keys(df, ["k"]).values()) == [pytest.approx(0.005, rel=0.05)]
        plan = get_physical_plan(salted_join(df, df.filter("salt = 0"), ["k"], "salt"))
    assert re.search(r"THEN 1[01] END", plan)


@pytest.mark.usefixtures("as_if_large")
def test_upsert_detects_hot_keys_once_and_shuffles_once(spark):
    target_df = spark.range(3000).selectExpr("id AS k", "0 AS v")
    source_df = spark.range(2000, 4000).selectExpr("id AS k", "1 AS v")
    with mock.patch.object(merge, "hot_keys", wraps=hot_keys) as hot_keys_spy:
        plan = get_final_plan(merge.upsert(target_df, source_df, ["k"]))
    assert (hot_keys_spy.call_count, plan.count("Exchange"), plan.count("Range (")) == (
        1,
        1,
        2,
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_bypass_merge_shuffle(spark):
    target_rows = [(1, 0)] * 50 + [(2, 0), (3, 0)] + [(None, 0)] * 50
    source_rows = [(1, 1), (3, 1), (4, 1)] + [(2, 1), (5, 1), (None, 1)] * 50
    inputs = (
        spark.createDataFrame(rows, "k int, v int")
        for rows in (target_rows, source_rows)
    )
    match = merge.MergeMatch(*inputs, ["k"])
    assert "BroadcastHashJoin" in get_physical_plan(match.rows)
    expected = [(1, 1), (None, 0), (5, 1), (None, 1)] * 50 + [(2, 0), (3, 1), (4, 1)]
    assert Counter(match.merged().collect()) == Counter(expected)
    assert match.ambiguous().collect() == [(2, 1)] * 50


def test_bucket_count_scales_with_input_size(spark, sample_dir):
    bars_df = read_dataset(spark, sample_dir, "minute_bars")
    bucket_bytes = -(-estimated_bytes(bars_df) // 50)
    assert layout.estimate_bucket_count(bars_df) == layout.MIN_BUCKETS
    assert layout.estimate_bucket_count(bars_df, bucket_bytes=bucket_bytes) == 50
    assert (
        layout.estimate_bucket_count(bars_df, bars_df, bucket_bytes=bucket_bytes) == 100
    )


@pytest.mark.usefixtures("as_if_large")
def test_bar_table_reads_use_pruning_and_predicate_pushdown(spark, store):
    store.bars.append(make_df(spark, [make_bar(), make_bar(date=NEXT_DAY)]))
    plan = get_final_plan(store.bars.read([DAY, None]))
    assert re.search(r"PartitionFilters: \[[^]]*2024-02-26", plan)
    plan = get_final_plan(
        layout.filter_time_window(store.bars.read(), DAY, DAY, "09:30:00", "10:30:00")
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-02-26", plan)
    assert "LessThan(minute,10:30:00)" in plan
    pruned_schema = (
        "ReadSchema: struct<ticker:string,minute:string,volume:decimal(15,1)>"
    )
    assert pruned_schema in get_final_plan(compute_half_hour_volumes(store.bars.read()))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("min_hot_rows", "shuffles"), [(layout.MIN_HOT_KEY_ROWS, 0), (100, 2)]
)
def test_bucketed_join_shuffles_only_hot_tickers(
    spark, database, awkward_dir, min_hot_rows, shuffles
):
    table_names = {
        dataset: f"{database}.{dataset}" for dataset in ("minute_bars", "staged_bars")
    }
    for dataset, name in table_names.items():
        tables.write_bucketed(
            read_dataset(spark, awkward_dir, dataset), name, "ticker", 5, KEY_COLUMNS
        )
    with mock.patch.object(
        layout, "materialize", lambda df: (get_final_plan(df), df.toArrow())
    ):
        plan, result = layout.join_colocated(spark, *table_names.values(), min_hot_rows)
    assert plan.count("Exchange") == shuffles
    assert_same_table(result, run_reference_sql(awkward_dir, "ticker_colocated_join"))


@pytest.mark.usefixtures("as_if_large")
def test_large_index_history_is_not_broadcast(spark, awkward_dir):
    bars_df = read_dataset(spark, awkward_dir, "minute_bars")
    assert "BroadcastHashJoin" in get_final_plan(risk.regress_on_index(bars_df))
    regression_df = risk.regress_on_index(bars_df, max_broadcast_prices=1440)
    assert "Broadcast" not in get_final_plan(regression_df)
    assert_same_table(
        regression_df.toArrow(), run_reference_sql(awkward_dir, "beta_to_index")
    )


@pytest.mark.parametrize("tile_size", [2, 100])
def test_ticker_pairs_are_deduplicated_across_watchlists(spark, tile_size):
    watchlists = {1: "ABCDE", 2: "ABCDE", 3: "DEFG"}
    entries = [
        {"list_id": list_id, "ticker": t}
        for list_id, tickers in watchlists.items()
        for t in tickers
    ]
    pairs = comovement._build_ticker_pairs(
        make_df(spark, entries, "watchlists"), tile_size
    ).collect()
    expected = {
        pair for tickers in watchlists.values() for pair in combinations(tickers, 2)
    }
    assert sorted(tuple(sorted([row.ticker, row.partner])) for row in pairs) == sorted(
        expected
    )


def test_tiling_watchlists_preserves_all_pairs(spark, awkward_dir):
    inputs = (
        read_dataset(spark, awkward_dir, name) for name in ("minute_bars", "watchlists")
    )
    pairs_df = comovement.correlate_watchlist_tickers(*inputs, tile_size=2)
    assert_same_table(
        pairs_df.toArrow(), run_reference_sql(awkward_dir, "watchlist_correlations")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "exponential_averages",
        "fit_volatility_models",
        "load_audit",
        "quota_breaches",
        "rolling_price_bands",
    ],
)
def test_input_is_scanned_once(spark, awkward_dir, name):
    assert get_final_plan(QUERIES[name](spark, awkward_dir)).count("FileScan") == 1


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["top_movers"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "exponential_averages",
        "fit_volatility_models",
        "quota_breaches",
        "refetch_worklist",
        "rolling_price_bands",
    ],
)
def test_plan_avoids_single_partition_broadcast_and_cross_join(
    spark, awkward_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian|BatchEvalPython", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["filled_minute_grid", "session_gaps"])
def test_session_queries_broadcast_only_trading_calendar(spark, awkward_dir, name):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("SinglePartition|NestedLoop|Cartesian|BatchEvalPython", plan)
    assert re.findall(r"BroadcastExchange.*?(\w+)\.parquet", plan, re.DOTALL) == [
        "trading_days"
    ]
