"""Pairwise return correlations and co-movement groups for watchlist tickers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    try_element_at,
    weekday,
    xxhash64,
    zeroifnull,
)

from barflow.functions.statistics import pearson
from barflow.functions.times import MINUTES_PER_DAY
from barflow.operators.bars import half_hour_returns
from barflow.operators.graph import connected_components
from barflow.operators.joins import lookup_join, salted_join
from barflow.operators.tickers import get_distinct_tickers
from barflow.scratch import materialize
from barflow.session import get_shuffle_partitions
from barflow.sources.datasets import read_dataset

MIN_COMMON_RETURNS = 20
CORRELATION_THRESHOLD = 0.5
# Larger watchlists are split into tiles of about this many tickers to generate pairs in parallel.
TILE_SIZE = 128

_PAIR_SCHEMA = "struct<ticker: string, partner: string>"


def correlate_watchlist_tickers(
    minute_bars: DataFrame, watchlists: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Correlate half-hour returns for tickers that share a watchlist and enough observations.

    The output has one row per pair, so it is quadratic in watchlist size. To avoid shuffling
    returns per pair, each pair is assigned to a single tile pair (``meeting``) of one watchlist,
    and returns are shuffled to it as one small map per ticker and week.
    """
    weekly_returns = materialize(_returns_by_week(minute_bars))
    return_counts = weekly_returns.groupBy("ticker").agg(
        F.sum(size("returns")).alias("returns")
    )
    eligible_tickers = return_counts.filter(col("returns") >= MIN_COMMON_RETURNS)
    entries = lookup_join(
        watchlists.select("list_id", "ticker").distinct(),
        eligible_tickers,
        ["ticker"],
        "semi",
    )
    # Salt the join: an index fund appears on every watchlist, which makes it a hot key.
    member_returns = salted_join(
        materialize(
            _build_tile_members(_build_ticker_pairs(entries, tile_size))
        ).withColumn("salt", F.hash("meeting")),
        weekly_returns.withColumn("salt", F.hash("week")),
        ["ticker"],
        "salt",
    )
    observations = (
        _align_partner_returns(member_returns)
        .select("*", explode("returns").alias("time", "x"))
        .withColumn("y", try_element_at("partner_returns", col("time")))
        .filter(isnotnull("y"))
    )
    correlations = observations.groupBy(*_ordered_pair_columns()).agg(
        count("*").alias("observations"), pearson("x", "y").alias("correlation")
    )
    return correlations.filter(col("observations") >= MIN_COMMON_RETURNS)


def group_correlated_tickers(
    minute_bars: DataFrame,
    watchlists: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Group watchlist tickers into connected components of the thresholded correlation graph.

    Each group is identified by its minimum ticker. A ticker with no edges forms its own group.
    """
    edges = correlate_watchlist_tickers(minute_bars, watchlists).filter(
        col("correlation") >= threshold
    )
    components = connected_components(edges, "ticker_a", "ticker_b").withColumnRenamed(
        "node", "ticker"
    )
    members = get_distinct_tickers(watchlists).join(components, "ticker", "left")
    members = members.select("ticker", coalesce("root", "ticker").alias("group_ticker"))
    non_root_counts = components.groupBy(col("root").alias("group_ticker")).count()
    group_size = (zeroifnull("count") + 1).alias("group_size")
    members_with_counts = lookup_join(
        members, non_root_counts, ["group_ticker"], bypass_hot=True
    )
    return members_with_counts.select("ticker", "group_ticker", group_size)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlations of half-hour returns between tickers that share a watchlist."""
    watchlists = read_dataset(spark, data_dir, "watchlists")
    return correlate_watchlist_tickers(
        read_dataset(spark, data_dir, "minute_bars"), watchlists
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of watchlist tickers connected by strongly correlated returns."""
    watchlists = read_dataset(spark, data_dir, "watchlists")
    return group_correlated_tickers(
        read_dataset(spark, data_dir, "minute_bars"), watchlists
    )


def _returns_by_week(minute_bars: DataFrame) -> DataFrame:
    """Collect half-hour returns into a ``returns`` map per ticker and week, keyed by minute of week."""
    minute_of_week = weekday("date") * MINUTES_PER_DAY + col("start")
    returns = map_from_entries(
        collect_list(struct(minute_of_week, "log_return"))
    ).alias("returns")
    week = trunc("date", "week").alias("week")
    return half_hour_returns(minute_bars).groupBy("ticker", week).agg(returns)


def _ordered_pair_columns() -> list[Column]:
    pair_columns = ["ticker", "partner"]
    return [
        least(*pair_columns).alias("ticker_a"),
        greatest(*pair_columns).alias("ticker_b"),
    ]


def _build_ticker_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return distinct ticker pairs that share a watchlist, with their first tile pair (``meeting``)."""
    tile_counts = entries.groupBy("list_id").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled_entries = lookup_join(entries, tile_counts, ["list_id"])
    tile_id = pmod(xxhash64("ticker"), "tiles")

    def build_join_side(ticker_alias: str, other_tile_ids: Column) -> DataFrame:
        tile_pair = sort_array(array(tile_id, "other")).alias("tiles")
        replicated = tiled_entries.withColumn("other", explode(other_tile_ids)).select(
            struct("list_id", tile_pair).alias("meeting"),
            col("ticker").alias(ticker_alias),
        )
        return replicated.repartition(
            get_shuffle_partitions(entries.sparkSession), "meeting"
        )

    left = build_join_side("ticker", sequence(tile_id, col("tiles") - 1))
    right = build_join_side("partner", sequence(lit(0), tile_id))
    is_cross_tile = col("meeting.tiles")[0] < col("meeting.tiles")[1]
    pairs = left.join(right, "meeting").filter(
        is_cross_tile | (col("ticker") < col("partner"))
    )
    first_occurrence = F.min(struct("meeting", "ticker", "partner")).alias("first")
    return (
        pairs.groupBy(*_ordered_pair_columns()).agg(first_occurrence).select("first.*")
    )


def _build_tile_members(pairs: DataFrame) -> DataFrame:
    """Return one row per tile pair and ticker, with its ``partners`` and an ``is_partner`` flag."""
    member_rows = array(
        struct("ticker", "partner"), struct("partner", lit(None)).cast(_PAIR_SCHEMA)
    )
    return (
        pairs.select("meeting", inline(member_rows))
        .groupBy("meeting", "ticker")
        .agg(
            collect_list("partner").alias("partners"),
            bool_or(isnull("partner")).alias("is_partner"),
        )
    )


def _align_partner_returns(member_returns: DataFrame) -> DataFrame:
    """Join each ticker's weekly returns to its partners', co-partitioned by tile pair and week."""
    join_keys = ["meeting", "week"]
    partitioned = member_returns.repartition(
        get_shuffle_partitions(member_returns.sparkSession), *join_keys
    )
    partners = partitioned.filter("is_partner").select(
        *join_keys,
        col("ticker").alias("partner"),
        col("returns").alias("partner_returns")
    )
    joined = partitioned.filter(size("partners") > 0).join(
        partners.hint("merge"), join_keys
    )
    return joined.filter(array_contains("partners", col("partner")))
