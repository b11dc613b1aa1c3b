"""Adjust ticker history for corporate actions: stock splits and ticker renames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    product,
    struct,
    try_divide,
    zeroifnull,
)

from barflow.operators.dates import aggregate_events_asof
from barflow.operators.graph import resolve_chain_ends
from barflow.operators.joins import lookup_join
from barflow.operators.keyed import max_row_per_key
from barflow.operators.tickers import get_distinct_ticker_days
from barflow.schema import KEY_COLUMNS, PRICE_COLUMNS, TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset


def adjust_for_splits(minute_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Divide each row's prices and multiply its volume by the product of all later split ratios."""
    shares_after = col("shares_after")
    shares_before = col("shares_before")
    splits = _get_latest_actions(
        actions,
        "split",
        (shares_after > 0) & (shares_before > 0),
        (shares_after / shares_before).alias("ratio"),
    )
    factors = aggregate_events_asof(
        get_distinct_ticker_days(minute_bars),
        splits,
        later=True,
        factor=product("ratio"),
    )
    factor = coalesce("factor", lit(1.0))
    return lookup_join(
        minute_bars, factors.dropna(), TICKER_DAY_COLUMNS, bypass_hot=True
    ).select(
        *KEY_COLUMNS,
        factor.alias("factor"),
        *(
            try_divide(col(name).cast("double"), factor).alias(name)
            for name in PRICE_COLUMNS
        ),
        (col("volume").cast("double") * factor).alias("volume"),
    )


def resolve_current_tickers(minute_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each ticker-day with its ``current_ticker`` and the number of later ``renames``.

    Symbols are retired and reused, so a security is identified by ticker and date, not by ticker
    alone. Each rename points to a later date, so reverting to an old symbol cannot create a cycle.
    """
    target = struct(col("new_ticker").alias("ticker"), "date").alias("target")
    renames = _get_latest_actions(actions, "rename", isnotnull("new_ticker"), target)

    def with_next_rename(df: DataFrame) -> DataFrame:
        return aggregate_events_asof(
            df, renames, later=True, next=last("target", ignorenulls=True)
        )

    edges = with_next_rename(
        get_distinct_ticker_days(renames.select("target.*"))
    ).filter(isnotnull("next"))
    chain_ends = resolve_chain_ends(
        edges.select(struct(*TICKER_DAY_COLUMNS), "next").toDF("origin", "destination")
    )
    ticker_days = with_next_rename(
        get_distinct_ticker_days(minute_bars)
    ).withColumnRenamed("next", "origin")
    return lookup_join(ticker_days, chain_ends, ["origin"]).select(
        *TICKER_DAY_COLUMNS,
        coalesce("destination.ticker", "origin.ticker", "ticker").alias(
            "current_ticker"
        ),
        (isnotnull("origin").cast("int") + zeroifnull("steps")).alias("renames"),
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices and volumes, adjusted for all later stock splits."""
    actions = read_dataset(spark, data_dir, "corporate_actions")
    return adjust_for_splits(read_dataset(spark, data_dir, "minute_bars"), actions)


def resolve_ticker_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ticker symbol for each stored ticker-day."""
    actions = read_dataset(spark, data_dir, "corporate_actions")
    return resolve_current_tickers(
        read_dataset(spark, data_dir, "minute_bars"), actions
    )


def _get_latest_actions(
    actions: DataFrame, kind: str, is_complete: Column, value_column: Column
) -> DataFrame:
    """Select ``value_column`` from the latest complete action of this kind per ticker and date."""
    dated_actions = actions.withColumnRenamed("effective_date", "date")
    valid_actions = dated_actions.filter(
        (col("kind") == kind) & isnotnull("date") & is_complete
    )
    return max_row_per_key(valid_actions, TICKER_DAY_COLUMNS, ["action_id"]).select(
        *TICKER_DAY_COLUMNS, value_column
    )
