"""Fit one GARCH(1,1) model per ticker (Bollerslev, 1986) with variance targeting.

Given the mean squared return v, each return r has the conditional variance

    s = v * (1 - alpha - beta) + alpha * previous r^2 + beta * previous s,    starting from s = v.

Equivalently, s = v * (1 + alpha * m), where the *state* m is the sum of past shocks r^2 / v - 1,
each decayed by beta per step. The state is linear and independent of alpha. A ticker's history can
therefore be partitioned by month, with each month's initial state derived from summary statistics
of the preceding months. All months are then evaluated in parallel over the full parameter grid.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trunc,
)

from barflow.operators.bars import get_valid_closes, log_return
from barflow.operators.keyed import all_not_null
from barflow.session import register_pickle_by_value
from barflow.sources.datasets import read_dataset

register_pickle_by_value(__name__)

MIN_RETURNS = 100
# The grid search for alpha and beta uses a step size of 1 / GRID_STEPS.
GRID_STEPS = 20

_MONTH = ["ticker", "month"]


def fit_garch(stored: DataFrame, grid_steps: int = GRID_STEPS) -> DataFrame:
    """Find the ``alpha`` and ``beta`` that minimize each ticker's ``loss`` by grid search.

    The loss is the mean of ln(s / v) + r^2 / s, which is 1 for a constant variance. Tickers with
    fewer than ``MIN_RETURNS`` returns, or only zero returns, are skipped.
    """
    returns = get_valid_closes(stored).withColumn("move", log_return("close_price"))
    squared_return = (col("move") * col("move")).alias("square")
    squared_returns = sort_array(
        collect_list(struct("date", "minute", squared_return))
    )["square"]
    monthly_df = (
        returns.withColumn("month", trunc("date", "month"))
        # Filter null months here, or the join adds the filter to one side and prevents shuffle reuse.
        .where(all_not_null(["move", "month"]))
        .groupBy(*_MONTH)
        .agg(squared_returns.alias("squares"))
    )

    @pandas_udf("array<double>")
    def compute_monthly_losses(
        squares: pd.Series, mean_square: pd.Series, states: pd.Series
    ) -> pd.Series:
        rows = zip(squares, mean_square, states, strict=True)
        return pd.Series(
            [compute_grid_losses(values / mean, state) for values, mean, state in rows]
        )

    # ``compute_grid_losses`` orders the losses by beta, then by alpha.
    alpha_index = col("point") % grid_steps
    beta_index = floor(col("point") / grid_steps)
    losses = compute_monthly_losses("squares", "mean_square", "memory")
    group_cols = ["ticker", "return_count", "mean_square"]
    return (
        monthly_df.join(_compute_initial_states(monthly_df, grid_steps), _MONTH)
        .select(*group_cols, posexplode(losses).alias("point", "loss"))
        .where(alpha_index + beta_index < grid_steps)
        .groupBy(*group_cols, "point")
        .agg((F.sum("loss") / col("return_count")).alias("loss"))
        .withColumns(
            {"alpha": alpha_index / grid_steps, "beta": beta_index / grid_steps}
        )
        .groupBy(*group_cols)
        .agg(F.min(struct("loss", "alpha", "beta")).alias("best"))
        .select(*group_cols, "best.alpha", "best.beta", "best.loss")
    )


def compute_grid_losses(ratios: np.ndarray, initial_state: np.ndarray) -> np.ndarray:
    """Sum the loss over a sequence of r^2 / v ratios, given the initial state for each beta.

    Return a flattened square matrix, ordered by beta and then alpha. The loss is infinite where
    alpha + beta >= 1.
    """
    grid_steps = len(initial_state)
    grid = np.arange(grid_steps)[:, None] / grid_steps
    state = np.empty((grid_steps, len(ratios)))
    state[:, 0], state[:, 1:] = initial_state, ratios[:-1] - 1
    # Prefix scan: each iteration doubles the number of terms in the decayed sums.
    offset = 1
    while offset < len(ratios):
        state[:, offset:] += grid**offset * state[:, :-offset]
        offset *= 2
    losses = np.full((grid_steps, grid_steps), np.inf)
    for beta_index in range(grid_steps):
        variances = 1 + grid[: grid_steps - beta_index] * state[beta_index]
        losses[beta_index, : grid_steps - beta_index] = (
            np.log(variances) + ratios / variances
        ).sum(axis=1)
    return losses.ravel()


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each stored ticker's bar-to-bar returns."""
    return fit_garch(read_dataset(spark, data_dir, "minute_bars"))


def _compute_initial_states(monthly_df: DataFrame, grid_steps: int) -> DataFrame:
    """Return ticker-level statistics and the initial state per beta for each eligible ticker-month."""
    betas = lit([step / grid_steps for step in range(grid_steps)])

    def sum_with_decay(beta: Column) -> Column:
        return aggregate("squares", lit(0.0), lambda acc, x: beta * acc + x)

    monthly_stats = monthly_df.select(
        *_MONTH,
        size("squares").alias("count"),
        sum_with_decay(lit(1.0)).alias("sum"),
        transform(betas, sum_with_decay).alias("faded"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    full_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    history_df = monthly_stats.select(
        *_MONTH,
        F.sum("count").over(full_window).alias("return_count"),
        (F.sum("sum").over(full_window) / F.sum("count").over(full_window)).alias(
            "mean_square"
        ),
        collect_list(struct("count", "faded")).over(preceding_window).alias("earlier"),
    )

    def compute_state(beta: Column, beta_index: Column) -> Column:
        def update_state(state: Column, month: Column) -> Column:
            decay = F.pow(beta, month["count"])
            shocks = month["faded"][beta_index] / col("mean_square") - (1 - decay) / (
                1 - beta
            )
            return decay * state + shocks

        return aggregate("earlier", lit(0.0), update_state)

    eligible_df = history_df.where(
        (col("return_count") >= MIN_RETURNS) & (col("mean_square") > 0)
    )
    return eligible_df.withColumn("memory", transform(betas, compute_state)).drop(
        "earlier"
    )
