"""Extract the leading common factors from half-hour returns using a truncated SVD.

The returns form a sparse matrix A, with one unit-norm row per ticker and one column per date and
half hour. Its leading singular vectors are computed by the block Lanczos method with thick restarts
(Wu and Simon, 2000). In each iteration, executors multiply a block of vectors by A'A, using only
the stored entries of their own tickers. Only these tall-and-skinny blocks are held on a single
node. Their height, like the length of a ticker's row, is at most 48 per date regardless of data
volume.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pandas_udf,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    unix_date,
)

from barflow.functions.times import MINUTES_PER_DAY
from barflow.operators.bars import half_hour_returns
from barflow.scratch import materialize
from barflow.session import register_pickle_by_value
from barflow.sources.datasets import read_dataset

register_pickle_by_value(__name__)

FACTORS = 3
MIN_RETURNS = 20

# Extra vectors per block beyond the requested factors, to converge in fewer iterations.
OVERSAMPLING_DIRECTIONS = 29
# Larger blocks are multiplied in column chunks. Reaching this limit takes decades of sessions.
BROADCAST_BYTES = 64 << 20

_RETAINED_BLOCKS = 4
_TOLERANCE = 1e-7
# Squared singular values below this fraction of the largest are treated as rounding error.
_RANK_CUTOFF = 1e-12


def extract_factors(stored: DataFrame, num_factors: int = FACTORS) -> DataFrame:
    """Return the factor ``strength`` and ``loading`` for each ticker and ``factor``.

    These are the singular values and left singular vectors. Fewer factors are returned if the
    matrix rank is below ``num_factors``.
    """
    spark = stored.sparkSession
    rows = materialize(_build_matrix_rows(stored))
    # Safe to collect: there are at most 48 distinct times per date.
    distinct_times = rows.select(explode("times")).distinct().collect()
    columns = np.sort(np.array([time for (time,) in distinct_times], dtype=np.int64))
    singular_values, right_vectors = _compute_truncated_svd(rows, columns, num_factors)
    broadcast_weights = spark.sparkContext.broadcast(
        (columns, right_vectors / singular_values)
    )

    @pandas_udf("array<double>")
    def compute_loadings(times: pd.Series, values: pd.Series) -> pd.Series:
        columns, weights = broadcast_weights.value
        pairs = zip(times, values, strict=True)
        return pd.Series(
            [row @ weights[columns.searchsorted(row_times)] for row_times, row in pairs]
        )

    strength = lit(singular_values.tolist()).cast("array<double>")[col("place")]
    return rows.select(
        "ticker",
        posexplode(compute_loadings("times", "values")).alias("place", "loading"),
    ).select(
        "ticker",
        (col("place") + 1).alias("factor"),
        strength.alias("strength"),
        "loading",
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from the stored tickers' half-hour returns."""
    return extract_factors(read_dataset(spark, data_dir, "minute_bars"))


def _build_matrix_rows(stored: DataFrame) -> DataFrame:
    """Build one sparse row per ticker, with its return ``times`` and L2-normalized ``values``."""
    time = (unix_date("date").cast("bigint") * MINUTES_PER_DAY + col("start")).alias(
        "time"
    )
    ticker_returns = (
        half_hour_returns(stored)
        .groupBy("ticker")
        .agg(
            collect_list(struct(time, "log_return")).alias("entries"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("length"),
        )
    )
    values = transform("entries.log_return", lambda value: value / col("length"))
    return ticker_returns.where(
        (size("entries") >= MIN_RETURNS) & (col("length") > 0)
    ).select("ticker", col("entries.time").alias("times"), values.alias("values"))


def _compute_truncated_svd(
    rows: DataFrame, columns: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest singular values and their right singular vectors, one per column."""
    num_columns = len(columns)
    if num_columns == 0:
        return np.empty(0), np.empty((0, 0))
    block_size = min(num_columns, num_factors + OVERSAMPLING_DIRECTIONS)
    basis = product = np.empty((num_columns, 0))
    residuals = np.random.default_rng(0).standard_normal((num_columns, block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        chunks = np.array_split(
            block, min(block.shape[1], 1 + block.nbytes // BROADCAST_BYTES), 1
        )
        product = np.hstack(
            [product, *(_gram_times(rows, columns, chunk) for chunk in chunks)]
        )

        # Thick restart: rotate the basis onto the Ritz vectors and keep only the leading ones.
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_indices = np.argsort(-eigenvalues)[: _RETAINED_BLOCKS * block_size]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]
        basis = basis @ eigenvectors
        product = product @ eigenvectors

        residuals = (product - basis * eigenvalues)[:, :block_size]
        rank = min(
            num_factors, np.count_nonzero(eigenvalues > _RANK_CUTOFF * eigenvalues[0])
        )
        if np.linalg.norm(residuals[:, :rank]) <= _TOLERANCE * eigenvalues[0]:
            return np.sqrt(eigenvalues[:rank]), basis[:, :rank]


def _gram_times(rows: DataFrame, columns: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix A'A by ``block``, summing per-partition products in a shuffle."""
    broadcast_block = rows.sparkSession.sparkContext.broadcast((columns, block))

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        columns, block = broadcast_block.value
        total = np.zeros(block.shape)
        for batch in batches:
            for times, values in zip(batch["times"], batch["values"], strict=True):
                indices = columns.searchsorted(times)
                total[indices] += np.outer(values, values @ block[indices])
        non_zero_indices = np.flatnonzero(total)
        yield pd.DataFrame(
            {"cell": non_zero_indices, "amount": total.ravel()[non_zero_indices]}
        )

    partial_products = rows.mapInPandas(
        compute_partial_product, "cell bigint, amount double"
    )
    sums = (
        partial_products.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    broadcast_block.destroy()
    product = np.zeros(block.size)
    product[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return product.reshape(block.shape)
