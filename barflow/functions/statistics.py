"""Bivariate aggregates that return null instead of rounding noise when an input is constant."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when


def varies(col_name: str) -> Column:
    """Check whether a column is non-constant. Variance is unreliable here due to rounding error."""
    return F.min(col_name) < F.max(col_name)


def slope(y: str, x: str) -> Column:
    """Return the least-squares slope of y on x, fitted with an intercept."""
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation coefficient."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product))
