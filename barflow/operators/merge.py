"""SQL MERGE semantics for DataFrames with the same columns, on arbitrary keys.

Key comparison is not null-safe, so a key containing a null never matches. Neither side needs
unique keys:

* every target row with a matched key is updated, including duplicates;
* every source row with an unmatched key is inserted, including duplicates;
* multiple source rows that match one target key are *ambiguous*. A database would reject the whole
  statement; here they are excluded, and the target rows for that key are left unchanged.

Rows are only combined with per-key aggregates, so duplicates on both sides cause no join fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barflow.operators.joins import fits_broadcast, hot_keys, lookup_join, anti_join
from barflow.operators.keyed import all_not_null
from barflow.schema import KEY_COLUMNS


class MergeMatch:
    """Match target and source rows by key once, for reuse across all merge outputs.

    ``rows`` contains every row from both sides. It requires one shuffle, which rows with hot keys
    bypass. Cache it when computing more than one result. Set ``unique`` if the source keys are
    known to be unique, so that only the target is scanned for hot keys.
    """

    def __init__(
        self,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str] = KEY_COLUMNS,
        unique: bool = False,
    ):
        self._keys = list(keys)
        self._columns = target.columns
        self._values = [name for name in target.columns if name not in keys]
        target_rows = target.select(*keys, struct(*self._values).alias("_old"))
        source_rows = source.select(*keys, struct(*self._values).alias("_new"))
        combined = target_rows.unionByName(source_rows, allowMissingColumns=True)
        agg_exprs = {
            "_stored": count("_old"),
            "_copies": count("_new"),
            "_update": first("_new", ignorenulls=True),
        }

        skew_candidates = combined.filter(isnotnull("_old")) if unique else combined
        hot_key_hashes = (
            []
            if fits_broadcast(skew_candidates)
            else list(hot_keys(skew_candidates, keys))
        )
        is_hot = xxhash64(*keys).isin(hot_key_hashes)
        key_window = Window.partitionBy(*keys)
        self.rows = combined.filter(~is_hot).withColumns(
            {n: c.over(key_window) for n, c in agg_exprs.items()}
        )
        if hot_key_hashes:
            hot_rows = combined.filter(is_hot)
            hot_key_aggs = hot_rows.groupBy(*keys).agg(
                *(c.alias(n) for n, c in agg_exprs.items())
            )
            joined_hot_rows = hot_rows.join(broadcast(hot_key_aggs), self._keys, "left")
            self.rows = self.rows.unionByName(joined_hot_rows)
        self._matched = all_not_null(keys) & (col("_stored") > 0)

    def merged(self, take_from: Mapping[str, str] | None = None) -> DataFrame:
        """Return the merged target. See :func:`update_matched` for ``take_from``."""
        column_mapping = {name: name for name in self._values} | dict(take_from or {})
        new_values = struct(
            *(col("_update")[column_mapping[name]].alias(name) for name in self._values)
        )
        when_matched = when(self._matched & (col("_copies") == 1), new_values)
        output_rows = self.rows.filter(isnotnull("_old") | ~self._matched)
        result = output_rows.withColumn(
            "_row", when_matched.otherwise(coalesce("_old", "_new"))
        )
        return result.select(*self._keys, "_row.*").select(*self._columns)

    def ambiguous(self) -> DataFrame:
        """Return the source rows excluded because more than one matches the same target key."""
        conflicts = self.rows.filter(
            isnotnull("_new") & self._matched & (col("_copies") > 1)
        )
        return conflicts.select(*self._keys, "_new.*").select(*self._columns)


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    *,
    take_from: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all target rows with an ``updated`` flag, updating those that match exactly one source row.

    Each column is set from the source column of the same name, even if null, unless ``take_from``
    maps it to a different source column.
    """
    value_columns = [name for name in target.columns if name not in keys]
    new_values = struct(
        *(col((take_from or {}).get(name, name)).alias(name) for name in value_columns)
    )
    changes = _aggregate_changes_by_key(
        source.select(*keys, new_values.alias("_new")), keys
    )
    changes = changes.filter(col("_copies") == 1).drop("_copies")
    is_updated = isnotnull("_new")
    merged_values = when(is_updated, col("_new")).otherwise(struct(*value_columns))
    result = lookup_join(target, changes, keys, bypass_hot=True).select(
        *keys, merged_values.alias("_row"), is_updated.alias("updated")
    )
    return result.select(*keys, "_row.*", "updated").select(*target.columns, "updated")


def insert_unmatched(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return all target rows unchanged plus the unmatched source rows, with an ``inserted`` flag."""
    inserts = anti_join(source, target, keys, bypass_hot=True).withColumn(
        "inserted", lit(True)
    )
    return target.withColumn("inserted", lit(False)).unionByName(inserts)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    *,
    take_from: Mapping[str, str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Return the target with updates and inserts applied. See :class:`MergeMatch` for the options."""
    return MergeMatch(target, source, keys, unique).merged(take_from)


def find_ambiguous_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the source rows that a merge excludes as ambiguous."""
    return MergeMatch(target, source, keys).ambiguous()


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return the keys that occur more than once."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_copies"))
    return key_counts.filter(col("_copies") > 1).select(*keys)


def plan_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Dry-run a merge and return the planned action for each source row.

    Each result row has the key, the number of matching ``target_rows``, an ``action`` (``insert``,
    ``conflict``, ``update`` or ``unchanged``) and, for an update, the comma-separated
    ``changed_columns`` that differ in any matched row.
    """
    value_columns = [name for name in target.columns if name not in keys]
    changes = _aggregate_changes_by_key(
        source.select(*keys, struct(*value_columns).alias("_new")), keys
    )
    changed_columns = [
        when(~bool_and(equal_null(name, f"_new.{name}")), lit(name))
        for name in value_columns
    ]
    matches = (
        lookup_join(target, changes, keys, "inner", bypass_hot=True)
        .groupBy(*keys)
        .agg(
            count("*").alias("target_rows"),
            F.max("_copies").alias("_copies"),
            concat_ws(",", *changed_columns).alias("_changed"),
        )
    )
    action = (
        when(isnull("target_rows"), "insert")
        .when(col("_copies") > 1, "conflict")
        .when(col("_changed") != "", "update")
        .otherwise("unchanged")
    )
    return lookup_join(source.select(*keys), matches, keys, bypass_hot=True).select(
        *keys,
        zeroifnull("target_rows").alias("target_rows"),
        action.alias("action"),
        when(action == "update", col("_changed")).alias("changed_columns"),
    )


def _aggregate_changes_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key. ``_new`` is meaningful only where ``_copies`` is 1."""
    return changes.groupBy(*keys).agg(
        count("*").alias("_copies"), first("_new").alias("_new")
    )
