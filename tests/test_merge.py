"""Tests that compare the merge operators with a row-by-row reference implementation."""

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from barflow.operators import merge
from tests.support import make_arrow_table

SCHEMA = {"name": "string", "slot": "int", "open": "int", "low": "int"}
MERGE_KEYS = ["name", "slot"]

values = st.sampled_from([None, 1, 2])
table_strategy = st.lists(
    st.tuples(st.sampled_from([None, "A", "A ", "a"]), values, values, values)
)


def make_df(spark, rows):
    return spark.createDataFrame(
        make_arrow_table([dict(zip(SCHEMA, row)) for row in rows], SCHEMA)
    )


def find_key_matches(row, candidates):
    return [
        candidate
        for candidate in candidates
        if candidate[:2] == row[:2] and None not in row[:2]
    ]


def to_multiset(df):
    return Counter(map(tuple, df.collect()))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(table_strategy, table_strategy)
@example(
    [("A", 1, 1, 1), ("A", 1, 2, 2), ("A", 2, 1, 1), (None, 1, 1, 1), ("a", 1, 1, 1)],
    [
        ("A", 1, None, 2),
        ("A", 2, 2, 2),
        ("A", 2, 2, 2),
        (None, 1, 1, 1),
        *[("A ", 1, 1, 2)] * 2,
    ],
)
def test_upsert_matches_row_by_row_reference(spark, target, source):
    updated = [
        matches[0] if len(matches := find_key_matches(row, source)) == 1 else row
        for row in target
    ]
    inserted = [row for row in source if not find_key_matches(row, target)]
    ambiguous = [
        row
        for row in source
        if find_key_matches(row, target) and len(find_key_matches(row, source)) > 1
    ]
    input_dfs = make_df(spark, target), make_df(spark, source)
    assert to_multiset(merge.upsert(*input_dfs, MERGE_KEYS)) == Counter(
        updated + inserted
    )
    assert to_multiset(merge.find_ambiguous_rows(*input_dfs, MERGE_KEYS)) == Counter(
        ambiguous
    )


def test_upsert_updates_column_from_mapped_source_column(spark):
    target_df = make_df(spark, [("A", 1, 10, 9)])
    source_df = make_df(spark, [("A", 1, 12, 11), ("B", 1, 20, 19)])
    merged_df = merge.upsert(
        target_df, source_df, MERGE_KEYS, take_from={"open": "low"}
    )
    remerged_df = merge.upsert(
        merged_df, source_df, MERGE_KEYS, take_from={"open": "low"}
    )
    assert to_multiset(merged_df) == Counter([("A", 1, 11, 11), ("B", 1, 20, 19)])
    assert to_multiset(remerged_df) == Counter([("A", 1, 11, 11), ("B", 1, 19, 19)])


def test_upsert_is_idempotent_with_unique_source_keys(spark):
    target_df = make_df(spark, [("A", 1, 1, 1), ("A", 1, 2, 2), (None, 1, 3, 3)])
    source_df = make_df(spark, [("A", 1, 5, None), ("B", 1, 6, 6)])
    merged_df = merge.upsert(target_df, source_df, MERGE_KEYS, unique=True)
    assert to_multiset(merged_df) == Counter(
        [("A", 1, 5, None)] * 2 + [(None, 1, 3, 3), ("B", 1, 6, 6)]
    )
    assert to_multiset(
        merge.upsert(merged_df, source_df, MERGE_KEYS, unique=True)
    ) == to_multiset(merged_df)
