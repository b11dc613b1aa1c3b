"""Small synthetic corpora and shared helpers for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted lang_pred shard slot copies target source_size size digest winner place key "
    "quota row doc node origin run shift guess count id point content token_ids"
).split()


def make_text(num_words, seed=0):
    """Generate a text of ``num_words`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(num_words))


LONG_TEXT = make_text(30_000, seed=99)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, "The same row twice", "en", "web"),
    (4, "The same row twice", "en", "web"),
    (4, "another text under that id", "en", None),
    (None, "a row without an id", "en", "books"),
    (5, "12 34 !?   😀", None, "books"),
    (6, LONG_TEXT, "en", "books"),
]


def make_documents_df(spark, rows):
    """Build a DataFrame from rows that supply the leading columns of ``DOCUMENT_SCHEMA``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    extra_columns = (
        lit("mine").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
    )
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def make_edge_case_documents_df(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def to_multiset(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_preserves_input_columns(result_df, input_df, replaced=()):
    """Assert that column names and types match the input, apart from the ``replaced`` columns."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *replaced})
    expected_dtypes = [
        column for column in input_df.dtypes if column[0] not in replaced
    ]
    assert [
        column for column in result_df.dtypes if column[0] not in replaced
    ] == expected_dtypes


def read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def reference_gru_states(input_weights, recurrent_weights, symbols):
    """Compute the hidden state after each symbol directly from the GRU equations."""

    def softsign(values):
        return values / (1 + abs(values))

    state, states = np.zeros(recurrent_weights.shape[-1]), []
    for symbol in symbols:
        reset_gate, update_gate = (
            (1 + softsign(input_weights[g, symbol] + state @ recurrent_weights[g])) / 2
            for g in (0, 1)
        )
        candidate = softsign(
            input_weights[2, symbol] + reset_gate * (state @ recurrent_weights[2])
        )
        state = update_gate * state + (1 - update_gate) * candidate
        states.append(state)
    return np.array(states)


def assert_gradients(gradients, weights, loss_fn):
    """Check each gradient against a central finite difference along a random direction."""
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = 1e-6 * np.random.default_rng(0).normal(size=values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        np.testing.assert_allclose(
            (gradients[name] * step).sum(), (loss_plus - loss_minus) / 2, rtol=1e-5
        )
