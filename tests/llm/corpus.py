"""Small synthetic corpora and edge-case rows that every operator must handle."""

import itertools
import random

import pyarrow as pa
from pyspark.sql.functions import lit

WORDS = [
    "".join(letters)
    for letters in itertools.product("bdfgklmnprst", "aeiou", "lmnrs", "aeio")
]
LONG_TEXT = " ".join(random.Random(0).choices(WORDS, k=250_000))
# Covers null and blank text, a null ID, a duplicate row, one ID with two texts, and a very long word and text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t"),
    (None, "no id here"),
    (-4, "twice 🙂 é"),
    (-4, "twice 🙂 é"),
    (-5, "one id"),
    (-5, "two texts"),
    (-6, "x" * 100_000),
    (-7, LONG_TEXT),
]
_CONFLICTING_COLUMNS = "document key row score kept count tree fold rank entities tokens component host odd.name".split()


def make_random_text(seed, num_words):
    """Return a list of ``num_words`` random words."""
    return random.Random(seed).choices(WORDS, k=num_words)


def make_df(spark, records, **column_types):
    """Create a DataFrame from tuples, with ``column_types`` mapping column names to Arrow types."""
    columns = [
        pa.array([record[i] for record in records], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, names=list(column_types)))


def make_documents_df(spark, records):
    """Create a DataFrame of (doc_id, text) pairs, plus columns whose names collide with those operators use."""
    df = make_df(spark, list(records), doc_id="int64", text="string")
    return df.select("*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMNS))


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in deterministic order."""
    return sorted(
        (
            tuple(row.values())
            for row in df.select(*columns or "*").toArrow().to_pylist()
        ),
        key=repr,
    )


def collect_by_id(df):
    """Return the rows keyed by ``doc_id`` and the IDs of all rows in deterministic order."""
    rows = df.toArrow().to_pylist()
    return {row["doc_id"]: row for row in rows}, sorted(
        (row["doc_id"] for row in rows), key=repr
    )


def sorted_ids(records):
    return sorted((record[0] for record in records), key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
