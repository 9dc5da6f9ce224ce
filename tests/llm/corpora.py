"""Synthetic documents, including edge cases that every operator must handle."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.checks import to_multiset

# Column names that the operators use internally for temporary columns.
COLLIDING_COLUMNS = (
    "row",
    "row_key",
    "block",
    "bit",
    "bundle",
    "node",
    "digest",
    "start",
    "count",
    "key",
    "at",
    "aside",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object) -> str:
    """Generate one line of random words, grouped into ten-word sentences."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(4, 11)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 10 == 0 or i == n_words) for i, word in enumerate(words, 1)
    )


def replace_words(text: str, positions, seed: object) -> str:
    """Replace the words at the given positions with random words."""
    words = words_of(text)
    for position in positions:
        words[position] = generate_text(2, (seed, position)).split()[0]
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "lone"),
    (9005, "no break 😀 İstanbul ß \x00 zero line"),
    (9006, "x" * 100_000),
    (9007, generate_text(60_000, "very long")),
    (9008, generate_text(70, "repeated row")),
    (9008, generate_text(70, "repeated row")),
    (9009, generate_text(60, "one id")),
    (9009, generate_text(60, "two texts")),
    (None, generate_text(55, "no id")),
    (None, None),
    (-(2**63), generate_text(52, "least id")),
]


def documents(
    spark, rows, schema_ddl: str = "doc_id bigint, text string", partitions: int = 3
):
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        (name, arrow_types[type_name])
        for name, type_name in map(str.split, schema_ddl.split(","))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_colliding_columns(docs, *extra_columns: str):
    return docs.select(
        "*", *(lit("own").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "own" for row in rows for name in COLLIDING_COLUMNS
    )


def write_table(output_dir, name: str, rows, **column_types: pa.DataType) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(statement)
    assert df.columns == expected.columns
    assert to_multiset(df) == to_multiset(expected.fetchall())


def has_python_udf(plan: str) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
