"""Synthetic texts and corpus helpers for the text operator tests."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cupel.statements import get_statement
from tests.support import assert_rows, create_df

LONG, TEXT = pa.int64(), pa.string()
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
}

# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "block",
    "words",
    "features",
    "label",
    "score",
    "n_words",
    "host",
    "level",
    "kept",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate uniformly random words, from a vocabulary so large that different seeds give almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " ONE\n",
    "Two words",
    "a a a a",
    "É é İ ß   \x1c \x85   😀 é \x00 <|endoftext|> it's 3.14 #*$%&|<>",
    "same line\nsame line\n\n\nsame line \n \n ",
    generate_text(1, 50),
    generate_text(1, 50),
    generate_text(1, 60),
    "echo " * 3000,
    generate_text(2, 30_000),
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").repartition(
        num_partitions
    )


def write_corpus(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the corpus tables as Parquet with ``CONFLICTING_COLUMNS`` added. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=False))
            | dict.fromkeys(CONFLICTING_COLUMNS, "x")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, TEXT))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_named_query(
    result_df: DataFrame, query_name: str, folder: str, **extra_tables: pa.Table
) -> None:
    """Assert that the result matches a named SQL query run in DuckDB, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        for table, arrow_table in extra_tables.items():
            connection.register(table, arrow_table)
        expected = connection.execute(get_statement(query_name))
        assert_rows(
            result_df.select([column[0] for column in expected.description]),
            expected.fetchall(),
        )
