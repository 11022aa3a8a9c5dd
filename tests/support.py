"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.operators.literals import create_literal_df
from cupel.sources.snapshot import SNAPSHOT_SCHEMAS, table_path
from cupel.statements import build_standalone_sql
from cupel.warehouse import Staged, Warehouse

INJECTED_FAILURE_MESSAGE = "failure made up for the test"


def data_folder(scale: str) -> str:
    """Return the path of the sample snapshot for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return create_literal_df(
        spark,
        list(rows),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def write_parquet(
    path: Path | str, rows: Iterable[Sequence], schema: StructType
) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_snapshot(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(sql: str, folder: str) -> list[tuple]:
    """Run SQL that may reference the library's named statements and return the rows."""
    return run_sql(build_standalone_sql(sql), folder)[1]


def _row_sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other and type(one) is type(other)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ignored_columns: Sequence[str] = ()
) -> None:
    columns, rows = run_sql(sql, folder)
    actual_df = df.drop(*ignored_columns)
    assert (
        actual_df.columns == columns
    ), f"got columns {actual_df.columns}, expected {columns}"
    assert_rows(actual_df, rows)


def assert_table_matches(
    df: DataFrame, query_name: str, folder: str, without: Sequence[str] = ()
) -> None:
    """Assert that a stored table matches a query's reference SQL, ignoring any extra columns in the table."""
    projection = f"* EXCLUDE ({', '.join(without)})" if without else "*"
    columns, rows = run_sql(
        build_standalone_sql(f"SELECT {projection} FROM {query_name}"), folder
    )
    assert_rows(df.select(columns), rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails with ``INJECTED_FAILURE_MESSAGE``."""
    failing_df = df.sparkSession.range(1, numPartitions=1).where(
        assert_true(col("id") < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


class FaultInjectingWarehouse(Warehouse):
    """A warehouse with isolated namespaces, where writes to the table named by ``broken`` fail midway."""

    def __init__(self, spark: SparkSession, location: Path | str) -> None:
        super().__init__(spark, str(location), prefix=f"test_{uuid4().hex}_")
        self.broken: str | None = None

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Staged:
        return super().stage(
            table, with_failing_task(df) if table == self.broken else df, partition_by
        )

    def stage_batch(self, table: str, df: DataFrame, batch: str) -> Staged:
        return super().stage_batch(
            table, with_failing_task(df) if table == self.broken else df, batch
        )

    @contextmanager
    def failing_on(self, table: str) -> Iterator[None]:
        """Inject a write failure for the table and assert that the block raises it."""
        self.broken = table
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield
        self.broken = None
