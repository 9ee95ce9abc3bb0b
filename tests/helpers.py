"""Test helpers for configuring Spark sessions and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.shared_sql import CLEAN_EVENTS_CTE
from tests.datasets import TABLE_COLUMNS


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def shrunken_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small tables exercise the code paths for large and skewed data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    limits = {
        "als.MAX_TASK_EQUATIONS": 100,
        "catalogue.PAGE_MOVIES": 8,
        "cooccurrence.TILE_MOVIES": 16,
        "cooccurrence.TASK_RATINGS": (10, 100),
        "graph.TASK_EDGES": 30,
        "joins.SAMPLE_FRACTION": 1.0,
        "joins.SLICE_ROWS": 20,
        "scoring.BLOCK_USERS": 30,
        "scoring.SHARD_MOVIES": 12,
        "tag_matching.TASK_ENTRIES": 0,
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        for name, value in limits.items():
            patch.setattr(f"reelrank.operators.{name}", value)
        yield


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write each text to its relative path under ``base_dir``, creating directories as needed."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(text.encode())
    return str(base_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def read_input(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table without Spark, dropping rows that contain nulls."""
    return (
        pq.read_table(Path(data_dir, f"{table_name}.parquet")).drop_null().to_pandas()
    )


def read_events(data_dir: str) -> pd.DataFrame:
    """Read the complete, deduplicated rating events without Spark."""
    return run_sql(
        data_dir, f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM counted_events"
    ).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_ranked_lists(
    df: DataFrame, group_col: str = "user_id", *columns: str
) -> dict[int, list[tuple]]:
    """Collect each group's entries in rank order, asserting that positions are consecutive from 1."""
    ranked_lists = {}
    for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["list_position"]):
        entries = ranked_lists.setdefault(row[group_col], [])
        entries.append(
            tuple(row[name] for name in columns or ("movie_id", "prediction"))
        )
        assert row["list_position"] == len(entries)
    return ranked_lists


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns with floating-point columns compared last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[index] is None, row[index]) for index in sort_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for got, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
