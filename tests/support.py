"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import importlib
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallywright.catalog import JOBS
from tallywright.operators.windows import MAX_WINDOW_ROWS_CONF_KEY
from tallywright.sources.schemas import TableSpec

# Forces small inputs through the code paths used for large inputs.
LARGE_INPUT_CONF = {
    MAX_WINDOW_ROWS_CONF_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    job_group = uuid.uuid4().hex
    task_counts = []
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list of per-shuffle row counts for ``collect``/``checkpoint`` calls in the block."""
    df_class, row_counts = type(spark.range(1)), []

    def instrument(action):
        def run_and_measure(df):
            result = action(df)
            row_counts.extend(
                _iter_shuffle_sizes(df._jdf.queryExecution().executedPlan())
            )
            return result

        return run_and_measure

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "checkpoint"):
            patch.setattr(df_class, name, instrument(getattr(df_class, name)))
        yield row_counts


def append_parquet_file(
    data_dir: Path, table: TableSpec, rows: Iterable[Sequence]
) -> Path:
    """Append rows to an input table as a new Parquet part file and return its path."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), part_path
    )
    return part_path


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV files with headers, without using Spark."""
    rows = []
    for part_path in sorted(report_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job's expected result, or ``None`` if it has none."""
    module = importlib.import_module(JOBS[job_name].__module__.replace(".jobs", ".sql"))
    return getattr(module, job_name.upper(), None)


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(rows, expected):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert is_match, f"{row} differs from {expected_row}"


def _iter_shuffle_sizes(plan: JavaObject) -> Iterator[int]:
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffle_sizes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_shuffle_sizes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_shuffle_sizes(plan.children().apply(index))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
