"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.sources import filesystem
from tallywright.sources.csv_files import read_csv
from tallywright.sources.schemas import SchemaError, TableSpec

# Comma-separated list of additional tables to read as multiline CSV.
MULTI_LINE_SETTING = "spark.tallywright.multiLineTables"

# Narrower source types that are accepted for each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "timestamp": ("timestamp_ntz",),
}

# By default a file stream silently skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``. Either may be a file or a directory."""
    parquet_path = filesystem.join(data_dir, f"{table.name}.parquet")
    csv_path = filesystem.join(data_dir, f"{table.name}.csv")
    if filesystem.exists(spark, parquet_path):
        return conform_to_schema(spark.read.parquet(parquet_path), table)
    if filesystem.exists(spark, csv_path):
        multi_line_tables = spark.conf.get(MULTI_LINE_SETTING, "").split(",")
        return read_csv(
            spark,
            csv_path,
            table,
            multi_line=table.name in map(str.strip, multi_line_tables),
        )
    raise FileNotFoundError(f"Neither {parquet_path} nor {csv_path} exists")


def stream_table(
    spark: SparkSession, data_dir: str, table: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``NAME.parquet`` as a stream, in file arrival order.

    NaN is normalized to null and -0.0 to 0.0, so that streaming and batch deduplication agree.
    """
    file_name = f"{table.name}.parquet"
    path = filesystem.join(data_dir, file_name)
    if not filesystem.is_directory(spark, path):
        # A file stream only accepts a single file as a glob pattern.
        path = filesystem.join(data_dir, f"{{{file_name}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    stream_df = reader.schema(table.schema).parquet(path).select(table.columns)
    double_cols = [name for name, dtype in stream_df.dtypes if dtype == "double"]
    return stream_df.withColumns(
        {name: F.expr(f"nanvl({name}, NULL) + 0D") for name in double_cols}
    )


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Validate the schema, select and cast the declared columns, and replace NaN with null."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    typed_df = df.selectExpr(
        [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_types.items()]
    )
    double_cols = [name for name, dtype in expected_types.items() if dtype == "double"]
    return typed_df.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in double_cols}
    )
