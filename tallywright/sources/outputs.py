"""Job output writers. Each write overwrites any existing output with the same name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.functions.formatting import format_with_p_value
from tallywright.sources import filesystem
from tallywright.sources.checkpoints import materialize
from tallywright.sources.csv_files import write_csv
from tallywright.sources.workspace import resolve_output_dir


class JobOutputs:
    """Writer for a job's output directory, by default a new one under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return filesystem.join(self.folder, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def export(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> None:
        """Write CSV with a header row, optionally sorted."""
        write_csv(df.orderBy(*order_by) if order_by else df, self.path(name))

    def report(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Materialize an aggregate, export it as CSV and return it for reuse."""
        report_df = materialize(df.orderBy(*order_by) if order_by else df)
        self.export(name, report_df)
        return report_df

    def summary(
        self,
        name: str,
        metrics_df: DataFrame,
        line_exprs: Mapping[str, Column],
        sections: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write a single-row DataFrame as text, with one ``label: value`` line per expression.

        Each of ``sections`` is a small DataFrame of (numeric sort key, text) that adds a line per row.
        """

        def format_line(label: str, value: Column) -> Column:
            return F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit("n/a")))

        lines = F.array(
            *(format_line(label, value) for label, value in line_exprs.items())
        )
        lines_df = metrics_df.select(
            F.posexplode(lines).alias("part", "text"), F.lit(0.0).alias("place")
        )
        for index, (label, df) in enumerate(
            (sections or {}).items(), start=len(line_exprs)
        ):
            lines_df = lines_df.union(
                df.select(F.lit(index), format_line(label, df[1]), df[0])
            )
        sorted_df = mark_small_report(lines_df).orderBy("part", "place", "text")
        sorted_df.select("text").write.mode("overwrite").text(self.path(name))


def mark_small_report(report_df: DataFrame) -> DataFrame:
    """Coalesce a bounded-size aggregate to one partition so that a single task sorts it."""
    return report_df.coalesce(1)


def significant_tests(tests_df: DataFrame) -> DataFrame:
    """Return the statistically significant variables, formatted as a summary section."""
    return tests_df.where("significant").select(
        "p_value", format_with_p_value("variable", F.col("p_value"))
    )
