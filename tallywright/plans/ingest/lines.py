"""Parse and profile landed CSV files, given as one row per line (header at ``line_no`` 1)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.csv_fields import (
    field_count,
    field_type_flags,
    parse_field,
    split_fields,
    infer_type_from_flags,
)
from tallywright.functions.labels import first_matching_label
from tallywright.functions.numbers import count_where
from tallywright.operators.reshape import aggregate
from tallywright.sources.checkpoints import stage
from tallywright.sources.schemas import TableSpec

_IS_HEADER = "line_no = 1"
_IS_DATA = "line_no <> 1 AND line <> ''"


@dataclass(frozen=True)
class ParsedLines:
    """All data lines, split into typed ``records`` and ``rejected`` lines with a reason."""

    records: DataFrame
    rejected: DataFrame


def parse_lines(lines_df: DataFrame, table: TableSpec) -> ParsedLines:
    """Parse and validate each data line against the table schema, matching fields by position.

    A line with an unparseable value is rejected. Coercing the value to null would be unsafe: a
    null churn date would make a churned account look active.
    """
    parsed_cols = {}
    reject_rules = {"wrong_field_count": F.size("fields") != len(table.columns)}
    for position, field in enumerate(table.schema):
        raw_sql = f"get(fields, {position})"
        parsed_cols[field.name] = parse_field(F.expr(raw_sql), field.dataType)
        if not field.nullable:
            reject_rules[f"missing_{field.name}"] = F.expr(f"{raw_sql} = ''")
        reject_rules[f"invalid_{field.name}"] = F.expr(
            f"{raw_sql} <> '' AND {field.name} IS NULL"
        )

    position = ["line_id", "file_name", "line_no"]
    validated_df = stage(
        lines_df.where(_IS_DATA)
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(parsed_cols)
        .withColumn("reason", first_matching_label(reject_rules))
        .selectExpr(
            *position,
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
            *table.columns,
        )
    )
    return ParsedLines(
        records=validated_df.where("reason IS NULL").select("line_id", *table.columns),
        rejected=validated_df.where("reason IS NOT NULL").select(
            *position, "reason", "line"
        ),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer each feed column's narrowest type from all lines matching the header's field count."""
    # Aggregate per file before joining to the header, so that a large file cannot skew the join.
    join_keys = ["file_name", "width", "position"]
    field_stats_df = aggregate(
        _explode_fields(lines_df.where(_IS_DATA)),
        ["feed", *join_keys],
        shapes=F.bit_or(field_type_flags(F.col("field"))),
        fields=F.count("*"),
        empty=F.count_if(F.col("field") == ""),
    )
    headers_df = _explode_fields(lines_df.where(_IS_HEADER)).select(
        *join_keys, F.col("field").alias("column_name")
    )
    return aggregate(
        field_stats_df.join(headers_df, join_keys),
        ["feed", "column_name"],
        inferred_type=infer_type_from_flags(F.bit_or("shapes")),
        field_count=F.sum("fields"),
        missing_count=F.sum("empty"),
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's data, empty, ragged and duplicate lines. Duplicates are feed-wide."""
    num_fields = field_count(F.col("line"))
    line_type = first_matching_label(
        {"header": F.expr(_IS_HEADER), "data": F.expr(_IS_DATA)}, default="empty"
    )
    line_counts_df = aggregate(
        lines_df,
        ["file_name", line_type.alias("kind"), num_fields.alias("width")],
        lines=F.count("*"),
    )
    headers_df = lines_df.where(_IS_HEADER).select(
        "file_name", num_fields.alias("header_width")
    )
    file_stats_df = aggregate(
        line_counts_df.join(headers_df, "file_name", "left"),
        ["file_name"],
        data_lines=count_where(F.expr("kind = 'data'"), "lines"),
        empty_lines=count_where(F.expr("kind = 'empty'"), "lines"),
        ragged_lines=count_where(
            F.expr("kind = 'data' AND width <> header_width"), "lines"
        ),
    )
    # Count first occurrences to avoid joining every duplicate line back to its original.
    first_seen_df = aggregate(
        lines_df.where(_IS_DATA),
        ["line", "feed"],
        file_name=F.min_by("file_name", "line_id"),
    )
    new_line_counts_df = aggregate(
        first_seen_df, ["file_name"], fresh_lines=F.count("*")
    )
    return file_stats_df.join(new_line_counts_df, "file_name", "left").selectExpr(
        *file_stats_df.columns, "data_lines - zeroifnull(fresh_lines) AS resent_lines"
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("fields", split_fields(F.col("line"))).select(
        "feed",
        "file_name",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("position", "field"),
    )
