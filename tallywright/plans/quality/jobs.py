"""Data quality jobs that read the raw inputs of all four studies from one directory."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywright.operators import duplicates, profiling
from tallywright.operators.reshape import union_with_label
from tallywright.plans.marketing.channels import audit_campaign_days
from tallywright.plans.quality.rules import check_inputs
from tallywright.plans.shop.cleaning import AuditedOrders, audit_customers
from tallywright.plans.subscriptions.accounts import audit_accounts
from tallywright.plans.workforce.cleaning import deduplicate_staff, staff_log
from tallywright.sources.outputs import JobOutputs
from tallywright.sources.schemas import (
    CAMPAIGN_DAYS,
    CUSTOMERS,
    EMPLOYEES,
    EXPERIMENT,
    ORDERS,
    SUBSCRIPTIONS,
)
from tallywright.sources.tables import read_table

STUDY_INPUTS = {
    table.name: table
    for table in (
        CUSTOMERS,
        ORDERS,
        CAMPAIGN_DAYS,
        EXPERIMENT,
        EMPLOYEES,
        SUBSCRIPTIONS,
    )
}
BUSINESS_KEYS = {
    ORDERS.name: ["order_id"],
    CAMPAIGN_DAYS.name: ["campaign_id", "report_date"],
    EMPLOYEES.name: ["employee_id"],
    SUBSCRIPTIONS.name: ["customer_id"],
}
MERGED_BY_PROFILE = {EMPLOYEES.name: "employee_id", SUBSCRIPTIONS.name: "customer_id"}
LABEL_COLUMNS = {
    CUSTOMERS.name: ["country"],
    ORDERS.name: ["product_category"],
    CAMPAIGN_DAYS.name: ["channel"],
    EXPERIMENT.name: ["arm", "device"],
    EMPLOYEES.name: ["department", "attrition"],
    SUBSCRIPTIONS.name: ["plan"],
}
MEASURE_COLUMNS = {
    ORDERS.name: ["unit_price", "quantity"],
    CAMPAIGN_DAYS.name: ["spend", "revenue"],
    EXPERIMENT.name: ["session_duration_sec"],
    EMPLOYEES.name: ["monthly_income"],
    SUBSCRIPTIONS.name: ["mrr"],
}


def data_quality_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the counts of removed rows, flagged rows and missing values for each cleaning step."""
    raw_tables = _read_tables(spark, data_dir, [CUSTOMERS.name, *BUSINESS_KEYS])
    logs = {
        ORDERS.name: AuditedOrders(raw_tables[ORDERS.name]).log(),
        CUSTOMERS.name: audit_customers(raw_tables[CUSTOMERS.name]),
        CAMPAIGN_DAYS.name: audit_campaign_days(
            duplicates.count_copies(raw_tables[CAMPAIGN_DAYS.name])
        ),
        EMPLOYEES.name: staff_log(deduplicate_staff(raw_tables[EMPLOYEES.name])),
        SUBSCRIPTIONS.name: audit_accounts(raw_tables[SUBSCRIPTIONS.name]),
    }
    combined_log = union_with_label("table_name", logs)
    return JobOutputs(spark, output_dir).report(
        "data_quality_log", combined_log, ["table_name", "metric"]
    )


def input_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input's schema and count the rows that violate data quality rules."""
    return check_inputs(_read_tables(spark, data_dir, STUDY_INPUTS))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by full row, by business key and by all columns except the ID."""
    audits = {}
    for name, df in _read_tables(spark, data_dir, BUSINESS_KEYS).items():
        column_sets = {
            "exact_surplus": df.columns,
            "key_surplus": BUSINESS_KEYS[name],
            "content_surplus": df.columns[1:],
        }
        audits[name] = duplicates.count_duplicates(df, column_sets)
    return union_with_label("table_name", audits)


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs with conflicting rows that survive cleaning, and list the differing columns."""
    return duplicates.conflicting_keys(read_table(spark, data_dir, ORDERS), "order_id")


def merged_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee or account ID removed by profile deduplication to its canonical ID."""
    raw_tables = _read_tables(spark, data_dir, MERGED_BY_PROFILE)
    id_mappings = {
        name: duplicates.duplicate_id_mapping(raw_tables[name], key)
        for name, key in MERGED_BY_PROFILE.items()
    }
    return union_with_label("table_name", id_mappings)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the study inputs."""
    raw_tables = _read_tables(spark, data_dir, STUDY_INPUTS)
    return union_with_label(
        "table_name",
        {name: profiling.missing_profile(df) for name, df in raw_tables.items()},
    )


def category_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and shares for the main categorical columns, to reveal aliases."""
    return profiling.value_frequencies(_read_columns(spark, data_dir, LABEL_COLUMNS))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels that look like misspellings of a more common one, as candidates for aliases."""
    return profiling.spelling_variants(_read_columns(spark, data_dir, LABEL_COLUMNS))


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main numeric columns with count, sum, mean, min, max and exact quartiles."""
    return profiling.numeric_summary(_read_columns(spark, data_dir, MEASURE_COLUMNS))


def _read_tables(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, STUDY_INPUTS[name]) for name in names}


def _read_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        name: df.select(*columns[name])
        for name, df in _read_tables(spark, data_dir, columns).items()
    }
