"""Input table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of an input table. Non-nullable columns are required in every record.

    CSV files may use the alternative column names in ``header_aliases`` and omit columns that
    have ``defaults``. Fields may contain line breaks if ``multi_line`` is set.
    """

    name: str
    schema: StructType
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    multi_line: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()


CUSTOMERS = TableSpec(
    "shop_customers",
    StructType()
    .add("customer_id", StringType(), nullable=False)
    .add("signup_date", DateType(), nullable=False)
    .add("country", StringType())
    .add("age", DoubleType())
    .add("acquisition_channel", StringType()),
    multi_line=True,
)

ORDERS = TableSpec(
    "shop_orders",
    StructType()
    .add("order_id", StringType(), nullable=False)
    .add("customer_id", StringType())
    .add("order_date", DateType(), nullable=False)
    .add("product_category", StringType())
    .add("unit_price", DoubleType())
    .add("quantity", LongType())
    .add("discount_pct", DoubleType()),
)

CAMPAIGN_DAYS = TableSpec(
    "channel_performance",
    StructType()
    .add("campaign_id", LongType(), nullable=False)
    .add("report_date", DateType(), nullable=False)
    .add("channel", StringType())
    .add("spend", DoubleType())
    .add("impressions", LongType())
    .add("clicks", LongType())
    .add("conversions", LongType())
    .add("revenue", DoubleType()),
    header_aliases={"date": "report_date"},
    defaults={"campaign_id": 0},
)

EXPERIMENT = TableSpec(
    "ab_test",
    StructType()
    .add("user_id", StringType(), nullable=False)
    .add("arm", StringType(), nullable=False)
    .add("converted", LongType(), nullable=False)
    .add("device", StringType())
    .add("session_duration_sec", DoubleType()),
    header_aliases={"group": "arm"},
)

EVENTS = TableSpec(
    "events",
    StructType()
    .add("event_id", LongType(), nullable=False)
    .add("ts", TimestampType())
    .add("user_id", LongType())
    .add("event_type", StringType())
    .add("value", DoubleType())
    .add("props", StringType()),
)

EMPLOYEES = TableSpec(
    "hr_employees",
    StructType()
    .add("employee_id", StringType(), nullable=False)
    .add("age", LongType())
    .add("department", StringType())
    .add("job_level", LongType(), nullable=False)
    .add("monthly_income", DoubleType(), nullable=False)
    .add("years_at_company", LongType(), nullable=False)
    .add("years_since_last_promotion", LongType(), nullable=False)
    .add("distance_from_home_km", DoubleType())
    .add("overtime", StringType())
    .add("job_satisfaction", DoubleType())
    .add("work_life_balance", LongType(), nullable=False)
    .add("environment_satisfaction", LongType(), nullable=False)
    .add("performance_rating", LongType())
    .add("training_times_last_year", LongType(), nullable=False)
    .add("attrition", StringType()),
)

SUBSCRIPTIONS = TableSpec(
    "saas_subscriptions",
    StructType()
    .add("customer_id", StringType(), nullable=False)
    .add("signup_date", DateType(), nullable=False)
    .add("plan", StringType())
    .add("acquisition_channel", StringType())
    .add("mrr", DoubleType())
    .add("avg_logins_per_month", DoubleType())
    .add("support_tickets_opened", LongType())
    .add("nps_score", DoubleType())
    .add("churn_date", DateType())
    .add("is_churned", BooleanType(), nullable=False),
)

# Each change record carries the account's full new state. State columns are all null for deletes.
SUBSCRIPTION_UPDATES = TableSpec(
    "subscription_updates",
    StructType(
        [
            StructField("update_id", LongType(), nullable=False),
            StructField("changed_at", TimestampType(), nullable=False),
            StructField("change_type", StringType(), nullable=False),
            StructField("customer_id", StringType(), nullable=False),
            *(StructField(f.name, f.dataType) for f in SUBSCRIPTIONS.schema[1:]),
        ]
    ),
)

EXPORT_LINES = TableSpec(
    "export_lines",
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("feed", StringType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("export_date", DateType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line", StringType(), nullable=False),
)
