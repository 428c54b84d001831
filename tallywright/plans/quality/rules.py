"""Data quality rules for the raw input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate, union_with_label
from tallywright.plans.marketing.experiment import CONTROL, TREATMENT
from tallywright.plans.subscriptions.accounts import OBSERVATION_END
from tallywright.sources import schemas

# SQL predicates that match violating rows, by table and rule. A null result is not a violation.
# Orders are joined to their customer's signup date before they are checked.
VIOLATIONS = {
    schemas.ORDERS.name: {
        "unknown_customer": "customer_id IS NOT NULL AND signup_date IS NULL",
        "order_before_signup": "order_date < signup_date",
        "discount_out_of_range": "discount_pct NOT BETWEEN 0 AND 1",
    },
    schemas.CAMPAIGN_DAYS.name: {
        "clicks_above_impressions": "clicks > impressions",
        "conversions_above_clicks": "conversions > clicks",
    },
    schemas.EXPERIMENT.name: {
        "unknown_arm": f"arm NOT IN ('{CONTROL}', '{TREATMENT}')",
    },
    schemas.EMPLOYEES.name: {
        "promotion_gap_above_tenure": "years_since_last_promotion > years_at_company",
    },
    schemas.SUBSCRIPTIONS.name: {
        "churn_before_signup": "churn_date < signup_date",
        "churn_flag_mismatch": "is_churned <> (churn_date IS NOT NULL)",
        "after_observation_end": f"greatest(signup_date, churn_date) > DATE '{OBSERVATION_END}'",
    },
}


def check_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violations of every rule, given the raw inputs keyed by table name."""
    signups = tables[schemas.CUSTOMERS.name].select("customer_id", "signup_date")
    orders = Lookup(signups, ["customer_id"]).attach_to(tables[schemas.ORDERS.name])
    inputs = {**tables, schemas.ORDERS.name: orders}
    return union_with_label(
        "table_name",
        {
            name: count_violations(inputs[name], rules)
            for name, rules in VIOLATIONS.items()
        },
    )


def count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``row_count``, ``violations`` and a ``passed`` flag for each ``rule_name``."""
    counts = {rule: F.count_if(F.expr(condition)) for rule, condition in rules.items()}
    return (
        aggregate(df, [], row_count=F.count("*"), **counts)
        .unpivot("row_count", list(counts), "rule_name", "violations")
        .selectExpr("rule_name", "row_count", "violations", "violations = 0 AS passed")
    )
