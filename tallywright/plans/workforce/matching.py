"""Matched-pair comparison of employees with and without a recent promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.nearest import nearest_join
from tallywright.operators.reshape import aggregate
from tallywright.plans.workforce.cleaning import has_left
from tallywright.sources.checkpoints import stage

# Join keys on which an employee and their peer must match exactly.
MATCH_KEYS = ("department", "job_level", "overtime", "years_at_company")


def match_stalled_employees(staff: DataFrame, stalled_years: int = 4) -> DataFrame:
    """Match each stalled employee to the non-stalled peer with the nearest income, if any.

    An employee is stalled after at least ``stalled_years`` years without a promotion. Ties are
    broken by the lowest ID. Matching is with replacement, so a peer can match many employees.
    """
    employees = stage(
        staff.select(
            "employee_id",
            has_left().eqNullSafe(True).alias("has_left"),
            *MATCH_KEYS,
            "monthly_income",
            (F.col("years_since_last_promotion") >= stalled_years).alias("is_stalled"),
        )
    )
    stalled = employees.where("is_stalled")
    peers = employees.where("NOT is_stalled")
    return nearest_join(stalled, peers, MATCH_KEYS, "monthly_income").selectExpr(
        "employee_id",
        "department",
        "has_left",
        "nearest.employee_id AS peer_id",
        "monthly_income - nearest.monthly_income AS income_gap",
        "nearest.has_left AS peer_has_left",
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row with pair and unmatched counts and the attrition rate of each matched side."""
    return aggregate(
        pairs,
        [],
        pairs=F.count("peer_id"),
        unmatched=F.count_if(F.isnull("peer_id")),
        stalled_attrition_rate=F.expr(
            "avg(int(has_left)) FILTER (WHERE peer_id IS NOT NULL)"
        ),
        peer_attrition_rate=F.expr("avg(int(peer_has_left))"),
    )
