"""Test reports on small inputs against hand-calculated results."""

from datetime import date

import pytest

from tallywright.catalog import JOBS
from tallywright.sources import schemas
from tests import awkward_inputs
from tests.support import assert_same_rows

JANUARY = date(2024, 1, 1)
OCTOBER = date(2024, 10, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, leaving all other tables empty."""

    def run_job(job, **rows_by_table):
        data_dir = awkward_inputs.write(
            tmp_path, lambda table: rows_by_table.get(table.name, [])
        )
        return JOBS[job](spark, data_dir)

    return run_job


def make_order(
    order_number, customer_id, order_date, category="Pets", price=10.0, quantity=1
):
    return f"o{order_number}", customer_id, order_date, category, price, quantity, None


def users(device, arm, count, conversions):
    return [
        (f"{device}{arm}{n}", arm, int(n < conversions), device, None)
        for n in range(count)
    ]


# Four October signups: three churn (October 31, December 1, January 1) and one stays active.
ACCOUNTS = [
    (
        f"a{mrr}",
        date(2024, 10, 15),
        "Solo",
        None,
        mrr,
        None,
        None,
        None,
        churn_date,
        churn_date is not None,
    )
    for mrr, churn_date in [
        (10.0, date(2024, 10, 31)),
        (20.0, date(2024, 12, 1)),
        (30.0, date(2025, 1, 1)),
        (40.0, None),
    ]
]


def test_subscription_cohort_retention(run):
    assert_same_rows(
        run("subscription_cohort_retention", saas_subscriptions=ACCOUNTS),
        [(OCTOBER, 0, 4, 3, 0.75), (OCTOBER, 1, 4, 3, 0.75), (OCTOBER, 2, 4, 2, 0.5)],
    )


def test_cohort_revenue_retention(run):
    assert_same_rows(
        run("cohort_revenue_retention", saas_subscriptions=ACCOUNTS).drop(
            "cohort_month"
        ),
        [(0, 100.0, 90.0, 0.9), (1, 100.0, 90.0, 0.9), (2, 100.0, 70.0, 0.7)],
    )


def test_subscription_survival_curve(run):
    assert_same_rows(
        run("subscription_survival_curve", saas_subscriptions=ACCOUNTS),
        [("Solo", 1, 4, 1, 1 / 4, 3 / 4), ("Solo", 2, 3, 1, 1 / 3, 1 / 2)],
    )


def test_mrr_forecast_backtest(run):
    result_df = run("mrr_forecast_backtest", saas_subscriptions=ACCOUNTS)
    assert_same_rows(
        result_df.where("cutoff = '2024-10-31' AND months_ahead IN (2, 3)").drop(
            "plan", "cutoff"
        ),
        [(2, 0.25, 50.625, 70.0, 50.625 / 70), (3, 0.25, 37.96875, None, None)],
    )


def test_rfm_segment_migration(run):
    # At mid-year, "a" is the only customer and scores 4 + 1 + 1. Later, "b" ranks higher on
    # recency, frequency and monetary value, scoring 12 versus 3.
    orders = [
        make_order(1, "a", JANUARY),
        make_order(2, "b", OCTOBER),
        make_order(3, "b", OCTOBER),
    ]
    assert_same_rows(
        run("rfm_segment_migration", shop_orders=orders),
        [("Potential Loyalist", "Lost / Churned", 1), ("New", "Champions", 1)],
    )


def test_second_purchase_by_cohort(run):
    days = {"a": [1, 1, 4, 29], "b": [2, 12], "c": [5, 5], "stranger": [1, 2]}
    orders = [
        make_order(day, name, date(2024, 2, day)) for name in days for day in days[name]
    ]
    customers = [(name, date(2024, 1, 20), None, None, None) for name in "abcd"]
    assert_same_rows(
        run("second_purchase_by_cohort", shop_orders=orders, shop_customers=customers),
        [(JANUARY, 4, 3, 2, 2 / 3, 6.5)],
    )


def test_return_rate_by_category(run):
    orders = [make_order(n, None, JANUARY, quantity=n) for n in (5, 3, -2, -2)]
    orders.append(make_order(9, None, JANUARY, "Toys", quantity=-1))
    assert_same_rows(
        run("return_rate_by_category", shop_orders=orders),
        [("Pets", 8, 2, 0.25), ("Toys", 0, 1, None)],
    )


def test_ab_power_check(run):
    # Required sample size per arm: 2.8016^2 * (0.25 + 0.2475) / 0.05^2 = 1561.9
    rows = users("tv", "control", 10, 5) + users("tv", "treatment", 7, 0)
    assert_same_rows(
        run("ab_power_check", ab_test=rows).where("lift_pct = 10"),
        [("tv", 10, 0.5, 1562, 7, False)],
    )


def test_ab_device_interaction(run):
    # The lifts are 0.6 and -0.6, each with variance 0.032, so Q = 2 * 0.36 / 0.032.
    rows = users("tv", "control", 10, 2) + users("tv", "treatment", 10, 8)
    rows += users("pc", "control", 10, 8) + users("pc", "treatment", 10, 2)
    rows += users("watch", "control", 10, 5)
    assert_same_rows(
        run("ab_device_interaction", ab_test=rows), [(2, 0.0, 22.5, 1, 0.0, True)]
    )


def test_ab_traffic_balance(run):
    rows = users("tv", "control", 40, 0) + users("tv", "treatment", 60, 0)
    assert_same_rows(
        run("ab_traffic_balance", ab_test=rows),
        [("tv", 40, 60, 0.6, 2.0, 0.0455, False)],
    )


def test_export_file_audit(run):
    # The lines with mismatched field counts are synthetic test data.
    files = {
        "a.csv": ["x,y", "1,2", "", '"1,2"'],
        "b.csv": ["x,y", "1,2", "1,2", "3,4,5"],
    }
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    lines = [
        (n, "feed", name, JANUARY, *line)
        for n, (name, *line) in enumerate(numbered_lines)
    ]
    assert_same_rows(
        run("export_file_audit", export_lines=lines),
        [("a.csv", 2, 1, 1, 0), ("b.csv", 3, 0, 1, 2)],
    )


def test_label_spelling_variants(run):
    countries = ["UK", "UK", "u.k.", "USA"]
    customers = [
        (str(n), JANUARY, country, None, None) for n, country in enumerate(countries)
    ]
    assert_same_rows(
        run("label_spelling_variants", shop_customers=customers),
        [(schemas.CUSTOMERS.name, "country", "u.k.", 1, "UK")],
    )
