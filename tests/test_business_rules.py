"""Example-based tests for the most error-prone business rules."""

from datetime import date

import pytest

from tallywright.plans.marketing import channels
from tallywright.plans.shop import cleaning, cohorts, rfm
from tallywright.plans.subscriptions import accounts, revenue
from tallywright.sources.schemas import CAMPAIGN_DAYS, CUSTOMERS, ORDERS, SUBSCRIPTIONS
from tests.support import assert_same_rows


def day(month, day_of_month=1):
    return date(2024, month, day_of_month)


def account(customer_id, signup_date, churn_date, mrr):
    return (
        customer_id,
        signup_date,
        "Solo",
        None,
        mrr,
        None,
        None,
        None,
        churn_date,
        churn_date is not None,
    )


@pytest.fixture
def three_accounts(frame):
    rows = [
        account("a", day(1, 31), day(2, 29), 10.0),
        account("b", day(1, 15), None, 20.0),
        account("c", day(2, 5), day(2, 20), 30.0),
    ]
    return frame(SUBSCRIPTIONS.schema, rows)


def test_price_outlier_fence_ignores_duplicates_and_returns(frame):
    sales = [
        (f"o{price}", "c", day(1), "Pets", price, 2, None)
        for price in (10, 11, 12, 13, 1000)
    ]
    returns = [(f"r{i}", "c", day(1), "Pets", 1000, -1, None) for i in range(5)]
    cleaned_df = cleaning.clean_orders(
        frame(ORDERS.schema, sales + sales[-1:] * 5 + returns)
    )
    assert sorted(row.revenue for row in cleaned_df.collect()) == [20, 22, 23, 24, 26]


def test_high_total_rfm_score_takes_precedence_over_low_recency_score(frame):
    segments = {
        (2, 4, 4): "Champions",
        (1, 4, 4): "Loyal Customers",
        (1, 3, 2): "At Risk",
        (2, 2, 3): "Lost / Churned",
        (4, 1, 2): "Potential Loyalist",
    }
    result_df = rfm.with_segment(
        frame("r_score int, f_score int, m_score int", segments)
    )
    assert {row[:3]: row.segment for row in result_df.collect()} == segments


def test_default_snapshot_date_includes_guest_orders(frame):
    rows = [
        ("o1", "c", day(1), "Pets", 5, 1, 0),
        ("o2", None, day(1, 10), "Pets", 5, 1, 0),
    ]
    cleaned_df = cleaning.clean_orders(frame(ORDERS.schema, rows))
    assert_same_rows(rfm.customer_metrics(cleaned_df), [("c", 10, 1, 5.0)])
    assert_same_rows(
        rfm.customer_metrics(cleaned_df, snapshot=day(2)), [("c", 31, 1, 5.0)]
    )


def test_purchase_retention_divides_by_first_month_buyers(frame):
    signups = {"a": day(1, 31), "b": day(1), "late": day(2)}
    purchases = [("a", day(1, 31)), ("a", day(2)), ("b", day(2, 29)), ("late", day(3))]
    retention_df = cohorts.purchase_retention(
        frame(
            ORDERS.schema,
            [("o", *purchase, "Pets", None, 0, None) for purchase in purchases],
        ),
        frame(
            CUSTOMERS.schema,
            [(*signup, None, None, None) for signup in signups.items()],
        ),
    )
    assert_same_rows(
        retention_df, [(day(1), 0, 1, 1.0), (day(1), 1, 2, 2.0), (day(2), 1, 1, None)]
    )


def test_channel_ratios_are_computed_from_totals(frame):
    rows = [
        (1, day(1), "Mail", 9428.00, None, None, 9000, 629000.00),
        (1, day(2), "Mail", 0.02, None, None, 336, 279.84),
    ]
    summary = channels.channel_summary(frame(CAMPAIGN_DAYS.schema, rows)).first()
    assert (summary.cac, summary.roas) == pytest.approx((1.009856, 66.745705), abs=1e-6)


def test_month_end_snapshot_includes_same_day_signups_and_excludes_same_day_churn(
    three_accounts,
):
    assert_same_rows(
        revenue.monthly_trend(three_accounts, until=day(2, 29)),
        [(day(1, 31), 2, 30.0, 0, None, None), (day(2, 29), 1, 20.0, 2, 2, 1.0)],
    )
    panel_df = accounts.build_monthly_panel(three_accounts, until=day(3, 30))
    assert_same_rows(
        panel_df.select("customer_id", "month", "churns_next_month"),
        [("a", day(1, 31), True), ("b", day(1, 31), False), ("b", day(2, 29), False)],
    )


def test_lifetime_value_uses_months_observed(three_accounts):
    ltv_df = revenue.lifetime_value(three_accounts, until=day(3, 31))
    assert_same_rows(ltv_df, [("Solo", 2, 4, 20.0, 0.5, 2.0, 40.0, 1)])


def test_fully_churned_plan_has_exactly_zero_closing_mrr(frame):
    rows = [
        account(str(n), day(1), day(2 + n), mrr)
        for n, mrr in enumerate([0.1, 0.2, 0.7])
    ]
    movement_df = revenue.movement_by_plan(
        frame(SUBSCRIPTIONS.schema, rows), until=day(5, 31)
    )
    assert tuple(max(movement_df.collect())) == (
        "Solo",
        day(5, 31),
        0.0,
        0.0,
        0.0,
        0.0,
        None,
    )
