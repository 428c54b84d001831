"""Test physical plan properties that cannot be verified from query results alone."""

import re
from datetime import date

import pytest

from tallywright.catalog import JOBS
from tallywright.operators import logistic
from tallywright.plans.shop import rfm
from tallywright.sources import schemas
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    append_parquet_file,
    rows_shuffled,
    settings,
    get_reference_sql,
)

STUDIES = [name for name in JOBS if name.endswith("_study")]


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, capsys):
    """Return a function that runs a job and captures the plans of its result, checkpoints and writes."""
    dataframe_cls = type(spark.range(1))

    def wrap_with_explain(method):
        def explain_and_call(df):
            df.explain("formatted")
            return method(df)

        return explain_and_call

    def capture_plans(job):
        JOBS[job](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", wrap_with_explain(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(wrap_with_explain(dataframe_cls.write.fget))
    )
    return capture_plans


@pytest.mark.parametrize("study", STUDIES)
def test_studies_avoid_operators_that_do_not_scale(plans_of, study):
    disallowed_pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_(list|set)|percentile\("
    assert not re.search(disallowed_pattern, plans_of(study))


def test_raw_orders_are_scanned_once_with_predicate_pushdown(plans_of):
    raw_scan_pattern = r"shop_orders.parquet]\nPushedFilters: (.*)"
    (pushed_filters,) = re.findall(raw_scan_pattern, plans_of("rfm_segments"))
    assert (
        "GreaterThanOrEqual(quantity,0)" in pushed_filters
        and "IsNotNull(product_category)" in pushed_filters
    )


def test_price_outlier_bounds_prune_staged_sales_to_two_columns(plans_of):
    assert "struct<product_category:string,unit_price:double>" in plans_of(
        "monthly_revenue"
    )


def test_customer_metrics_shuffle_each_sale_once(spark):
    sales_df = spark.range(0, 8000, 1, 8).selectExpr(
        "string(id) AS order_id",
        "string(id % 2000) AS customer_id",
        "DATE '2024-01-01' AS order_date",
        "1D AS revenue",
    )
    with rows_shuffled(spark) as shuffle_row_counts:
        metrics_df = rfm.customer_metrics(sales_df)
    assert 8000 <= sum(shuffle_row_counts) < 8100
    assert metrics_df.where("frequency = 4 AND monetary = 4").count() == 2000


def test_large_intake_batch_is_shuffled_once_for_country_lookup(spark, tmp_path):
    day = date(2024, 1, 1)
    sales = [(f"o{n}", f"c{n}", day, "Pets", 5.0, 1, None) for n in range(4000)]
    edge_case_rows = [
        ("o1", "c1", day, "Pets", 5.0, -1, None),
        ("o2", None, day, None, None, 1, None),
        ("o3", "", day, "", 5.0, None, 0.0),
    ]
    append_parquet_file(tmp_path, schemas.ORDERS, sales + edge_case_rows * 2)
    append_parquet_file(
        tmp_path,
        schemas.CUSTOMERS,
        [(f"c{n}", day, "UK", None, None) for n in range(1000)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        with rows_shuffled(spark) as shuffle_row_counts:
            result_df = JOBS["stream_order_intake"](spark, str(tmp_path))
    assert 5000 <= sum(shuffle_row_counts) < 5200
    assert_matches_sql(result_df, tmp_path, get_reference_sql("stream_order_intake"))


def test_ab_z_test_prunes_scan_to_two_columns(plans_of):
    assert "ReadSchema: struct<arm:string,converted:bigint>" in plans_of("ab_z_test")


def test_top_campaigns_applies_window_group_limit_before_shuffle(plans_of):
    assert "row_number(), 10, Partial" in plans_of("top_campaigns_per_channel")


def test_no_broadcast_above_threshold(spark, plans_of):
    with settings(spark, LARGE_INPUT_CONF):
        assert "BroadcastExchange" not in plans_of("revenue_by_country_channel")


def test_approx_cohort_buyers_shuffles_only_by_cohort_month(plans_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", plans_of("approx_cohort_buyers")
    )
    assert set(shuffle_keys) == {"cohort_month"}


def test_duplicate_audit_scans_each_raw_table_once(plans_of):
    scanned_tables = re.findall(r"(\w+)\.parquet]", plans_of("duplicate_audit"))
    assert len(scanned_tables) == len(set(scanned_tables)) == 4


def test_each_model_batch_uses_partition_pruning(plans_of, monkeypatch):
    def explain_only(estimator, df, group):
        df.explain("formatted")
        return {}

    monkeypatch.setattr(logistic, "MAX_ROWS_IN_ONE_TASK", 0)
    monkeypatch.setattr(logistic, "MAX_MODELS_AT_ONCE", 3)
    monkeypatch.setattr(logistic.LogisticRegression, "fit_each", explain_only)
    plans = plans_of("attrition_drivers_by_department")
    assert re.findall(r"PartitionFilters: .*\(_wave#\d+L = (\d)\)", plans)[:2] == [
        "0",
        "1",
    ]
