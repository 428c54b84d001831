"""Test job side outputs by reading them back after a rerun into the same directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywright.catalog import JOBS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_report,
    run_sql,
    get_reference_sql,
)

WRITER_JOBS = [
    "marketing_study",
    "shop_orders_clean",
    "employees_clean",
    "subscriptions_clean",
    "shop_orders_quarantine",
    "orders_csv_ingest",
    "subscriptions_csv_ingest",
    "ab_z_test",
    "attrition_logistic_drivers",
    "promotion_gap_matching",
]


@pytest.fixture(scope="module")
def runs(spark, bare_dir, awkward_dir, tmp_path_factory):
    """Run each job on two different inputs and return its output directory and final result."""
    output_root = tmp_path_factory.mktemp("outputs")

    def run_twice(job):
        JOBS[job](spark, bare_dir, str(output_root / job))
        return (
            output_root / job,
            JOBS[job](spark, awkward_dir, str(output_root / job)).collect(),
        )

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(WRITER_JOBS, pool.map(run_twice, WRITER_JOBS)))


def compute_expected_log(data_dir, table):
    rows = run_sql(data_dir, get_reference_sql("data_quality_log")).fetchall()
    return {metric: str(count) for name, metric, count in rows if name == table}


def read_written_log(log_dir):
    return {row["metric"]: row["row_count"] for row in read_report(log_dir)}


@pytest.mark.parametrize(
    "job, log, table",
    [
        ("shop_orders_clean", "orders_log", "shop_orders"),
        ("employees_clean", "staff_log", "hr_employees"),
    ],
)
def test_cleaning_logs(runs, awkward_dir, job, log, table):
    assert read_written_log(runs[job][0] / log) == compute_expected_log(
        awkward_dir, table
    )


def test_subscription_log(runs, awkward_dir):
    (log,) = read_report(runs["subscriptions_clean"][0] / "subscriptions_log")
    assert compute_expected_log(awkward_dir, "saas_subscriptions").items() < log.items()


def test_campaign_log_counts_imputed_spend_values(runs, awkward_dir):
    imputable_sql = """SELECT count(*)::VARCHAR FROM (SELECT DISTINCT * FROM channel_performance)
        WHERE spend IS NULL
            AND channel IN (SELECT channel FROM channel_performance WHERE spend >= 0)"""
    ((imputed_count,),) = run_sql(awkward_dir, imputable_sql).fetchall()
    expected = compute_expected_log(awkward_dir, "channel_performance") | {
        "spend_filled": imputed_count
    }
    assert read_written_log(runs["marketing_study"][0] / "quality_log") == expected


def test_quarantine_job_writes_valid_orders(spark, runs, awkward_dir):
    valid_df = spark.read.parquet(
        str(runs["shop_orders_quarantine"][0] / "orders_kept")
    )
    sales_sql = "shop_orders WHERE quantity >= 0 AND product_category IS NOT NULL"
    assert_matches_sql(valid_df, awkward_dir, f"SELECT DISTINCT * FROM {sales_sql}")


@pytest.mark.parametrize("feed", ["orders", "subscriptions"])
def test_rejected_output_contains_all_nonblank_lines_not_ingested(
    spark, runs, awkward_dir, feed
):
    output_dir, records = runs[f"{feed}_csv_ingest"]
    query = (
        f"SELECT line_id, line FROM export_lines WHERE feed = '{feed}' AND line_no > 1"
    )
    ingested_ids = {record.line_id for record in records}
    skipped_rows = [
        row
        for row in run_sql(awkward_dir, query).fetchall()
        if row[0] not in ingested_ids
    ]
    rejected_df = spark.read.parquet(str(output_dir / f"{feed}_rejected_lines"))
    assert_same_rows(
        rejected_df.select("line_id", "line"), [row for row in skipped_rows if row[1]]
    )


def test_checkout_verdict(runs):
    output_dir, (result,) = runs["ab_z_test"]
    text = "".join(
        part.read_text() for part in (output_dir / "checkout_verdict").glob("*.txt")
    )
    assert (
        f"Control converts: {result.p1:.2%} ({result.x1} of {result.n1} users)\n"
        in text
    )
    assert (
        f"Treatment converts: {result.p2:.2%} ({result.x2} of {result.n2} users)\n"
        in text
    )
    assert text.endswith(
        f"Significant at 0.05: {'yes' if result.significant else 'no'}\n"
    )


def test_attrition_drivers_are_written_in_rank_order(runs):
    output_dir, drivers = runs["attrition_logistic_drivers"]
    report_rows = read_report(output_dir / "attrition_drivers")
    assert [(row["feature"], float(row["coefficient"])) for row in report_rows] == [
        (row.feature, row.coefficient)
        for row in sorted(drivers, key=lambda row: row.driver_rank)
    ]


def test_promotion_comparison(runs):
    output_dir, stalled_employees = runs["promotion_gap_matching"]
    pairs = [row for row in stalled_employees if row.peer_id]
    rates = [
        sum(row[col] for row in pairs) / len(pairs)
        for col in ("has_left", "peer_has_left")
    ]
    (report,) = read_report(output_dir / "promotion_comparison")
    expected = [len(pairs), len(stalled_employees) - len(pairs), *rates]
    assert list(map(float, report.values())) == pytest.approx(expected)
