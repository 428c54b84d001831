"""Test the four studies end to end: CSV inputs, written outputs, reruns and the CLI."""

from pathlib import Path

import pytest

from tallywright import cli
from tallywright.catalog import JOBS
from tallywright.plans.quality.jobs import STUDY_INPUTS
from tests.support import assert_same_rows, read_report, run_sql, get_reference_sql

# Maps each study's CSV reports to the jobs whose results they must match.
REPORTS = {
    "ecommerce_study": {
        "customer_segments": "rfm_segments",
        "segment_summary": "rfm_segment_summary",
        "monthly_revenue": "monthly_revenue",
        "category_revenue": "category_revenue",
        "cohort_retention": "purchase_cohort_retention",
        "retention_matrix": "purchase_retention_matrix",
        "headline": "ecommerce_study",
    },
    "marketing_study": {
        "channel_summary": "channel_roi",
        "top_channel_trend": "top_channel_trend",
        "arm_summary": "ab_arm_summary",
        "conversion_by_device": "ab_conversion_by_device",
        "checkout_test": "ab_z_test",
        "findings": "marketing_study",
    },
    "attrition_study": {
        "attrition_chi_square": "attrition_chi_square",
        "attrition_welch_tests": "attrition_welch_tests",
        "attrition_rates": "attrition_rate_by_group",
        "correlations": "hr_correlation_matrix",
    },
    "saas_churn_study": {
        "monthly_trend": "mrr_trend",
        "lifetime_value": "ltv_by_plan",
        "churn_chi_square": "churn_chi_square",
        "churn_welch_tests": "churn_welch_tests",
        "cohort_retention": "subscription_cohort_retention",
        "engagement_boxes": "engagement_box_summary",
        "headline": "saas_churn_study",
    },
}


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    """Export the inputs to CSV with pandas, writing integer columns with nulls as floats (2.0)."""
    export_dir = tmp_path_factory.mktemp("csv")
    for name in STUDY_INPUTS:
        pdf = run_sql(small_dir, f"FROM {name}").df()
        nullable_int_cols = pdf.select_dtypes("Int64").columns
        pdf.astype(dict.fromkeys(nullable_int_cols, float)).to_csv(
            export_dir / f"{name}.csv", index=False
        )
    return str(export_dir)


@pytest.mark.parametrize("study", REPORTS)
def test_rerun_from_csv_overwrites_every_report(
    spark, awkward_dir, csv_dir, small_dir, tmp_path, study
):
    JOBS[study](spark, awkward_dir, str(tmp_path))
    first_run_files = set(tmp_path.rglob("part-*"))
    JOBS[study](spark, csv_dir, str(tmp_path))

    assert not first_run_files & set(tmp_path.rglob("part-*"))
    assert read_report(tmp_path / "quality_log")
    for report, job in REPORTS[study].items():
        expected = run_sql(small_dir, get_reference_sql(job))
        types = dict(zip(expected.columns, map(str, expected.types)))
        actual = run_sql(
            small_dir, f"FROM read_csv('{tmp_path / report}/*.csv', types = {types})"
        )
        assert_same_rows(actual.fetchall(), expected.fetchall())


def test_cli_writes_sorted_reports_and_text_summary(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "saas_churn_study",
            small_dir,
            f"--output-dir={tmp_path}",
            "--until=2024-06-30",
        ]
    )
    assert "current_mrr" in capsys.readouterr().out
    assert read_report(tmp_path / "monthly_trend")[-1]["month"] == "2024-06-30"
    ranks = [int(row["ltv_rank"]) for row in read_report(tmp_path / "lifetime_value")]
    assert ranks == list(range(1, len(ranks) + 1))
    (headline,) = read_report(tmp_path / "headline")
    summary = "".join(part.read_text() for part in (tmp_path / "summary").glob("*.txt"))
    assert f"latest month: £{float(headline['current_mrr']):,.0f}\n" in summary
    top_plan = read_report(tmp_path / "lifetime_value")[0]
    assert (
        f"values: {top_plan['plan']} £{float(top_plan['estimated_ltv']):,.0f}\n"
        in summary
    )
    for result in read_report(tmp_path / "churn_welch_tests"):
        is_listed = f"differ in: {result['variable']} (p = " in summary
        assert is_listed == (result["significant"] == "true")


def test_cli_writes_result_as_parquet_for_job_without_outputs(
    spark, small_dir, tmp_path
):
    cli.main(
        [
            "customer_exact_sample",
            small_dir,
            "--size",
            "7",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "customer_exact_sample")).count() == 7


def test_help_and_documentation_list_every_job():
    documentation = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    help_text = cli.build_parser().format_help()
    assert all(job in help_text and f"`{job}`" in documentation for job in JOBS)
