"""Test that streams and incremental loads produce the same result regardless of batching or failures."""

import os
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywright.catalog import JOBS
from tallywright.operators.upserts import KeyedTable
from tallywright.plans.ingest import jobs as ingest_jobs
from tallywright.plans.ingest.landing import TableFeed
from tallywright.plans.ingest.order_store import OrderStore
from tallywright.plans.ingest.subscription_history import SubscriptionHistory
from tallywright.plans.ingest.subscription_store import SubscriptionStore
from tallywright.sources import schemas
from tallywright.sources.batches import BatchedTable
from tallywright.sources.tables import read_table, stream_table
from tallywright.streaming import marketing, replacements, shop, subscriptions
from tallywright.streaming.jobs import stream_ab_monitor
from tallywright.streaming.live_table import STATE_STORE_SETTINGS
from tests.awkward_inputs import awkward_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    rows_shuffled,
    get_reference_sql,
)


def monthly_revenue(rows, static, folder):
    shop.prepare_price_rules(static(schemas.ORDERS), folder)
    return shop.monthly_revenue(rows, folder)


# Job name -> (streaming source table, live table factory). The factory's `static` argument reads static inputs.
STREAMS = {
    "stream_order_intake": (
        schemas.ORDERS,
        lambda rows, static, folder: shop.order_intake(
            rows, static(schemas.CUSTOMERS), folder
        ),
    ),
    "stream_monthly_revenue": (schemas.ORDERS, monthly_revenue),
    "stream_customer_activity": (
        schemas.ORDERS,
        lambda rows, static, folder: shop.customer_activity(rows, folder),
    ),
    "stream_channel_roi": (
        schemas.CAMPAIGN_DAYS,
        lambda rows, static, folder: marketing.weekly_channel_returns(rows, folder),
    ),
    "stream_ab_monitor": (
        schemas.EXPERIMENT,
        lambda rows, static, folder: marketing.experiment_monitor(rows, folder),
    ),
    "stream_mrr_by_plan": (
        schemas.SUBSCRIPTION_UPDATES,
        lambda rows, static, folder: subscriptions.mrr_by_plan(
            rows, static(schemas.SUBSCRIPTIONS), folder
        ),
    ),
}


@contextmanager
def stopping_after(writes):
    """Simulate an application failure after `writes` batch writes complete, and assert that it is raised."""
    original_write = BatchedTable.write
    completed_writes = []

    def write_then_fail(*args):
        original_write(*args)
        completed_writes.append(args)
        if len(completed_writes) == writes:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchedTable, "write", write_then_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="for the test"
        ):
            yield


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_after_mid_batch_failure(spark, awkward_dir, tmp_path, job):
    table, build_live_table = STREAMS[job]
    rows = awkward_rows(table)

    def restart():
        stream_df = stream_table(spark, str(tmp_path), table, files_per_batch=1)
        return build_live_table(
            stream_df,
            lambda t: read_table(spark, awkward_dir, t),
            str(tmp_path / "live"),
        )

    append_parquet_file(tmp_path, table, rows[0::3])
    assert restart().catch_up().count() > 0

    append_parquet_file(tmp_path, table, rows[1::3])
    append_parquet_file(tmp_path, table, rows[2::3])
    live_table = restart()
    with stopping_after(2 if job == "stream_order_intake" else 1):
        live_table.catch_up()
    assert_matches_sql(restart().catch_up(), awkward_dir, get_reference_sql(job))
    assert_matches_sql(restart().catch_up(), awkward_dir, get_reference_sql(job))


def test_first_customer_batch_recovers_from_failure_and_is_read_without_shuffle(
    spark, tmp_path
):
    job = "stream_customer_activity"
    rows = awkward_rows(schemas.ORDERS)

    def run_job():
        return JOBS[job](spark, str(tmp_path), str(tmp_path / "out"))

    append_parquet_file(tmp_path, schemas.ORDERS, rows[::2])
    with stopping_after(1):
        run_job()
    result_df = run_job()
    with rows_shuffled(spark) as shuffle_row_counts:
        assert_matches_sql(result_df, tmp_path, get_reference_sql(job))
    assert sum(shuffle_row_counts) == 0

    append_parquet_file(tmp_path, schemas.ORDERS, rows)
    assert_matches_sql(run_job(), tmp_path, get_reference_sql(job))


def test_running_stream_publishes_after_each_batch(spark, tmp_path):
    append_parquet_file(
        tmp_path, schemas.EXPERIMENT, [("u1", "control", 1, None, None)]
    )
    users_df = stream_table(spark, str(tmp_path), schemas.EXPERIMENT)
    monitor = marketing.experiment_monitor(users_df, str(tmp_path / "live"))
    query = monitor.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert monitor.read().first()[:5] == (1, 1, 0, 0, 0.0)
        append_parquet_file(
            tmp_path, schemas.EXPERIMENT, [("u2", "treatment", 0, None, None)]
        )
        query.processAllAvailable()
        assert monitor.read().first()[:5] == (1, 1, 1, 0, 0.5)
    finally:
        query.stop()
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None] * len(
        STATE_STORE_SETTINGS
    )


def test_account_state_is_bucketed_and_restored_after_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replacements, "_MIN_BUCKETS", 1, raising=False)
    table = schemas.SUBSCRIPTION_UPDATES

    def run_stream(num_accounts, changes):
        rows = []
        for day, change_type, customer_id in changes:
            record = {
                "update_id": day,
                "changed_at": datetime(2025, 1, day),
                "change_type": change_type,
            }
            record |= {"customer_id": customer_id, "plan": "Pro", "mrr": float(day)}
            rows.append([record.get(name) for name in table.columns])
        append_parquet_file(tmp_path, table, rows)
        initial_df = spark.range(num_accounts).selectExpr(
            "string(id) AS customer_id",
            "'Basic' AS plan",
            "date(NULL) AS churn_date",
            "1D AS mrr",
        )
        updates_df = stream_table(spark, str(tmp_path), table)
        live_table = subscriptions.mrr_by_plan(
            updates_df, initial_df, str(tmp_path / "live")
        )
        query = live_table.start()
        query.awaitTermination()
        return live_table.read(), query.lastProgress.stateOperators[0].numRowsUpdated

    mrr_df, state_rows_updated = run_stream(
        2560, [(5, "update", "1"), (6, "delete", "2")]
    )
    assert_same_rows(mrr_df, [("Basic", 2558, 0, 2558.0), ("Pro", 1, 0, 5.0)])
    assert state_rows_updated == 10

    late_or_duplicate_changes = [
        (3, "update", "1"),
        (4, "update", "2"),
        (5, "update", "1"),
    ]
    mrr_df, state_rows_updated = run_stream(
        9000, [*late_or_duplicate_changes, (7, "update", "3")]
    )
    assert_same_rows(mrr_df, [("Basic", 2557, 0, 2557.0), ("Pro", 2, 0, 12.0)])
    assert state_rows_updated == 1


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    job_dirs = str(tmp_path), str(tmp_path / "out")
    append_parquet_file(
        tmp_path, schemas.EXPERIMENT, [("u1", "control", 1, None, None)]
    )
    stream_ab_monitor(spark, *job_dirs)
    backdated_file = append_parquet_file(
        tmp_path, schemas.EXPERIMENT, [("u2", "control", 0, None, None)]
    )
    os.utime(backdated_file, (1e9, 1e9))
    assert stream_ab_monitor(spark, *job_dirs).first().n1 == 2


@pytest.mark.parametrize("writes", [1, 2, 4, 5, 6])
def test_order_load_resumes_after_failure_between_writes(
    spark, awkward_dir, tmp_path, writes
):
    with stopping_after(writes):
        ingest_jobs.orders_incremental_load(spark, awkward_dir, str(tmp_path))
    result_df = ingest_jobs.orders_incremental_load(
        spark, awkward_dir, str(tmp_path), runs=1
    )
    assert_matches_sql(
        result_df, awkward_dir, get_reference_sql("orders_incremental_load")
    )


def test_order_files_load_exactly_once_in_any_order(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, schemas.EXPORT_LINES).where(
        "feed = 'orders'"
    )
    store = OrderStore(spark, str(tmp_path))
    store.initialize(read_table(spark, awkward_dir, schemas.ORDERS))
    for batch_df in (lines_df.where("file_name = 'no_header.csv'"), lines_df, lines_df):
        store.load(TableFeed(batch_df))

    assert_matches_sql(
        store.monthly_counts(),
        awkward_dir,
        get_reference_sql("orders_incremental_load"),
    )
    file_columns = ["file_name", "export_date"]
    assert_same_rows(
        store.loaded_files().select(file_columns),
        lines_df.select(file_columns).distinct().collect(),
    )
    valid_df = ingest_jobs.orders_csv_ingest(spark, awkward_dir)
    malformed_df = lines_df.where("line_no > 1 AND line <> ''").join(
        valid_df, "line_id", "anti"
    )
    line_columns = ["file_name", "line_no", "line"]
    assert_same_rows(
        store.quarantine().select(line_columns),
        malformed_df.select(line_columns).collect(),
    )


@pytest.mark.parametrize("source", ["folder", "table"])
def test_loading_truncated_then_complete_file_matches_fresh_load(
    spark, tmp_path, source
):
    # The malformed lines are synthetic test data.
    all_lines = [
        "header",
        "o1,,2025-01-02,Pets,1,1,0",
        "broken",
        "o2,,2025-02-03,Pets,1,2,0",
        "too",
    ]
    for delivery, lines in enumerate([[*all_lines[:3], "o2,,2025-0"], all_lines]):
        input_dir = tmp_path / str(delivery)
        append_parquet_file(input_dir, schemas.ORDERS, [])
        if source == "folder":
            (input_dir / "landing").mkdir()
            (input_dir / "landing" / "orders.csv").write_text("\n".join(lines))
        else:
            file_metadata = "orders", "orders.csv", date(2025, 3, 1)
            append_parquet_file(
                input_dir,
                schemas.EXPORT_LINES,
                [(n, *file_metadata, n, line) for n, line in enumerate(lines, 1)],
            )
        counts_df = ingest_jobs.orders_incremental_load(
            spark, str(input_dir), str(tmp_path)
        )
    assert_same_rows(
        counts_df, [(date(2025, 1, 1), 1, 1, 1, 1), (date(2025, 2, 1), 1, 1, 1, 2)]
    )
    quarantine_df = OrderStore(spark, str(tmp_path / "order_store")).quarantine()
    assert_same_rows(
        quarantine_df.select("line_no", "line"), [(3, "broken"), (5, "too")]
    )


@pytest.mark.parametrize("job", ["subscriptions_upsert", "subscription_history"])
def test_rerun_with_same_changes_writes_no_files(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        get_reference_sql(job),
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_history_applies_late_changes_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    updates_df = read_table(spark, awkward_dir, schemas.SUBSCRIPTION_UPDATES)
    late_updates_df = updates_df.where("month(changed_at) = 1 OR update_id % 2 = 1")
    history = SubscriptionHistory(spark, str(tmp_path))
    history.initialize(read_table(spark, awkward_dir, schemas.SUBSCRIPTIONS))
    history.apply(updates_df.subtract(late_updates_df))
    with stopping_after(1):
        history.apply(late_updates_df)
    history.apply(late_updates_df)
    assert_matches_sql(
        history.periods(), awkward_dir, get_reference_sql("subscription_history")
    )


@pytest.mark.parametrize(
    "job, measure",
    [
        ("stream_order_intake", "quantity"),
        ("stream_monthly_revenue", "units"),
        ("stream_customer_activity", "units"),
        ("stream_channel_roi", "total_conversions"),
    ],
)
def test_signed_zeros_are_deduplicated_across_batches(spark, tmp_path, job, measure):
    append_parquet_file(tmp_path, schemas.CUSTOMERS, [])
    for zeros in ([0.0], [-0.0, 0.0]):
        day = date(2024, 1, 1)
        append_parquet_file(
            tmp_path,
            schemas.ORDERS,
            [("o", "c", day, "Pets", 5.0, 1, zero) for zero in zeros],
        )
        append_parquet_file(
            tmp_path,
            schemas.CAMPAIGN_DAYS,
            [(1, day, "Mail", zero, 1, 1, 1, 5.0) for zero in zeros],
        )
        result_df = JOBS[job](spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df.select(measure), [(1,)])


def test_price_outlier_bounds_change_only_when_refreshed(spark, tmp_path):
    def compute_revenue(**options):
        job = JOBS["stream_monthly_revenue"]
        return (
            job(spark, str(tmp_path), str(tmp_path / "out"), **options).first().revenue
        )

    def make_sales(price, count):
        return [
            (f"o{n}", None, date(2024, 1, 1), "Pets", price, 1, None)
            for n in range(count)
        ]

    append_parquet_file(tmp_path, schemas.ORDERS, make_sales(10.0, 2))
    assert compute_revenue() == 20
    append_parquet_file(tmp_path, schemas.ORDERS, make_sales(50.0, 3))
    assert compute_revenue() == 50
    assert compute_revenue(refresh_fences=True) == 170


def test_subscription_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    updates_df = read_table(spark, awkward_dir, schemas.SUBSCRIPTION_UPDATES)
    store = SubscriptionStore(spark, str(tmp_path))
    store.initialize(read_table(spark, awkward_dir, schemas.SUBSCRIPTIONS))
    for month in (3, 1, 2, 1):
        store.apply(updates_df.where(F.month("changed_at") == month))
    assert_matches_sql(
        store.accounts(), awkward_dir, get_reference_sql("subscriptions_upsert")
    )


def test_keyed_table_compacts_by_size_and_expires_superseded_batches(spark, tmp_path):
    def make_df(count, version):
        return spark.range(0, count, 1, 1).selectExpr(
            "md5(string(id)) AS k", f"{version} AS v"
        )

    def list_batch_ids(subdir):
        return sorted(
            int(folder.name.split("=")[1]) for folder in (tmp_path / subdir).iterdir()
        )

    table = KeyedTable(spark, str(tmp_path), "k string, v int", "k", ["v"])
    table.initialize(make_df(5000, -1))
    for batch_id in (0, 1, 1, 2):
        table.upsert(make_df(1, batch_id), batch_id)
    assert (list_batch_ids("snapshots"), list_batch_ids("changes")) == ([-1], [0, 1, 2])
    for batch_id in (3, 4, 4, 5, 6):
        table.upsert(make_df(3000, batch_id), batch_id)
    assert (list_batch_ids("snapshots"), list_batch_ids("changes")) == ([4, 6], [5, 6])
    table.upsert(make_df(1, 7))
    assert_same_rows(table.read().groupBy("v").count(), [(-1, 2000), (6, 2999), (7, 1)])
    assert_same_rows(table.read(keys=make_df(2, 0)).select("v"), [(6,), (7,)])


@pytest.mark.parametrize(
    "first", [[], [(None, 0), *((str(n), 0) for n in range(2000))]]
)
def test_keyed_table_uses_last_retry_of_first_batch_as_base_snapshot(
    spark, frame, tmp_path, first
):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, "k", ["v"])
    for attempt_rows in ([("lost", 0)], first):
        table.upsert(frame(schema, attempt_rows), 0)
    assert_same_rows(table.read(), first)
    table.upsert(frame(schema, [("1", 1)]))
    assert_same_rows(table.read(), (dict(first) | {"1": 1}).items())
    assert [folder.name for folder in (tmp_path / "snapshots").iterdir()] == ["batch=0"]


def test_only_versions_from_current_run_are_expired(spark, frame, tmp_path):
    BatchedTable(spark, str(tmp_path), "x int").write_version(frame("x int", []), 0)
    reopened_table = BatchedTable(spark, str(tmp_path), "x int")
    for batch_id in (1, 2, 3):
        reopened_table.write_version(frame("x int", []), batch_id)
    assert reopened_table.batches() == [0, 2, 3]


def test_read_ignores_batch_without_success_marker(spark, frame, tmp_path):
    table = BatchedTable(spark, str(tmp_path), "x int")
    for batch_id in (0, 1):
        table.write(frame("x int", [(batch_id,)]), batch_id)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,)])
