"""Test readers, writers and the shared checkpoint directory. All file contents are synthetic."""

import random
from datetime import date
from unittest.mock import Mock

import pytest

from tallywright.plans.ingest import jobs
from tallywright.plans.ingest.landing import open_feed, read_lines
from tallywright.sources import filesystem, schemas, workspace
from tallywright.sources.checkpoints import materialize
from tallywright.sources.csv_files import read_csv_inferred
from tallywright.sources.schemas import SchemaError
from tallywright.sources.tables import MULTI_LINE_SETTING, conform_to_schema, read_table
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    read_report,
    settings,
    tasks_run,
)


@pytest.mark.parametrize("line_breaks", [[], ["\r"], ["\n", "\r", "\r\n"]])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path, line_breaks):
    rng = random.Random(1)
    tokens = [*'",\\ \t#é😀\ufeff\u2028\0x', "null", *line_breaks]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(1500)]
    texts += ["x" * 100_000, "", None]
    ages = [None, 1e-7, 1e22, 33.0]
    rows = [
        (f"#{n}", date(2024, 2, 29), text, ages[n % 4], text)
        for n, text in enumerate(texts)
    ]
    rows.append(("", date(1, 1, 1), None, None, None))
    append_parquet_file(tmp_path, schemas.CUSTOMERS, rows)

    for _ in range(2):
        exported_df = jobs.customers_csv_export(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        exported_df, [(key, *(value or None for value in rest)) for key, *rest in rows]
    )
    csv_rows = read_report(tmp_path / "out" / "customers_export")
    assert {row["customer_id"]: row["country"] for row in csv_rows} == {
        row[0]: row[2] or "" for row in rows
    }


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "channel_performance.csv").write_bytes(
        b"channel,date,note,revenue,spend,impressions,clicks,conversions\r\n"
        b'"Mail, ""weekly""",2024-03-15,x,1e3,NaN,34.0,,2\r\n'
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), schemas.CAMPAIGN_DAYS),
        [(0, date(2024, 3, 15), 'Mail, "weekly"', None, 34, None, 2, 1000.0)],
    )


def test_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    lines = [",".join(schemas.EXPERIMENT.columns)] + [
        'u,control,1,"12"" tablet",'
    ] * 499
    lines.append('u,control,1,12" tablet,')
    (tmp_path / "ab_test.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        users_df = read_table(spark, str(tmp_path), schemas.EXPERIMENT)
        assert users_df.rdd.getNumPartitions() > 5
        assert_same_rows(users_df, [("u", "control", 1, '12" tablet', None)] * 500)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("u1,control,0.5,tv,1", "not a whole number"),
        ("u1,control,,tv,1", "converted is empty"),
        ("u1,control,1,tv,long", "FAILED_READ_FILE"),
        ("u1,control,1", "FAILED_READ_FILE"),
    ],
)
def test_malformed_csv_values_raise_instead_of_becoming_null(
    spark, tmp_path, line, complaint
):
    header = "user_id,group,converted,device,session_duration_sec"
    (tmp_path / "ab_test.csv").write_text(f"{header}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), schemas.EXPERIMENT).collect()


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "loose.csv"
    path.write_text(
        "n,gaps,p.05,stray,day,code\n1,2,True,3,2024-01-31,2024-01-31\n-2,,False,x,,\n"
    )
    df = read_csv_inferred(spark, str(path), dates=("day",))
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint double boolean string date string".split()
    first_row = (1, 2.0, True, "3", date(2024, 1, 31), "2024-01-31")
    assert_same_rows(df, [first_row, (-2, None, False, "x", None, None)])


def test_ids_beyond_64_bits_read_back_unchanged(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("id,gaps,n\n123456789012345678901,,1\n7,123456789012345678902,2\n")
    expected = [("123456789012345678901", None, 1), ("7", "123456789012345678902", 2)]
    assert_same_rows(read_csv_inferred(spark, str(path)), expected)


def test_empty_required_date_raises_with_column_name(spark, tmp_path):
    (tmp_path / "shop_orders.csv").write_text(
        ",".join(schemas.ORDERS.columns) + "\no1,,,,,,\n"
    )
    with pytest.raises(Exception, match="order_date is empty"):
        read_table(spark, str(tmp_path), schemas.ORDERS).collect()


def test_multiline_fields_require_multiline_setting(spark, tmp_path):
    header = ",".join(schemas.EXPERIMENT.columns)
    (tmp_path / "ab_test.csv").write_text(f'{header}\nu,control,1,"two\nlines",\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), schemas.EXPERIMENT).collect()
    with settings(spark, {MULTI_LINE_SETTING: "shop_orders, ab_test"}):
        assert (
            read_table(spark, str(tmp_path), schemas.EXPERIMENT).first().device
            == "two\nlines"
        )


def test_errors_identify_missing_inputs_and_schema_mismatches(spark, frame, tmp_path):
    with pytest.raises(FileNotFoundError, match="ab_test.parquet"):
        read_table(spark, str(tmp_path), schemas.EXPERIMENT)
    (tmp_path / "ab_test.csv").write_text("user_id,arm,converted\n")
    with pytest.raises(SchemaError, match="device, session_duration_sec"):
        read_table(spark, str(tmp_path), schemas.EXPERIMENT)
    invalid_df = frame(
        "user_id long, arm string, converted int, session_duration_sec float", []
    )
    with pytest.raises(
        SchemaError, match="user_id is bigint, expected string; device is absent"
    ):
        conform_to_schema(invalid_df, schemas.EXPERIMENT)


def test_every_line_is_ingested_or_rejected_with_reason(spark, awkward_dir, tmp_path):
    ingested_df = jobs.employees_csv_ingest(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        ingested_df.drop("line_id"),
        [
            ("e1", 30, "Sales", 2, 4200.0, 3, 1, None, "Yes", 2.0, 3, 3, None, 2, "No"),
            (
                "e2",
                None,
                "Legal, Risk",
                1,
                2800.0,
                0,
                0,
                4.5,
                None,
                None,
                1,
                2,
                3,
                0,
                None,
            ),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "employees_rejected_lines"))
    assert_same_rows(
        rejected_df.select("file_name", "line_no", "reason"),
        [("staff.csv", 4, "missing_job_level"), ("staff.csv", 5, "wrong_field_count")],
    )


def test_landing_file_line_numbers_are_sequential_across_partitions(spark, tmp_path):
    header = ",".join(schemas.ORDERS.columns)
    files = {
        "orders_week 1+2.csv": [
            header,
            "",
            *(f"o{n},,2025-01-02,,,," for n in range(500)),
        ],
        "staff.csv": ["name"],
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_text("\r\n".join(content))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        conform_to_schema(lines_df, schemas.EXPORT_LINES).select(
            "file_name", "line_no", "line"
        ),
        [
            (name, *line)
            for name, content in files.items()
            for line in enumerate(content, start=1)
        ],
    )
    assert jobs.orders_csv_ingest(spark, str(tmp_path)).count() == 500


def test_feed_reads_only_selected_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, count in {
        "orders_old.csv": 5000,
        "staff.csv": 5000,
        "orders_new.csv": 3,
    }.items():
        (tmp_path / "landing" / name).write_text("a line\n" * count)
    feed = open_feed(spark, str(tmp_path), "orders")
    new_files_df = feed.files().where("file_name = 'orders_new.csv'")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}), tasks_run(
        spark
    ) as tasks:
        assert feed.lines(new_files_df).count() == 3
    # Scanning either of the other files would take 35 tasks.
    assert max(tasks) < 10


def test_checkpoints_are_written_to_configured_directory(spark):
    shared_dir = workspace.get_shared_dir(spark)
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert configured_dir is None or filesystem.is_subpath(
        spark, shared_dir, configured_dir
    )
    entries_before = set(filesystem.list_names(spark, shared_dir))
    checkpointed_df = materialize(spark.range(10))
    assert len(set(filesystem.list_names(spark, shared_dir)) - entries_before) == 1
    assert checkpointed_df.count() == 10


def mock_session_without_setting(spark, master, warehouse_dir):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    return Mock(sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc)


def test_cluster_never_falls_back_to_local_checkpoint_directory(spark):
    session = mock_session_without_setting(spark, "yarn", "file:/warehouse")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_mode_falls_back_to_warehouse_directory(spark):
    session = mock_session_without_setting(spark, "local[2]", "file:/warehouse")
    workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "file:/warehouse/_checkpoints"
    )
