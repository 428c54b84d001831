"""Live monthly recurring revenue (MRR), computed from the subscription change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import MONEY_TYPE
from tallywright.operators.upserts import RunningTotals
from tallywright.sources import filesystem
from tallywright.streaming.live_table import LiveTable
from tallywright.streaming.replacements import to_changelog

# Account state, serialized as a non-null JSON string. A deleted account has no plan.
_ACCOUNT_STATE_EXPR = "to_json(struct(plan, churn_date IS NULL AS is_open, mrr))"
_ACCOUNT_STATE_SCHEMA = "plan string, is_open boolean, mrr double"
_INITIAL_VERSION = -(2**63)


def mrr_by_plan(
    updates: DataFrame, subscriptions: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain open and cancelled account counts and MRR per plan.

    The initial snapshot is loaded into the state store once. Each micro-batch then retracts the
    previous state of the changed accounts from the totals and adds their new state. Unchanged
    accounts are read only if they share a state store entry with a changed account.
    """
    plan_totals = RunningTotals(
        updates.sparkSession,
        filesystem.join(output_dir, "versions"),
        f"plan string, open_accounts long, cancelled_accounts long, mrr {MONEY_TYPE}",
        by=["plan"],
    )
    changes = updates.selectExpr(
        "customer_id",
        "unix_micros(changed_at) AS moment",
        "update_id",
        f"IF(change_type = 'delete', '{{}}', {_ACCOUNT_STATE_EXPR}) AS standing",
    )
    snapshot = subscriptions.selectExpr(
        "customer_id", f"{_INITIAL_VERSION}L", "0L", _ACCOUNT_STATE_EXPR
    )
    snapshot_stream, snapshot_count = _stage_as_stream(
        snapshot.toDF(*changes.columns), output_dir
    )
    history = changes.union(snapshot_stream)
    deltas = (
        to_changelog(
            history, "customer_id", ["moment", "update_id"], "standing", snapshot_count
        )
        .select("sign", F.from_json("standing", _ACCOUNT_STATE_SCHEMA).alias("account"))
        .where("account.plan IS NOT NULL")
        .selectExpr(
            "account.plan",
            "IF(account.is_open, sign, 0) AS open_accounts",
            "IF(account.is_open, 0, sign) AS cancelled_accounts",
            "IF(account.is_open, sign * account.mrr, 0) AS mrr",
        )
    )

    def read() -> DataFrame:
        nonempty_plans = plan_totals.read().where(
            "open_accounts + cancelled_accounts > 0"
        )
        return nonempty_plans.withColumn("mrr", F.col("mrr").cast("double"))

    return LiveTable(output_dir, deltas, "append", plan_totals.add, read)


def _stage_as_stream(df: DataFrame, output_dir: str) -> tuple[DataFrame, int]:
    """Stage ``df`` on the first run. Return a stream that emits it once, and its row count."""
    path = filesystem.join(output_dir, "starting_accounts")
    if not filesystem.is_complete(df.sparkSession, path):
        df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            path, mode="overwrite"
        )
    row_count = df.sparkSession.read.schema(df.schema).parquet(path).count()
    return df.sparkSession.readStream.schema(df.schema).parquet(path), row_count
