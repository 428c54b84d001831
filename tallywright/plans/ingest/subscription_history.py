"""Type 2 slowly changing dimension (SCD) of each account's plan, MRR and churn date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.operators.duplicates import latest_per_key
from tallywright.operators.joins import Lookup
from tallywright.operators.upserts import KeyedTable
from tallywright.operators.windows import Windowed
from tallywright.sources import filesystem
from tallywright.sources.checkpoints import stage

_STATE = "struct(plan, mrr, churn_date)"
_STATE_TYPE = "struct<plan: string, mrr: double, churn_date: date>"
# Deletes have a null state, and initial snapshot rows have a null time.
_CHANGES_SCHEMA = f"at struct<customer_id: string, time: timestamp>, update_id long, state {_STATE_TYPE}"
# A version invalidated by a late-arriving change has a null period.
_VERSIONS_SCHEMA = (
    "id struct<customer_id: string, version: int>, revision int, "
    f"period struct<valid_from: timestamp, valid_to: timestamp, state: {_STATE_TYPE}>"
)


class SubscriptionHistory:
    """Versioned validity periods for each account's state, backed by a change log.

    A late-arriving change can split or merge earlier periods, so each batch rebuilds the affected
    accounts and upserts the versions that differ. The change log is written last: after a failure
    the changes still count as new, and the batch can safely be retried.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        changes_path, versions_path = (
            filesystem.join(base_dir, name) for name in ("log", "periods")
        )
        self._changes = KeyedTable(
            spark, changes_path, _CHANGES_SCHEMA, key="at", version=["update_id"]
        )
        self._versions = KeyedTable(
            spark, versions_path, _VERSIONS_SCHEMA, key="id", version=["revision"]
        )

    def initialize(self, subscriptions: DataFrame) -> None:
        """Seed the history from a snapshot with one row per account, unless already initialized."""
        accounts = subscriptions.selectExpr(
            "customer_id", f"{_STATE} AS state"
        ).distinct()
        initial_states = accounts.withColumn("time", F.lit(None).cast("timestamp"))
        self._versions.initialize(
            initial_states.selectExpr(
                "struct(customer_id, 1 AS version) AS id",
                "0 AS revision",
                "struct(time AS valid_from, time AS valid_to, state) AS period",
            )
        )
        self._changes.initialize(
            initial_states.selectExpr(
                "struct(customer_id, time) AS at", "0L AS update_id", "state"
            )
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge changes, including late arrivals. Skip the write if all were already applied."""
        new_changes = self._changes.news_among(
            updates.selectExpr(
                "struct(customer_id, changed_at AS time) AS at",
                "update_id",
                f"IF(change_type = 'delete', NULL, {_STATE}) AS state",
            )
        )
        if new_changes.isEmpty():
            return
        affected_accounts = Lookup(
            new_changes.select("at.customer_id").distinct(), ["customer_id"]
        )

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            df = table.read().withColumn("customer_id", F.col(table.key)["customer_id"])
            return affected_accounts.attach_to(df, "inner", read_once=True).drop(
                "customer_id"
            )

        changes = read_affected_rows(self._changes).union(new_changes)
        rebuilt = _build_validity_periods(latest_per_key(changes, "at", ["update_id"]))
        stored = read_affected_rows(self._versions).withColumnRenamed(
            "period", "before"
        )
        changed_versions = rebuilt.join(stored, "id", "full").where(
            "period IS DISTINCT FROM before"
        )
        self._versions.upsert(
            stage(changed_versions.withColumn("revision", F.zeroifnull("revision") + 1))
        )
        self._changes.upsert(new_changes)

    def periods(self) -> DataFrame:
        """Return account versions, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
        valid_versions = self._versions.read().where("period IS NOT NULL")
        return valid_versions.select(
            "id.*", "period.valid_from", "period.valid_to", "period.state.*"
        )


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    flattened = changes.select("at.*", "state")
    transitions = _with_adjacent_value(flattened, "state", -1).where(
        "state IS DISTINCT FROM neighbour"
    )
    has_state = F.isnotnull("state")
    periods = _with_adjacent_value(
        transitions.select(flattened.columns), "time", 1, version=has_state.cast("int")
    )
    return periods.where(has_state).selectExpr(
        "struct(customer_id, int(version) AS version) AS id",
        "struct(time AS valid_from, neighbour AS valid_to, state) AS period",
    )


def _with_adjacent_value(
    changes: DataFrame, column: str, offset: int, **running_totals: Column
) -> DataFrame:
    """Emulate ``lag`` or ``lead`` with a self-join on row number to avoid skew from hot keys."""
    by_account = Windowed.over(changes, ["customer_id"])
    numbered = by_account.with_running_totals(
        ["time"], place=F.lit(1), **running_totals
    ).frame
    shifted = numbered.selectExpr(
        "customer_id", f"place - {offset} AS place", f"{column} AS neighbour"
    )
    return numbered.join(shifted, ["customer_id", "place"], "left")
