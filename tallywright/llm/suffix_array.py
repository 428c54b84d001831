"""Generalized suffix array over symbol sequences, built by prefix doubling on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywright.llm.groups import SaltedGroups, without_tiny_tasks
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.operators.reshape import aggregate

_SUFFIXES_PER_TASK = 500_000


def with_sparse_rank(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank rows by ``order_by``, which must be unique. Allowing gaps avoids a second pass."""
    return df.orderBy(*order_by).withColumn(rank_col, F.monotonically_increasing_id())


@dataclass(frozen=True)
class SuffixArray:
    """The suffixes of all sequences, ranked by their first 1, 2, 4, ... symbols.

    In ``levels[k]``, suffixes with equal ``rank`` form an interval of the array whose longest
    common prefix (LCP) has at least ``2**k`` symbols. Fully ranked sequences are excluded from
    later levels, so a few long sequences do not force all the others to be reprocessed.
    """

    levels: tuple[DataFrame, ...]
    longest: int
    tasks: int

    @classmethod
    def build(cls, symbols: DataFrame) -> SuffixArray:
        """Build the suffix array from a materialized DataFrame with one row per symbol.

        Expects the columns ``position`` (unique, and consecutive within a sequence), ``remaining``
        (symbols left in the sequence, including the current one), ``rank`` (the symbol) and
        ``weight`` (a value to sum over each match).
        """
        max_length, n_suffixes = symbols.selectExpr(
            "zeroifnull(max(remaining))", "count(*)"
        ).first()
        n_tasks = n_suffixes // _SUFFIXES_PER_TASK

        def checkpoint_level(level: DataFrame, span: int) -> DataFrame:
            return checkpoint_to_parquet(
                without_tiny_tasks(_with_rank_at_offset(level, span), n_tasks)
            )

        levels = [checkpoint_level(symbols, 1)]
        while (span := 1 << (len(levels) - 1)) < max_length:
            active_suffixes = levels[-1].where(F.col("length") > span)
            pairs = SaltedGroups(
                active_suffixes, ["rank", "next_rank"], spread_by=["position"]
            )
            ranked = pairs.attach(
                with_sparse_rank(pairs.agg(), ["rank", "next_rank"], "pair_rank")
            )
            level = ranked.selectExpr(
                "position",
                "remaining",
                "pair_rank AS rank",
                "weight + next_weight AS weight",
            )
            # No later level is built from the last one.
            levels.append(
                checkpoint_level(level, 2 * span) if 2 * span <= max_length else level
            )
        return cls(tuple(levels), max_length, n_tasks)

    def sort_keys(self) -> DataFrame:
        """Return ``position`` and ``ranks``, a key that sorts the suffixes lexicographically."""
        level_ranks = [
            level.select(
                "position", F.struct(F.lit(level_index), "rank").alias("entry")
            )
            for level_index, level in enumerate(self.levels)
        ]
        ranks = F.sort_array(F.collect_list("entry"))["rank"]
        return aggregate(
            reduce(DataFrame.union, level_ranks), ["position"], ranks=ranks
        )

    def longest_earlier_matches(self) -> DataFrame:
        """Find the longest prefix of each suffix that also occurs at an earlier position.

        Returns ``position``, ``matched`` and ``weight``. The match length is the depth of the
        innermost LCP interval containing both the suffix and one at a smaller position, found for
        all suffixes at once by binary search over the levels. Suffixes that start with a previously
        unseen symbol are excluded.
        """
        state = None
        for level_index in reversed(range(max(self.longest.bit_length(), 1))):
            level = self.levels[level_index]
            span = 1 << level_index
            new_suffixes = level.where(
                F.col("remaining").between(span, 2 * span - 1)
            ).selectExpr(
                "position",
                "remaining",
                "0 AS matched",
                "0L AS weight",
                "-1L AS earliest",
            )
            refined = _refine_intervals(
                state.union(new_suffixes) if state else new_suffixes, level, span
            )
            state = checkpoint_to_parquet(without_tiny_tasks(refined, self.tasks))
        matches = state.where("matched > 0 AND earliest <> position")
        return matches.select("position", "matched", "weight")


def _with_rank_at_offset(level: DataFrame, span: int) -> DataFrame:
    """Add the sequence length, and the rank and weight ``span`` positions ahead."""
    window = Window.partitionBy(F.col("position") + F.col("remaining")).orderBy(
        "position"
    )
    return level.withColumns(
        {
            "length": F.first("remaining").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_rank": F.lead("rank", span, -1).over(window),
            "next_weight": F.lead("weight", span, 0).over(window),
        }
    )


def _refine_intervals(state: DataFrame, level: DataFrame, span: int) -> DataFrame:
    """Split each LCP interval into child intervals by the next ``span`` symbols.

    An interval is keyed by its depth ``matched`` and its ``earliest`` position. Suffixes move into
    their child interval, except for each child's earliest suffix, which keeps searching in the
    parent and is copied into the child so that later suffixes can match against it.
    """
    lookahead = level.where(F.col("remaining") >= span).selectExpr(
        "position AS ahead", "rank AS rank_ahead", "weight AS weight_ahead"
    )
    can_extend = F.col("remaining") - F.col("matched") >= span
    extended = state.where(can_extend).join(
        lookahead, F.expr("position + matched = ahead")
    )
    children = SaltedGroups(
        extended, ["earliest", "matched", "rank_ahead"], spread_by=["position"]
    )
    with_bounds = children.attach(
        children.agg(lowest=F.min("position"), highest=F.max("position"))
    )

    parent_state = F.struct(*state.columns)
    child_state = F.struct(
        "position",
        "remaining",
        (F.col("matched") + span).alias("matched"),
        (F.col("weight") + F.col("weight_ahead")).alias("weight"),
        F.col("lowest").alias("earliest"),
    )
    next_states = (
        F.when(F.expr("position > lowest"), F.array(child_state))
        .when(F.expr("position < highest"), F.array(parent_state, child_state))
        .otherwise(F.array(parent_state))
    )
    return with_bounds.select(F.inline(next_states)).union(state.where(~can_extend))
