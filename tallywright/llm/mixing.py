"""Sample a corpus to match target token shares along multiple dimensions.

Documents are grouped into cells, one per combination of source, language, topic and so on.
Iterative proportional fitting (raking) rescales the cells' sampling probabilities to each margin in
turn until they converge. Fitting runs on DataFrames, so dimensions can have any cardinality.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    unique_column_name,
    with_struct_fields,
)
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed

_RANDOM_BITS = 53
# Weight of a fully sampled cell, large enough that other margins cannot scale it below 1.
_FIXED_POINT_SCALE = 1e12


@dataclass(frozen=True, eq=False)
class Margin:
    """A dimension and the target share of sampled tokens for each of its values.

    ``shares`` maps values to relative weights; unlisted values get zero weight. If it is omitted,
    a value's weight is its token count raised to ``exponent``: 1 preserves the input distribution
    and 0 makes it uniform. Null is treated as a regular value.
    """

    value: Column
    shares: Mapping[object, float] | None = None
    exponent: float = 1.0

    def stated_weight(self) -> Column:
        """Return the configured weight for each row's value, or null if ``shares`` is not set."""
        if self.shares is None:
            return F.lit(None).cast("double")
        if min(self.shares.values(), default=0) < 0:
            raise ValueError("Shares must not be negative")
        cases = [
            F.when(self.value.eqNullSafe(v), float(w)) for v, w in self.shares.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


def vocabulary_topic(text: Column, topics: int = 8) -> Column:
    """Derive a coarse topic id for unlabelled corpora, or null if the text has no long words.

    Long words are hashed into ``topics`` buckets and each text is assigned its most frequent
    bucket, so texts with similar vocabulary are grouped together. Ties go to the lowest bucket
    index.
    """

    def get_most_frequent_topic(buckets: Column) -> Column:
        mismatches = F.array(
            *(F.size(F.array_remove(buckets, topic)) for topic in range(topics))
        )
        mode = let(
            mismatches, lambda counts: F.array_position(counts, F.array_min(counts)) - 1
        )
        return F.when(F.size(buckets) > 0, mode.cast("int"))

    long_words = extract_matches(text, r"\p{L}{8,}")
    return let(
        F.transform(long_words, lambda word: F.pmod(F.hash(word), F.lit(topics))),
        get_most_frequent_topic,
    )


@dataclass(frozen=True, eq=False)
class Mixture:
    """Sampling configuration: the target margins and the fraction of all tokens to sample.

    Token counts default to word counts unless ``tokens`` is set. Fitting converges when every
    value's expected token count is within a relative ``tolerance`` of its target.
    """

    margins: Sequence[Margin]
    keep_share: float = 0.5
    tokens: Column | None = None
    seed: int = 0
    tolerance: float = 0.005
    max_sweeps: int = 100


def with_mixture_sampling(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``n_tokens``, the calibrated ``probability`` and a ``sampled`` flag to every row.

    The sample meets every margin in expectation. Sampling is without replacement: a value with too
    few tokens for its target is fully sampled, and the shortfall is redistributed to the other
    values. If margins conflict, the last takes precedence and a warning reports the error.

    Null or empty texts have no tokens and are sampled with their cell's probability. Sampling
    hashes the seed, id and full text, so it is deterministic across runs and duplicate rows, and
    null ids are allowed. Empty input returns an empty result.
    """
    result_col = unique_column_name(docs, "outcome")
    return with_struct_fields(
        _with_sampling_result(docs, result_col, mixture), F.col(result_col)
    ).drop(result_col)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows sampled by ``with_mixture_sampling``, with only the input columns."""
    result_col = unique_column_name(docs, "outcome")
    return (
        _with_sampling_result(docs, result_col, mixture)
        .where(F.col(result_col)["sampled"])
        .drop(result_col)
    )


def _with_sampling_result(
    docs: DataFrame, result_col: str, mixture: Mixture
) -> DataFrame:
    """Scan the texts once, fit a probability per cell, and add the sampling result as a struct."""
    keys = [f"cell_{i}" for i in range(len(mixture.margins))]
    weight_cols = [f"stated_{i}" for i in range(len(mixture.margins))]
    n_words = count_matches(F.col("text"), WORD_PATTERN)
    random_bits = F.xxhash64(F.lit(mixture.seed), "doc_id", "text")
    keyed_docs = checkpoint_to_parquet(
        docs.select(
            F.struct("*").alias("row"),
            *(
                F.xxhash64(margin.value).alias(key)
                for key, margin in zip(keys, mixture.margins)
            ),
            *(
                margin.stated_weight().alias(name)
                for name, margin in zip(weight_cols, mixture.margins)
            ),
            F.zeroifnull(n_words if mixture.tokens is None else mixture.tokens).alias(
                "n_tokens"
            ),
            (
                F.shiftrightunsigned(random_bits, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
            ).alias("draw"),
        )
    )

    cells = checkpoint_to_parquet(
        aggregate(keyed_docs, [*keys, *weight_cols], tokens=F.sum("n_tokens"))
    )
    token_budget = mixture.keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    steps = [
        _RakingStep.towards(cells, *args, token_budget)
        for args in zip(keys, weight_cols, mixture.margins)
    ]
    fitted = _fit_margins(cells, steps, mixture)
    probabilities = Lookup(
        fitted.selectExpr(*keys, "least(weight, 1) AS probability"), keys
    )

    result = F.struct(
        "n_tokens", "probability", F.expr("draw < probability").alias("sampled")
    )
    return probabilities.attach_to(keyed_docs).select("row.*", result.alias(result_col))


@dataclass(frozen=True, eq=False)
class _RakingStep:
    """The raking update for one margin. Expressions reference a cell and its value's ``supply``."""

    key: str
    target: Column
    is_unwanted: Column

    @classmethod
    def towards(
        cls,
        cells: DataFrame,
        key: str,
        weight_col: str,
        margin: Margin,
        token_budget: float,
    ) -> _RakingStep:
        """Allocate the token budget, capping values at their supply and redistributing the rest."""
        supply = F.col("supply")
        share = F.coalesce(weight_col, supply**margin.exponent)
        token_totals = aggregate(cells, [key, weight_col], supply=F.sum("tokens"))
        values = token_totals.withColumn("share", share).where("supply * share > 0")
        scale, next_cap_scale = 0.0, -1.0
        while next_cap_scale is not None and next_cap_scale < scale:
            is_uncapped = f"supply / share > {scale!r}D"
            capped_tokens, uncapped_shares, next_cap_scale = values.selectExpr(
                f"zeroifnull(sum(supply) FILTER (WHERE NOT {is_uncapped}))",
                f"sum(share) FILTER (WHERE {is_uncapped})",
                f"min(supply / share) FILTER (WHERE {is_uncapped})",
            ).first()
            scale = (
                (token_budget - capped_tokens) / uncapped_shares
                if uncapped_shares
                else scale
            )
        return cls(key, F.least(share * scale, supply), F.col(weight_col) == 0)

    def apply(self, cells: Windowed) -> Windowed:
        """Rescale cells to their targets, tracking the max pre-scaling error in ``miss``."""
        totals = {
            "supply": F.sum("tokens"),
            "expected": F.expr("sum(tokens * least(weight, 1))"),
        }
        supply, expected = map(F.col, totals)
        ratio = (
            F.when(self.is_unwanted, 0.0)
            .when(expected == 0, 1.0)
            .when(self.target >= supply, _FIXED_POINT_SCALE)
            .otherwise(self.target / expected)
        )
        updates = {
            "weight": F.least(F.col("weight") * ratio, F.lit(_FIXED_POINT_SCALE)),
            "miss": F.greatest("miss", F.abs(F.try_divide(expected, self.target) - 1)),
        }
        with_totals = cells.with_group_values(self.key, **totals).frame
        return replace(cells, frame=with_totals.withColumns(updates).drop(*totals))


def _fit_margins(
    cells: DataFrame, steps: list[_RakingStep], mixture: Mixture
) -> DataFrame:
    """Run up to ``max_sweeps`` raking passes, until the fit converges or the error plateaus."""
    fitted = Windowed.over(cells.withColumn("weight", F.lit(float(mixture.keep_share))))
    error = math.inf
    for _ in range(mixture.max_sweeps):
        fitted = _run_raking_pass(fitted, steps)
        prev_error = error
        error = fitted.frame.selectExpr("zeroifnull(max(miss))").first()[0]
        if error <= mixture.tolerance:
            return fitted.frame
        if math.isclose(error, prev_error, rel_tol=mixture.tolerance):
            break
    warnings.warn(
        f"The targets cannot all be met; one is missed by {error:.1%}", stacklevel=4
    )
    return fitted.frame


def _run_raking_pass(cells: Windowed, steps: list[_RakingStep]) -> Windowed:
    """Apply each raking step once. Input known to be small is coalesced to avoid shuffles."""
    initial = cells.frame.coalesce(1) if cells.groups_are_small else cells.frame
    cells = replace(cells, frame=initial.withColumn("miss", F.lit(0.0)))
    for step in steps:
        cells = step.apply(cells)
    return replace(cells, frame=checkpoint_to_parquet(cells.frame))
