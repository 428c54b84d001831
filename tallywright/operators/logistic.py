"""L2-regularized logistic regression that fits one or many models in shared passes over the data.

Each model standardizes its features and minimizes summed log-loss plus ``penalty / 2`` times the
sum of squared coefficients, with the intercept unpenalized. Fitting uses Newton's method: in each
pass Spark aggregates the loss, gradient and Hessian of every model, and only those sums are
collected to the driver. Unlike MLlib's quasi-Newton estimator, this converges in about five passes,
provides standard errors, and fits all groups or folds at once. Models for small groups are each
fitted within a single task.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.operators import newton
from tallywright.operators.joins import Lookup
from tallywright.operators.scaling import Moments, collect_moments_by_group
from tallywright.sources.checkpoints import materialize, stage
from tallywright.sources.local import create_local_dataframe

MAX_ROWS_IN_ONE_TASK = 100_000
MAX_MODELS_AT_ONCE = 2000

_GROUP = "_group"
# A coefficient this small is a rounding error, whose sign must not be reported as an effect.
_NOISE = 1e-13

# Maps each model key to the groups that the model is trained on.
TrainingGroups = Mapping[Hashable, Sequence[Hashable]]


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A model on standardized features. ``weights`` holds the intercept, then the coefficients.

    Features with zero standard deviation are ignored, and missing values are imputed with the mean.
    """

    features: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    rows: int
    positives: int
    covariance: np.ndarray | None = None

    @property
    def coefficients(self) -> dict[str, float]:
        """Each feature's coefficient on the standardized scale."""
        coefs = self.weights[1:]
        return dict(
            zip(self.features, np.where(abs(coefs) < _NOISE, 0.0, coefs).tolist())
        )

    @property
    def scales(self) -> np.ndarray:
        """Each centred feature's scale factor: its inverse standard deviation, or 0 if ignored."""
        return np.array([1 / stddev if stddev else 0.0 for stddev in self.deviations])

    @property
    def strengths(self) -> dict[str, float]:
        """The absolute Wald z-statistic of each coefficient."""
        z_stats = np.abs(self.weights) / np.sqrt(np.diag(self.covariance))
        return dict(zip(self.features, z_stats[1:].tolist()))

    def log_odds(self) -> Column:
        """Build an expression that predicts log-odds from the feature columns."""
        coefs = (self.weights[1:] * self.scales).tolist()
        terms = [
            f"(coalesce(`{name}`, {mean!r}D) - ({mean!r}D)) * {coef!r}D"
            for name, mean, coef in zip(self.features, self.means.tolist(), coefs)
        ]
        return F.expr(" + ".join([f"{float(self.weights[0])!r}D", *terms]))

    def without(self, feature: str) -> LogisticModel:
        """Approximate the model without ``feature``, as a warm start for refitting."""
        i = self.features.index(feature) + 1
        weights = (
            self.weights - self.covariance[i] * self.weights[i] / self.covariance[i, i]
        )
        deviations = self.deviations.copy()
        weights[i] = deviations[i - 1] = 0.0
        return replace(self, deviations=deviations, weights=weights, covariance=None)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LogisticRegression:
    """Estimator for a 0/1 label. Training data with only one class produces no model.

    Fitting stops at the first step below ``tolerance``, leaving an error of about that step
    squared. Every pass rescans the training data, so it should be stored or materialized.
    """

    label: str
    features: Sequence[str]
    penalty: float = 1.0
    tolerance: float = 1e-5

    def fit(
        self, df: DataFrame, start: LogisticModel | None = None
    ) -> LogisticModel | None:
        """Fit one model on all rows, optionally warm-starting from ``start`` with its scaling."""
        train_df = df.withColumn(_GROUP, F.lit(0))
        if start:
            return self._minimize(train_df, {0: start}, {0: [0]})[0]
        return self.fit_each(train_df, _GROUP).get(0)

    def fit_each(self, df: DataFrame, group: str) -> dict[Hashable, LogisticModel]:
        """Fit one model per group in shared passes. The number of groups must be bounded."""
        train_df = df.withColumn(_GROUP, F.col(group))
        moments = self._moments(train_df)
        train_groups = {key: [key] for key in moments}
        return self._minimize(
            train_df, self._first_guesses(moments, train_groups), train_groups
        )

    def fit_in_memory(
        self, key: Hashable, rows: pd.DataFrame
    ) -> dict[Hashable, LogisticModel]:
        """Fit one group in memory within a task, returning the same structure as ``fit_each``."""
        columns = rows[[self.label, *self.features]].to_numpy(float).T
        initial_models = self._first_guesses({key: Moments.of(columns)}, {key: [key]})
        return self._solve(
            initial_models,
            lambda models: {
                key: _unpack_derivatives(_packed_derivatives(models[key], columns))
            },
        )

    def score_out_of_fold(
        self, df: DataFrame, fold_col: str, output_col: str
    ) -> DataFrame:
        """Add each row's out-of-fold log-odds, or null if the other folds produce no model."""
        train_df = df.withColumn(_GROUP, F.col(fold_col))
        moments = self._moments(train_df)
        train_folds = {
            held_out: [key for key in moments if key != held_out]
            for held_out in moments
        }
        models = self._minimize(
            train_df, self._first_guesses(moments, train_folds), train_folds
        )
        # One expression for all models would be too long for the JVM to compile.
        scored_dfs = [
            df.where(F.col(fold_col) == held_out).withColumn(
                output_col, model.log_odds()
            )
            for held_out, model in models.items()
        ]
        no_model_df = df.where(
            F.col(fold_col).isin(list(moments.keys() - models.keys()))
        )
        unscored_df = no_model_df.withColumn(output_col, F.lit(None).cast("double"))
        return reduce(DataFrame.union, scored_dfs, unscored_df)

    def eliminate(
        self, df: DataFrame, min_strength: float
    ) -> tuple[LogisticModel | None, list[str]]:
        """Run backward elimination until every absolute z-statistic is at least ``min_strength``.

        Returns the final model and the dropped features in order. Ties drop the lowest name first.
        """
        model, dropped = self.fit(df), []
        while model and len(dropped) < len(self.features):
            z_stats = model.strengths
            remaining = [name for name in self.features if name not in dropped]
            least_significant = min(
                remaining, key=lambda name: (round(z_stats[name], 9), name)
            )
            if z_stats[least_significant] >= min_strength:
                break
            dropped.append(least_significant)
            model = self.fit(df, start=model.without(least_significant))
        return model, dropped

    def _moments(self, rows: DataFrame) -> dict[Hashable, Moments]:
        return collect_moments_by_group(rows, _GROUP, [self.label, *self.features])

    def _first_guesses(
        self, moments: Mapping[Hashable, Moments], train_groups: TrainingGroups
    ) -> dict[Hashable, LogisticModel]:
        """Initialize models with their feature scaling and an intercept at the base rate."""
        initial_models = {}
        for key, groups in train_groups.items():
            pooled = reduce(operator.add, map(moments.get, groups)) if groups else None
            if pooled and pooled.deviations[0]:
                row_count = int(pooled.counts[0])
                rate = float(pooled.means[0])
                initial_models[key] = LogisticModel(
                    features=tuple(self.features),
                    means=pooled.means[1:],
                    deviations=pooled.deviations[1:],
                    weights=np.array(
                        [math.log(rate / (1 - rate))] + [0.0] * len(self.features)
                    ),
                    rows=row_count,
                    positives=round(row_count * rate),
                )
        return initial_models

    def _minimize(
        self,
        rows: DataFrame,
        initial_models: Mapping[Hashable, LogisticModel],
        train_groups: TrainingGroups,
    ) -> dict[Hashable, LogisticModel]:
        rows = rows.select(_GROUP, self.label, *self.features)
        return self._solve(
            initial_models,
            lambda models: _compute_derivatives(rows, models, train_groups),
        )

    def _solve(
        self,
        initial_models: Mapping[Hashable, LogisticModel],
        derivatives_fn: Callable[
            [dict[Hashable, LogisticModel]], dict[Hashable, newton.Derivatives]
        ],
    ) -> dict[Hashable, LogisticModel]:
        solutions = newton.minimize(
            {key: model.weights for key, model in initial_models.items()},
            lambda weights: derivatives_fn(
                {
                    key: replace(initial_models[key], weights=weights[key])
                    for key in weights
                }
            ),
            ridge=np.array([0.0] + [self.penalty] * len(self.features)),
            tolerance=self.tolerance,
        )
        return {
            key: replace(initial_models[key], weights=weights, covariance=covariance)
            for key, (weights, covariance) in solutions.items()
        }


def fit_coefficients_by_group(
    estimator: LogisticRegression, df: DataFrame, group: str
) -> DataFrame:
    """Fit each non-null group and return ``feature``, ``rows``, ``positives`` and ``coefficient``.

    Supports any number of groups. A group of up to ``MAX_ROWS_IN_ONE_TASK`` rows is fitted in one
    pass within a single task. Larger groups stay distributed and are fitted in batches of about
    ``MAX_MODELS_AT_ONCE``, each of which reads only its own rows.
    """
    train_df = df.dropna(subset=group).select(
        group, estimator.label, *estimator.features
    )
    key_ddl = train_df.select(group).schema.toDDL()
    schema = f"{key_ddl}, feature string, rows long, positives long, coefficient double"
    group_sizes_df = train_df.groupBy(group).count()
    large_groups = Lookup(
        group_sizes_df.where(F.col("count") > MAX_ROWS_IN_ONE_TASK), [group]
    )
    num_batches = math.ceil(large_groups.table.count() / MAX_MODELS_AT_ONCE)
    sized_df = large_groups.attach_to(train_df)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _to_coefficient_rows(estimator.fit_in_memory(pdf[group].iloc[0], pdf))
        )

    result_df = (
        sized_df.where("count IS NULL").groupBy(group).applyInPandas(fit_group, schema)
    )
    if num_batches:
        batch_id_expr = F.pmod(F.xxhash64(group), F.lit(num_batches))
        batched_df = sized_df.where("count IS NOT NULL").withColumn(
            "_wave", batch_id_expr
        )
        # Sort so that each task processes a group's rows contiguously.
        staged_df = stage(
            batched_df.sortWithinPartitions("_wave", group), partition_by=["_wave"]
        )
        for batch_id in range(num_batches):
            models = estimator.fit_each(
                staged_df.where(F.col("_wave") == batch_id), group
            )
            coefs_df = create_local_dataframe(
                df.sparkSession, _to_coefficient_rows(models), schema
            )
            result_df = result_df.union(materialize(coefs_df))
    return result_df


def _to_coefficient_rows(models: Mapping[Hashable, LogisticModel]) -> list[tuple]:
    return [
        (key, feature, model.rows, model.positives, coefficient)
        for key, model in models.items()
        for feature, coefficient in model.coefficients.items()
    ]


def _compute_derivatives(
    rows: DataFrame,
    models: Mapping[Hashable, LogisticModel],
    train_groups: TrainingGroups,
) -> dict[Hashable, newton.Derivatives]:
    """Compute each model's loss, gradient and Hessian in one pass over (group, label, features)."""
    models_by_group = defaultdict(list)
    for model_index, (key, model) in enumerate(models.items()):
        for group in train_groups[key]:
            models_by_group[group].append((model_index, model))

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(float)
        for batch in batches:
            columns = batch.iloc[:, 1:].to_numpy(float).T
            for group, row_indices in batch.groupby(_GROUP, sort=False).indices.items():
                values = columns.take(row_indices, axis=1)
                for model_index, model in models_by_group[group]:
                    sums[model_index] += _packed_derivatives(model, values)
        if sums:
            terms = np.array(list(sums.values()))
            slots = np.add.outer(
                np.array(list(sums)) * terms.shape[1], np.arange(terms.shape[1])
            )
            yield pd.DataFrame({"slot": slots.ravel(), "sum": terms.ravel()})

    sums_df = (
        rows.mapInPandas(aggregate_partition, "slot bigint, sum double")
        .groupBy("slot")
        .sum("sum")
    )
    totals = (
        sums_df.toArrow().sort_by("slot").column(1).to_numpy().reshape(len(models), -1)
    )
    return dict(zip(models, map(_unpack_derivatives, totals)))


def _packed_derivatives(model: LogisticModel, columns: np.ndarray) -> np.ndarray:
    """Return the loss, gradient and Hessian as one vector, given the label and then the features."""
    label, x = columns[0], np.ones(columns.shape)
    x[1:] = (columns[1:] - model.means[:, None]) * model.scales[:, None]
    x[np.isnan(x)] = 0
    log_odds = model.weights @ x
    loss_if_negative = np.logaddexp(0, log_odds)
    prob = np.exp(log_odds - loss_if_negative)
    loss = loss_if_negative.sum() - label @ log_odds
    hessian = (x * (prob * (1 - prob))) @ x.T
    return np.concatenate([[loss], x @ (prob - label), hessian.ravel()])


def _unpack_derivatives(terms: np.ndarray) -> newton.Derivatives:
    dim = math.isqrt(len(terms))
    return terms[0], terms[1 : dim + 1], terms[dim + 1 :].reshape(dim, dim)
