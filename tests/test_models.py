"""Test trained models against brute-force reference implementations and on held-out data."""

import hashlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression as MllibLogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallywright.catalog import JOBS
from tallywright.operators import clustering, logistic
from tallywright.operators.scaling import standardize
from tallywright.plans.marketing import budget, channels
from tallywright.plans.marketing.jobs import channel_budget_reallocation
from tallywright.plans.shop import repeat_purchases
from tallywright.plans.subscriptions import hazard, risk
from tallywright.plans.subscriptions.accounts import clean_accounts
from tallywright.plans.subscriptions.jobs import (
    churn_cross_validation,
    churn_risk_scores,
)
from tallywright.plans.subscriptions.sql import SUBSCRIPTIONS_CLEAN
from tallywright.plans.workforce import jobs, model, sql
from tallywright.sources.schemas import CAMPAIGN_DAYS, EMPLOYEES, ORDERS, SUBSCRIPTIONS
from tallywright.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, read_report, run_sql

FEATURES = list(model.FEATURES)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def staff(data_dir):
    return load_employees(data_dir)


def load_employees(data_dir):
    employees = run_sql(data_dir, sql.EMPLOYEES_CLEAN).df()
    return employees.assign(
        overtime_flag=employees.overtime == "Yes", left=employees.attrition == "Yes"
    )


def fold_of(key):
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 5


def compute_fold_metrics(fold, p, y):
    return fold, len(y), int(y.sum()), brute_force.log_loss(p, y), brute_force.auc(p, y)


def to_feature_matrix(pdf, features=FEATURES):
    return pdf[features].to_numpy(float)


def fit_reference_weights(pdf, features=FEATURES):
    return brute_force.fit(
        brute_force.build_design_matrix(to_feature_matrix(pdf, features)),
        pdf.left.to_numpy(float),
    )


def rank_coefficients(employees):
    return sorted(
        zip(FEATURES, fit_reference_weights(employees)[1:].tolist()),
        key=lambda c: (-abs(c[1]), c[0]),
    )


def test_ranked_coefficients(spark, data_dir, staff):
    expected = [
        (feature, weight, f"{'in' if weight > 0 else 'de'}creases attrition risk", rank)
        for rank, (feature, weight) in enumerate(rank_coefficients(staff), start=1)
    ]
    assert_same_rows(jobs.attrition_logistic_drivers(spark, data_dir), expected)


def test_study_findings(spark, data_dir, staff):
    def get_significant_results(section, statistic, tests_sql):
        query = f"SELECT '{section}', variable, {statistic} FROM ({tests_sql}) WHERE significant"
        return run_sql(data_dir, query).fetchall()

    expected = [
        ("overall", "employees", float(len(staff))),
        ("overall", "attrition_rate", float(staff.left.mean())),
        *get_significant_results("chi_square", "chi2", sql.ATTRITION_CHI_SQUARE),
        *get_significant_results("welch", "t_stat", sql.ATTRITION_WELCH_TESTS),
        *[("logistic", *top_driver) for top_driver in rank_coefficients(staff)[:3]],
    ]
    assert_same_rows(jobs.attrition_study(spark, data_dir), expected)


def test_risk_scores_match_reference_before_and_after_model_reload(
    spark, data_dir, staff, tmp_path
):
    expected_risks = brute_force.risk(
        brute_force.build_design_matrix(to_feature_matrix(staff)),
        fit_reference_weights(staff),
    )
    active_pdf = staff.assign(risk=expected_risks)[staff.attrition == "No"]
    expected = list(zip(active_pdf.employee_id, active_pdf.department, active_pdf.risk))
    assert_same_rows(
        jobs.attrition_risk_scores(spark, data_dir, str(tmp_path)), expected
    )

    loaded_model = model.load_model(spark, str(tmp_path / "attrition_model"))
    raw_df = read_table(spark, data_dir, EMPLOYEES)
    reloaded_scores = dict(
        loaded_model.score(raw_df).select("employee_id", "attrition_risk").collect()
    )
    assert [
        reloaded_scores[employee_id] for employee_id in staff.employee_id
    ] == pytest.approx(expected_risks)


def test_ingested_employees_are_scored_by_saved_model(
    spark, medium_dir, awkward_dir, tmp_path
):
    train_pdf = load_employees(medium_dir)
    median_distance = run_sql(medium_dir, sql.EMPLOYEES_CLEAN).median(
        "distance_from_home_km"
    )
    x_new = np.array([[2, 3, 3, 1, 1, median_distance.fetchall()[0][0], 4200, 3, 2, 2]])
    (expected,) = brute_force.risk(
        brute_force.build_design_matrix(to_feature_matrix(train_pdf), x_new),
        fit_reference_weights(train_pdf),
    )

    jobs.attrition_risk_scores(spark, medium_dir, str(tmp_path))
    scores_df = jobs.landed_staff_risk_scores(spark, awkward_dir, str(tmp_path))
    assert_same_rows(scores_df, [("e1", "Sales", float(expected))])


def test_partially_written_model_is_refitted_and_invalid_lines_are_quarantined(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "attrition_model" / "_temporary").mkdir(parents=True)
    assert jobs.landed_staff_risk_scores(spark, awkward_dir, str(tmp_path)).count() == 1
    rejected_df = spark.read.parquet(str(tmp_path / "employees_rejected_lines"))
    assert_same_rows(
        rejected_df.select("reason"), [("missing_job_level",), ("wrong_field_count",)]
    )


@pytest.mark.parametrize("in_one_task", [20, 100_000])
def test_department_models_with_single_task_and_batched_training(
    spark, data_dir, staff, monkeypatch, in_one_task
):
    monkeypatch.setattr(logistic, "MAX_MODELS_AT_ONCE", 3)
    monkeypatch.setattr(logistic, "MAX_ROWS_IN_ONE_TASK", in_one_task)
    expected = [
        (department, feature, len(group), int(group.left.sum()), weight)
        for department, group in staff.groupby("department")
        if group.left.nunique() == 2
        for feature, weight in zip(FEATURES, fit_reference_weights(group)[1:].tolist())
    ]
    assert_same_rows(jobs.attrition_drivers_by_department(spark, data_dir), expected)


def test_constant_features_have_exactly_zero_coefficients(spark, awkward_dir):
    drivers_df = jobs.attrition_drivers_by_department(spark, awkward_dir)
    constant_feature_rows = drivers_df.where(
        "feature = 'environment_satisfaction'"
    ).collect()
    assert {repr(row.coefficient) for row in constant_feature_rows} == {"0.0"}


def test_backward_elimination(spark, data_dir, staff):
    remaining_features = sorted(FEATURES)
    expected = []
    while remaining_features:
        weights = fit_reference_weights(staff, remaining_features)
        z_scores = brute_force.strengths(
            brute_force.build_design_matrix(
                to_feature_matrix(staff, remaining_features)
            ),
            weights,
        )[1:]
        if z_scores.min() >= 1.96:
            expected += [
                (name, None, weight)
                for name, weight in zip(remaining_features, weights[1:].tolist())
            ]
            break
        expected.append(
            (remaining_features.pop(z_scores.argmin()), len(expected) + 1, None)
        )
    assert_same_rows(jobs.attrition_driver_selection(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, staff):
    folds = staff.employee_id.map(fold_of)
    expected = []
    for fold, holdout_pdf in staff.groupby(folds):
        train_pdf = staff[folds != fold]
        y = holdout_pdf.left.to_numpy()
        x = brute_force.build_design_matrix(
            to_feature_matrix(train_pdf), to_feature_matrix(holdout_pdf)
        )
        p = brute_force.risk(x, fit_reference_weights(train_pdf))
        expected.append(compute_fold_metrics(fold, p, y))
    assert_same_rows(jobs.attrition_cross_validation(spark, data_dir), expected)


def test_fit_recovers_from_overshoot_on_single_positive_outlier(frame):
    rows = [(0, float(n % 2)) for n in range(400)] + [(1, 1e4)]
    y, x = np.array(rows).T
    fitted_model = logistic.LogisticRegression("y", ["x"]).fit(
        frame("y int, x double", rows)
    )
    assert fitted_model.weights == pytest.approx(
        brute_force.fit(brute_force.build_design_matrix(x[:, None]), y)
    )


def test_uninformative_feature_has_zero_coefficient(frame):
    rows = [(y, x) for y in (0, 0, 1) for x in (0.1, 0.7, 2.3)]
    fitted_model = logistic.LogisticRegression("y", ["x"]).fit(
        frame("y int, x double", rows)
    )
    assert fitted_model.coefficients == {"x": 0.0}


def test_fit_matches_mllib(spark):
    df = spark.range(500).selectExpr(
        "sin(id) AS a", "id % 7 AS b", "int(a > cos(id * id)) AS y"
    )
    features_col = array_to_vector(F.array("a", "b")).alias("features")
    assembled_df = standardize(df, ["a", "b"]).select(
        features_col, F.col("y").alias("label")
    )
    mllib_lr = MllibLogisticRegression(
        regParam=1 / 500, standardization=False, tol=1e-12
    )
    fitted_model = logistic.LogisticRegression("y", ["a", "b"]).fit(df)
    assert fitted_model.weights[1:] == pytest.approx(
        mllib_lr.fit(assembled_df).coefficients.toArray(), abs=1e-6
    )


def test_churn_risk_is_calibrated_and_outperforms_baselines(spark, medium_dir):
    accounts = run_sql(medium_dir, SUBSCRIPTIONS_CLEAN).df()
    scored_pdf = accounts.merge(
        churn_risk_scores(spark, medium_dir).toPandas(), validate="1:1"
    )
    churned = scored_pdf.is_churned.to_numpy()
    baselines = [
        -scored_pdf.signup_date.rank(),
        -scored_pdf.avg_logins_per_month.rank(na_option="bottom"),
    ]
    assert (
        len(scored_pdf) == len(accounts) and scored_pdf.churn_risk.between(0, 1).all()
    )
    assert scored_pdf.churn_risk.mean() == pytest.approx(churned.mean(), abs=0.005)
    best_baseline_auc = max(
        brute_force.auc(ranking.to_numpy(), churned) for ranking in baselines
    )
    assert (
        brute_force.auc(scored_pdf.churn_risk.to_numpy(), churned) > best_baseline_auc
    )

    expected = []
    for fold, fold_pdf in scored_pdf.groupby(scored_pdf.customer_id.map(fold_of)):
        p = fold_pdf.churn_risk.to_numpy()
        y = fold_pdf.is_churned.to_numpy()
        expected.append(compute_fold_metrics(fold, p, y))
    assert_same_rows(churn_cross_validation(spark, medium_dir), expected)


def test_churn_risk_has_no_leakage_from_own_label_or_churn_dates(spark, awkward_dir):
    accounts_df = clean_accounts(read_table(spark, awkward_dir, SUBSCRIPTIONS))
    flipped_label = F.expr("is_churned <> (customer_id = 'id20')")
    modified_df = accounts_df.withColumns(
        {"is_churned": flipped_label, "churn_date": F.col("signup_date")}
    )
    before, after = (
        {
            row.customer_id: row.churn_risk
            for row in risk.predict_churn_risk(df).collect()
        }
        for df in (accounts_df, modified_df)
    )
    assert after["id20"] == pytest.approx(before["id20"])
    assert after != pytest.approx(before)


def test_churn_risk_learns_rare_plans_and_is_robust_to_outliers(
    spark, medium_dir, frame
):
    signup_date = date(2023, 1, 1)
    rows = [
        (
            f"rare {plan} {n}",
            signup_date,
            f"plan {plan}",
            "Web",
            20.0,
            5.0,
            1,
            10.0,
            None,
            n < plan,
        )
        for plan in range(50)
        for n in range(49)
    ]
    rows += [
        ("far", date(9999, 12, 31), "Basic", None, 20.0, 5.0, 1, None, None, False),
        ("busy", signup_date, "Basic", None, 20.0, 1e15, 1, None, None, False),
    ]
    accounts_df = clean_accounts(read_table(spark, medium_dir, SUBSCRIPTIONS))
    scores = risk.predict_churn_risk(
        accounts_df.union(frame(SUBSCRIPTIONS.schema, rows))
    ).toPandas()
    risk_by_customer = scores.set_index("customer_id").churn_risk
    assert risk_by_customer["rare 49 0"] > risk_by_customer["rare 0 0"] + 0.5

    scored_pdf = run_sql(medium_dir, SUBSCRIPTIONS_CLEAN).df().merge(scores)
    baselines = [
        -scored_pdf.signup_date.rank(),
        -scored_pdf.avg_logins_per_month.rank(na_option="bottom"),
    ]
    model_auc, *baseline_aucs = (
        brute_force.auc(ranking.to_numpy(), scored_pdf.is_churned.to_numpy())
        for ranking in (scored_pdf.churn_risk, *baselines)
    )
    assert model_auc > max(baseline_aucs)


def test_hazard_ratios_match_joint_fit_with_baseline_hazards(spark, data_dir):
    flags_sql = ", ".join(
        f"coalesce({rule}, false) AS {name}" for name, rule in hazard.SIGNALS.items()
    )
    train_pdf = run_sql(
        data_dir,
        f"""SELECT plan, is_churned, {flags_sql}, greatest(1,
            date_diff('month', signup_date, coalesce(churn_date, DATE '2024-12-31'))) AS exposure
        FROM ({SUBSCRIPTIONS_CLEAN}) WHERE plan IS NOT NULL
        QUALIFY bool_or(is_churned) OVER (PARTITION BY plan)""",
    ).df()
    x = np.column_stack(
        [train_pdf[list(hazard.SIGNALS)], pd.get_dummies(train_pdf.plan)]
    ).astype(float)
    y = train_pdf.is_churned.to_numpy(float)
    exposure = train_pdf.exposure.to_numpy(float)
    penalty, weights = np.diag(np.arange(x.shape[1]) < 5), np.zeros(x.shape[1])
    for _ in range(50):
        mu = exposure * np.exp(x @ weights)
        weights -= np.linalg.solve(
            (x.T * mu) @ x + penalty, x.T @ (mu - y) + penalty @ weights
        )
    expected = [
        (name, int(has_signal.sum()), int(has_signal @ y), float(np.exp(weight)))
        for name, has_signal, weight in zip(hazard.SIGNALS, x.T, weights)
    ]
    assert_same_rows(JOBS["churn_hazard_drivers"](spark, data_dir), expected)


def test_repeat_purchase_scores_outperform_baselines_without_future_leakage(
    spark, medium_dir, tmp_path
):
    scores_df = JOBS["repeat_purchase_forecast"](spark, medium_dir, str(tmp_path))
    ground_truth = run_sql(
        medium_dir,
        """SELECT customer_id, bool_or(later BETWEEN 1 AND 180) AS bought,
            max(later) FILTER (later <= 0) AS latest,
            count(DISTINCT order_id) FILTER (later <= 0) AS orders
        FROM (SELECT *, order_date - DATE '2024-06-30' AS later FROM shop_orders)
        WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND quantity >= 0
        GROUP BY customer_id HAVING orders > 0""",
    ).df()
    joined_pdf = ground_truth.merge(scores_df.toPandas(), validate="1:1")
    assert len(joined_pdf) == len(ground_truth) == scores_df.count()
    assert joined_pdf.buy_probability.mean() == pytest.approx(
        joined_pdf.bought.mean(), abs=0.05
    )
    model_auc, *baseline_aucs = (
        brute_force.auc(joined_pdf[name].to_numpy(), joined_pdf.bought.to_numpy())
        for name in ("buy_probability", "latest", "orders")
    )
    (report,) = read_report(tmp_path / "repeat_purchase_accuracy")
    assert float(report["auc"]) == pytest.approx(model_auc) and model_auc > max(
        baseline_aucs
    )

    past_orders_df = read_table(spark, medium_dir, ORDERS).where(
        "order_date <= '2024-06-30'"
    )
    point_in_time_scores_df = repeat_purchases.scores(
        repeat_purchases.forecast(past_orders_df, date(2024, 6, 30))
    )
    assert_same_rows(
        point_in_time_scores_df.drop("bought"), scores_df.drop("bought").collect()
    )


def test_clustering_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        JOBS["rfm_learned_clusters"](spark, small_dir)


def test_churn_risk_is_defined_without_churned_accounts(spark, awkward_dir):
    no_churn_df = read_table(spark, awkward_dir, SUBSCRIPTIONS).withColumn(
        "is_churned", F.lit(False)
    )
    assert all(
        0 < row.churn_risk < 0.02
        for row in risk.predict_churn_risk(no_churn_df.distinct()).collect()
    )


def test_budget_proposal_recovers_synthetic_response_curves_and_increases_revenue(
    frame,
):
    curves = {
        "strong": (20, 0.7),
        "saturated": (60, 0.3),
        "losing": (3, 0.6),
        "dead": (0, 0.5),
    }
    rng = np.random.default_rng(1)
    # Campaign size is a confounder: larger campaigns spend more and also earn more at the same spend.
    sizes = rng.integers(1, 9, 4000)
    spends = sizes * rng.lognormal(4, 0.5, len(sizes))

    def compute_true_revenue(channel, spend_factor=1.0):
        scale, elasticity = curves[channel]
        return scale * sizes * (spend_factor * spends / sizes) ** elasticity

    rows = [
        (size, date(2024, 3, 1), channel, spend, 0, 0, 0, 25.0 * sales)
        for channel in curves
        for size, spend, sales in zip(
            sizes, spends, rng.poisson(compute_true_revenue(channel) / 25)
        )
    ]
    campaign_days_df = channels.deduplicate_campaign_days(
        frame(CAMPAIGN_DAYS.schema, rows)
    )
    proposal = (
        budget.propose_budget(campaign_days_df)
        .toPandas()
        .set_index("channel")
        .loc[list(curves)]
    )
    assert proposal.fitted_elasticity[:3].tolist() == pytest.approx(
        [0.7, 0.3, 0.6], abs=0.05
    )
    assert proposal.action.drop("saturated").tolist() == [
        "increase",
        "decrease",
        "decrease",
    ]

    spend_factors = proposal.proposed_spend / proposal.current_spend
    true_revenues = [
        compute_true_revenue(channel, spend_factors[channel]).sum()
        for channel in curves
    ]
    assert proposal.expected_revenue.tolist() == pytest.approx(true_revenues, rel=0.05)
    assert sum(true_revenues) > 1.1 * proposal.current_revenue.sum()


def test_budget_proposal_preserves_total_spend_and_respects_constraints(
    spark, data_dir
):
    proposal = channel_budget_reallocation(
        spark, data_dir, 0.2, max_elasticity=0.8
    ).toPandas()
    assert proposal.elasticity.max() <= 0.8
    assert proposal.proposed_spend.sum() == pytest.approx(
        proposal.current_spend.sum(), rel=1e-12
    )
    assert (proposal.spend_change.abs() <= 0.2 * proposal.current_spend + 1e-6).all()
    assert (proposal.spend_change[~(proposal.roas >= 1)] <= 0).all()
    assert proposal.expected_revenue.sum() > proposal.current_revenue.sum()
    assert not pd.isna(proposal[["proposed_spend", "expected_revenue"]]).any(axis=None)
