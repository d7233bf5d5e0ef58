"""Tests for model holdout accuracy, exact save/load round trips and training metadata."""

import inspect
import json
import math
import re
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from heatwise.config import DEFAULT_FEATURES
from heatwise.modeling import early_warning
from heatwise.modeling.registry import ModelNotFoundError, ModelStore
from heatwise.modeling.regressor import (
    COMPACT,
    TREES_STAGE,
    TreeSettings,
    fit_regressor,
    get_tree_settings,
    score,
    with_prediction_offset,
)
from heatwise.operators.features import (
    labelled_reading_features,
    running_features,
    training_table,
)
from heatwise.operators.splits import holdout_rows, training_rows
from heatwise.plans.deployment import Deployment
from heatwise.queries import models
from heatwise.queries.features import (
    ASOF_FEATURES_SQL,
    BACKTEST_FEATURES_SQL,
    GROUP_FOLDS_SQL,
    RUNNING_FEATURES_SQL,
    TRAINING_ROWS_SQL,
)
from heatwise.queries.heats import HEAT_SUMMARY_SQL
from heatwise.queries.ingestion import INGEST_CSV_FILES_SQL
from heatwise.sources.readers import read_table
from tests.compare import run_scalar_sql, assert_same_rows, column, run_sql
from tests.conftest import get_sample_data_dir

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2)
SHORT_SEARCH = replace(models.DEPTH_SEARCH, shared=SMALL_TREE_SETTINGS)

OUTCOMES_SQL = f"""
SELECT DISTINCT request_id, requests.unit_id,
    CASE WHEN cutoff IS NULL THEN 'invalid' WHEN matched_id IS NULL THEN 'no_history' ELSE 'ok' END AS outcome,
    matched_id, matched_heatid
FROM prediction_requests requests LEFT JOIN ({ASOF_FEATURES_SQL}) USING (request_id)
"""


@pytest.fixture(scope="module")
def mean_label(month_dir) -> float:
    return run_scalar_sql(f"SELECT avg(end_t) {TRAINING_ROWS_SQL}", month_dir)


def compute_mean_cost(temperatures) -> float:
    return np.where(temperatures < 1680, 100, 10 * ((temperatures - 1680) // 10)).mean()


def compute_relative_mse(df, mean_label: float) -> float:
    """Return the model's MSE divided by that of always predicting the mean, each averaged per heat and then over heats."""
    pdf = df.toPandas().dropna(subset="actual")
    squared_errors = pdf.assign(
        model=(pdf.pred - pdf.actual) ** 2, mean=(mean_label - pdf.actual) ** 2
    )
    model_mse, baseline_mse = (
        squared_errors.groupby(["unit_id", "heatid"])[["model", "mean"]].mean().mean()
    )
    return model_mse / baseline_mse


def test_fit_is_deterministic_across_core_counts(
    spark, month_prepared, month_models, configure, monkeypatch
):
    settings = replace(SMALL_TREE_SETTINGS, max_depth=4, subsample=0.7)
    predictions = []
    for n_cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        configure("spark.sql.shuffle.partitions", n_cores)
        model = fit_regressor(
            training_rows(month_prepared).repartition(n_cores), settings
        )
        predictions.append(score(model, holdout_rows(month_prepared)))
    assert_same_rows(*predictions)
    assert get_tree_settings(month_models.load()) == COMPACT


def test_baseline_beats_mean_predictor_on_holdout(spark, month_dir, mean_label):
    scored = models.baseline_holdout(spark, month_dir, COMPACT)
    assert scored.select(
        "n_trees", "max_depth", "learning_rate"
    ).distinct().collect() == [(8, 4, 0.6)]
    n_holdout = run_scalar_sql(
        "SELECT count(*) FROM measurements WHERE datetime_corrected >= DATE '2023-01-29'",
        month_dir,
    )
    assert scored.dropna(subset="pred").count() == n_holdout
    assert compute_relative_mse(scored, mean_label) < 0.5


def test_backtest_scores_replayed_rows(spark, month_dir, mean_label):
    scored = models.backtest(spark, month_dir)
    expected = run_sql(BACKTEST_FEATURES_SQL, month_dir).select(scored.columns[:-1])
    assert_same_rows(scored.drop("pred"), expected)
    final_predictions = scored.groupBy("unit_id", "heatid").agg(
        F.max(F.struct("datetime", "id", "pred", "actual")).alias("last")
    )
    assert (
        compute_relative_mse(final_predictions.select("*", "last.*"), mean_label) < 0.5
    )


def test_tuned_backtest_cost_uses_final_predictions(spark, month_dir, mean_label):
    costs = models.tuned_backtest_cost(spark, month_dir, SHORT_SEARCH)
    costs_pdf = costs.toPandas()
    assert (
        costs_pdf.n_predictions.sum()
        == run_sql(BACKTEST_FEATURES_SQL, month_dir).num_rows
    )
    assert costs_pdf.cost.tolist() == [
        100 if pred < 1680 else 10 * ((pred - 1680) // 10) for pred in costs_pdf.pred
    ]
    assert costs_pdf.mean_cost.unique() == approx([costs_pdf.cost.mean()])
    assert compute_relative_mse(costs, mean_label) < 0.5


def test_training_refits_lowest_cost_trial(spark, awkward_dir):
    trials = (
        models.train_model(spark, awkward_dir, SHORT_SEARCH)
        .orderBy("cv_cost", "trial_no")
        .collect()
    )
    stats_sql = f"SELECT [count(*), count(DISTINCT (unit_id, heatid)), var_pop(end_t)] {TRAINING_ROWS_SQL}"
    best, other = trials
    assert (best.is_best, other.is_best, other.train_mse) == (True, False, None)
    assert [best.train_rows, best.train_heats, best.label_variance] == approx(
        run_scalar_sql(stats_sql, awkward_dir)
    )
    assert best.train_mse <= best.label_variance


def test_cross_validation_uses_group_folds(spark, month_dir):
    folds = models.cross_validate(spark, month_dir).orderBy("fold").collect()
    sql = f"""
    SELECT count(*), count(*) FILTER (elapsed >= 799)
    FROM ({TRAINING_ROWS_SQL}) JOIN ({GROUP_FOLDS_SQL}) USING (unit_id, heatid) GROUP BY fold ORDER BY fold
    """
    expected_counts = [
        tuple(row.values()) for row in run_sql(sql, month_dir).to_pylist()
    ]
    assert [(fold.test_rows, fold.gated_rows) for fold in folds] == expected_counts
    assert [fold.train_rows for fold in folds] == [
        fold.test_rows for fold in reversed(folds)
    ]
    assert folds[0].cv_cost == approx((folds[0].cost + folds[1].cost) / 2)
    assert all(fold.mse < fold.baseline_mse for fold in folds)


def test_search_candidates_are_seeded_and_cover_parameter_ranges():
    search = replace(models.FULL_SEARCH, n_trials=3000)
    candidates = search.candidates()
    assert (
        candidates
        == search.candidates()
        != replace(search, seed=search.seed + 1).candidates()
    )
    depths = [
        candidate.max_depth
        for candidate in replace(models.DEPTH_SEARCH, n_trials=11).candidates()
    ]
    assert sorted(depths[:10]) == list(range(3, 13)) and len(depths) == 11
    ranges = {
        name: sorted(getattr(candidate, name) for candidate in candidates)[
            :: len(candidates) - 1
        ]
        for name in search.vary
    }
    assert ranges == {
        "max_depth": [3, 12],
        "learning_rate": approx([0.001, 0.3], rel=0.02),
        "subsample": approx([0.5, 1], rel=0.01),
        "colsample": approx([0.5, 1], rel=0.01),
        "min_leaf_rows": [1, 10],
        "n_trees": [50, 300],
    }
    assert np.median([candidate.learning_rate for candidate in candidates]) == approx(
        math.sqrt(0.001 * 0.3), rel=0.2
    )


def test_fit_applies_sampled_hyperparameters(month_prepared, mean_label):
    candidates = replace(models.FULL_SEARCH, n_trials=200).candidates()
    candidate = min(
        candidates, key=lambda settings: settings.n_trees * settings.max_depth
    )
    model = fit_regressor(training_rows(month_prepared), candidate)
    ensemble = model.stages[TREES_STAGE]
    assert (ensemble.getNumTrees, max(tree.depth for tree in ensemble.trees)) == (
        candidate.n_trees,
        candidate.max_depth,
    )
    assert (
        ensemble.getSubsamplingRate(),
        float(ensemble.getFeatureSubsetStrategy()),
    ) == (candidate.subsample, candidate.colsample)
    assert (2 * ensemble.treeWeights[-1], ensemble.getMinInstancesPerNode()) == (
        candidate.learning_rate,
        candidate.min_leaf_rows,
    )
    scored = score(model, holdout_rows(month_prepared)).withColumnRenamed(
        "end_t", "actual"
    )
    assert compute_relative_mse(scored, mean_label) < 0.5


def test_split_counts_sum_to_internal_node_count(month_models):
    counts = month_models.split_counts().orderBy("rank_no").collect()
    n_internal_nodes = sum(
        tree.numNodes // 2 for tree in month_models.load().stages[TREES_STAGE].trees
    )
    assert (
        sum(row.n_splits for row in counts)
        == counts[0].total_splits
        == n_internal_nodes
    )
    assert counts == sorted(counts, key=lambda row: (row.n_splits, row.feature))
    assert (
        {"gas1_mean"} <= {row.feature for row in counts} <= set(DEFAULT_FEATURES.names)
    )


def test_save_and_load_preserves_predictions(spark, awkward_dir):
    rows = models.model_roundtrip(spark, awkward_dir, SMALL_TREE_SETTINGS).collect()
    assert all(
        row.pred_fitted == row.pred_loaded and math.isfinite(row.pred_loaded)
        for row in rows
    )
    assert {row.feature_names for row in rows} == {",".join(DEFAULT_FEATURES.names)}


def test_serves_latest_version_regardless_of_column_order(
    spark, tmp_path, month_models, awkward_readings
):
    model = month_models.load()
    model_store = ModelStore(spark, tmp_path)
    features = running_features(awkward_readings)
    model_store.save(model)
    model_store.save(with_prediction_offset(model, -2.5))
    scored = score(model_store.load(), features.select(*reversed(features.columns)))
    assert_same_rows(
        scored.select("id", "pred"),
        score(model, features).selectExpr("id", "pred - 2.5D AS pred"),
    )


def test_live_predictions_at_heat_end_beat_mean_predictor(
    spark, month_dir, month_models, mean_label
):
    scored_pdf = score(
        month_models.load(),
        labelled_reading_features(read_table(spark, month_dir, "measurements")),
    ).toPandas()
    assert ((scored_pdf.pred - scored_pdf.end_t) ** 2).mean() < 0.75 * (
        (mean_label - scored_pdf.end_t) ** 2
    ).mean()


def test_request_predictions_correlate_with_end_temperature(
    spark, month_dir, month_prepared
):
    results = models.predict_requests(spark, month_dir)
    assert_same_rows(
        results.drop("prediction", "response"), run_sql(OUTCOMES_SQL, month_dir)
    )
    for result in results.collect():
        if result.outcome == "ok":
            assert json.loads(result.response) == {"prediction": result.prediction}
        else:
            assert (result.prediction, result.response) == (None, None)
    labelled = results.join(month_prepared, F.col("matched_id") == F.col("id")).dropna(
        subset="end_t"
    )
    assert labelled.corr("prediction", "end_t") > 0.2


def test_deployment_resumes_idempotently_and_requires_model_to_serve(
    spark, small_dir, tmp_path
):
    uploads, requests = (
        read_table(spark, small_dir, name)
        for name in ("csv_uploads", "prediction_requests")
    )
    Deployment(spark, tmp_path).load(uploads)
    with pytest.raises(ModelNotFoundError):
        Deployment(spark, tmp_path).serve(requests)
    for _ in range(2):
        deployment = Deployment(spark, tmp_path)
        results = deployment.run(uploads, requests, SHORT_SEARCH)
    ingested_sql = f"SELECT row_number() OVER (ORDER BY upload_id, line_no) AS id, * FROM ({INGEST_CSV_FILES_SQL})"
    expected = run_sql(
        f"WITH measurements AS ({ingested_sql}) FROM ({OUTCOMES_SQL})", small_dir
    )
    assert_same_rows(results.select(expected.column_names), expected)
    assert (
        len(deployment.store.table.labels()),
        len(deployment.models.versions()),
    ) == (1, 1)


def test_weekly_models_beat_mean_predictor_on_following_week(spark, month_dir):
    weeks = models.weekly_retraining(spark, month_dir).orderBy("cutoff_date").collect()
    assert tuple(week.cutoff_date for week in weeks) == models.WEEKLY_CUTOFFS
    for week in weeks:
        week_filter = (
            f"datetime_corrected::DATE - DATE '{week.cutoff_date}' BETWEEN 0 AND 6"
        )
        assert week.test_rows == run_scalar_sql(
            f"SELECT count(end_t) FROM measurements WHERE {week_filter}", month_dir
        )
        assert week.mse < week.baseline_mse


def test_asymmetric_loss_model_halves_holdout_cost(spark, month_dir):
    heats = models.asymmetric_loss_model(spark, month_dir).toPandas()
    assert heats.cost.mean() < heats.plain_cost.mean() / 2
    assert heats.pred.corr(heats.actual) > 0.7


def test_asymmetric_loss_model_beats_plain_model_with_best_margin(spark):
    heats = models.asymmetric_loss_model(spark, get_sample_data_dir("sf0.1")).toPandas()
    stop_temperatures = 1680 + heats.actual - heats.plain_pred
    assert heats.cost.mean() < min(
        compute_mean_cost(stop_temperatures + margin)
        for margin in np.arange(0, 30, 0.5)
    )


def test_stop_policy_beats_plant_operators_on_holdout(spark, month_dir):
    heats = models.stop_time_policy(spark, month_dir).where("NOT is_train").toPandas()
    recommendations = heats.dropna(subset=["recommended_mode", "actual_end_t"])
    assert heats.policy_cost.mean() < heats.actual_cost.mean()
    assert recommendations.expected_end_t.corr(recommendations.policy_end_t) > 0.7
    assert heats[heats.unit_id == 1].policy_cost.equals(
        heats[heats.unit_id == 1].actual_cost
    )


def test_stop_policy_beats_best_constant_mode_on_holdout(spark):
    heats = models.stop_time_policy(spark, get_sample_data_dir("sf0.1")).toPandas()
    replayed = heats[
        ~heats.is_train & (heats.policy_end_t != heats.actual_end_t)
    ].dropna()
    heating_rate = (
        (replayed.policy_end_t - replayed.actual_end_t)
        / (replayed.stop_after - replayed.elapsed)
    ).median()
    stop_times = heats[heats.is_train].groupby("actual_mode").elapsed.median()
    constant_mode_costs = [
        compute_mean_cost(
            replayed.actual_end_t + heating_rate * (seconds - replayed.elapsed)
        )
        for seconds in stop_times
    ]
    assert replayed.policy_cost.mean() < min(constant_mode_costs)


def test_warnings_beat_class_priors_on_holdout(spark):
    warnings = models.status_warnings(spark, get_sample_data_dir("sf0.1"))
    warnings_pdf = warnings.toPandas().dropna(subset="status")
    for metrics in early_warning.evaluate_warnings(warnings).collect():
        rows = warnings_pdf[warnings_pdf.at_seconds == metrics.at_seconds]
        one_hot_labels = rows.status.to_numpy()[:, None] == early_warning.STATUSES
        probabilities, is_holdout = (
            rows[["p_lower", "p_equal", "p_higher"]].to_numpy(),
            rows.is_holdout.to_numpy(),
        )
        class_priors = one_hot_labels[~is_holdout].mean(axis=0)
        brier, baseline_brier = (
            ((predicted - one_hot_labels)[is_holdout] ** 2).sum(axis=1).mean()
            for predicted in (probabilities, class_priors)
        )
        assert (metrics.brier, metrics.baseline_brier) == approx(
            (brier, baseline_brier)
        ) and brier < 0.85 * baseline_brier
        assert probabilities.sum(axis=1) == approx(1)
        assert (
            rows.warning.tolist()
            == np.take(early_warning.STATUSES, probabilities.argmax(axis=1)).tolist()
        )


def test_warning_uses_first_eligible_reading_and_requires_training_heats(
    awkward_dir, awkward_readings
):
    warnings = early_warning.predict_status_warnings(awkward_readings, [300, 100_000])
    sql = f"""
    SELECT unit_id, heatid, at_seconds, first(id ORDER BY datetime, id) AS reading_id, at_seconds = 300 AS is_given
    FROM ({RUNNING_FEATURES_SQL}), (VALUES (300), (100000)) times (at_seconds) WHERE elapsed >= at_seconds GROUP BY ALL
    """
    expected = run_sql(sql, awkward_dir)
    actual = warnings.selectExpr("*", "warning IS NOT NULL AS is_given")
    assert_same_rows(actual.select(expected.column_names), expected)


def test_stop_policy_covers_all_edge_case_heats(spark, awkward_dir):
    n_heats = run_scalar_sql(
        "SELECT count(DISTINCT (unit_id, heatid)) FROM measurements", awkward_dir
    )
    heats = models.stop_time_policy(spark, awkward_dir).collect()
    assert len(heats) == n_heats
    assert all(
        (heat.stop_after is None) == (heat.recommended_mode is None) for heat in heats
    )
