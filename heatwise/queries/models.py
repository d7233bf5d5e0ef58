"""Queries that train, evaluate and serve end temperature models.

Queries that do not require a specific ensemble size default to the ``COMPACT`` settings.
"""

from dataclasses import replace
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from heatwise.modeling import cost_aware, early_warning, linear, stop_policy, tuning
from heatwise.modeling.capacity import fits_at_once
from heatwise.modeling.registry import ModelStore
from heatwise.modeling.regressor import BASELINE, COMPACT, TreeSettings, fit_regressor
from heatwise.modeling.tuning import SETTING_DRAWS, Search
from heatwise.operators.features import point_in_time_table
from heatwise.operators.splits import holdout_rows, training_rows
from heatwise.plans import backtesting, training
from heatwise.plans.deployment import Deployment
from heatwise.plans.serving import answer_requests
from heatwise.queries.features import training_table
from heatwise.queries.heats import heat_summary
from heatwise.session import materialize, create_scratch_folder, run_concurrently
from heatwise.sources.readers import read_table

DEPTH_SEARCH = Search(shared=COMPACT)
FULL_SEARCH = replace(DEPTH_SEARCH, vary=tuple(SETTING_DRAWS))
WEEKLY_CUTOFFS = (
    date(2023, 1, 8),
    date(2023, 1, 15),
    date(2023, 1, 22),
    date(2023, 1, 29),
)


def train_model(
    spark: SparkSession, data_dir: str, search: Search = DEPTH_SEARCH
) -> DataFrame:
    """Tune the tree depth on the asymmetric cost, refit and save the best model, and return one row per trial."""
    result = training.train_model(
        training_table(spark, data_dir), _create_temp_model_store(spark), search
    )
    return result.report().select(
        "trial_no",
        "max_depth",
        "cv_cost",
        "is_best",
        "train_rows",
        "train_heats",
        "label_variance",
        "train_mse",
    )


def cross_validate(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Run two-fold cross-validation grouped by heat, and return the gated cost and error metrics per fold."""
    [trial] = tuning.cross_validate(
        training_rows(training_table(spark, data_dir)), [settings]
    )
    return tuning.folds_table(spark, trial)


def search_params(
    spark: SparkSession, data_dir: str, search: Search = FULL_SEARCH
) -> DataFrame:
    """Run a cross-validated random search over all tree hyperparameters, and return one row per trial."""
    return tuning.trials_table(
        spark, *tuning.tune(training_rows(training_table(spark, data_dir)), search)
    )


def baseline_holdout(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BASELINE
) -> DataFrame:
    """Fit untuned trees on the training period, and return predicted and actual temperatures per holdout reading."""
    return training.baseline_holdout(training_table(spark, data_dir), settings)


def backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Fit a model on the training period and simulate its live predictions over the test period."""
    features_df = training_table(spark, data_dir)
    return backtesting.backtest(
        features_df,
        _fit(features_df, settings),
        create_scratch_folder(spark, "backtest"),
    )


def tuned_backtest_cost(
    spark: SparkSession, data_dir: str, search: Search = DEPTH_SEARCH
) -> DataFrame:
    """Tune, refit and backtest a model, then compute the cost of each heat's final prediction."""
    return backtesting.evaluate_candidate(
        training_table(spark, data_dir),
        create_scratch_folder(spark, "candidate"),
        search,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Train a model and rank its features by split count."""
    return train_and_save_model(spark, data_dir, settings).split_counts()


def model_roundtrip(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Score the holdout readings with both a fitted model and its saved and reloaded copy."""
    features_df = training_table(spark, data_dir)
    model_store = _create_temp_model_store(spark)
    model = _fit(features_df, settings)
    model_store.save(model)
    return training.check_saved_model(model, model_store, holdout_rows(features_df))


def predict_requests(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Predict the end temperature for each request as of its timestamp, using a saved model."""
    requests_df = read_table(spark, data_dir, "prediction_requests")
    readings_df = read_table(spark, data_dir, "measurements")
    model_store = train_and_save_model(spark, data_dir, settings)
    return answer_requests(
        requests_df, readings_df, model_store, create_scratch_folder(spark, "answers")
    ).drop("matched_time")


def load_train_serve(
    spark: SparkSession, data_dir: str, search: Search = DEPTH_SEARCH
) -> DataFrame:
    """Load the CSV exports into a new store, train on it and serve all requests with the saved model."""
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    requests_df = read_table(spark, data_dir, "prediction_requests")
    return (
        Deployment(spark, create_scratch_folder(spark, "deployment"))
        .run(uploads_df, requests_df, search)
        .drop("response")
    )


def weekly_retraining(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Retrain on the history available at each weekly cutoff, and evaluate each version on the following week."""
    readings_df = read_table(spark, data_dir, "measurements")
    return training.retrain(
        readings_df,
        create_scratch_folder(spark, "retraining"),
        WEEKLY_CUTOFFS,
        settings,
    )


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each heat's end temperature by linear regression on its gas statistics."""
    return linear.linear_baseline(heat_summary(spark, data_dir))


def asymmetric_loss_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> DataFrame:
    """Train with an asymmetric, cost-sensitive loss that gives more weight to the end of a heat.

    Return one row per labelled holdout heat, with the final predictions of this model and a squared-error
    baseline, and the cost of stopping on each prediction.
    """
    features_df = materialize(
        point_in_time_table(read_table(spark, data_dir, "measurements"))
    )
    train_df = training_rows(features_df)
    fit_fns = [fit_regressor, cost_aware.fit_cost_aware]
    baseline, model = run_concurrently(
        spark,
        lambda fit: fit(train_df, settings),
        fit_fns,
        fits_at_once(spark, train_df.count()),
    )
    return cost_aware.compare_decisions(holdout_rows(features_df), baseline, model)


def stop_time_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the operating mode with the lowest expected loss per heat, and compare its cost with the actual cost."""
    return stop_policy.stop_time_policy(read_table(spark, data_dir, "measurements"))


def status_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each heat's probability of ending cold, on target or hot, five and ten minutes after it starts."""
    return early_warning.predict_status_warnings(
        read_table(spark, data_dir, "measurements")
    )


def train_and_save_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = COMPACT
) -> ModelStore:
    """Fit a model on the training period, save it to a temporary model store and return the store."""
    model_store = _create_temp_model_store(spark)
    model_store.save(_fit(training_table(spark, data_dir), settings))
    return model_store


def _fit(features_df: DataFrame, settings: TreeSettings) -> PipelineModel:
    return fit_regressor(training_rows(features_df), settings)


def _create_temp_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_folder(spark, "model"))
