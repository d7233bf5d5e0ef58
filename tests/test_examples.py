"""Test that training data is partitioned once, stores each feature once and gives the same models as the original rows."""

from dataclasses import replace

import pytest

from heatwise.config import DEFAULT_FEATURES
from heatwise.modeling import regressor
from heatwise.modeling.regressor import (
    INPUT_VECTOR,
    TreeSettings,
    fit_regressor,
    partition_training_data,
    score,
    with_prediction_offset,
)
from heatwise.operators.features import training_table
from heatwise.operators.splits import training_rows
from heatwise.session import checkpoint, materialize
from tests.compare import column

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2, subsample=0.8, colsample=0.5)


@pytest.fixture
def prepared(awkward_readings):
    return materialize(training_table(awkward_readings))


def test_partitioned_data_stores_features_once_and_preserves_predictions(prepared):
    train_df = training_rows(prepared)
    partitioned_df = partition_training_data(
        train_df, train_df.count(), SMALL_TREE_SETTINGS, keep=["end_t"]
    )
    assert partitioned_df.columns == ["id", "end_t", INPUT_VECTOR]
    model = with_prediction_offset(
        fit_regressor(partitioned_df, SMALL_TREE_SETTINGS), -2.5
    )
    assert column(score(model, partitioned_df), "pred", "id") == column(
        score(model, train_df), "pred", "id"
    )


def test_small_ensemble_of_deep_trees_skips_checkpointing(prepared):
    model = fit_regressor(
        training_rows(prepared),
        replace(SMALL_TREE_SETTINGS, max_depth=regressor.DEEP_TREES),
    )
    assert (
        model.stages[regressor.TREES_STAGE].getCheckpointInterval()
        > SMALL_TREE_SETTINGS.n_trees
    )


def test_large_tasks_checkpoint_less_often_without_changing_predictions(
    spark, monkeypatch
):
    settings = replace(
        SMALL_TREE_SETTINGS,
        n_trees=regressor.FEW_TREES + 1,
        max_depth=regressor.DEEP_TREES,
        n_tasks=1,
    )
    feature_exprs = [f"double(id % 3) AS {name}" for name in DEFAULT_FEATURES.names]
    train_df = spark.range(80_000).selectExpr(
        "id", "1670D + id % 6 AS end_t", *feature_exprs
    )
    partitioned_df = partition_training_data(
        train_df, train_df.count(), settings, keep=["end_t"]
    )
    subset_df = partitioned_df.filter("id < 100")
    subset_model = fit_regressor(subset_df, settings)
    full_model = fit_regressor(partitioned_df, settings)
    assert [
        model.stages[regressor.TREES_STAGE].getCheckpointInterval()
        for model in (subset_model, full_model)
    ] == [1, 2]
    monkeypatch.setattr(regressor, "_trees_per_checkpoint", lambda *args: 1)
    assert column(score(full_model, subset_df), "pred", "id") == column(
        score(fit_regressor(partitioned_df, settings), subset_df), "pred", "id"
    )
