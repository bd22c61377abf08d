"""Test model training, evaluation and tuning on synthetic data with a known signal."""

from dataclasses import astuple, replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens import cli
from offerlens.modeling import evaluation, tuning
from offerlens.modeling.features import fold_index, filter_labelled, split_frames
from offerlens.modeling.learners import TUNED_SETTINGS, Boosting
from offerlens.modeling.model import FIT_PARTITIONS_SETTING, Model, TrainingSet
from offerlens.modeling.trainer import SpendTrainer
from offerlens.schema import CUSTOMER_FEATURES, FEATURES, NUMERIC_FEATURES, TRAIN
from offerlens.sources.stages import write_stage
from tests.helpers import assert_same_rows, make_df, collect_tuples

SMALL_BOOSTING_PARAMS = Boosting(n_estimators=4, learning_rate=0.2, max_depth=3)
SMALL_SEARCH_SPACE = tuning.SEARCH_SPACE | {
    "n_estimators": tuning.ParamRange(1, 11, costly=True),
    "max_depth": tuning.ParamRange(1, 3, costly=True),
}


@pytest.fixture(scope="module")
def planted_path(spark, tmp_path_factory):
    """Write a synthetic training table and return its path.

    Spend increases with the credit limit, doubles for BOGO offers and is higher when age is null.
    """
    rng, rows = np.random.default_rng(2), []
    for n in range(1200):
        credit_limit = float(rng.integers(1, 4))
        offer_type = ["bogo", "discount", None][rng.integers(3)]
        age = [None, 0.0, 40.0][rng.integers(3)]
        spend = (
            10 * credit_limit * (2 if offer_type == "bogo" else 1)
            + 15 * (age is None)
            + rng.normal()
        )
        rows.append(
            {"transaction_id": n, "account_id": str(n // 2), "is_offer": n % 4 > 0}
            | {
                "split": "train" if n < 900 else "test",
                "target": None if n % 97 == 0 else spend,
            }
            | {"offer_id": offer_type, "offer_type": offer_type, "duration": 7.0}
            | {"credit_card_limit": credit_limit, "age": age}
        )
    schema = (
        "transaction_id bigint, account_id string, offer_id string, is_offer boolean, "
        "split string, target double, offer_type string, "
        + ", ".join(f"{feature} double" for feature in NUMERIC_FEATURES)
    )
    path = str(tmp_path_factory.mktemp("planted") / "unified")
    write_stage(make_df(spark, rows, schema).coalesce(1), path)
    return path


@pytest.fixture(scope="module")
def trainer(spark, planted_path):
    spend_trainer = SpendTrainer(spark, planted_path, settings=SMALL_BOOSTING_PARAMS)
    spend_trainer.fit()
    return spend_trainer


def predictions(model, df):
    return model.score(df).select("transaction_id", "prediction")


def rmse(scored_pdf):
    return ((scored_pdf.target - scored_pdf.prediction) ** 2).mean() ** 0.5


def test_model_recovers_synthetic_signal(trainer):
    metrics = {row.metric: row.test for row in trainer.evaluate().collect()}
    assert metrics["r2"] > 0.9 and metrics["spearman_correlation"] > 0.9


def test_missing_table_or_model_raises(spark, planted_path):
    with pytest.raises(FileNotFoundError):
        SpendTrainer(spark, planted_path + "-missing")
    with pytest.raises(ValueError, match="no model"):
        SpendTrainer(spark, planted_path).evaluate()


def test_split_frames(trainer):
    split_dfs = split_frames(trainer.table)
    assert {split: df.count() for split, df in split_dfs.items()} == {
        "train": 900,
        "test": 300,
    }
    assert split_dfs["test"].columns == ["transaction_id", *FEATURES, "target"]


def test_hyperparameters_are_applied_to_fitted_model(spark, planted_path):
    with pytest.warns(UserWarning, match="num_leaves, reg_alpha, reg_lambda"):
        tuned_params = Boosting().override(TUNED_SETTINGS, strict=False)
    assert tuned_params.estimator().getMaxIter() == 295
    gbt_model = (
        SpendTrainer(spark, planted_path, settings=tuned_params)
        .fit(n_estimators=2)
        .trees
    )
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getMinInstancesPerNode(),
    ) == (2, 4, 36)
    assert gbt_model.treeWeights[1] == TUNED_SETTINGS["learning_rate"]
    assert gbt_model.getSubsamplingRate() == TUNED_SETTINGS["subsample"]
    assert (
        float(gbt_model.getFeatureSubsetStrategy())
        == TUNED_SETTINGS["colsample_bytree"]
    )


def test_training_uses_one_partition_per_core_unless_configured(
    spark, trainer, planted_path
):
    assert (
        trainer.training_set.rows.rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    session = spark.newSession()
    session.conf.set(FIT_PARTITIONS_SETTING, "5")
    training_set = SpendTrainer(session, planted_path).training_set
    assert [
        dataset.rows.rdd.getNumPartitions()
        for dataset in (training_set, training_set.shared_by(3))
    ] == [5, 2]


def test_categorical_features_are_unordered_and_treat_null_as_category(spark, tmp_path):
    rows = [(n % 6 or None, [None, "None"][n % 5 > 2], "train") for n in range(600)]
    df = make_df(spark, rows, "code int, word string, split string").withColumn(
        "y", 10.0 * (F.zeroifnull("code") % 2) + F.col("word").isNull().cast("int")
    )
    write_stage(df, tmp_path / "table")
    single_tree_params = Boosting(n_estimators=1, max_depth=2)
    features = ["code", "word"]
    trainer = SpendTrainer(
        spark, tmp_path / "table", features, single_tree_params, "y", features
    )
    trainer.fit()
    assert rmse(trainer.predictions().toPandas()) == pytest.approx(0)
    with pytest.raises(ValueError, match="not among the features"):
        SpendTrainer(
            spark, tmp_path / "table", ["word"], single_tree_params, "y", features
        ).fit()


def test_unsupported_or_unknown_hyperparameters_raise():
    with pytest.raises(ValueError, match="reg_lambda"):
        Boosting().override({"reg_lambda": 1.0})
    with pytest.raises(TypeError):
        Boosting().override({"n_trees": 5}, strict=False)


def test_fit_is_independent_of_test_targets_and_partitioning(spark, trainer, tmp_path):
    corrupted_target = F.when(F.col("split") == TRAIN, F.col("target")).otherwise(1e6)
    write_stage(
        trainer.table.withColumn("target", corrupted_target).repartition(5),
        tmp_path / "other",
    )
    subsample_params = replace(
        SMALL_BOOSTING_PARAMS, subsample=0.6, colsample_bytree=0.5
    )
    baseline_model = trainer.training_set.boost(subsample_params)
    retrained_model = SpendTrainer(
        spark, tmp_path / "other", settings=subsample_params
    ).fit()
    assert_same_rows(
        predictions(baseline_model, trainer.table),
        predictions(retrained_model, trainer.table),
    )


def test_saved_model_scores_unseen_and_missing_values(trainer, tmp_path):
    trainer.model.save(tmp_path / "model")
    unseen_df = trainer.table.withColumns(
        {"offer_type": F.lit("new"), "duration": F.lit(None)}
    )
    scored_df = predictions(Model.load(tmp_path / "model"), unseen_df)
    assert np.isfinite(scored_df.toPandas().prediction).all()
    assert_same_rows(scored_df, predictions(trainer.model, unseen_df))


def test_cli_fits_and_saves_model(planted_path, tmp_path, capsys):
    options = ["--customer-only", "--settings", '{"n_estimators": 2}']
    cli.main(["fit", planted_path, str(tmp_path / "model"), *options])
    model = Model.load(tmp_path / "model")
    assert (tuple(model.features), model.trees.getNumTrees) == (CUSTOMER_FEATURES, 2)
    assert "spearman_correlation" in capsys.readouterr().out


def test_boosting_curve(trainer):
    curve_pdf = evaluation.boosting_curve(trainer.model, trainer.table).toPandas()
    three_tree_model = trainer.training_set.boost(
        replace(SMALL_BOOSTING_PARAMS, n_estimators=3)
    )
    scored_pdf = three_tree_model.score(
        filter_labelled(trainer.table, "test")
    ).toPandas()
    assert (
        list(curve_pdf.n_trees) == [1, 2, 3, 4]
        and curve_pdf.train_rmse.is_monotonic_decreasing
    )
    assert curve_pdf.test_rmse[2] == pytest.approx(rmse(scored_pdf))
    assert list(curve_pdf.index[curve_pdf.is_best]) == [curve_pdf.test_rmse.idxmin()]


def test_cross_validation_scores_held_out_rows(trainer):
    folds_pdf = tuning.cross_validate(
        trainer.training_set, SMALL_BOOSTING_PARAMS, "account_id"
    ).toPandas()
    train_df = filter_labelled(trainer.table, TRAIN)
    fold = fold_index("account_id")
    model = trainer.training_set.where(fold != 1).boost(SMALL_BOOSTING_PARAMS)
    held_out_pdf = model.score(train_df.where(fold == 1)).toPandas()
    assert folds_pdf.n_rows.sum() == train_df.count() and folds_pdf.n_rows[1] == len(
        held_out_pdf
    )
    assert folds_pdf.rmse[1] == pytest.approx(rmse(held_out_pdf))
    assert np.allclose(folds_pdf.mean_spearman, folds_pdf.spearman_correlation.mean())


def test_trial_concurrency_is_limited_by_cache_capacity(
    spark, planted_path, monkeypatch
):
    session = spark.newSession()
    training_set = SpendTrainer(session, planted_path).training_set
    candidates = [
        Boosting(n_estimators=2, max_depth=1, subsample=x) for x in (0.5, 0.6, 0.8, 1.0)
    ]
    original_boost = TrainingSet.boost

    def run_and_check_concurrency(expected_concurrency):
        barrier = Barrier(expected_concurrency, timeout=60)
        active_fits = []
        active_counts = []

        def boost_spy(dataset, settings):
            active_fits.append(settings)
            active_counts.append(len(active_fits))
            barrier.wait()
            model = original_boost(dataset, settings)
            active_fits.pop()
            return model

        monkeypatch.setattr(TrainingSet, "boost", boost_spy)
        trials = tuning.run_trials(training_set, candidates)
        assert (len(active_counts), max(active_counts)) == (12, expected_concurrency)
        return [
            value for trial in trials for fold in trial.folds for value in astuple(fold)
        ]

    unthrottled_scores = run_and_check_concurrency(12)
    trial_rows_per_core = (
        2 * training_set.rows.count() / spark.sparkContext.defaultParallelism
    )
    for max_rows_per_core, concurrent_fits in ((2.5 * trial_rows_per_core, 6), (0, 3)):
        session.conf.set("spark.offerlens.fitRowsPerCore", str(int(max_rows_per_core)))
        assert run_and_check_concurrency(concurrent_fits) == pytest.approx(
            unthrottled_scores, rel=1e-12
        )


@pytest.fixture
def search_towards(monkeypatch):
    """Return a function that runs the search with a synthetic loss instead of fitting models."""

    def run_search(loss_fn, n_trials, **options):
        def fake_run_trials(training_set, candidates, *args, **kwargs):
            return [
                tuning.Trial(c, (tuning.FoldScore(0, 1, loss_fn(c)),))
                for c in candidates
            ]

        monkeypatch.setattr(tuning, "run_trials", fake_run_trials)
        return tuning.search(None, n_trials, **options)

    return run_search


def test_search_is_deterministic_and_within_bounds(spark, search_towards):
    first, second = (
        search_towards(lambda params: abs(params.learning_rate - 0.03), 32)
        for _ in range(2)
    )
    assert first == second and len({trial.settings for trial in first.trials}) == 32
    history_pdf = first.history(spark).toPandas()
    for name, param_range in tuning.SEARCH_SPACE.items():
        assert history_pdf[name].between(param_range.low, param_range.high).all()
    assert list(history_pdf.best_rmse_so_far) == list(history_pdf.rmse.cummin())
    assert list(history_pdf.trial[history_pdf.is_best]) == [history_pdf.rmse.idxmin()]


def test_search_selects_expensive_params_when_they_reduce_loss(search_towards):
    best_params = search_towards(
        lambda params: 1 / (params.n_estimators * params.max_depth), 30
    ).best.settings
    assert best_params.n_estimators == 500 and best_params.max_depth >= 11


@pytest.mark.parametrize("name", tuning.SEARCH_SPACE)
def test_search_reaches_both_bounds_in_thirty_distinct_trials(search_towards, name):
    param_range = tuning.SEARCH_SPACE[name]
    for sign, bound in ((1, param_range.low), (-1, param_range.high)):
        result = search_towards(lambda params: sign * getattr(params, name), 30)
        assert getattr(result.best.settings, name) == pytest.approx(bound)
        assert (
            len({replace(trial.settings, n_estimators=0) for trial in result.trials})
            == 30
        )
