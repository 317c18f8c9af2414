"""Queries that train boosted trees. Pass `settings=Settings()` for the full boosting schedule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import count, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, Records
from encore.models.boosting import aucs_by_round
from encore.models.calibration import Calibration
from encore.models.ensemble import SCORES
from encore.models.importance import feature_importance
from encore.models.imputation import build_scoring_matrix
from encore.models.reasons import feature_effects
from encore.operators.columns import create_small_table
from encore.operators.keyed import union_all
from encore.plans.propensity import (
    open_sources,
    preview,
    read_published,
    train_and_score,
)
from encore.plans.scoring import Scorer
from encore.plans.training import TrainingRun
from encore.plans.tuning import Trial, try_candidates
from encore.queries.ridge import ridge_submission_file
from encore.settings import DEFAULT_SETTINGS, QUICK_SETTINGS, Settings
from encore.storage.locations import Location
from encore.storage.scratch import materialize, resolve_output_folder
from encore.storage.store import Store

HELD_OUT_FOLD = 1
PAUSE_ROUND = 50

# Hyperparameter grid of (max_leaves, ridge_penalty) pairs.
CANDIDATES = tuple(product((7, 31), (0.01, 1.0, 100.0, 10_000.0)))

# Manually selected features. The last two are skipped: one is non-numeric and the other does not exist.
NAMED_FEATURES = (
    "sub_months_since_last",
    "sub_counts",
    "tkt_season_year_count",
    "don_count_lifetime",
    "inc_tier_very_high",
    "pop_tier_rural",
    "zip_other",
    "city_other",
    "sub_package_mode",
    "no_such_feature",
)


def _create_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> TrainingRun:
    output = resolve_output_folder(spark, output_dir)
    return TrainingRun(
        open_sources(data_dir, output, settings), output / "work", settings
    )


def _stored(scorer: Scorer, output: Location) -> Scorer:
    scorer.save(output / "model")
    return Scorer.load(output / "model")


def propensity_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Run the full pipeline and score each request's propensity to subscribe to the target season."""
    result = train_and_score(
        spark, data_dir, resolve_output_folder(spark, output_dir), settings
    )
    return result.answers.drop("is_known")


def cross_validated_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return the out-of-fold tree, ridge and blended scores for every training account."""
    return _create_training_run(spark, data_dir, output_dir, settings).out_of_fold()


def cross_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Report the ensemble's AUCs and best boosting round per fold, with pooled AUCs as fold 0."""
    return _create_training_run(spark, data_dir, output_dir, settings).report()


def prediction_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return the tree, ridge and blended scores for the first ten held-out accounts of each fold."""
    return preview(cross_validated_ensemble(spark, data_dir, output_dir, settings))


def saved_ensemble_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Score the requested accounts with a saved and reloaded ensemble."""
    output = resolve_output_folder(spark, output_dir)
    scorer = _stored(
        _create_training_run(spark, data_dir, output.path, settings).scorer(), output
    )
    return scorer.account_scores(Records.open(spark, data_dir).requests).select(
        ACCOUNT, *SCORES
    )


def resumed_ensemble_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Train two folds, resume in a second attempt, and return the out-of-fold scores."""
    output_dir = resolve_output_folder(spark, output_dir).path
    _create_training_run(spark, data_dir, output_dir, settings).fit_folds([1, 2])
    resumed_run = _create_training_run(spark, data_dir, output_dir, settings)
    scores_df = resumed_run.out_of_fold()
    fold_attempts = F.lit(
        list(map(resumed_run.progress().last_attempt, settings.fold_numbers))
    )
    attempt = F.element_at(fold_attempts, F.col("fold")).alias("attempt")
    return scores_df.select(ACCOUNT, "label", "fold", attempt, "predicted")


def full_schedule_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pause_at: int = PAUSE_ROUND,
) -> DataFrame:
    """Train on the full schedule, pausing and resuming once, and return the log of all rounds.

    The trained ensemble is saved for scoring.
    """
    output = resolve_output_folder(spark, output_dir)
    first_run = _create_training_run(spark, data_dir, output.path, settings)
    first_run.boost(settings.fold_numbers, pause_at=pause_at)
    resumed_run = _create_training_run(spark, data_dir, output.path, settings)
    resumed_run.scorer().save(output / "model")
    return resumed_run.progress().read()


def boosted_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return each training account's probability from one boosted tree model, with fold 1 held out."""
    run = _create_training_run(spark, data_dir, output_dir, settings)
    (fold_models,) = run.fit_folds([HELD_OUT_FOLD])
    return run.matrix.read().select(
        ACCOUNT,
        "label",
        (F.col("fold") == HELD_OUT_FOLD).alias("held_out"),
        fold_models.tree_score(run.preparation.chosen).alias("probability"),
    )


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return the training and validation AUC for each boosting round until early stopping."""
    run = _create_training_run(spark, data_dir, output_dir, settings)
    state = run.boost([HELD_OUT_FOLD]).folds[HELD_OUT_FOLD]
    training_df = run.examples([HELD_OUT_FOLD]).filter("NOT held_out")
    valid_aucs = (boosting_round.valid_auc for boosting_round in state.rounds)
    learning_curve = zip(count(1), aucs_by_round(training_df, state.grown), valid_aucs)
    schema = "round_no int, train_auc double, valid_auc double"
    return create_small_table(spark, learning_curve, schema).withColumns(
        {
            "is_best": F.col("round_no") == state.best_round,
            "patience": F.lit(settings.boosting.patience),
            "max_rounds": F.lit(settings.boosting.max_rounds),
        }
    )


def published_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Publish the ridge baseline, replace it with a full run, and read back the published output."""
    output = resolve_output_folder(spark, output_dir)
    ridge_submission_file(spark, data_dir, output.path)
    train_and_score(spark, data_dir, output, settings)
    return read_published(output)


def named_feature_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = replace(QUICK_SETTINGS, features=NAMED_FEATURES),
) -> DataFrame:
    """Score the requested accounts with an ensemble trained on `settings.features`."""
    output = resolve_output_folder(spark, output_dir)
    scorer = _stored(
        _create_training_run(spark, data_dir, output.path, settings).scorer(), output
    )
    features_used = F.lit(list(scorer.model.names)).alias("features_used")
    scores_df = scorer.account_scores(Records.open(spark, data_dir).requests)
    return scores_df.select(ACCOUNT, "is_known", features_used, *SCORES)


def calibrated_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return probabilities for training and requested accounts, calibrated on out-of-fold scores."""
    output = resolve_output_folder(spark, output_dir)
    run = _create_training_run(spark, data_dir, output.path, settings)
    oof_df = materialize(run.out_of_fold())
    scorer = _stored(replace(run.scorer(), calibration=Calibration.fit(oof_df)), output)
    requested_df = scorer.account_scores(Records.open(spark, data_dir).requests)
    combined_df = union_all(
        scores_df.withColumn("population", F.lit(name))
        for name, scores_df in (("training", oof_df), ("requested", requested_df))
    )
    calibrated_df = scorer.calibration.apply(combined_df)
    return calibrated_df.select("population", ACCOUNT, "label", "score", "probability")


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return each feature's positive or negative effect on each requested account's score."""
    output = resolve_output_folder(spark, output_dir)
    scorer = _stored(
        _create_training_run(spark, data_dir, output.path, settings).scorer(), output
    )
    requests_df = Records.open(spark, data_dir).requests
    matrix_df = build_scoring_matrix(
        scorer.table.rows, requests_df, scorer.model.imputation
    )
    return feature_effects(scorer.model, matrix_df)


def ensemble_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return each feature's split count in the saved trees and its permutation importance (AUC drop)."""
    run = _create_training_run(spark, data_dir, output_dir, settings)
    return feature_importance(run.ensemble, run.matrix.read())


def ensemble_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
    param_grid: Sequence[tuple[int, float]] = CANDIDATES,
) -> DataFrame:
    """Grid search max leaves and ridge penalty, save the best ensemble, and return each trial's pooled AUCs."""
    output = resolve_output_folder(spark, output_dir)
    run = _create_training_run(spark, data_dir, output.path, settings)
    trials = try_candidates(run, param_grid)
    best_trial = max(trials, key=Trial.merit)
    run.scorer(best_trial.ensemble).save(output / "model")
    results = [{**trial.summary(), "is_best": trial is best_trial} for trial in trials]
    Store(output / "search").commit(
        {"settings": asdict(settings), "candidates": results}
    )
    schema = (
        "max_leaves int, ridge_penalty double, account_count bigint,"
        " tree_auc double, ridge_auc double, blend_auc double, is_best boolean"
    )
    return create_small_table(spark, (result.values() for result in results), schema)
