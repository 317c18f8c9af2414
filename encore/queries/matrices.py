"""Model input queries. Matrices are returned in long format because their columns depend on the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.features.labels import labelled_accounts
from encore.features.records import ACCOUNT, Records
from encore.models import folds
from encore.models.scaling import Scaler
from encore.operators.columns import melt, create_small_table
from encore.plans.study import Study
from encore.settings import DEFAULT_SETTINGS
from encore.storage.scratch import resolve_output_folder
from encore.storage.store import StoredTable


def _fill_values_table(study: Study) -> DataFrame:
    rows = [(name, *astuple(stats)) for name, stats in study.imputation.items()]
    schema = (
        "feature string, value_count bigint, median_value double, mode_value double"
    )
    return create_small_table(study.records.spark, rows, schema)


def _scale_by_fold(
    matrix_df: DataFrame, features: list[str], scalers: Mapping[int, Scaler]
) -> DataFrame:
    rows = [
        (fold, name, scaler.center.get(name), scaler.spread.get(name))
        for fold, scaler in scalers.items()
        for name in features
    ]
    schema = "fold int, feature string, center double, spread double"
    scaler_params_df = F.broadcast(
        create_small_table(matrix_df.sparkSession, rows, schema)
    )
    return (
        melt(matrix_df, features, keep=[ACCOUNT, "fold"])
        .join(scaler_params_df, ["fold", "feature"])
        .withColumn("scaled", F.expr("(value - center) / spread"))
        .select(ACCOUNT, "feature", "fold", "center", "spread", "scaled")
    )


def top_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank, save and return the ten features most correlated with the label."""
    ranking = Study.open(spark, data_dir).ranking
    rows = [(name, rank, r) for rank, (name, r) in enumerate(ranking.items(), start=1)]
    ranking_table = StoredTable(resolve_output_folder(spark, output_dir))
    ranking_table.write(
        create_small_table(spark, rows, "feature string, feature_rank int, r double")
    )
    return ranking_table.read()


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected feature's median, mode and null count in the training set."""
    study = Study.open(spark, data_dir)
    null_count = (study.training.count() - F.col("value_count")).alias("null_count")
    return _fill_values_table(study).select(
        "feature", "value_count", null_count, "median_value", "mode_value"
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled, median-imputed training matrix and save the imputation values."""
    study = Study.open(spark, data_dir)
    StoredTable(resolve_output_folder(spark, output_dir)).write(
        _fill_values_table(study)
    )
    long_df = melt(study.matrix, study.chosen, keep=[ACCOUNT, "label"])
    return long_df.selectExpr(ACCOUNT, "feature", "value AS feature_value", "label")


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features for every requested account ID, imputed from training statistics."""
    study = Study.open(spark, data_dir)
    long_df = melt(study.requested, study.chosen, keep=[ACCOUNT, "is_known"])
    return long_df.selectExpr(ACCOUNT, "feature", "value AS feature_value", "is_known")


def robust_scaled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix centred by medians and scaled by interquartile ranges."""
    study = Study.open(spark, data_dir)
    matrix_df = study.matrix.withColumn("fold", F.lit(folds.NO_FOLD))
    return _scale_by_fold(matrix_df, study.chosen, {folds.NO_FOLD: study.scaler}).drop(
        "fold"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training accounts to five shuffled folds, stratified by label."""
    labelled_df = labelled_accounts(Records.open(spark, data_dir)).select(
        ACCOUNT, "label"
    )
    return folds.assign_stratified_folds(
        labelled_df, ACCOUNT, DEFAULT_SETTINGS.folds, DEFAULT_SETTINGS.seed
    )


def fold_scaled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each fold of the training matrix using statistics from the other folds."""
    study = Study.open(spark, data_dir)
    return _scale_by_fold(study.folded, study.chosen, study.fold_scalers)
