"""Queries that screen features against the label and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.features.addresses import address_levels
from encore.features.labels import unique_account_labels
from encore.features.records import ACCOUNT, Records
from encore.models import selection
from encore.plans import screening
from encore.plans.study import Study
from encore.settings import DEFAULT_SETTINGS


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label, before imputation."""
    study = Study.open(spark, data_dir)
    return selection.label_correlations(study.training, study.candidates)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ZIP and city indicator's correlation with the label."""
    tables = Records.open(spark, data_dir)
    levels_df = address_levels(tables, DEFAULT_SETTINGS.min_level_accounts)
    labelled_df = levels_df.join(unique_account_labels(tables.labels), ACCOUNT, "left")
    return screening.indicator_correlations(labelled_df)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature."""
    study = Study.open(spark, data_dir)
    return screening.feature_auc(study.training, study.candidates)


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's AUC to within 0.005, without sorting the accounts."""
    study = Study.open(spark, data_dir)
    return screening.feature_auc(study.training, study.candidates, exact=False)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature over the training accounts."""
    study = Study.open(spark, data_dir)
    return screening.approx_quartiles(study.training, study.candidates)


def chosen_feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the chosen features carry the same information."""
    study = Study.open(spark, data_dir)
    return screening.collinearity(study.matrix, study.chosen)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's missing values and range for training and scoring accounts."""
    study = Study.open(spark, data_dir)
    return screening.coverage(study.features, study.records.requests, study.candidates)
