"""Select the accounts for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, Records
from encore.operators.partitioning import reduce_by_key


def account_labels(labels: DataFrame) -> DataFrame:
    """Aggregate non-null labels per account: first `label`, `label_rows` and a conflict flag."""
    agg_exprs = (
        F.min_by("label", "row_id").alias("label"),
        F.count("*").alias("label_rows"),
        (F.min("label") != F.max("label")).alias("conflicting"),
    )
    valid_df = labels.filter("label IS NOT NULL")
    return reduce_by_key(
        valid_df, ACCOUNT, lambda df: df.groupBy(ACCOUNT).agg(*agg_exprs)
    )


def labelled_accounts(tables: Records) -> DataFrame:
    """Return the training accounts: labelled ids that also have an account record or a purchase."""
    return account_labels(tables.labels).join(tables.universe, ACCOUNT, "left_semi")


def unique_account_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per account, so joins to per-account tables do not fan out."""
    return account_labels(labels).select(ACCOUNT, "label")


def requested_accounts(requests: DataFrame) -> DataFrame:
    """Return one row per requested id, with its `request_count` and `first_row_id`."""
    agg_exprs = F.count("*").alias("request_count"), F.min("row_id").alias(
        "first_row_id"
    )
    return reduce_by_key(
        requests, ACCOUNT, lambda df: df.groupBy(ACCOUNT).agg(*agg_exprs)
    )
