"""Model evaluation reports. Scores that match to nine decimal places are treated as ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.features.purchases import season_snapshots, season_totals
from encore.features.records import ACCOUNT
from encore.functions.arithmetic import safe_divide, without_noise
from encore.models.ridge import CrossProducts
from encore.models.scaling import fit_scalers_by
from encore.operators.auc import roc_auc
from encore.operators.columns import create_small_table
from encore.operators.keyed import top_per_group
from encore.operators.ordering import tier_upper_ranks, ordinal_rank, tier_by_cuts
from encore.storage.scratch import materialize

DECILES = range(1, 11)
BACKTEST_FEATURES = (
    "sub_counts",
    "sub_season_year_nunique",
    "sub_months_since_last",
    "sub_total_seats",
)


def _score_desc_order() -> list[Column]:
    return [without_noise(F.col("predicted")).desc(), F.col(ACCOUNT)]


def top_prospects(scored: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the highest-scoring accounts in each group, with a `prospect_rank` column."""
    return top_per_group(scored, group_col, _score_desc_order(), limit, "prospect_rank")


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per score decile. Decile 1 has the highest scores."""
    scores = scored.select(ACCOUNT, "label", "predicted")
    row_count = scored.count()
    ranked_df = ordinal_rank(scores, _score_desc_order(), row_count=row_count)
    decile = tier_by_cuts(
        F.col("rank"), tier_upper_ranks(row_count, len(DECILES)), DECILES
    )
    deciles = ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("account_count"),
        F.sum("label").alias("positives"),
        F.avg("predicted").alias("mean_score"),
    )
    window = Window.partitionBy()  # A global window is safe here: at most ten rows.
    total_positives = F.sum("positives").over(window)
    base_rate = total_positives / F.sum("account_count").over(window)
    return deciles.withColumns(
        {
            "lift": safe_divide(F.col("positives") / F.col("account_count"), base_rate),
            "captured": safe_divide(
                F.sum("positives").over(window.orderBy("decile")), total_positives
            ),
        }
    )


def auc_by_segment(scored: DataFrame, segment: str) -> DataFrame:
    """Compute account count, positives, mean score and exact AUC per non-null `segment` value."""
    scored = materialize(scored.select(segment, "label", "predicted"))
    segment_stats = scored.groupBy(segment).agg(
        F.count("*").alias("account_count"), F.avg("predicted").alias("mean_score")
    )
    rounded = scored.withColumn("predicted", without_noise(F.col("predicted")))
    return segment_stats.join(
        roc_auc(rounded, "predicted", "label", by=[segment]), segment
    ).select(segment, "account_count", "positives", "mean_score", "auc")


def season_backtest(
    subscriptions: DataFrame, seasons: Sequence[int], penalty: float
) -> DataFrame:
    """Compute each season's AUC for a ridge model trained on the previous season.

    Each year's dataset contains the accounts that subscribed before that year, with point-in-time
    features and a label for whether they subscribed in that year. Each pass covers all years.
    """
    years = sorted({*seasons, *(season - 1 for season in seasons)})
    totals = materialize(season_totals(subscriptions))
    renewals = totals.selectExpr("season_year AS cutoff", ACCOUNT, "1 AS label")
    snapshots = season_snapshots(totals, years)
    labeled_df = materialize(
        snapshots.join(renewals, ["cutoff", ACCOUNT], "left").fillna(0, "label")
    )

    scalers = fit_scalers_by(labeled_df, BACKTEST_FEATURES, F.col("cutoff"), years)
    stats = CrossProducts.of(
        labeled_df, BACKTEST_FEATURES, scalers[years[-1]], F.col("cutoff")
    )

    def score_season(season: int) -> Column:
        scaler = scalers[season - 1]
        has_training_data = stats.count(season - 1) > 0
        model = stats.solve([season - 1], scaler, penalty)
        return F.when(
            (F.col("cutoff") == season) & F.lit(has_training_data), model.score(scaler)
        )

    scored = labeled_df.withColumn(
        "score", F.coalesce(*map(score_season, seasons))
    ).select(
        F.col("cutoff").alias("season_year"),
        "label",
        without_noise(F.col("score")).alias("score"),
    )
    season_counts = create_small_table(
        subscriptions.sparkSession,
        [
            (year, stats.count(year - 1), stats.count(year), stats.positives(year))
            for year in seasons
        ],
        "season_year int, train_accounts bigint, test_accounts bigint, test_positives bigint",
    )
    aucs = roc_auc(scored, "score", "label", by=["season_year"])
    return season_counts.join(aucs.select("season_year", "auc"), "season_year", "left")
