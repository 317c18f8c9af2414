"""Model persistence, batch scoring and submission output."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.features.records import ACCOUNT, Records
from encore.features.table import (
    FeatureBasis,
    FeatureTable,
    build_features_from_metadata,
)
from encore.models.calibration import Calibration
from encore.models.ensemble import Ensemble, RidgeBaseline
from encore.models.imputation import impute_scoring_features, build_scoring_matrix
from encore.operators.drift import compare_distributions, value_counts
from encore.operators.partitioning import skew_join
from encore.session import run_concurrently
from encore.sources.csv_files import read_csv, write_csv
from encore.storage.clustered import ClusteredTables, write_clustered
from encore.storage.locations import Location
from encore.storage.store import COMMIT_MARKER, Store

MODEL_KINDS = {model_cls.__name__: model_cls for model_cls in (Ensemble, RidgeBaseline)}


def save_features(
    table: FeatureTable, folder: Location, **extra_artifacts: Any
) -> None:
    """Commit a feature table with its metadata and any extra artifacts from the same build.

    Feature rows are clustered by account. Other DataFrames are written to their own subdirectories,
    and the remaining values are stored in the commit metadata.
    """
    artifacts = {**vars(table.basis), **extra_artifacts}
    tables = {
        name: artifact
        for name, artifact in artifacts.items()
        if isinstance(artifact, DataFrame)
    }

    def write_tables(path: str) -> None:
        features_dir = Location(folder.spark, path) / "rows"
        run_concurrently(
            folder.spark,
            lambda: write_clustered(
                table.rows, ACCOUNT, features_dir, table.rows.count()
            ),
            *(
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            ),
        )

    schemas = {
        name: df.schema.toDDL() for name, df in {**tables, "rows": table.rows}.items()
    }
    values = {
        name: artifact for name, artifact in artifacts.items() if name not in tables
    }
    Store(folder).commit({**values, "schemas": schemas}, write=write_tables)


def load_features(folder: Location) -> tuple[FeatureTable, dict[str, Any]]:
    """Load the feature table and extra artifacts from the latest `save_features` commit."""
    spark = folder.spark
    commit = Store(folder).location()
    artifacts = json.loads((commit / COMMIT_MARKER).read_text())
    schemas = artifacts.pop("schemas")
    clustered_tables = ClusteredTables(
        spark, [commit / "rows"], ACCOUNT, schemas.pop("rows")
    )
    for name, schema in schemas.items():
        artifacts[name] = spark.read.schema(schema).parquet(f"{commit}/{name}")
    metadata = FeatureBasis(
        **{field.name: artifacts.pop(field.name) for field in fields(FeatureBasis)}
    )
    return FeatureTable(clustered_tables.read(), metadata, clustered_tables), artifacts


@dataclass(frozen=True)
class Scorer:
    """A model bundled with its account features. Scoring requires no labels or source tables.

    Both are saved in one commit because affinity codes, tiers, address levels and the major donor
    flag are only valid with the feature metadata used in training. `training_counts` holds the
    training feature distributions when drift monitoring is enabled.
    """

    model: Ensemble | RidgeBaseline
    table: FeatureTable
    calibration: Calibration | None = None
    training_counts: DataFrame | None = None

    def save(self, folder: Location) -> None:
        save_features(
            FeatureTable(
                self.table.rows.select(ACCOUNT, *self.model.imputation),
                self.table.basis,
            ),
            folder,
            kind=type(self.model).__name__,
            model=asdict(self.model),
            calibration=self.calibration and asdict(self.calibration),
            training_counts=self.training_counts,
        )

    @classmethod
    def load(cls, folder: Location) -> Scorer:
        table, artifacts = load_features(folder)
        model = MODEL_KINDS[artifacts["kind"]].from_dict(artifacts["model"])
        calibration = artifacts["calibration"] and Calibration(
            **artifacts["calibration"]
        )
        return cls(model, table, calibration, artifacts["training_counts"])

    def on_fresh(self, cleaned: Records) -> Scorer:
        """Return a scorer with features rebuilt from new data, without reading labels or refitting."""
        metadata = self.table.basis
        return replace(
            self,
            table=FeatureTable(
                build_features_from_metadata(cleaned, metadata), metadata
            ),
        )

    def narrowed_to(self, requests: DataFrame) -> Scorer:
        """Return a scorer pruned to `requests`, skipping most feature rows of other accounts."""
        return replace(self, table=self.table.narrowed_to(requests))

    def drift(self, cleaned: Records) -> DataFrame:
        """Measure feature drift between the training accounts and all patrons in the new data.

        Returns the `compare_distributions` output with a `chosen` flag for features the model uses.
        Requires neither labels nor the original source tables.
        """
        if self.training_counts is None:
            raise InputError(
                "the model has no stored distributions; train it with watch_drift"
            )
        baseline = self.training_counts
        current_df = self.on_fresh(cleaned).table.rows
        monitored_features = sorted(
            row.feature for row in baseline.select("feature").distinct().collect()
        )
        drift_df = compare_distributions(
            baseline, value_counts(current_df, monitored_features)
        )
        is_model_feature = (
            F.col("feature").isin(list(self.model.imputation)).alias("chosen")
        )
        return drift_df.select("feature", is_model_feature, *drift_df.columns[1:])

    def patron_scores(self) -> DataFrame:
        """Score every account in the feature table, keeping its pre-imputation row as `unfilled`."""
        features_df = self.table.rows.withColumn("unfilled", F.struct("*"))
        imputed_df = features_df.select(
            ACCOUNT, "unfilled", *impute_scoring_features(self.model.imputation)
        )
        return self.model.score(imputed_df).drop(*self.model.imputation)

    def account_scores(self, requests: DataFrame) -> DataFrame:
        """Score each distinct requested id. Unknown ids are scored with all-zero features."""
        matrix = build_scoring_matrix(self.table.rows, requests, self.model.imputation)
        return self.model.score(matrix).drop(*self.model.imputation)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return `row_id`, `id`, `is_known` and `predicted` for each request. Null ids score 0."""
        return skew_join(
            requests, self.account_scores(requests), ACCOUNT, "left"
        ).select(
            "row_id",
            F.col(ACCOUNT).alias("id"),
            F.coalesce("is_known", F.lit(False)).alias("is_known"),
            F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
        )


def write_submission(
    predictions: DataFrame,
    folder: Location,
    metadata: Any = None,
    single_file: bool = False,
) -> Location:
    """Commit an `id,predicted` CSV submission in request order and return its location.

    The previous submission is replaced only after the write completes. The `CURRENT` file in
    `folder` then points to the subdirectory of CSV files, where `_COMMIT` holds `metadata` as JSON.
    `predictions` should be materialized because it is counted, sampled and sorted.
    """
    submission_df = predictions.select("row_id", "id", "predicted")
    write = partial(
        write_csv,
        submission_df,
        single_file=single_file,
        row_count=submission_df.count(),
    )
    return Store(folder).commit(metadata, write=write)


def read_submission(folder: Location) -> DataFrame:
    """Read the current submission in `folder`, with a 1-based `line_no` column."""
    submission_df = read_csv(folder.spark, Store(folder).location())
    return submission_df.selectExpr(
        "row_id AS line_no", "id", "double(predicted) AS predicted"
    )
