"""Ridge regression on all numeric features and any number of address indicators.

Each account is a sparse vector of its numeric features and two indicators. MLlib's iterative solver
fits these vectors, so time and memory are linear rather than quadratic in the number of features.

The solver converges slowly on collinear or poorly scaled features like these, so the numeric
features are whitened first. The L2 penalty is applied by appending one row per feature to the
design matrix. These rows are whitened too, which preserves the solution of the original problem.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.errors import InputError
from encore.features.addresses import (
    ADDRESS_LEVEL_COLUMNS,
    active_indicators,
    indicator_of,
    index_indicators,
)
from encore.features.records import ACCOUNT
from encore.models.imputation import (
    Imputation,
    fit_imputation,
    imputation_from_dict,
    impute_scoring_features,
    build_training_matrix,
)
from encore.models.ridge import Ridge
from encore.models.scaling import Scaler, fit_scaler
from encore.operators.partitioning import look_up
from encore.session import run_concurrently
from encore.storage.locations import Location
from encore.storage.scratch import materialize
from encore.storage.store import Store

MAX_ITERATIONS = 10_000
TOLERANCE = 1e-12
# The solver keeps about 30 weight vectors on the driver and broadcasts one.
MAX_INPUTS = 1 << 24

_WEIGHTS_SCHEMA = "indicator string, weight double"
_POINTS_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class WideRidge:
    """A linear model over imputed and scaled `numeric` features, plus a weight per indicator."""

    imputation: Imputation
    scaler: Scaler
    numeric: Ridge
    indicator_weights: DataFrame

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `zip_weight`, `city_weight` and `predicted` columns for each account.

        Numeric features are returned imputed. Levels unseen in training get a weight of 0.
        """
        imputed_cols = dict(
            zip(self.imputation, impute_scoring_features(self.imputation))
        )
        joined_df = _join_indicator_values(
            features_df.withColumns(imputed_cols), self.indicator_weights, "weight"
        )
        weight_cols = ["zip_weight", "city_weight"]
        predicted = sum(map(F.col, weight_cols), self.numeric.score(self.scaler))
        return joined_df.fillna(0.0, weight_cols).withColumn("predicted", predicted)

    def save(self, folder: Location) -> None:
        """Save the indicator weights as Parquet and the rest of the model as commit metadata."""
        imputation_dict = {name: asdict(fill) for name, fill in self.imputation.items()}
        metadata = {
            "imputation": imputation_dict,
            "scaler": asdict(self.scaler),
            "numeric": asdict(self.numeric),
        }
        Store(folder).commit(metadata, write=self.indicator_weights.write.parquet)

    @classmethod
    def load(cls, folder: Location) -> WideRidge:
        store = Store(folder)
        metadata = store.note()
        reader = folder.spark.read.schema(_WEIGHTS_SCHEMA)
        return cls(
            imputation_from_dict(metadata["imputation"]),
            Scaler(**metadata["scaler"]),
            Ridge(**metadata["numeric"]),
            reader.parquet(store.location().path),
        )


def _join_indicator_values(
    df: DataFrame, indicators_df: DataFrame, suffix: str
) -> DataFrame:
    """Add `zip_<suffix>` and `city_<suffix>` from a materialized (indicator, value) table."""
    for level in ADDRESS_LEVEL_COLUMNS:
        lookup_df = indicators_df.toDF("indicator", level.replace("level", suffix))
        keyed_df = df.withColumn("indicator", indicator_of(level))
        df = look_up(keyed_df, lookup_df, "indicator", "left").drop("indicator")
    return df


def _penalty_rows(
    design_df: DataFrame, num_dense: int, num_indicators: int, penalty: float
) -> DataFrame:
    """Build one zero-label L2 penalty row per feature, excluding the intercept."""
    sqrt_penalty = f"sqrt({float(penalty)!r}D)"
    return design_df.sparkSession.range(
        1, num_dense + num_indicators, numPartitions=1
    ).selectExpr(
        "0D AS label",
        f"transform(sequence(0, {num_dense - 1}), place -> IF(place = id, {sqrt_penalty}, 0)) AS dense",
        f"filter(array(int(id - {num_dense})), place -> place >= 0) AS active",
        f"{sqrt_penalty} AS value",
    )


def _whitening_matrix(design_df: DataFrame, num_dense: int) -> np.ndarray:
    """Compute the matrix that decorrelates the `dense` features and normalizes their scale."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_dense, num_dense))
        for batch in batches:
            dense = batch["dense"].flatten().to_numpy().reshape(-1, num_dense)
            partial_gram += dense.T @ dense
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "total": partial_gram.ravel()}
        )

    partials_df = design_df.select("dense").mapInArrow(
        compute_partial_gram, "cell bigint, total double"
    )
    totals = [
        total for _, total in sorted(partials_df.groupBy("cell").sum("total").collect())
    ]
    gram = np.reshape(totals, (num_dense, num_dense))
    norms = np.sqrt(np.diag(gram))
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    return (
        eigvecs
        / np.sqrt(np.maximum(eigvals, num_dense * np.finfo(float).eps))
        / norms[:, None]
    )


def _to_labeled_points(
    design_df: DataFrame, whitening: np.ndarray, num_features: int
) -> DataFrame:
    """Convert rows to `label` and sparse `features`: whitened values, then `active` indicators."""
    num_dense = len(whitening)

    def assemble_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_rows = len(batch)
            active_counts = batch["active"].value_lengths().to_numpy()
            dense = (
                batch["dense"].flatten().to_numpy().reshape(-1, num_dense) @ whitening
            )
            row_ends = np.repeat(np.arange(1, num_rows + 1) * num_dense, active_counts)
            indices = np.tile(np.arange(num_dense, dtype=np.int32), num_rows)
            indices = np.insert(
                indices, row_ends, batch["active"].flatten().to_numpy() + num_dense
            )
            values = np.insert(
                dense.ravel(), row_ends, batch["value"].to_numpy().repeat(active_counts)
            )
            offsets = np.append(0, active_counts + num_dense).cumsum(dtype=np.int32)
            vector_fields = {
                "type": np.zeros(num_rows, np.int8),
                "size": np.full(num_rows, num_features, np.int32),
                "indices": pa.ListArray.from_arrays(offsets, indices),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            features = pa.record_batch(vector_fields).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": features})

    return design_df.mapInArrow(assemble_vectors, _POINTS_SCHEMA)


def _solve_least_squares(
    design_df: DataFrame, num_dense: int, num_indicators: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares weights for the dense features and for the indicators."""
    whitening = _whitening_matrix(design_df, num_dense)
    solver = LinearRegression(
        solver="l-bfgs", fitIntercept=False, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = solver.fit(
        materialize(
            _to_labeled_points(design_df, whitening, num_dense + num_indicators)
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise InputError(
            f"ridge regression did not settle in {MAX_ITERATIONS} iterations"
        )
    weights = model.coefficients.toArray()
    return whitening @ weights[:num_dense], weights[num_dense:]


def fit_wide_ridge(
    training_df: DataFrame, numeric_cols: Sequence[str], penalty: float
) -> WideRidge:
    """Fit a ridge model on accounts with a `label`, the `numeric_cols` and both address levels.

    Minimizes the sum of squared errors plus `penalty` times the squared weights; the intercept is
    not penalized. Numeric features are imputed and scaled as in the training matrix, and indicators
    are left unchanged.
    """
    spark = training_df.sparkSession
    imputation, indicator_index_df = run_concurrently(
        spark,
        lambda: fit_imputation(training_df, numeric_cols),
        lambda: materialize(
            index_indicators(
                active_indicators(training_df.select(*ADDRESS_LEVEL_COLUMNS))
            )
        ),
    )
    num_indicators = indicator_index_df.count()
    num_dense = 1 + len(numeric_cols)
    if not num_indicators:
        raise InputError("there is no labelled account to train on")
    if num_dense + num_indicators > MAX_INPUTS:
        raise InputError(
            f"{num_indicators} indicators are too many; raise min_level_accounts"
        )
    matrix_df = build_training_matrix(
        training_df.select(ACCOUNT, "label", *ADDRESS_LEVEL_COLUMNS, *numeric_cols),
        imputation,
    )
    scaler = fit_scaler(matrix_df, numeric_cols)
    accounts_df = _join_indicator_values(
        matrix_df, indicator_index_df, "no"
    ).selectExpr(
        "double(label) AS label",
        f"array(1D, {', '.join(map(scaler.sql, numeric_cols))}) AS dense",
        "array(zip_no, city_no) AS active",
        "1D AS value",
    )
    design_df = accounts_df.union(
        _penalty_rows(accounts_df, num_dense, num_indicators, penalty)
    )
    (intercept, *numeric_weights), indicator_weights = _solve_least_squares(
        design_df, num_dense, num_indicators
    )
    weights_table = pa.table(
        {
            "indicator_no": np.arange(num_indicators, dtype=np.int32),
            "weight": indicator_weights,
        }
    )
    weights_df = indicator_index_df.join(
        spark.createDataFrame(weights_table), "indicator_no"
    ).drop("indicator_no")
    ridge = Ridge(
        float(intercept), dict(zip(numeric_cols, map(float, numeric_weights)))
    )
    return WideRidge(imputation, scaler, ridge, weights_df)
