"""Ensemble training with checkpoints, so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from encore.errors import InputError
from encore.features.records import ACCOUNT, Records
from encore.models.binning import BinEdges, bin_examples, fit_edges, unbin_forest
from encore.models.boosting import boost
from encore.models.ensemble import Ensemble, FoldModels
from encore.models.folds import NO_FOLD
from encore.models.imputation import Imputation, imputation_from_dict
from encore.models.ridge import Ridge
from encore.models.scaling import Scaler
from encore.plans.progress import RoundLog
from encore.plans.scoring import Scorer, load_features, save_features
from encore.plans.study import Study
from encore.session import run_concurrently
from encore.settings import DEFAULT_SETTINGS, Boosting, Settings
from encore.sources.folder import SourceFolder
from encore.storage.locations import Location
from encore.storage.scratch import materialize, scratch_scope
from encore.storage.store import Store, StoredTable

TRAINING_SOURCES = (
    "accounts",
    "subscriptions",
    "tickets",
    "concerts",
    "zipcodes",
    "train_labels",
)


@dataclass(frozen=True)
class Preparation:
    """Artifacts fitted before boosting. Scalers, ridge models and bin edges are keyed by held-out fold."""

    correlations: Mapping[str, float]
    names: Sequence[str]
    imputation: Imputation
    scalers: Mapping[int, Scaler]
    ridges: Mapping[int, Ridge]
    edges: Mapping[int, BinEdges]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Preparation:
        return cls(
            data["correlations"],
            data["names"],
            imputation_from_dict(data["imputation"]),
            {int(fold): Scaler(**scaler) for fold, scaler in data["scalers"].items()},
            {int(fold): Ridge(**ridge) for fold, ridge in data["ridges"].items()},
            {int(fold): edges for fold, edges in data["edges"].items()},
        )

    @property
    def chosen(self) -> list[str]:
        return list(self.imputation)

    def ensemble(
        self, settings: Settings, fold_models: Sequence[FoldModels]
    ) -> Ensemble:
        return Ensemble(
            settings, self.imputation, self.scalers[NO_FOLD], fold_models, self.names
        )


def _digest(payload: Any) -> str:
    return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:16]


class TrainingRun:
    """A single training attempt. Completed steps are checkpointed and skipped by later attempts.

    Checkpoints are written after preparation (features, training matrix, scalers, ridge models and
    bin edges) and then every few boosting rounds. The checkpoint folder is named by a hash of the
    settings and source fingerprint, so checkpoints from different settings or data are never reused.
    """

    def __init__(
        self,
        sources: SourceFolder,
        work_dir: Location,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.sources = sources
        self.settings = settings
        run_dir = work_dir / _digest(
            [asdict(settings), sources.fingerprint(TRAINING_SOURCES)]
        )
        self._features = run_dir / "features"
        self._rounds = run_dir / "rounds"
        self.matrix = StoredTable(run_dir / "matrix")
        self._steps = Store(run_dir / "steps")
        self.attempt = 1 + sum(
            step.startswith("attempt-") for step in self._steps.current()
        )
        self._steps.commit(asdict(settings), f"attempt-{self.attempt}")

    @cached_property
    def preparation(self) -> Preparation:
        """The checkpointed preparation. It is committed only after the features and `matrix` are saved."""
        if not self._steps.has("preparation"):
            with scratch_scope(self.sources.spark):
                self._steps.commit(asdict(self._prepare()), "preparation")
        return Preparation.from_dict(self._steps.note("preparation"))

    def _prepare(self) -> Preparation:
        study = Study(Records(self.sources.spark, self.sources), self.settings)
        matrix_df = study.folded
        if not any(stats.value_count for stats in study.imputation.values()):
            raise InputError(
                "no usable feature: no labelled account has a value in a chosen one"
            )
        feature_table = replace(
            study.table, rows=study.features.select(ACCOUNT, *study.chosen)
        )
        counts_df = study.training_counts if self.settings.watch_drift else None
        spark = self.sources.spark

        def fit_ridges_and_bin_edges() -> list:
            distribution_df = study.fold_values
            folds = self.settings.fold_numbers
            max_bins = self.settings.boosting.max_bins
            fit_bin_edges = partial(
                fit_edges, distribution_df, study.chosen, folds, max_bins
            )
            return run_concurrently(spark, lambda: study.fold_ridges, fit_bin_edges)

        (ridges, edges), correlations, *_ = run_concurrently(
            spark,
            fit_ridges_and_bin_edges,
            lambda: study.correlations,
            lambda: self.matrix.write(matrix_df),
            lambda: save_features(
                feature_table, self._features, training_counts=counts_df
            ),
        )
        feature_names = list(study.columns)
        return Preparation(
            correlations,
            feature_names,
            study.imputation,
            study.fold_scalers,
            ridges,
            edges,
        )

    def examples(self, folds: Iterable[int]) -> DataFrame:
        """Return the binned examples for the given folds, with validation rows flagged as `held_out`."""
        edges = {fold: self.preparation.edges[fold] for fold in folds}
        return bin_examples(self.matrix.read(), self.preparation.chosen, edges)

    def progress(self, boosting: Boosting | None = None) -> RoundLog:
        """Return the log of checkpointed rounds for `boosting`, which defaults to the run's settings."""
        return RoundLog(
            self._rounds / _digest(asdict(boosting or self.settings.boosting))
        )

    def boost(
        self,
        folds: Iterable[int],
        boosting: Boosting | None = None,
        pause_at: int | None = None,
    ) -> RoundLog:
        """Resume boosting the given folds from their checkpoints until they finish or reach round `pause_at`.

        Overriding `boosting` reuses the run's bin edges but writes to a separate log.
        """
        boosting, log = boosting or self.settings.boosting, self.progress(boosting)
        finished_folds = [
            fold for fold, state in log.folds.items() if not state.rounds_due(boosting)
        ]
        if rounds_by_fold := {
            fold: log.rounds(fold) for fold in folds if fold not in finished_folds
        }:
            with scratch_scope(self.sources.spark):
                examples_df = materialize(self.examples(rounds_by_fold))
                record_rounds = partial(log.record, attempt=self.attempt)
                boost(
                    examples_df,
                    rounds_by_fold,
                    boosting,
                    self.settings.seed,
                    record_rounds,
                    pause_at,
                )
        return log

    def fit_folds(
        self, folds: Sequence[int], boosting: Boosting | None = None
    ) -> list[FoldModels]:
        """Run any remaining boosting rounds and return the models for the given folds."""
        preparation = self.preparation
        log = self.boost(folds, boosting)

        def build_fold_models(fold: int) -> FoldModels:
            state = log.folds[fold]
            scaler = preparation.scalers[fold]
            forest = unbin_forest(
                state.model, preparation.chosen, preparation.edges[fold], scaler
            )
            return FoldModels(
                fold, scaler, preparation.ridges[fold], forest, state.best_round
            )

        return list(map(build_fold_models, folds))

    @cached_property
    def ensemble(self) -> Ensemble:
        """The trained ensemble. The first access runs any remaining training steps."""
        return self.preparation.ensemble(
            self.settings, self.fit_folds(self.settings.fold_numbers)
        )

    def scorer(self, ensemble: Ensemble | None = None) -> Scorer:
        """Build a scorer from the run's features and its ensemble, or another fitted on the same matrix."""
        model = ensemble or self.ensemble
        feature_table, parts = load_features(self._features)
        return Scorer(model, feature_table, training_counts=parts["training_counts"])

    def out_of_fold(self) -> DataFrame:
        """Return the out-of-fold scores for every training account."""
        return self.ensemble.out_of_fold(self.matrix.read())

    def report(self) -> DataFrame:
        """Report sizes, AUCs and the best round per fold, with pooled results as fold 0."""
        return self.ensemble.report(self.out_of_fold())
