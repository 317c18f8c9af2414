"""Run configuration and hyperparameters. Settings are stored with each trained model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from encore.errors import InputError

MAX_BINS = 1 << 15
MAX_DEPTH = 20


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InputError(message)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    Splits for each batch of `rounds_per_search` rounds are found in the same Spark jobs, using the
    residuals at the start of the batch. Each round still has its own features and tree, with pruning
    and leaf values based on that round's exact gradients. Set it to 1 to search splits every round.
    """

    learning_rate: float = 0.005
    max_rounds: int = 10_000
    patience: int = 100
    max_depth: int = 6
    max_leaves: int = 31
    min_leaf_accounts: int = 20
    feature_fraction: float = 0.7
    max_bins: int = 255
    l1_penalty: float = 0.2
    l2_penalty: float = 0.2
    rounds_per_search: int = 5

    def __post_init__(self) -> None:
        for name in ("learning_rate", "feature_fraction"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        for name in ("max_rounds", "patience", "max_depth", "min_leaf_accounts"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        for name in ("max_leaves", "max_bins"):
            _require(getattr(self, name) >= 2, f"{name} must be at least 2")
        _require(self.max_bins <= MAX_BINS, f"max_bins must be at most {MAX_BINS}")
        _require(self.max_depth <= MAX_DEPTH, f"max_depth must be at most {MAX_DEPTH}")
        _require(1 <= self.rounds_per_search <= 5, "rounds_per_search must lie in 1..5")
        _require(
            min(self.l1_penalty, self.l2_penalty) >= 0, "a penalty cannot be negative"
        )


@dataclass(frozen=True)
class Settings:
    """Configuration for feature engineering and model training.

    Attributes:
        target_season: Starting year of the season to predict; earlier seasons are history.
        major_donor_quantile: Lifetime donation quantile above which an account is a major donor.
        min_level_accounts: Minimum number of accounts for a ZIP or city to get its own indicator.
        history_only_affinity: Exclude early target-season sales from the affinity features.
        top_k: Number of features that the models use.
        features: Names to use instead of the `top_k` strongest: numeric features, tier flags and
            address indicators. Other names are skipped.
        folds: Number of cross-validation folds.
        seed: Random seed for fold assignment and per-tree feature sampling.
        ridge_penalty: L2 regularization strength, relative to the sum of squared errors.
        scoring_scaler: "full" scales scoring data with statistics from all training accounts;
            "fold" uses the statistics that each fold's models were fitted with.
        single_line_sources: CSV sources without multiline fields, whose files are splittable.
        max_bad_records: Maximum number of malformed records to quarantine per CSV source.
        watch_drift: Store feature distributions with the model to detect drift in later inputs.
    """

    target_season: int = 2014
    major_donor_quantile: float = 0.75
    min_level_accounts: int = 10
    history_only_affinity: bool = False
    top_k: int = 10
    features: Sequence[str] = ()
    folds: int = 5
    seed: int = 42
    ridge_penalty: float = 1.0
    scoring_scaler: str = "full"
    single_line_sources: Sequence[str] = ()
    max_bad_records: int = 0
    watch_drift: bool = False
    boosting: Boosting = Boosting()

    def __post_init__(self) -> None:
        for name in ("features", "single_line_sources"):
            _require(
                not isinstance(getattr(self, name), str),
                f"{name} must be a list of names",
            )
            object.__setattr__(self, name, tuple(getattr(self, name)))
        _require(
            0 <= self.major_donor_quantile <= 1, "major_donor_quantile must lie in 0..1"
        )
        _require(self.top_k >= 1, "top_k must be at least 1")
        _require(self.max_bad_records >= 0, "max_bad_records cannot be negative")
        _require(self.folds >= 2, "folds must be at least 2")
        _require(self.ridge_penalty > 0, "ridge_penalty must be above 0")
        _require(
            self.scoring_scaler in ("full", "fold"),
            "scoring_scaler must be full or fold",
        )

    @property
    def fold_numbers(self) -> range:
        return range(1, self.folds + 1)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        try:
            return cls(**{**values, "boosting": Boosting(**values.get("boosting", {}))})
        except TypeError as error:
            raise InputError(f"unusable settings: {error}") from error


DEFAULT_SETTINGS = Settings()

# Use a high learning rate and aggressive early stopping to keep interactive runs short.
QUICK_SETTINGS = Settings(boosting=Boosting(learning_rate=0.3, patience=4))
