"""Incremental checkpointing of boosting rounds during training."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from encore.models.boosting import BoostingState, BoostingRound
from encore.operators.columns import create_small_table
from encore.storage.locations import Location
from encore.storage.store import COMMIT_MARKER, Store

_PROGRESS_SCHEMA = "fold int, round_no int, attempt int, train_loss double, valid_auc double, is_best boolean"


class RoundLog:
    """Checkpoint log of the rounds loaded at initialization and those this instance has recorded.

    Each block of rounds is a single commit containing only the new trees, so partially written
    blocks are ignored and another process can monitor progress during training.
    """

    def __init__(self, folder: Location) -> None:
        self._store = Store(folder)
        self._attempts: dict[int, list[int]] = {}
        self._blocks = 0
        self.folds: dict[int, BoostingState] = {}
        for commit in self._store.current().values():
            self._apply(json.loads((commit / COMMIT_MARKER).read_text()))

    def _apply(self, block: Mapping) -> None:
        self._blocks += 1
        for fold, base, rounds in block["folds"]:
            previous_rounds = self.rounds(fold)
            self.folds[fold] = BoostingState(
                base,
                (*previous_rounds, *(BoostingRound(**round_) for round_ in rounds)),
            )
            self._attempts.setdefault(fold, []).extend([block["attempt"]] * len(rounds))

    def rounds(self, fold: int) -> tuple[BoostingRound, ...]:
        return tuple(self.folds[fold].rounds) if fold in self.folds else ()

    def last_attempt(self, fold: int) -> int:
        """Return the attempt that committed the fold's latest round."""
        return self._attempts[fold][-1]

    def record(self, folds: Mapping[int, BoostingState], attempt: int) -> None:
        """Commit each fold's rounds that are not yet in the log."""
        updates = [
            (
                fold,
                state.base,
                [round_._asdict() for round_ in state.rounds[len(self.rounds(fold)) :]],
            )
            for fold, state in folds.items()
        ]
        block = {"attempt": attempt, "folds": updates}
        self._store.commit(block, f"block-{self._blocks + 1}")
        self._apply(block)

    def read(self) -> DataFrame:
        """Return one row per fold and round with its attempt, loss, AUC and best-round flag."""
        rows = []
        for fold, state in sorted(self.folds.items()):
            best_round = state.best_round
            attempts = self._attempts[fold]
            for round_no, (round_, attempt) in enumerate(
                zip(state.rounds, attempts), start=1
            ):
                rows.append(
                    (
                        fold,
                        round_no,
                        attempt,
                        round_.train_loss,
                        round_.valid_auc,
                        round_no == best_round,
                    )
                )
        return create_small_table(self._store.folder.spark, rows, _PROGRESS_SCHEMA)
