"""Streaming inference for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from encore.features.records import clean_requests
from encore.plans.scoring import Scorer
from encore.storage.locations import Location
from encore.storage.store import StoredTable
from encore.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch


class ScoringStream:
    """Appends one score per request to a stored table, using the model in `model_folder`."""

    def __init__(self, folder: Location, model_folder: Location) -> None:
        self._folder = folder
        self._model_folder = model_folder
        self._table = StoredTable(folder / "scores")

    def start(
        self, raw_requests: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the scoring query. The model and its features stay fixed while it runs.

        Features are clustered by account, so a small micro-batch scans only a fraction of them.
        """
        scorer = Scorer.load(self._model_folder)

        def score_batch(batch_df: DataFrame, batch_id: str) -> None:
            self._table.write_once(
                scorer.narrowed_to(batch_df).answer(batch_df), batch_id
            )

        return start_foreach_batch(
            clean_requests(raw_requests), self._folder, trigger, score_batch
        )

    def read(self) -> DataFrame:
        return self._table.read()
