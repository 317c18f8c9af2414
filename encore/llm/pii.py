"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, checksums such as Luhn and mod 97 validate them, and
context words raise or lower their score. Each pattern first runs over a whole Arrow batch in RE2 as
a prefilter, so Python only processes matching texts. No shuffle is needed, and runtime is linear in
the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from encore.errors import InputError
from encore.llm.batches import map_column, slice_by_bytes
from encore.llm.recognizers import NEGATIVE_CUES, RECOGNIZERS, Recognizer

BYTES_PER_SCAN = 4 << 20

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, is_base: boolean>>"
)
_WORD_PATTERN = regex.compile(r"\w+")


class Finding(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII using a set of recognizers and context-based scoring.

    Attributes:
        min_score: Minimum score for a span to be reported. Base kinds are exempt.
        context_chars: Size of the context window on each side of a span. Only whole words count.
        context_weight: Amount added to the score for a recognizer's cue in the context window,
            and subtracted for one of the `NEGATIVE_CUES`.
    """

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    min_score: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.35

    def __post_init__(self) -> None:
        if not self.recognizers or min(self.context_chars, self.context_weight) < 0:
            raise InputError(
                "a detector needs a recognizer, and its context cannot be negative"
            )

    def _score(self, recognizer: Recognizer, text: str, start: int, end: int) -> float:
        low = start - self.context_chars
        high = end + self.context_chars
        sides = (
            _WORD_PATTERN.finditer(text, max(low - 1, 0), start),
            _WORD_PATTERN.finditer(text, end, high + 1),
        )
        word_matches = (
            m for side in sides for m in side if low <= m.start() and m.end() <= high
        )
        words = {m[0].lower() for m in word_matches}
        evidence = bool(words.intersection(recognizer.cues.split())) - bool(
            words & NEGATIVE_CUES
        )
        return round(
            min(max(recognizer.score + evidence * self.context_weight, 0.0), 1.0), 6
        )

    def findings(self, text: str, recognizers: Iterable[Recognizer]) -> list[Finding]:
        """Return findings ordered by recognizer, then by start offset.

        Low-scoring and nested spans are dropped unless they are of a base kind.
        """
        scored = (
            Finding(rec.kind, *span, self._score(rec, text, *span), rec.is_base)
            for rec in recognizers
            for span in rec.confirmed(text)
        )
        candidates = [
            span for span in scored if span.is_base or span.score >= self.min_score
        ]
        nested, max_end = set(), 0
        for span in sorted(
            candidates, key=lambda s: (s.start, -s.end, not s.is_base, -s.score)
        ):
            if span.end <= max_end and not span.is_base:
                nested.add(span)
            max_end = max(max_end, span.end)
        return [span for span in candidates if span not in nested]

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        """Yield (index, text, findings) for each text that matches at least one pattern."""
        matches = (
            pc.match_substring_regex(texts, rec.pattern) for rec in self.recognizers
        )
        match_matrix = np.column_stack([mask.fill_null(False) for mask in matches])
        for i in np.flatnonzero(match_matrix.any(axis=1)):
            text = texts[i].as_py()
            yield i, text, self.findings(
                text, compress(self.recognizers, match_matrix[i])
            )

    def _column(self, text: Column, slice_fn: Callable, result_type: str) -> Column:
        def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(slice_fn, slice_by_bytes(batch, limit=BYTES_PER_SCAN))

        return map_column(F.make_valid_utf8(text), transform, result_type)

    def spans(self, text: Column) -> Column:
        """Return each text's findings as an array of structs with the fields of `Finding`."""
        arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = {i: spans for i, _, spans in self._scan(texts)}
            return pa.array(
                [spans_by_row.get(i, []) for i in range(len(texts))], arrow_type
            )

        return self._column(text, find_spans, _FINDINGS_SCHEMA)

    def masked(self, text: Column) -> Column:
        """Replace each finding in the text with a tag such as `<EMAIL>`."""

        def mask_spans(texts: pa.Array) -> pa.Array:
            updates = {
                i: _mask_text(content, spans) for i, content, spans in self._scan(texts)
            }
            has_update = np.isin(np.arange(len(texts)), list(updates))
            return pc.replace_with_mask(
                texts, has_update, pa.array(updates.values(), texts.type)
            )

        return self._column(text, mask_spans, "string")


def _mask_text(text: str, findings: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for span in sorted(findings, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii(documents: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Add a `pii` column of the spans (`kind`, `start`, `end`, `score`, `is_base`) found in `text`.

    Spans are ordered by kind, in the detector's order, then by start offset. Spans of the same kind
    never overlap. A non-base span nested in another span is dropped. For identical ranges, a base
    span takes precedence, then the higher score, then the earlier kind.

    Null or empty text has no spans, and invalid UTF-8 is treated as U+FFFD. A very long text is
    processed whole, using a few times its size in memory. Rows are independent, so duplicates, null
    ids and empty input need no special handling. Other columns are preserved, but an existing `pii`
    column is overwritten.
    """
    return documents.withColumn("pii", detector.spans(F.col("text")))


def mask_pii(documents: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Replace the spans that `find_pii` detects in `text` with tags. Null text stays null.

    Overlapping spans are merged and use the first span's tag.
    """
    return documents.withColumn("text", detector.masked(F.col("text")))
