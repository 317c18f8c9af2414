"""Language identification that labels the spans of mixed-language text.

A word's script narrows its candidates to the languages seen with that script in training. Naive
Bayes on characters and trigrams scores the word for each candidate. Viterbi decoding then picks the
highest-scoring sequence of languages, with a penalty for every language switch.

Long texts are processed in chunks, in two passes: a forward pass records the Viterbi state before
each chunk, and a backward pass backtracks through it. The labels match those from decoding the
whole text at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.batches import (
    SLICE_BYTES,
    Batches,
    list_array,
    map_batches,
    map_column,
    counts_to_offsets,
    run_boundaries,
    slice_by_bytes,
    struct_array,
)
from encore.llm.frames import unique_column_name, with_struct_fields
from encore.llm.scripts import (
    FEATURE_BITS,
    SCRIPTS,
    Words,
    split_words,
    split_at_word_boundaries,
)
from encore.llm.viterbi import decode_runs, decode_chunk_runs, advance_state

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRAINING_DOCUMENTS = 5_000

# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.05
# Interpolation weight of the cross-language mean in each language's feature frequencies.
SMOOTHING = 0.02

# Scores are fixed-point integers with this many units per nat, so path comparisons are exact.
WEIGHT_SCALE = 16
MAX_WORD_NATS = 8
SWITCH_PENALTY_NATS = 12.0

_NUM_FEATURES = 1 << FEATURE_BITS
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: int, end: int, lang: string>>>"
)


class _Spans(NamedTuple):
    """Single-language spans: offsets, language and count of letters in scripts the model knows."""

    start: np.ndarray
    end: np.ndarray
    language: np.ndarray
    readable: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights and script masks, with one row per language, most common first."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: Words, ruled_out: int) -> np.ndarray:
        """Score each word (column) for each language (row), relative to its best candidate."""
        is_candidate = self.writes.take(words.script, axis=1)
        scores = np.zeros(is_candidate.shape, np.int64)
        char_scores = np.zeros(words.features.shape[1] + 1, np.int64)
        word_boundaries = np.column_stack([words.start, words.end]).ravel()
        for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
            unigram_weights, trigram_weights = self.weights[lang_id].take(
                words.features
            )
            np.add(
                unigram_weights, trigram_weights, out=char_scores[:-1], dtype=np.int64
            )
            scores[lang_id] = np.add.reduceat(char_scores, word_boundaries)[::2]
        best_scores = np.where(is_candidate, scores, scores.min(initial=0)).max(axis=0)
        relative_scores = np.maximum(
            scores - best_scores, -MAX_WORD_NATS * WEIGHT_SCALE
        )
        return np.where(is_candidate, relative_scores, ruled_out).astype(np.int32)

    def _scored(self, texts: pa.Array, penalty: int) -> tuple[Words, np.ndarray]:
        words = split_words(texts)
        return words, self.word_scores(words, ruled_out=-2 * penalty - 1)

    def _spans(self, words: Words, runs: Sequence[np.ndarray]) -> _Spans:
        first_word, last_word, lang_ids = runs
        offsets = counts_to_offsets(
            (words.end - words.start) * self.writes.any(axis=0)[words.script]
        )
        letter_counts = offsets[last_word + 1] - offsets[first_word]
        return _Spans(
            words.start[first_word], words.end[last_word], lang_ids, letter_counts
        )

    def _verdicts(
        self, spans: _Spans, offsets: np.ndarray, n_letters: np.ndarray
    ) -> pa.StructArray:
        """Build one prediction per text from its span offsets and letter count."""
        labels = pa.array([*self.languages, UNDETERMINED])
        counts = np.zeros((len(n_letters), len(self.languages)))
        text_ids = np.repeat(np.arange(len(n_letters)), np.diff(offsets))
        np.add.at(counts, (text_ids, spans.language), spans.readable)
        fields = {
            "start": np.int32(spans.start),
            "end": np.int32(spans.end),
            "lang": labels.take(spans.language),
        }
        return struct_array(
            lang_pred=labels.take(
                np.where(n_letters > 0, counts.argmax(axis=1), len(self.languages))
            ),
            score=counts.max(axis=1) / np.maximum(n_letters, 1),
            spans=list_array(offsets, fields),
        )

    def predict(self, texts: pa.Array, penalty: int) -> pa.StructArray:
        """Predict languages for texts short enough to process without chunking."""
        words, scores = self._scored(texts, penalty)
        spans = self._spans(words, decode_runs(scores, words.first, penalty))
        offsets = spans.start.searchsorted(words.text_offsets)
        text_starts = words.text_offsets[:-1].repeat(np.diff(offsets))
        n_letters = np.diff(counts_to_offsets(words.end - words.start)[words.first])
        local_spans = spans._replace(
            start=spans.start - text_starts, end=spans.end - text_starts
        )
        return self._verdicts(local_spans, offsets, n_letters)

    def predict_pieces(
        self, chunks: Sequence[pa.Array], penalty: int
    ) -> pa.StructArray:
        """Predict one text's languages from `split_at_word_boundaries` chunks, one at a time."""
        states = [np.zeros(len(self.languages), np.int32)]
        offsets = [0]
        n_letters = 0
        for chunk in chunks:
            words, scores = self._scored(chunk, penalty)
            states.append(advance_state(states[-1], scores, penalty))
            offsets.append(offsets[-1] + words.text_offsets[-1])
            n_letters += (words.end - words.start).sum()
        chunk_spans, next_lang_id = [], None
        for chunk, state, offset in reversed(list(zip(chunks, states, offsets))):
            words, scores = self._scored(chunk, penalty)
            spans = self._spans(
                words, decode_chunk_runs(state, scores, next_lang_id, penalty)
            )
            chunk_spans.append(
                spans._replace(start=spans.start + offset, end=spans.end + offset)
            )
            next_lang_id = next(iter(spans.language), next_lang_id)
        starts, ends, lang_ids, counts = map(
            np.concatenate, zip(*reversed(chunk_spans))
        )
        bounds = run_boundaries(lang_ids)
        first = bounds[:-1]
        last = bounds[1:] - 1
        totals = np.diff(counts_to_offsets(counts)[bounds])
        merged_spans = _Spans(starts[first], ends[last], lang_ids[first], totals)
        return self._verdicts(
            merged_spans, np.array([0, len(first)]), np.array([n_letters])
        )


def _chunk_texts(batch: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield, in input order, either one array of short texts or the chunks of one long text."""
    for texts in slice_by_bytes(batch):
        # Only the first text in a slice can exceed the slice size.
        if len(chunks := list(split_at_word_boundaries(texts[:1], SLICE_BYTES))) > 1:
            yield chunks
            texts = texts[1:]
        if len(texts):
            yield [texts]


def _predict_batch(
    model: LanguageModel, batch: pa.Array, penalty: int
) -> Iterator[pa.StructArray]:
    for texts, *remaining_chunks in _chunk_texts(batch):
        if remaining_chunks:
            yield model.predict_pieces([texts, *remaining_chunks], penalty)
        else:
            yield model.predict(texts, penalty)


def _count_features(batches: Batches) -> Batches:
    """Count features and scripts per language in one partition. Script ids follow feature ids."""
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES + len(SCRIPTS), np.int64))
    for batch in batches:
        for lang_id in pc.unique(batch["language"]).to_pylist():
            lang_texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            for texts in chain.from_iterable(_chunk_texts(lang_texts)):
                words = split_words(texts)
                in_word = words.character_script > 0
                np.add.at(counts[lang_id], words.features[:, in_word].ravel(), 1)
                np.add.at(
                    counts[lang_id][_NUM_FEATURES:], words.character_script[in_word], 1
                )
    for lang_id, totals in counts.items():
        features = np.flatnonzero(totals).astype(np.int32)
        lang_ids = np.full(len(features), lang_id, np.int32)
        yield pa.record_batch(
            {"language": lang_ids, "feature": features, "count": totals[features]}
        )


def _model_from_counts(
    languages: tuple[str, ...], counts_table: pa.Table
) -> LanguageModel:
    counts = np.zeros((len(languages), _NUM_FEATURES + len(SCRIPTS)), np.float32)
    lang_ids, feature_ids, totals = (
        column.to_numpy() for column in counts_table.columns
    )
    counts[lang_ids, feature_ids] = totals
    feature_freqs = counts[:, :_NUM_FEATURES]
    script_freqs = counts[:, _NUM_FEATURES:]
    for matrix in (feature_freqs, script_freqs):
        matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    mean_freqs = feature_freqs.mean(axis=0)
    is_observed = mean_freqs > 0
    weights = np.zeros(feature_freqs.shape, np.int8)
    for row, freqs in zip(weights, feature_freqs):
        lift = freqs[is_observed] / mean_freqs[is_observed]
        row[is_observed] = np.rint(
            WEIGHT_SCALE * np.log(SMOOTHING + (1 - SMOOTHING) * lift)
        )
    return LanguageModel(languages, weights, script_freqs >= MIN_SCRIPT_SHARE)


def fit_language_model(
    documents: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train a model on the full `text` of rows where `text` and `lang` are both non-null.

    Languages with more than `documents_per_language` rows are downsampled to about that many, using
    a hash of `doc_id` and `text`. The model takes 256 KB per language and supports up to
    `MAX_LANGUAGES`. If there are no labelled rows, the model is empty.
    """
    labelled_df = documents.filter(F.isnotnull("lang") & F.isnotnull("text"))
    doc_counts_df = labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(doc_counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageModel(
            (), np.empty((0, _NUM_FEATURES)), np.empty((0, len(SCRIPTS)))
        )
    lang_id = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast("int")
    bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.get(F.lit(list(doc_counts.values())), lang_id)
    )
    sample_df = labelled_df.filter(bucket < documents_per_language)
    texts = sample_df.select(lang_id.alias("language"), "text")
    partial_counts = map_batches(
        texts, _count_features, "language int, feature int, count bigint"
    )
    feature_counts = partial_counts.groupBy("language", "feature").sum("count")
    return _model_from_counts(tuple(doc_counts), feature_counts.toArrow())


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty_nats: float
) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    model_bc = spark.sparkContext.broadcast(model)
    penalty = max(round(penalty_nats * WEIGHT_SCALE), 1)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _predict_batch(model_bc.value, batch, penalty)

    return map_column(F.col("text"), predict, _PREDICTION_SCHEMA)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty_nats: float = SWITCH_PENALTY_NATS,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from each row's full `text`.

    `spans` contains half-open code point ranges with their `lang`. `lang_pred` is the language
    whose spans contain the most letters, with ties going to the more common language. `score` is
    its fraction of all letters. Letters in scripts unknown to the model count toward no language.

    Null texts and texts without letters get "und" with score 0, as do all texts if the model is
    empty. All rows are returned, including duplicates, and empty input gives empty output. Very
    long texts are labelled in full, in 256 KB chunks to bound memory use; a run of letters longer
    than a chunk is split into several words. Existing columns with the same names as the new ones
    are replaced, and all others pass through.
    """
    return with_struct_fields(
        documents, _prediction_column(documents.sparkSession, model, penalty_nats)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` and scores at least `min_score`.

    `languages` defaults to all languages in the model. A null `lang` is filled with the prediction;
    other values are unchanged. Null texts and texts without letters are always dropped. If the
    model is empty, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(documents, "prediction")
    scored_df = documents.withColumn(
        temp_col, _prediction_column(documents.sparkSession, model, SWITCH_PENALTY_NATS)
    )
    language = F.col(temp_col).lang_pred
    score = F.col(temp_col).score
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    filtered_df = scored_df.filter(
        language.isin(sorted(allowed_languages)) & (score >= min_score)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", language)).drop(temp_col)
