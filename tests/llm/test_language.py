import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm.batches import counts_to_offsets
from encore.llm.language import (
    WEIGHT_SCALE,
    _predict_batch,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from encore.llm.scripts import split_words, split_at_word_boundaries
from encore.llm.viterbi import decode_runs
from tests.llm.support import DOCUMENT_SCHEMA, documents, create_df, generate_text
from tests.support import rows_of

LABELLED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))

# Synthetic languages: two share the Latin script and most of their letters.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoprstuv", "cy": "абвгдежз"}


def generate_language_text(language, num_words, seed):
    return generate_text(num_words, seed, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    edge_cases = [(1, None, "zz"), (2, "unlabelled", None), (None, "", "aa")]
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows + edge_cases), documents_per_language=20
    )


@pytest.mark.parametrize("penalty", [1, 6, 400])
def test_decoded_path_scores_match_reference_viterbi(penalty):
    offsets = counts_to_offsets([0, 1, 31, 0, 32, 700, 2, 65, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, offsets[-1]), np.int32)
    first, last, label = decode_runs(scores, offsets, penalty)
    path = np.repeat(label, last - first + 1)
    assert np.array_equal(first, counts_to_offsets(last - first + 1)[:-1])
    for start, end in zip(offsets, offsets[1:]):
        totals = np.zeros(3, int)
        for step in scores[:, start:end].T:
            totals = np.maximum(totals, totals.max() - penalty) + step
        switches = np.count_nonzero(np.diff(path[start:end]))
        emission_score = scores[path[start:end], np.arange(start, end)].sum()
        assert emission_score - penalty * switches == totals.max()


def test_spans_and_scores_match_brute_force_best_labelling(spark, model):
    def score_word(word):
        tokenized = split_words(pa.array([word]))
        totals = model.weights[:, tokenized.features.ravel()].sum(axis=1)
        candidates = np.flatnonzero(model.writes[:, tokenized.script[0]])
        relative_scores = np.maximum(
            totals - totals[candidates].max(), -8 * WEIGHT_SCALE
        )
        return {model.languages[i]: relative_scores[i] for i in candidates}

    def score_path(labels, scores):
        switches = sum(prev != curr for prev, curr in itertools.pairwise(labels))
        return (
            sum(by_lang[label] for label, by_lang in zip(labels, scores))
            - 5 * WEIGHT_SCALE * switches
        )

    rng = random.Random(0)
    lang_sequences = (rng.choices(list(ALPHABETS), [3, 3, 1], k=8) for _ in range(40))
    texts = [
        ", ".join(generate_language_text(lang, 1, rng.random()) for lang in langs)
        for langs in lang_sequences
    ]
    for row in identify_languages(
        documents(spark, enumerate(texts)), model, 5.0
    ).collect():
        segments = ((row.text[span.start : span.end], span.lang) for span in row.spans)
        words, labels = zip(
            *((word, lang) for text, lang in segments for word in text.split(", "))
        )
        scores = list(map(score_word, words))
        assert list(words) == re.findall(r"\w+", row.text)
        assert score_path(labels, scores) == max(
            score_path(path, scores) for path in itertools.product(*scores)
        )
        char_labels = [label for word, label in zip(words, labels) for _ in word]
        assert char_labels.count(row.lang_pred) == max(
            map(char_labels.count, ALPHABETS)
        )
        assert row.score == char_labels.count(row.lang_pred) / len(char_labels)


def test_spans_split_on_language_change_but_not_on_same_script_loanword(spark, model):
    first = f"😀 {generate_language_text('aa', 30, 100)}"
    second = generate_language_text("bb", 60, 101)
    rows = [
        (1, f"{first} {second}."),
        (
            2,
            f"{generate_language_text('aa', 20, 102)} {generate_language_text('bb', 1, 103)} {generate_language_text('aa', 20, 104)}",
        ),
        (
            3,
            f"{generate_language_text('aa', 20, 102)} жаба {generate_language_text('aa', 20, 104)}".upper(),
        ),
    ]
    mixed, loanword, mixed_script = sorted(
        identify_languages(documents(spark, rows), model).collect()
    )
    assert list(map(tuple, mixed.spans)) == [
        (2, len(first), "aa"),
        (len(first) + 1, len(first) + 1 + len(second), "bb"),
    ]
    assert mixed.lang_pred == "bb" and mixed.score == pytest.approx(2 / 3, abs=0.05)
    assert [span.lang for span in loanword.spans] == ["aa"] and loanword.score == 1
    assert [span.lang for span in mixed_script.spans] == ["aa", "cy", "aa"]


def test_edge_case_texts_have_defined_labels(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "日本語"),
        (5, generate_language_text("bb", 80_000, 1)),
    ]
    rows += [(6, "жаба"), (6, "жаба"), (None, "жаба")]
    conflicting_df = documents(spark, rows).withColumns(
        {"score": F.lit("x"), "record": F.lit(1)}
    )
    predictions = identify_languages(conflicting_df, model)
    assert rows_of(predictions, "doc_id", "lang_pred", "score", "record") == [
        *((doc_id, "und", 0.0, 1) for doc_id in (1, 2, 3)),
        (4, "aa", 0.0, 1),
        (5, "bb", 1.0, 1),
        *((doc_id, "cy", 1.0, 1) for doc_id in (6, 6, None)),
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_filter_keeps_only_documents_with_identified_language(spark, model):
    multilingual = " ".join(generate_language_text(lang, 40, 7) for lang in ALPHABETS)
    rows = [
        (1, generate_language_text("bb", 9, 1), None),
        (2, "жаба", "aa"),
        (3, multilingual, "aa"),
        (4, "日本語", "aa"),
    ]
    corpus = create_df(
        spark, LABELLED_SCHEMA, [*rows, (5, None, "aa"), (6, "42", None)]
    )
    assert rows_of(filter_by_language(corpus, model), "doc_id", "lang") == [
        (1, "bb"),
        (2, "aa"),
    ]
    assert rows_of(filter_by_language(corpus, model, languages=["cy"]), "doc_id") == [
        (2,)
    ]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    corpus = create_df(
        spark, LABELLED_SCHEMA, [(1, "some words", None), (2, "42", None)]
    )
    empty_model = fit_language_model(corpus)
    assert (
        rows_of(identify_languages(corpus, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows_of(filter_by_language(corpus, empty_model), "doc_id") == [(1,)]


@pytest.mark.parametrize("limit", [40, 257, 3000])
@pytest.mark.parametrize("penalty", [1, 5 * WEIGHT_SCALE, 60 * WEIGHT_SCALE])
def test_chunked_prediction_matches_single_pass(model, limit, penalty):
    rng = random.Random(limit)
    # Synthetic separators include long runs without words, other scripts, and invalid UTF-8.
    separators = [
        b" ",
        b", ",
        b"1" * 90,
        "😀日本語。".encode(),
        b"\xe2\x82",
        b"\x80" * 50,
        b"\xff",
    ]
    langs = rng.choices(list(ALPHABETS), [5, 5, 1], k=150)
    phrases = (
        generate_language_text(lang, rng.randint(1, 12), rng.random()).encode()
        for lang in langs
    )
    for content in (
        b"".join(phrase + rng.choice(separators) for phrase in phrases),
        b"12 ?" * 2000,
    ):
        text = pa.array([content])
        chunks = list(split_at_word_boundaries(text, limit))
        assert b"".join(chunk[0].as_py() for chunk in chunks) == content
        assert max(len(chunk[0].as_py()) for chunk in chunks) <= limit + 3
        assert model.predict_pieces(chunks, penalty).equals(
            model.predict(text, penalty)
        )


@pytest.mark.parametrize("gap", [" ", ""])
def test_peak_memory_is_bounded_for_long_texts(model, gap):
    first, second = (
        generate_language_text(lang, 1000, 0).replace(" ", gap) + gap
        for lang in ("aa", "bb")
    )
    texts = pa.array([None, first * 500 + second * 1000, "жаба", None])
    split_words(texts[2:])
    tracemalloc.start()
    predictions = pa.concat_arrays(
        list(_predict_batch(model, texts, 12 * WEIGHT_SCALE))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions.field("lang_pred").to_pylist() == ["und", "bb", "cy", "und"]
    assert [span["lang"] for span in predictions[1]["spans"].as_py()] == ["aa", "bb"]
    assert peak < 30 << 20
