import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm import collocations, phrase_counts, queries
from encore.llm.collocations import CollocationConfig, mine_collocations, score_phrases
from encore.llm.phrase_counts import count_phrases
from encore.llm.quotient_filter import QuotientFilter, KeyCounts
from tests.llm.support import create_df, read_stored_rows

TEXT_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def count_ngrams(rows, max_words=4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows, config=CollocationConfig()):
    counts = count_ngrams(rows)
    totals = Counter()
    subsumed = set()
    rows_by_lang = {}
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = [
        key
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= config.min_count
    ]
    for lang, words in candidates:
        subphrases = {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        }
        subphrases.remove(words)
        subsumed |= {
            (lang, part)
            for part in subphrases
            if 100 * counts[lang, words] >= 80 * counts[lang, part]
        }
    for lang, words in set(candidates) - subsumed:
        freq = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, k, left, right = min(
            (2_000_000 * freq // sum(split[1:]), *split) for split in splits
        )
        row = " ".join(words), freq, left, right, totals[lang], score, k
        rows_by_lang.setdefault(lang, []).append(row)
    for lang, lang_rows in sorted(rows_by_lang.items()):
        lang_rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row)
            for rank, row in enumerate(lang_rows[: config.per_language], 1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    terms = [
        *"abcdÉé😀\uff21",
        "New York",
        "new york city",
        "Rio de la Plata",
        "x\xa0y",
        "a a a",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\v\f\r"]

    def make_text(length):
        return "".join(
            rng.choice(terms) + rng.choice(separators) for _ in range(length)
        )[:-1]

    random_rows = [
        (rng.choice(["en", "en", None, "und", ""]), make_text(n % 40))
        for n in range(200)
    ]
    outlier_rows = [
        ("en", make_text(3000)),
        ("de", "so " * 4000 + "w" * 5000 + " so"),
        ("fr", "rare one"),
    ]
    return [
        *random_rows,
        *random_rows[:9],
        *outlier_rows,
        (None, None),
        ("en", ""),
        ("es", " .."),
    ]


@pytest.mark.parametrize(
    "words, id_bits", [(2, 16), (3, 21), (4, 16), (4, 17), (3, 29), (4, 32)]
)
def test_quotient_filters_round_trip_phrases_and_counts(words, id_bits):
    rng = np.random.default_rng(id_bits)
    phrases = rng.integers(0, 1 << id_bits, (3000, words), np.uint64)
    phrases[:2] = [[0] * words, [(1 << id_bits) - 1] * words]
    shards = [phrases[rng.zipf(1.2, size) % 3000] for size in (1, 500, 70_000)] + [
        phrases[:2]
    ]
    filters_by_segment, actual = {}, {}
    for shard in shards:
        for prefix, segment in KeyCounts.of_phrases(shard.T, id_bits).cut(3):
            filters_by_segment.setdefault(prefix, []).append(QuotientFilter.of(segment))
    for prefix, filters in filters_by_segment.items():
        merged = QuotientFilter.of(
            KeyCounts.merged(qf.tally() for qf in filters)
        ).tally()
        assert 250 < len(merged.counts) < 500
        actual.update(
            zip(map(tuple, merged.phrases(prefix, words, id_bits)), merged.counts)
        )
    assert actual == Counter(map(tuple, np.concatenate(shards)))


def test_keys_differing_only_in_tail_bits_are_counted_separately():
    key_counts = KeyCounts(
        64, 8, *np.array([[5, 5, 5, 2], [1, 2, 1, 1], [1, 1, 2**40, 1]], np.uint64)
    )
    merged = QuotientFilter.of(KeyCounts.merged([key_counts])).tally()
    assert list(zip(*merged[2:])) == [(2, 1, 1), (5, 1, 2**40 + 1), (5, 2, 1)]


def test_quotient_filter_is_smaller_than_raw_keys():
    ids = np.random.default_rng(0).integers(1, 1 << 16, (3, 100_000), np.uint64)
    assert (
        sum(map(len, QuotientFilter.of(KeyCounts.of_phrases(ids, 16))[3:]))
        < 0.75 * 2 * ids.size
    )


def test_counts_are_exact_across_shards_and_multiple_merges(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_counts, "FAN_OUT_BITS", 3)
    counts = count_phrases(
        create_df(spark, TEXT_SCHEMA, rows), min_count=2, max_words=5, shard_tokens=300
    )
    expected = {
        key: count for key, count in count_ngrams(rows, 5).items() if count >= 2
    }
    actual = [
        ((lang, tuple(words)), count) for lang, words, count in counts.phrases.collect()
    ]
    assert sorted(actual) == sorted(expected.items())


def test_collocations_match_reference(spark, rows, hot_keys, monkeypatch):
    monkeypatch.setattr(collocations, "RANKING_FAN_IN", 3)
    config = CollocationConfig(min_count=3, per_language=40)
    conflicting_cols = dict.fromkeys(
        ["word", "words", "shard", "count", "n"], F.lit(None).cast("int")
    )
    result_df = mine_collocations(
        create_df(spark, TEXT_SCHEMA, rows).withColumns(conflicting_cols), config
    )
    assert sorted(result_df.collect()) == list(reference_collocations(rows, config))


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**18 - 1
    left = 6 * 10**18
    right = 6 * 10**18
    rows = [("en", ["x"], left), ("en", ["y"], right), ("en", ["x", "y"], freq)]
    phrases_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count bigint"
    )
    assert score_phrases(phrases_df).collect() == [
        ("en", "x y", freq, 499_999, 1, left, right)
    ]


@pytest.mark.parametrize("texts", [[], [(None, None), ("en", "each word once")]])
def test_input_without_frequent_phrases_returns_no_rows(spark, texts):
    assert mine_collocations(create_df(spark, TEXT_SCHEMA, texts)).collect() == []
    with pytest.raises(InputError, match="max_words"):
        count_phrases(create_df(spark, TEXT_SCHEMA, texts), max_words=1)


def test_phrase_collocations_query_matches_reference(spark, generated):
    expected = list(
        reference_collocations(read_stored_rows(generated, "documents", "lang", "text"))
    )
    result_df = queries.phrase_collocations(spark, generated)
    assert {dtype for _, dtype in result_df.drop("lang", "phrase", "cut").dtypes} == {
        "bigint"
    }
    assert expected and sorted(result_df.collect()) == expected
