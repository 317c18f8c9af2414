import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination
from encore.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import documents, generate_text, shingles, generate_words
from tests.support import assert_close, rows_of


def make_benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def brute_force_containment(rows, items):
    """Yield matches containing at least 80% of an item's word 5-grams, or all of a shorter item."""

    def pad_cjk(character):
        is_cjk = unicodedata.name(character, "").startswith(
            ("CJK", "HIRAGANA", "KATAKANA")
        )
        return f" {character} " if is_cjk else character

    def normalize(text):
        return " ".join(
            re.findall(r"[^\W_]+", "".join(map(pad_cjk, (text or "").lower())))
        )

    item_ngrams = [
        (item_id, shingles(normalize(text), 5)) for item_id, text in set(items)
    ]
    for doc_id, content in (
        (doc_id, f" {normalize(text)} ".encode()) for doc_id, text in rows
    ):
        for item_id, ngrams in item_ngrams:
            overlap = sum(b" %s " % b" ".join(ngram) in content for ngram in ngrams)
            if ngrams and 100 * overlap >= 80 * len(ngrams):
                yield doc_id, item_id, len(ngrams), overlap, overlap / len(ngrams)


def test_detects_short_and_cjk_items_in_long_documents(spark):
    texts = [
        "Quokka",
        "blue whale",
        "to be continued",
        "Who wrote Moby Dick?",
        generate_text(12, 1),
    ]
    items = list(
        enumerate(
            [
                *texts,
                "北京是中华人民共和国的首都吗请回答这个问题吧",
                "東京タワー",
                "鲸鱼",
            ]
        )
    )
    contexts = [(" ", " ")] * len(texts) + [("前面的文字", "后面的文字")] * 3
    rows = [
        (
            i,
            f"{generate_text(3000, i + 50)}{prefix}{text}{suffix}{generate_text(300, i + 70)}",
        )
        for (i, text), (prefix, suffix) in zip(items, contexts)
    ]
    clean_rows = [
        (20, "quokkas, a whale so blue; who wrote dick moby, to be"),
        (21, "北京是首都，鱼鲸"),
    ]
    corpus_df = documents(spark, rows + clean_rows)
    benchmark_df = make_benchmark(spark, items)
    matches_df = find_contamination(corpus_df, benchmark_df)
    assert rows_of(matches_df, "doc_id", "item_id") == [(i, i) for i, _ in items]
    assert_close(
        matches_df.collect(), brute_force_containment(rows + clean_rows, items)
    )
    clean_df = drop_contaminated(
        corpus_df, benchmark_df, ContainmentRule(min_item_words=2)
    )
    assert rows_of(clean_df) == [rows[0], *clean_rows]


@pytest.mark.parametrize("max_broadcast_entries", [0, 1_000_000])
def test_find_contamination_matches_brute_force(spark, max_broadcast_entries):
    rng = random.Random(0)
    sizes = [2, 5, 6, 9, 14, 24, 29, 54, 104, 400]
    items = [(size, generate_text(size, size)) for size in sizes]
    items += [
        (None, generate_text(20, 1)),
        (14, generate_text(14, 99)),
        items[4],
        (500, None),
        (501, "?!"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(2, 2)),
        (None, generate_text(20, 1).upper().replace(" ", ", ")),
    ]
    rows += [
        (
            4,
            f"{generate_text(40_000, 3)} {generate_text(9, 9)} {generate_text(14, 99)}",
        ),
        (5, generate_text(24, 24)),
    ] * 2
    for doc_id in range(10, 300):
        size = rng.choice(sizes)
        excerpt = generate_words(size, size)[: rng.randint(size * 3 // 4, size)]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(30, doc_id + 2000),
                        *excerpt,
                        generate_text(5, doc_id + 1000),
                    ]
                ),
            )
        )
    matches_df = find_contamination(
        documents(spark, rows),
        make_benchmark(spark, items),
        max_broadcast_entries=max_broadcast_entries,
    )
    expected = list(brute_force_containment(rows, items))
    assert 0.8 in {match[-1] for match in expected}
    assert_close(matches_df.collect(), expected)


@pytest.fixture
def candidates(monkeypatch):
    """Record the candidate pairs that the sketches select for verification."""
    original_candidates = decontamination._candidates
    recorded_pairs = []

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        recorded_pairs.extend(candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    return recorded_pairs


@pytest.mark.parametrize("max_broadcast_entries", [0, 1_000_000])
def test_shared_template_produces_no_false_positive_candidates(
    spark, hot_keys, candidates, max_broadcast_entries
):
    template = generate_text(25, 0)
    items = [
        (0, template),
        *((i, f"{template} {generate_text(25, i)}") for i in range(1, 40)),
    ]
    rows = [(i, f"{generate_text(30, i)} {template}") for i in range(100, 140)]
    rows.append((140, f"{items[7][1]} {generate_text(30, 140)}"))
    matches_df = find_contamination(
        documents(spark, rows),
        make_benchmark(spark, items),
        max_broadcast_entries=max_broadcast_entries,
    )
    expected = list(brute_force_containment(rows, items))
    assert_close(matches_df.collect(), expected)
    assert len(candidates) == len(expected) == 42


def test_duplicate_items_are_verified_once_and_all_reported(
    spark, hot_keys, candidates
):
    item = generate_text(20, 1)
    items = [(i, item.upper() + "?" * (i % 3)) for i in range(60)] + [
        (60, generate_text(20, 2))
    ]
    rows = [(i, f"{generate_text(30, i)} {item}") for i in range(100, 130)]
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark(spark, items)
    )
    assert_close(matches_df.collect(), brute_force_containment(rows, items))
    assert (len(candidates), matches_df.count()) == (30, 30 * 60)


def test_drop_contaminated_preserves_clean_rows_and_extra_columns(spark):
    item = generate_text(20, 1)
    rows = [
        (1, f"before {item} after"),
        (1, generate_text(20, 2)),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    conflicting_cols = dict.fromkeys(["key", "found", "items"], F.lit(7))
    corpus_df = documents(spark, rows).withColumns(conflicting_cols)
    clean_df = drop_contaminated(
        corpus_df, make_benchmark(spark, [(1, item)]).withColumn("doc_id", F.lit(0))
    )
    assert rows_of(clean_df) == [(*row, 7, 7, 7) for row in rows[1:]]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(documents(spark, rows), make_benchmark(spark, items)).count()
        == 0
    )
