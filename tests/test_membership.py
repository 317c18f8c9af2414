"""Tests for filtering a DataFrame by a key set that is too large to broadcast."""

import pytest

from encore.operators import membership
from encore.operators.membership import bloom_prefilter, filter_by_keys
from tests.support import rows_of, count_shuffled_rows


@pytest.fixture
def rows(spark):
    key_expr = "IF(id % 1000 = 1, NULL, string(id % 30000)) AS key"
    return spark.range(60_000).selectExpr(key_expr, "id")


@pytest.fixture
def listed(spark):
    return spark.range(0, 40_000, 20).selectExpr("string(id) AS key", "-id AS detail")


def test_unmatched_rows_are_dropped_before_shuffle(rows, listed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    filtered_df = filter_by_keys(rows, listed, "key")
    joined_df = rows.join(listed, "key")
    assert rows_of(filtered_df) == rows_of(joined_df)
    assert count_shuffled_rows(filtered_df) < count_shuffled_rows(joined_df) / 8


@pytest.mark.parametrize("words, most", [(1 << 22, 3600), (128, 25_000), (16, 60_000)])
def test_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    rows, listed, monkeypatch, words, most
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    candidate_ids = [row.id for row in bloom_prefilter(rows, listed, "key").collect()]
    assert (
        set(range(0, 60_000, 20)) <= set(candidate_ids)
        and len(candidate_ids) == len(set(candidate_ids)) <= most
    )


def test_empty_key_set_returns_no_rows(rows, listed):
    assert filter_by_keys(rows, listed.limit(0), "key").collect() == []
