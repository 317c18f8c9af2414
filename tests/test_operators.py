"""Tests for DataFrame operators across many partitions, against known and brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.operators import partitioning
from encore.operators.auc import bin_by_quantile, roc_auc
from encore.operators.columns import (
    clean_headers,
    conform_columns,
    melt,
    numeric_columns,
)
from encore.operators.correlation import correlations
from encore.operators.drift import value_counts
from encore.operators.encoding import collapse_rare, label_encode
from encore.operators.keyed import dedup_by_key, union_distinct_keys, top_per_group
from encore.operators.ordering import ordinal_rank, quantile_tier
from encore.operators.quantiles import (
    distribution,
    exact_quantile,
    median_by_key,
    quantile,
)
from encore.operators.summaries import Summary
from tests.support import assert_close, pairwise_auc, rows_of, table

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(3)


def draw_skewed_value(chance):
    """Sample a value that is 1.0 (50%), null (10%) or from a heavy-tailed distribution (40%)."""
    return chance.choices(
        [1.0, None, round(chance.paretovariate(0.7), 2) - 3], [5, 1, 4]
    )[0]


def test_clean_headers_normalizes_names_and_rejects_collisions():
    assert clean_headers(["\ufeff Account.ID ", "First Name"]) == [
        "account_id",
        "first name",
    ]
    with pytest.raises(InputError, match="billing_city"):
        clean_headers(["billing.city", "Billing_City"])


def test_conform_columns_renames_casts_and_adds_optional_columns(spark):
    df = table(
        spark,
        "`Zip.Code` double, long string, label double",
        (623104471.0, " -7.5", 0.5),
    )
    schema = {"zip_code": "string", "lon": "double", "label": "int", "note": "string"}
    conformed_df = conform_columns(
        df, schema, optional=["note"], renames={"long": "lon"}
    )
    assert conformed_df.dtypes == list(schema.items())
    assert rows_of(conformed_df) == [("623104471", -7.5, None, None)]
    assert numeric_columns(conformed_df, exclude=["label"]) == ["lon"]
    with pytest.raises(InputError, match="lacks required columns: lon, note"):
        conform_columns(df, schema)


@pytest.mark.parametrize(
    "keep, kept",
    [("first", (1, None)), ("last", (9, "z")), ("first_present", (1, "y"))],
)
def test_dedup_follows_row_id_and_not_storage_order(spark, keep, kept):
    rows = [("k", 9, "z"), ("k", 1, None), (None, 0, "n"), ("k", 4, "y")]
    df = table(spark, "key string, row_id int, v string", *rows)
    deduped_df = dedup_by_key(df, "key", keep=keep)
    assert rows_of(deduped_df) == [("k", *kept, 3)]


def test_union_distinct_keys_drops_duplicates_and_nulls(spark):
    left_df = table(spark, "key string", ("a",), ("a",), ("b",), (None,))
    right_df = table(spark, "key string", ("b",), ("B",))
    assert rows_of(
        union_distinct_keys({"left": left_df, "right": right_df}, "key")
    ) == [
        ("B", False, True),
        ("a", True, False),
        ("b", True, True),
    ]


def test_top_per_group_treats_null_as_a_group(spark):
    df = table(spark, "g string, v int", ("a", 3), ("a", 1), ("a", 2), (None, 5))
    top_df = top_per_group(df, "g", ["v"], 2, "place")
    assert rows_of(top_df) == [("a", 1, 1), ("a", 2, 2), (None, 5, 1)]


def test_ordinal_rank_is_exact_across_partitions_with_many_ties(spark, chance):
    pairs = [(draw_skewed_value(chance) or 0.0, i) for i in range(3000)]
    ranked_df = ordinal_rank(
        table(spark, "v double, id int", *pairs), [F.desc("v"), "id"]
    )
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
    assert_close(
        ranked_df.collect(),
        [(*pair, rank) for rank, pair in enumerate(sorted_pairs, start=1)],
    )


@pytest.mark.parametrize(
    "values, tiers",
    [
        ([1, 2, 3, 4, 5, 6], list("aabcdd")),
        ([7, 7, 7, 7, 1, None], [*"abcda", None]),
        ([2, 1], ["d", "a"]),
        ([5, 5, None], ["unknown"] * 3),
        ([None], ["unknown"]),
    ],
)
def test_quantile_tier_bins_ranks_at_interpolated_boundaries(spark, values, tiers):
    df = table(spark, "id bigint, v double", *enumerate(values))
    tiered_df = df.select("id", quantile_tier(df, "v", "id", "abcd"))
    assert [tier for _, tier in sorted(tiered_df.collect())] == tiers


def test_quantiles_interpolate(spark):
    assert (
        exact_quantile(table(spark, "v double", *zip([1, 2, 3, 10])), "v", 0.75) == 4.75
    )
    assert exact_quantile(table(spark, "v double", (None,)), "v", 0.5) is None


def test_weighted_group_quantiles_match_numpy(spark, chance):
    rows = [
        (chance.choice("aaab"), draw_skewed_value(chance), chance.randint(1, 3))
        for _ in range(2000)
    ]
    probabilities = [0, 0.1, 0.5, 0.75, 0.987, 1]
    distribution_df = distribution(
        table(spark, "g string, v double, w int", *rows), "v", ["g"], "w"
    )

    def compute_expected(group):
        values = [
            v for g, v, w in rows for _ in range(w) if g == group and v is not None
        ]
        return (group, *np.quantile(values, probabilities).tolist())

    assert_close(
        distribution_df.groupBy("g").agg(*map(quantile, probabilities)).collect(),
        map(compute_expected, "ab"),
    )


def test_auc_gives_ties_half_credit_and_requires_both_classes(spark):
    rows = zip("xxxxxy", [0.1, 0.4, 0.4, 0.8, None, 1.0], [0, 0, 1, 1, 1, 1])
    auc_df = roc_auc(
        table(spark, "g string, s double, y int", *rows), "s", "y", by=["g"]
    )
    assert rows_of(auc_df) == [("x", 2, 2, 0.875), ("y", 1, 0, None)]


def test_weighted_auc_matches_pairwise_auc(spark, chance):
    rows = [
        (draw_skewed_value(chance) or 0.0, chance.randint(0, 1), chance.randint(1, 3))
        for _ in range(1500)
    ]
    scores, labels = zip(*((s, y) for s, y, w in rows for _ in range(w)))
    auc = (
        roc_auc(table(spark, "s double, y int, w int", *rows), "s", "y", weight="w")
        .first()
        .auc
    )
    assert auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)


def test_range_partitioned_results_are_unchanged_after_executor_loss(spark, chance):
    rows = [(i, chance.random(), chance.randint(0, 1)) for i in range(2000)]
    df = table(spark, "id int, s double, y int", *rows)
    result_dfs = [
        ordinal_rank(df, ["s", "id"]),
        distribution(df, "s"),
        roc_auc(df, "s", "y"),
    ]
    expected = [sorted(result_df.collect()) for result_df in result_dfs]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [sorted(result_df.collect()) for result_df in result_dfs] == expected


def test_binning_preserves_auc_for_values_clustered_around_the_mode(spark, chance):
    values = [
        chance.choice([1.0, 1 + chance.gauss(0, 1e-6), 1e9 ** chance.random()])
        for _ in range(6000)
    ]
    labels = [int(chance.random() < (0.5 if value > 1 else 0.05)) for value in values]
    df = table(
        spark, "v double, empty double, y int", *zip(values, [None] * 6000, labels)
    )
    binned_df = bin_by_quantile(melt(df, ["v", "empty"], ["y"]))
    assert binned_df.select("value").distinct().count() < len(set(values)) / 4
    (row,) = roc_auc(binned_df, "value", "y", by=["feature"]).collect()
    assert row.auc == pytest.approx(pairwise_auc(values, labels), abs=0.002)


def test_correlations_use_complete_pairs_and_are_zero_where_undefined(spark, chance):
    rows = [(draw_skewed_value(chance), chance.random(), 0.1, None) for _ in range(997)]
    df = table(spark, "a double, b double, flat double, empty double", *rows)
    complete_pairs = np.array([row[:2] for row in rows if row[0] is not None])
    actual_df = correlations(
        df, [("a", "b"), ("flat", "b"), ("empty", "b"), ("b", "b")]
    )
    assert_close(
        actual_df.select("x", "pair_count", "r").collect(),
        [
            ("a", len(complete_pairs), float(np.corrcoef(complete_pairs.T)[0, 1])),
            ("flat", 997, 0.0),
            ("empty", 0, 0.0),
            ("b", 997, 1.0),
        ],
    )


def test_rare_and_null_levels_collapse_to_other(spark):
    df = table(spark, "v string", *zip(["a"] * 10 + ["A"] * 9 + [None] * 12))
    collapsed = collapse_rare(df, ["v"], 10).collect()
    assert Counter(row.v for row in collapsed) == {"a": 10, "other": 21}


def test_label_encoding_follows_code_point_order(spark):
    codes = {"B": 1, "a": 2, "\uff21": 3, "\U0001f3bb": 4, None: 0}
    encoded_df = label_encode(table(spark, "v string", *zip([*codes, "a"])), ["v"])
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        [*codes.items(), ("a", 2)]
    )


@pytest.fixture(params=["no heavy key", "one heavy key", "too many heavy keys"])
def route(request, monkeypatch):
    """Lower the skew thresholds so that a few thousand rows exercise each code path."""
    monkeypatch.setattr(partitioning, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(partitioning, "MAX_HEAVY_KEYS", 3)
    row_threshold = {"one heavy key": 500, "too many heavy keys": 2}.get(
        request.param, 100_000
    )
    monkeypatch.setattr(partitioning, "HEAVY_KEY_ROWS", row_threshold)
    monkeypatch.setattr(partitioning, "OVERSIZED_KEY_ROWS", row_threshold)
    return request.param


@pytest.fixture
def skewed(chance):
    keys = ["agency"] * 20 + [None, *(f"k{n}" for n in range(39))]
    texts = [*"abcB", None]
    return [
        (chance.choice(keys), draw_skewed_value(chance), chance.choice(texts))
        for _ in range(3000)
    ]


def test_summaries_match_across_skew_strategies(spark, skewed, route):
    df = table(spark, "key string, v double, t string", *skewed, ("blank", None, None))
    assert (list(partitioning.find_hot_keys(df, "key")) == ["agency"]) == (
        route == "one heavy key"
    )
    aggregations = ["count", "nunique", "min", "max", "sum", "mean", "mode"]
    summary = Summary(
        "key", {**{agg: ("v", agg) for agg in aggregations}, "text": ("t", "mode")}
    )

    def mode(values):
        return min(set(values), key=lambda value: (-values.count(value), value))

    def compute_expected(key):
        v = [row[1] for row in skewed if row[0] == key and row[1] is not None]
        t = [row[2] for row in skewed if row[0] == key and row[2] is not None]
        return (
            key,
            len(v),
            len(set(v)),
            min(v),
            max(v),
            sum(v),
            sum(v) / len(v),
            mode(v),
            mode(t),
        )

    expected = [compute_expected(key) for key in {row[0] for row in skewed} - {None}]
    expected.append(("blank", 0, 0, None, None, 0.0, None, None, None))
    assert_close(partitioning.aggregate_by_key(df, "key", summary).collect(), expected)


def test_fast_path_is_used_only_for_known_small_groups(spark, skewed, route):
    tied_rows = [("tied", v, t) for v, t in zip((3.0, 3.0, -0.0, 0.0, -1.0), "bbaaB")]
    df = table(
        spark,
        "key string, v double, t string",
        *skewed,
        *tied_rows,
        ("blank", None, None),
    )
    aggregations = ["count", "nunique", "min", "max", "sum", "mean", "mode"]
    summary = Summary(
        "key", {**{agg: ("v", agg) for agg in aggregations}, "text": ("t", "mode")}
    )
    actual = partitioning.aggregate_by_key(
        df,
        "key",
        lambda subset_df: summary(subset_df).withColumn("gathered", F.lit(False)),
        gathering=lambda subset_df: summary.gathered(subset_df).withColumn(
            "gathered", F.lit(True)
        ),
    )
    assert actual.dtypes[:-1] == summary(df).dtypes
    actual = actual.collect()
    assert_close(
        [row[:-1] for row in actual], summary(df.dropna(subset="key")).collect()
    )
    fallback_keys = {"no heavy key": set(), "one heavy key": {"agency"}}
    all_keys = {row.key for row in actual}
    assert {row.key for row in actual if not row.gathered} == fallback_keys.get(
        route, all_keys
    )


@pytest.mark.parametrize("heavy", [{}, {0: 1e6}])
@pytest.mark.parametrize("size", [2000, 8000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, heavy, size):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 250)
    df = spark.range(size).selectExpr("id AS row_id", "id DIV 2 AS key")
    counts_df = partitioning.aggregate_by_key(
        df, "key", lambda subset_df: subset_df.groupBy("key").count(), heavy
    )
    partition_sizes = Counter()
    for partition_id, count in counts_df.select(
        F.spark_partition_id(), "count"
    ).collect():
        partition_sizes[partition_id] += count
    assert partition_sizes.total() == size and max(partition_sizes.values()) < 350


def test_medians_match_across_skew_strategies(spark, chance, skewed, route):
    rows = [(key, chance.random(), None) for key, _, _ in skewed]
    df = table(spark, "key string, v double, empty double", *rows)
    expected = [
        (key, float(np.median([row[1] for row in rows if row[0] == key])), None)
        for key in {row[0] for row in rows} - {None}
    ]
    assert_close(median_by_key(df, "key", ["v", "empty"]).collect(), expected)


def test_collapse_rare_does_not_shuffle_hot_key_to_one_partition(spark, large_lookups):
    city_expr = "IF(id % 3 = 0, 'capital', IF(id % 3 = 1, string(id % 30), string(-id))) AS city"
    collapsed_df = collapse_rare(
        spark.range(3000, numPartitions=4).selectExpr(city_expr), ["city"], 10
    )
    city_partitions = collapsed_df.select("city", F.spark_partition_id()).collect()
    town_counts = {str(town): 100 for town in range(1, 30, 3)}
    assert Counter(city for city, _ in city_partitions) == {
        "capital": 1000,
        "other": 1000,
        **town_counts,
    }
    assert (
        max(
            Counter(
                partition_id
                for city, partition_id in city_partitions
                if city == "capital"
            ).values()
        )
        == 250
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_results_match_across_skew_strategies(spark, skewed, route, how):
    df = table(spark, "key string, v double, t string", *skewed)
    notes = {"agency": 1, "k7": 2, "absent": 3}
    lookup_df = table(spark, "key string, note int", *notes.items(), (None, 4))
    expected = [
        (*row, notes.get(row[0])) for row in skewed if row[0] in notes or how == "left"
    ]
    assert_close(partitioning.skew_join(df, lookup_df, "key", how).collect(), expected)


def test_value_counts_does_not_group_by_feature_name(spark, capsys):
    df = table(spark, "a double, b int", (0.3, 1), (0.1 + 0.2, None), (None, 1))
    counts_df = value_counts(df, ["a", "b"])
    assert_close(
        counts_df.collect(),
        [("a", 0.3, 2), ("a", None, 1), ("b", 1.0, 2), ("b", None, 1)],
    )
    value_counts(df, ["a", "b"]).explain()
    assert "keys=[feature" not in capsys.readouterr().out
