"""Tests for applying a saved model to new data: tiers, categorical levels, scores and drift."""

import json
from dataclasses import replace

import numpy as np
import pytest

from encore import cli
from encore.errors import InputError
from encore.features import geography
from encore.features.records import Records
from encore.operators.drift import compare_distributions, value_counts
from encore.plans.scoring import Scorer
from encore.plans.training import TrainingRun
from encore.settings import Boosting, Settings
from encore.sources.folder import SourceFolder
from encore.storage.locations import Location
from tests.support import assert_close, raw, rows_of, fetch_sql_rows, table

SELECTED_FEATURES = [
    "sub_counts",
    "inc_tier_very_high",
    "pop_tier_rural",
    "zip_other",
    "city_Alpha",
]
SETTINGS = Settings(
    features=SELECTED_FEATURES,
    folds=2,
    watch_drift=True,
    boosting=Boosting(0.3, max_rounds=1),
)
GEOGRAPHY_SCHEMA = (
    f"account_id string, row_id int, {geography.INCOME} double, pop double"
)


@pytest.fixture(scope="module")
def output(spark, awkward, tmp_path_factory):
    output_dir = Location(spark, tmp_path_factory.mktemp("named"))
    training_run = TrainingRun(
        SourceFolder(spark, awkward), output_dir / "work", SETTINGS
    )
    training_run.scorer().save(output_dir / "model")
    return output_dir


def distance(left, right):
    left, right = (
        np.round([v for v in values if v is not None], 9) for values in (left, right)
    )
    cdf_diffs = (abs((left <= x).mean() - (right <= x).mean()) for x in {*left, *right})
    return float(max(cdf_diffs)) if len(left) and len(right) else None


def expected_drift_row(feature, baseline, current):
    counts = [
        n
        for values in (baseline, current)
        for n in (len(values) - values.count(None), values.count(None))
    ]
    return feature, *counts, distance(baseline, current)


def test_new_accounts_get_highest_matching_stored_tier(spark):
    incomes = [10, 20, 20, 20, 30, 40, None]
    baseline_df = table(
        spark, GEOGRAPHY_SCHEMA, *((f"k{i}", i, v, 5) for i, v in enumerate(incomes))
    )
    stored_tiers_df = baseline_df.withColumns(geography.tiers(baseline_df))
    updated_rows = [("k1", 1, 99, 1), ("k6", 6, 99, 2), ("k5", None, None, None)]
    new_rows = [(f"n{i}", 9, v, 7) for i, v in enumerate([1, 19, 20, 29, 30, None])]
    current_df = table(
        spark,
        GEOGRAPHY_SCHEMA,
        *updated_rows,
        *new_rows,
        ("recordless", None, None, None),
    )
    tiered_df = geography.with_stored_tiers(
        current_df, stored_tiers_df, geography.tier_floors(stored_tiers_df)
    )
    tiers = rows_of(tiered_df, "account_id", "income_tier", "pop_tier")
    existing_tiers = ["low", "very_high", None]
    new_tiers = ["low", "low", "high", "high", "very_high", None]
    assert [row[1] for row in tiers] == [*existing_tiers, *new_tiers, None]
    assert [row[2] for row in tiers] == ["unknown"] * 9 + [None]


def test_new_accounts_do_not_change_existing_scores_or_tiers(spark, awkward, output):
    scorer = Scorer.load(output / "model")
    sources = SourceFolder(spark, awkward)
    assert list(scorer.model.names) == SELECTED_FEATURES
    new_account_cities = {f"new{i}": "Boomtown" if i else "Alpha" for i in range(300)}
    new_accounts = [
        {
            "row_id": 9000 + i,
            "account_id": account_id,
            "shipping_city": city,
            "shipping_zip_code": "501",
        }
        for i, (account_id, city) in enumerate(new_account_cities.items())
    ]
    updated_sources = {
        name: sources[name]
        for name in ("subscriptions", "tickets", "concerts", "zipcodes")
    }
    updated_sources["accounts"] = sources["accounts"].union(
        raw(spark, "accounts", new_accounts)
    )
    scores = scorer.on_fresh(Records(spark, updated_sources)).patron_scores().collect()
    existing_scores = [
        row for row in scores if row.account_id not in new_account_cities
    ]
    baseline_scores = rows_of(scorer.patron_scores(), "account_id", "predicted")
    assert_close(
        ((row.account_id, row.predicted) for row in existing_scores), baseline_scores
    )
    features = {row.account_id: row.unfilled for row in scores}
    for row in fetch_sql_rows("account_tiers", awkward):
        assert (
            features[row.account_id].income_tier,
            features[row.account_id].pop_tier,
        ) == row[1:]
    assert [
        (features[account_id].city_level, features[account_id].zip_level)
        for account_id in ("new0", "new1")
    ] == [
        ("Alpha", "00501"),
        ("other", "00501"),
    ]
    alpha_column = scorer.table.basis.indicators["city_Alpha"]
    assert (features["new0"][alpha_column], features["new1"][alpha_column]) == (1, 0)


def test_drift_distance_matches_kolmogorov_smirnov_statistic(spark, many_tasks):
    rng = np.random.default_rng(3)
    sample_pairs = {
        "worked": ([1, 2, 3, 4], [3, 4, None]),
        "equal": ([0.1 + 0.2, -0.0], [0.3, 0.0] * 7),
        "one_sided": ([None], [1]),
        "shifted": (
            rng.normal(size=700).round(2).tolist(),
            rng.normal(0.2, size=400).tolist(),
        ),
    }

    def count_values(sample_index):
        count_dfs = [
            value_counts(
                table(spark, f"{name} double", *zip(pair[sample_index])), [name]
            )
            for name, pair in sample_pairs.items()
        ]
        return count_dfs[0].union(count_dfs[1]).union(count_dfs[2]).union(count_dfs[3])

    actual = compare_distributions(count_values(0), count_values(1)).collect()
    assert_close(
        actual, [expected_drift_row(name, *pair) for name, pair in sample_pairs.items()]
    )
    assert {("worked", 0.5), ("equal", 0)} < {
        (row.feature, row.distance) for row in actual
    }


def test_drift_compares_all_patrons_to_stored_training_baseline(
    awkward, output, capsys
):
    assert cli.main(["drift", awkward, output.path]) == 0
    report = json.loads(capsys.readouterr().out)
    all_accounts = fetch_sql_rows("account_features", awkward)
    labelled_ids = {
        row.account_id for row in fetch_sql_rows("labelled_accounts", awkward)
    }

    def compute_expected(name):
        training_values = [
            getattr(row, name) for row in all_accounts if row.account_id in labelled_ids
        ]
        return expected_drift_row(
            name, training_values, [getattr(row, name) for row in all_accounts]
        )

    assert [row["feature"] for row in report if row.pop("chosen")] == ["sub_counts"]
    feature_names = [
        row.feature for row in fetch_sql_rows("label_correlations", awkward)
    ]
    assert_close((row.values() for row in report), map(compute_expected, feature_names))
    with pytest.raises(InputError, match="watch_drift"):
        replace(Scorer.load(output / "model"), training_counts=None).drift(None)
