"""Unit tests for feature engineering logic, using manually computed expected values."""

from encore.features import affinity, purchases
from encore.features.addresses import PostalLookup, preferred_zip_by_city
from encore.features.donors import donor_profile, major_donor_threshold
from encore.features.geography import enrich_first_match, zip_demographics
from encore.features.records import Records
from encore.features.table import candidate_features
from encore.settings import Settings
from encore.sources.schemas import SOURCES
from tests.support import raw, rows_of


def records(spark, **sources):
    return Records(
        spark, {name: raw(spark, name, sources.get(name, [])) for name in SOURCES}
    )


def make_postal_record(zipcode, city, zip_type="STANDARD", **fields):
    return {"zipcode": zipcode, "city": city, "zipcodetype": zip_type, **fields}


def make_purchase(account_id, season, location=None, **fields):
    return {"account_id": account_id, "season": season, "location": location, **fields}


def make_concert(season, location, performer):
    return {"season": season, "location": location, "who": performer}


def test_preferred_zip_ranks_by_standard_type_then_row_order(spark):
    zipcodes = [
        *[make_postal_record("300", "X", "PO BOX")] * 2,
        make_postal_record("200", "x"),
        make_postal_record("100", "X"),
    ]
    preferred_df = preferred_zip_by_city(records(spark, zipcodes=zipcodes).zipcodes)
    assert rows_of(preferred_df) == [("x", "00200", True, 1)]


def test_address_repair_follows_fallback_order(spark):
    tables = records(
        spark,
        zipcodes=[
            make_postal_record("200", "Town"),
            make_postal_record("300", "Alpha"),
            make_postal_record("00300", "Beta"),
        ],
        accounts=[
            {"shipping_zip_code": "777", "billing_zip_code": "300"},
            {"shipping_city": "TOWN", "billing_zip_code": "99999"},
            {"shipping_city": "Nowhere", "billing_zip_code": "99999"},
            {"shipping_city": "nan", "billing_city": "town"},
            {},
        ],
    )
    repaired_df = (
        PostalLookup.of(tables.zipcodes).repair(tables.accounts).drop("account_id")
    )
    assert rows_of(repaired_df) == [
        (1, "00777", "shipping_zip", "Beta"),
        (2, "00200", "shipping_city", "TOWN"),
        (3, "99999", "billing_zip", "Nowhere"),
        (4, "00200", "billing_city", "town"),
        (5, None, "none", None),
    ]


def test_duplicate_zip_records_resolve_to_median_or_first_match(spark):
    demographics = [(None, 0.0), (10.0, 0.0), (30.0, float("inf"))]
    tables = records(
        spark,
        zipcodes=[
            make_postal_record("501", "X", totalwages=w, taxreturnsfiled=t)
            for w, t in demographics
        ],
        accounts=[{"shipping_zip_code": "00501"}],
    )
    medians_df = zip_demographics(tables.zipcodes)
    assert rows_of(medians_df, "wages", "taxreturns", "zip_avg_wage_per_return") == [
        (20.0, 0.0, None)
    ]
    enriched_df = enrich_first_match(tables.accounts, tables.zipcodes)
    assert rows_of(enriched_df, "wages", "taxreturns") == [(None, 0.0)]


def test_subscription_profile_excludes_target_season(spark):
    rows = [
        make_purchase("a", "2011"),
        make_purchase("a", "2013"),
        make_purchase("a", "2014", no_seats="4"),
    ]
    subscriptions_df = records(
        spark, subscriptions=[*rows, make_purchase("new", "2014")]
    ).subscriptions
    columns = ["sub_counts", "sub_total_seats", "sub_no_seats_mean", "sub_freq_season"]
    profile_df = purchases.subscription_profile(subscriptions_df, 2014)
    assert rows_of(profile_df, *columns, "sub_months_since_last") == [
        (2, 0.0, None, 2011, 12)
    ]


def test_buyer_summary_does_not_explode_rows_for_non_skewed_accounts(spark, capsys):
    rows = [make_purchase("a", "2011", no_seats=seats) for seats in "4242"] + [
        make_purchase("new", "2014")
    ]
    tickets_df = records(spark, tickets=rows).tickets
    profile_df = purchases.summarize_buyers(tickets_df, purchases.TICKET_SUMMARY, 2014)
    columns = [
        "account_id",
        "tkt_no_seats_mode",
        "tkt_no_seats_sum",
        "tkt_season_year_nunique",
    ]
    assert rows_of(profile_df, *columns) == [
        ("a", 2.0, 12.0, 1),
        ("new", None, None, None),
    ]
    profile_df.explain()
    assert "Generate" not in capsys.readouterr().out


def test_donor_threshold_uses_all_records_and_profile_uses_first_per_account(spark):
    donations = [("a", "1", "4"), ("a", "2", "1"), (None, "3", "1"), ("b", "10", "0")]
    columns = ("account_id", "amount_donated_lifetime", "no_donations_lifetime")
    accounts_df = records(
        spark, accounts=[dict(zip(columns, row)) for row in donations]
    ).accounts
    threshold = major_donor_threshold(accounts_df, 0.75)
    assert threshold == 4.75
    assert rows_of(donor_profile(accounts_df, threshold)) == [
        ("a", 0.0, 1.0, 4.0, 1, 0.25, 0),
        ("b", 0.0, 10.0, 0.0, 1, 0.0, 1),
    ]


def test_favorite_location_is_where_favorite_performer_played(spark):
    north_purchases = [
        make_purchase(account_id, "2012-2013", "North") for account_id in "aaabbb"
    ]
    tables = records(
        spark,
        subscriptions=[
            *north_purchases,
            make_purchase("a", "2012-2013", "South"),
            make_purchase("c", "2012-13"),
        ],
        concerts=[
            make_concert("2012-2013", "SOUTH", performer)
            for performer in ("Y, cello", "X", None)
        ],
    )
    assert rows_of(affinity.favorites(tables.subscriptions, tables.concerts)) == [
        ("a", "X", 1, "south"),
        ("b", None, 0, "north"),
        ("c", None, 0, None),
    ]


def test_candidate_performers_are_pruned_by_name_prefix(spark):
    lineups = {
        "North": ["Anna", "Anne", "An", "Zoe", "Émile"],
        "South": ["Anne", "Zoe", None],
    }
    tables = records(
        spark,
        subscriptions=[
            make_purchase(account_id, "2012", hall)
            for account_id, hall in zip("aabc", ("South", "North", "North", "East"))
        ],
        concerts=[
            make_concert("2012", hall, performer)
            for hall, lineup in lineups.items()
            for performer in lineup
        ],
    )
    counts_df = affinity.candidate_exposure_counts(
        tables.subscriptions, affinity.build_programme(tables.concerts)
    )
    assert {row.musician for row in counts_df.collect()} == {"Anna", "Anne", "An", None}
    assert rows_of(affinity.favorites(tables.subscriptions, tables.concerts)) == [
        ("a", "Anne", 2, "north"),
        ("b", "An", 1, "north"),
        ("c", None, 0, "east"),
    ]


def test_history_only_affinity_excludes_target_season_sales(spark):
    tables = records(
        spark,
        subscriptions=[
            make_purchase("a", "2013", "Old"),
            *(make_purchase(account_id, "2014", "New") for account_id in "aab"),
        ],
        concerts=[
            make_concert("2013", "Old", "Past"),
            make_concert("2014", "New", "Coming"),
        ],
    )

    def get_favorites(**settings):
        features_df = candidate_features(tables, Settings(**settings)).rows
        return rows_of(features_df, "account_id", "musician_mode", "musician_mode_enc")

    assert get_favorites() == [("a", "Coming", 1), ("b", "Coming", 1)]
    assert get_favorites(history_only_affinity=True) == [
        ("a", "Past", 1),
        ("b", None, 0),
    ]
