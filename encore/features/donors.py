"""Donation features. Missing amounts and counts are treated as zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, first_account_rows
from encore.functions.arithmetic import safe_divide
from encore.operators.quantiles import exact_quantile, approx_quantiles


def _coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0.0))


def major_donor_threshold(accounts: DataFrame, q: float, exact: bool = True) -> float:
    """Return the `q` quantile of lifetime donations over account records, including duplicates."""
    amounts = accounts.select(_coalesce_zero("amount_donated_lifetime").alias("amount"))
    if exact:
        return exact_quantile(amounts, "amount", q) or 0.0
    return amounts.agg(approx_quantiles("amount", [q])[0]).first()[0] or 0.0


def donor_features(threshold: float) -> dict[str, Column]:
    """Build the six donation feature expressions for cleaned account records."""
    lifetime_amount = _coalesce_zero("amount_donated_lifetime")
    donation_count = _coalesce_zero("no_donations_lifetime")
    return {
        "don_amount_2013": _coalesce_zero("amount_donated_2013"),
        "don_amount_lifetime": lifetime_amount,
        "don_count_lifetime": donation_count,
        "is_donor": (lifetime_amount > 0).cast("int"),
        "avg_donation": _coalesce_zero(safe_divide(lifetime_amount, donation_count)),
        "is_major_donor": (lifetime_amount > threshold).cast("int"),
    }


def donor_profile(accounts: DataFrame, threshold: float) -> DataFrame:
    """Compute donation features from each account's first record."""
    features = donor_features(threshold)
    return first_account_rows(accounts).withColumns(features).select(ACCOUNT, *features)
