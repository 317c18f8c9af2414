"""Schemas of the source tables.

Every table also has `row_id`, the row's position in file order. It defines "first" and "last"
when records conflict, so results do not depend on storage layout or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceSchema:
    """Schema and read options for one source table.

    Attributes:
        columns: Spark type by column name, in table order. Manually entered values stay strings.
        optional: Columns that may be missing and are then filled with nulls.
        renames: Mapping from alternative headers to canonical column names.
        other_name: Alternative file name, without its extension.
        encoding: Character encoding of the table's CSV files.
    """

    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    other_name: str | None = None
    encoding: str = "UTF-8"


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


LATIN_1 = "ISO-8859-1"

ADDRESS_COLUMNS = (
    "shipping_zip_code",
    "shipping_city",
    "billing_zip_code",
    "billing_city",
)
DONATION_COLUMNS = (
    "amount_donated_2013",
    "amount_donated_lifetime",
    "no_donations_lifetime",
)
POSTAL_NUMERIC_COLUMNS = (
    "lat",
    "lon",
    "taxreturnsfiled",
    "estimatedpopulation",
    "totalwages",
)

PATRON_SOURCES = {
    "accounts": SourceSchema(
        _columns_of_type("string", "account_id", *ADDRESS_COLUMNS, *DONATION_COLUMNS),
        optional=ADDRESS_COLUMNS,
        other_name="account",
        encoding=LATIN_1,
    ),
    "subscriptions": SourceSchema(
        _columns_of_type(
            "string", "account_id", "season", "location", "section", "package"
        )
        | _columns_of_type(
            "string", "price_level", "no_seats", "subscription_tier", "multiple_subs"
        ),
        optional=("subscription_tier",),
    ),
    "tickets": SourceSchema(
        _columns_of_type(
            "string", "account_id", "season", "location", "concert_set", "price_level"
        )
        | _columns_of_type(
            "string", "no_seats", "multiple_tickets", "marketing_source"
        ),
        optional=("location",),
        renames={"set": "concert_set"},
        other_name="tickets_all",
    ),
    "concerts": SourceSchema(
        _columns_of_type("string", "season", "location", "concert_name", "who", "what"),
        optional=("concert_name", "what"),
    ),
    "zipcodes": SourceSchema(
        _columns_of_type("string", "zipcode", "zipcodetype", "city", "state_code")
        | _columns_of_type("double", *POSTAL_NUMERIC_COLUMNS),
        optional=("state_code",),
        renames={"long": "lon", "state": "state_code"},
    ),
    "train_labels": SourceSchema(
        {"account_id": "string", "label": "int"}, other_name="train"
    ),
    "score_requests": SourceSchema({"id": "string"}, other_name="test"),
}

SOURCES = PATRON_SOURCES | {
    "account_exports": SourceSchema({"file_name": "string", "raw_line": "binary"}),
}
