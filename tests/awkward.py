"""Small edge-case source tables with many ties, duplicates, and missing or unparseable values.

All data is synthetic, including the malformed values and lines.
"""

import math
import random

from tests.support import write_sources

MISSING_VALUES = [None, "", "  ", "NA", " n/a\t", "nan", "1.#IND", "<NA>"]
EDGE_CASE_IDS = [
    "a1",
    " A1\u3000",
    "É",
    "\U0001f3bb",
    "\uff21",
    "a,b",
    'q"r',
    "na",
    "0042",
    "x\ny",
]
IDS = [*EDGE_CASE_IDS, *(f"A{n}" for n in range(110))]
NUMBERS = ["1", "1.0", " 2\xa0", "2", "3.", "+.5", "-1.5e1", "0", "-0", "4"] * 2
INVALID_NUMBERS = ["GA", "1,000", "$5", "1d", "inf", "1e999", "²", "0x10", ".", "1 2"]
SEASONS = [f"{year}-{year + 1}" for year in range(2007, 2015)] * 3
EDGE_CASE_SEASONS = [
    "2012-13",
    "2012",
    " 2011 - 2012",
    "2013/14",
    "-2014",
    "tbd",
    "0000002010-x",
    "7",
]
HALLS = ["North", "NORTH", " north ", "South", "Théâtre", "THÉÂTRE", "Annex"]
ZIPS = [
    "501",
    "00501",
    "00501-1234",
    "501.0",
    "K1A 0B1",
    "62310",
    "62311",
    "62312",
    "99999",
    "?",
]
CITIES = [
    "Alpha",
    "ALPHA",
    "Beta",
    "other",
    "Gämma",
    "St. Delta",
    'a "long"\nnote, pasted',
]
BOOLEAN_STRINGS = ["yes", " Y ", "TRUE", "1", "no", "N", "false", "0", "1.0", "maybe"]
PERFORMER_LISTS = [
    "Ana, cello",
    "ana",
    "Émile , violin, Ana",
    ", violin",
    "Zed",
    "NA, oboe",
    "Bo",
]
FLOAT_VALUES = [
    None,
    0.0,
    math.nan,
    math.inf,
    -math.inf,
    *(float(n * n) for n in range(3, 20)),
]

EXPORT_FILES = {
    "plain.csv": [
        "",
        "account.id,shipping.zip.code,shipping.city,amount.donated.lifetime",
        "A1,00501,José,5",
        'N1,,"Alpha, ""old"" town",1e2',
        "N1,731,Beta,7",
        "",
        "A2",
        ",,,3",
        " ",
        "A3,1,2,3,",
        'A4,"cut off',
        'A5,in"side,x',
        'A6,"closed"early',
        'A7, "padded"',
        '"","","",""',
    ],
    "shuffled.csv": [
        ' Billing_City ,"Contact Note",,"ACCOUNT.ID"',
        "Beta,x,y,A8",
        "NA,x,y,\xa0N2\x85",
    ],
    "colliding.csv": ["account.id,Account_ID", "A9,A9", '"broken'],
    "keyless.csv": ["shipping.city", "Alpha"],
    "broken_header.csv": ['account.id,"shipping', "A10,Alpha"],
    "header_only.csv": ["account.id"],
    "blank.csv": ["", ""],
}


def make_export_lines() -> list[dict]:
    lines = [
        (file_name, line)
        for file_name, content in EXPORT_FILES.items()
        for line in content
    ]
    return [
        {"row_id": row_id, "file_name": file_name, "raw_line": line.encode("latin-1")}
        for row_id, (file_name, line) in enumerate(lines)
    ]


def write_edge_case_sources(folder, seed: int = 7) -> str:
    """Write source tables with unordered, non-contiguous `row_id`s and skew toward one account."""
    rng = random.Random(seed)

    def generate_rows(count, **choices):
        row_ids = rng.sample(range(-5, count * 3), count)
        return [
            {
                "row_id": row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in row_ids
        ]

    numbers = NUMBERS + INVALID_NUMBERS[:5] + MISSING_VALUES[:4]
    amounts = NUMBERS + INVALID_NUMBERS + MISSING_VALUES
    seasons = SEASONS + EDGE_CASE_SEASONS + MISSING_VALUES[:2]
    halls = HALLS * 2 + MISSING_VALUES[:4]
    zips = ZIPS + MISSING_VALUES
    cities = CITIES + MISSING_VALUES
    buyer_ids = IDS[:100] + MISSING_VALUES + ["A1"] * 50
    return write_sources(
        folder,
        accounts=generate_rows(
            220,
            account_id=[account_id for account_id in IDS if max(account_id) <= "\xff"]
            + MISSING_VALUES,
            shipping_zip_code=zips,
            shipping_city=cities,
            billing_zip_code=zips,
            billing_city=cities,
            amount_donated_2013=amounts,
            amount_donated_lifetime=amounts,
            no_donations_lifetime=amounts,
        ),
        subscriptions=generate_rows(
            500,
            account_id=buyer_ids,
            season=seasons,
            location=halls,
            section=["Box", "box", "\uff21", "\U0001f3bb", *MISSING_VALUES[:3]],
            package=["Full", "Trio", *MISSING_VALUES[:2]],
            price_level=numbers,
            no_seats=numbers,
            subscription_tier=amounts,
            multiple_subs=BOOLEAN_STRINGS + MISSING_VALUES[:2],
        ),
        tickets=generate_rows(
            400,
            account_id=buyer_ids,
            season=seasons,
            location=halls,
            concert_set=numbers,
            price_level=amounts,
            no_seats=numbers,
            multiple_tickets=BOOLEAN_STRINGS + MISSING_VALUES[:2],
            marketing_source=[
                "Web",
                "web",
                "電話",
                "long " * 2000,
                *MISSING_VALUES[:3],
            ],
        ),
        concerts=generate_rows(
            70,
            season=seasons,
            location=halls,
            concert_name=cities,
            who=PERFORMER_LISTS + MISSING_VALUES[:4],
        ),
        zipcodes=generate_rows(
            30,
            zipcode=ZIPS[:8] * 2 + MISSING_VALUES[5:],
            zipcodetype=[
                "STANDARD",
                " s ",
                "PO BOX",
                "NON-STANDARD",
                "SS",
                "UNIQUE",
                None,
            ],
            city=CITIES + MISSING_VALUES[:2],
            lat=FLOAT_VALUES,
            lon=FLOAT_VALUES,
            taxreturnsfiled=FLOAT_VALUES,
            estimatedpopulation=FLOAT_VALUES,
            totalwages=FLOAT_VALUES,
        ),
        train_labels=generate_rows(
            300,
            account_id=[*IDS, "ghost", *MISSING_VALUES],
            label=[0, 0, 0, 0, 1, 1, 1, -1, 2, None],
        ),
        score_requests=generate_rows(
            120,
            id=[*EDGE_CASE_IDS * 2, *IDS[70:], "ghost", "stranger", *MISSING_VALUES],
        ),
        account_exports=rng.sample(make_export_lines(), len(make_export_lines())),
    )
