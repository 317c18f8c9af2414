"""All addresses, numbers and credentials in these tests are synthetic or published samples."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm import queries
from encore.llm.pii import PiiDetector, find_pii, mask_pii
from encore.llm.recognizers import Recognizer, is_iban, passes_luhn
from tests.llm.support import documents, generate_text, read_stored_rows
from tests.support import in_order, rows_of


def is_luhn_valid(digits):
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_spans(text):
    def get_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 < len(get_digits(s)) < 20 and is_luhn_valid(get_digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(get_digits(s)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(text, detector=PiiDetector()):
    return [span for *_, spans in detector._scan(pa.array([text])) for span in spans]


TEXT_FRAGMENTS = [
    *"@@..  -+(a1é😀\n",
    "b.c",
    "0",
    "255",
    "256",
    "1.2.3.",
    "4111",
    "1111 1111",
    "+49 30",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111", "x@y.z"]), max_size=40
    ).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in detect_spans(text) if span.is_base] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c+x@d.e@f.g", [("email", "a@b.c"), ("email", "+x@d.e")]),
        ("999.1.2.3.4 0001.2.3.4.5", [("ip", "0001.2.3.4")]),
        ("pay GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("Visa 4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("Visa 4111 1111 1111 1111 12/27", [("embedded_card", "4111 1111 1111 1111")]),
        ("Visa 4111 1111 1111 1112", []),
        ("my SSN is 219-09-9999", [("us_ssn", "219-09-9999")]),
        ("part 219-09-9999", []),
        ("SSN 666-09-9999", []),
        ("insurance 046 454 286, not 046 454 287", [("ca_sin", "046 454 286")]),
        ("n° 1 85 05 78 006 084 91", [("fr_nir", "1 85 05 78 006 084 91")]),
        ("n° 2 55 08 14 168 025 38, also Luhn", [("card", "2 55 08 14 168 025 38")]),
        ("Téléphone: 01 99 00 12 34", [("national_phone", "01 99 00 12 34")]),
        ("call about order (202) 555-0143", []),
        ("from 2001:db8::ff00:42, at 2024:10:30", [("ipv6", "2001:db8::ff00:42")]),
        ("password=made4this0test;", [("credential", "password=made4this0test")]),
        ("token = next_token_of_line", []),
        (generate_text(2000, 1), []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_spans(text)
    ] == expected


def test_checksums_detect_all_single_digit_errors():
    for is_valid, number in (
        (passes_luhn, "4111111111111111"),
        (is_iban, "GB82WEST12345698765432"),
    ):
        positions = [i for i, char in enumerate(number) if char.isdigit()]
        variants = {
            f"{number[:i]}{digit}{number[i + 1 :]}"
            for i in positions
            for digit in range(10)
        }
        assert list(filter(is_valid, variants)) == [number]


def test_context_adjusts_base_span_score_without_dropping_span():
    texts = [
        "version 10.1.2.3",
        "10.1.2.3",
        "ip" + " " * 39 + "10.1.2.3",
        "10.1.2.3 is my IP",
    ]
    assert [span.score for text in texts for span in detect_spans(text)] == [
        0.25,
        0.6,
        0.6,
        0.95,
    ]
    assert detect_spans("zip" + " " * 38 + "10.1.2.3")[0].score == 0.6


def test_supports_custom_recognizers():
    badge = Recognizer("badge", r"\bB[0-9]{4}\b", 0.2, "badge")
    assert [span[:3] for span in detect_spans("badge B1234", PiiDetector([badge]))] == [
        ("badge", 6, 11)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", "a.", "AB12", "f00d:"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + "; a@b.c; 10.0.0.1; 4111111111111111; +1 202 555 0143"
    start = time.process_time()
    assert {"email", "ip", "card", "phone"} <= {
        span.kind for span in detect_spans(text)
    }
    assert time.process_time() - start < 20


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = f"{generate_text(200_000, 1)} 😀 a@b.c"
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "😀 to a@b.c, +1.202.55.50.143!"),
        (3, long_text),
    ]
    conflicting_df = documents(spark, rows).withColumns(
        {"span": F.lit("x"), "PII": F.lit(1)}
    )
    spans = [
        [span[:3] for span in row.pii] for row in find_pii(conflicting_df).collect()
    ]
    assert spans == [reference_spans(text) for _, text in rows]
    masked = [
        None,
        "",
        "",
        "😀 to <EMAIL>, <PHONE>!",
        long_text.replace("a@b.c", "<EMAIL>"),
    ]
    assert [row[1:] for row in mask_pii(conflicting_df).collect()] == [
        (text, "x", 1) for text in masked
    ]
    assert find_pii(documents(spark, [])).collect() == []
    invalid_utf8_df = spark.sql(
        "SELECT string(concat(X'FF', binary(' a@b.c'))) AS text"
    )
    assert mask_pii(invalid_utf8_df).first().text == "\ufffd <EMAIL>"


def test_personal_data_query_matches_reference_regexes(spark, generated):
    expected, spans_by_doc = [], {}
    for doc_id, text in read_stored_rows(generated, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        spans_by_doc[doc_id] = ",".join(":".join(map(str, span)) for span in spans)
        counts = map(
            [span[0] for span in spans].count, ("email", "ip", "card", "phone")
        )
        expected.append(
            (doc_id, *counts, sha256(spans_by_doc[doc_id].encode()).hexdigest())
        )
    result = queries.personal_data(spark, generated)
    assert any(spans_by_doc.values()) and rows_of(result.drop("spans")) == in_order(
        expected
    )
    assert all(
        row.spans.startswith(spans_by_doc[row.doc_id]) for row in result.collect()
    )
