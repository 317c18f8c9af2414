"""Tests for reading CSV sources and ingesting export lines. All test data is synthetic."""

import csv
import random
from pathlib import Path

import pytest

from encore.errors import InputError
from encore.plans.loading import ExportArchive
from encore.sources.csv_files import read_csv, scan_csv, write_csv
from encore.sources.folder import SourceFolder
from encore.sources.quarantine import Quarantine
from tests.awkward import make_export_lines
from tests.support import raw, rows_of, table


@pytest.fixture(params=[True, False])
def line_breaks(request, configure):
    """Run with and without multiline parsing. Without it, files are read in many small splits."""
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    return request.param


def records(df, *columns):
    return [tuple(row) for row in df.orderBy("row_id").select(*columns).collect()]


def test_reads_accounts_as_latin_1_from_alternate_file_name(spark, tmp_path):
    (tmp_path / "account.csv").write_bytes(
        b" Account.ID ,Billing.Zip.Code,billing.city,extra,"
        b"amount.donated.2013,amount.donated.lifetime,no.donations.lifetime\r\n"
        b'007,00501,"Jos\xe9, ""a\\b""",x,1,2,3\r\n'
        b",,,,,,\r\n"
    )
    accounts_df = SourceFolder(spark, tmp_path)["accounts"]
    columns = [
        "row_id",
        "account_id",
        "billing_zip_code",
        "billing_city",
        "shipping_city",
    ]
    assert records(accounts_df, *columns) == [
        (1, "007", "00501", 'José, "a\\b"', None),
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, many_tasks, single_file):
    values = [
        " pad ",
        "a,b",
        '"',
        "end\\",
        'a\n\n"b\nc',
        "\r\n",
        "#hash",
        "電話",
        " ",
        "\t",
    ] * 30
    df = table(spark, "row_id int, v string", *enumerate(values))
    write_csv(df, tmp_path / "out", single_file)
    assert (len(list((tmp_path / "out").glob("*.csv"))) == 1) == single_file
    assert records(read_csv(spark, tmp_path / "out"), "row_id", "v") == list(
        enumerate(values, 1)
    )


def test_single_file_output_is_standard_csv(spark, tmp_path, many_tasks):
    df = table(
        spark, "row_id int, id string, p double", (2, None, 0.0), (1, 'a"b', 0.25)
    )
    write_csv(df, tmp_path / "out", single_file=True)
    (file,) = (tmp_path / "out").glob("*.csv")
    lines = list(csv.reader(file.read_text().splitlines()))
    assert lines == [["id", "p"], ['a"b', "0.25"], ["", "0.0"]]


def test_skips_blank_lines_and_pads_short_records(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b'a,b\r\n1\r\n\r\n1,2,\r\n5" or 7",z\r\n"","x\ny"\r\n'
    )
    expected = [(1, "1", None), (2, "1", "2"), (3, '5" or 7"', "z"), (4, None, "x\ny")]
    assert records(read_csv(spark, tmp_path / "t.csv"), "*") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r", "\r\n"])
def test_preserves_record_order_across_splits_and_files(
    spark, tmp_path, line_breaks, line_end
):
    rows = [(f"A{n}", '5" tall' if n % 7 else "b") for n in range(400)]
    files = [("1", "account.id,v", rows[:300]), ("2", " ACCOUNT_ID,V", rows[300:])]
    for name, header, file_rows in files:
        content = line_end.join([header, *map(",".join, file_rows), ""])
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    df = read_csv(spark, tmp_path, line_breaks=line_breaks)
    assert records(df, "*") == [
        (row_id, *row) for row_id, row in enumerate(rows, start=1)
    ]


def test_unescaped_quotes_around_multiline_field_do_not_split_record(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b,c\n5" x,"l1\nl2",7" y\n1,2,3\n')
    expected = [(1, '5" x', "l1\nl2", '7" y'), (2, "1", "2", "3")]
    assert records(read_csv(spark, tmp_path / "t.csv"), "*") == expected


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            'a,b\n1,"cut off\n2,y\n3,z\n',
            "t.csv has (a quote that is never closed|bad quotes)",
        ),
        (
            'a,b\n1,x,"cut off\n2,y\n',
            "t.csv has (a quote that is never closed|bad quotes)",
        ),
        ('a,b\n1,"cut off\n2,"y"\n3,z\n', "t.csv has (a quote|bad quotes)"),
        ("a,b\n1,x\n2,y,,surplus\n", "record 2 of .*t.csv has too many fields"),
    ],
)
def test_malformed_records_raise_input_error(
    spark, tmp_path, line_breaks, content, complaint
):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(InputError, match=complaint):
        read_csv(spark, tmp_path / "t.csv", line_breaks=line_breaks)


def test_detects_extra_value_after_any_number_of_empty_fields(
    spark, tmp_path, line_breaks
):
    gaps = [0, 15, 16, 17, 500, 30_000]
    invalid = [f'"b,{gap}",x{"," * gap},value' for gap in gaps]
    valid = [f'"s,{gap}",x{"," * gap},""' for gap in gaps]
    lines = ["a,b", *(line for pair in zip(invalid, valid) for line in pair), "short"]
    (tmp_path / "t.csv").write_text("\r\n".join(lines), newline="")
    scan = scan_csv(spark, tmp_path / "t.csv", line_breaks=line_breaks)
    expected_valid = [(2 * i, f"s,{gap}", "x") for i, gap in enumerate(gaps, start=1)]
    assert records(scan.records, "*") == [*expected_valid, (13, "short", None)]
    expected_rejected = [
        (2 * i + 1, "too_many_fields", line) for i, line in enumerate(invalid)
    ]
    assert (
        records(scan.rejected, "record_no", "reason", "raw_record") == expected_rejected
    )
    assert scan.rejected_count == len(invalid)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_pads_or_rejects_ragged_records_in_large_file(spark, tmp_path, line_end):
    rng = random.Random(0)
    values = ["", "", "", "v", "a,b", 'q"', "x\ny", " ", "long" * 50]
    rows = [["id", *rng.choices(values, k=rng.randrange(5))] for _ in range(40_000)]
    with (tmp_path / "t.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([["a", "b", "c"], *rows])
    scan = scan_csv(spark, tmp_path / "t.csv")
    indexed_rows = list(enumerate(rows, start=1))
    assert records(scan.rejected, "row_id") == [
        (i,) for i, row in indexed_rows if any(row[3:])
    ]
    padded_rows = [(i, *row, "", "")[:4] for i, row in indexed_rows if not any(row[3:])]
    assert records(scan.records.fillna(""), "*") == padded_rows


def test_quarantines_malformed_records_until_source_is_fixed(spark, tmp_path, folder):
    header = (
        "account.id,amount.donated.2013,amount.donated.lifetime,no.donations.lifetime\n"
    )
    lines = ["José,1", '"cut off,1', '"A"2,1', "É,1,2,3,4", '"A,5",1']

    def load_accounts(max_records):
        (tmp_path / "account.csv").write_text(
            header + "\n".join(lines), encoding="latin-1"
        )
        sources = SourceFolder(
            spark, tmp_path, ["accounts"], Quarantine(folder, max_records)
        )
        return records(sources["accounts"], "row_id", "account_id")

    with pytest.raises(
        InputError, match="record 2 of .* has bad quotes; accounts has 3 bad"
    ):
        load_accounts(max_records=2)
    assert records(Quarantine(folder).read(), "source", "reason", "raw_record") == [
        ("accounts", "bad_quotes", lines[1]),
        ("accounts", "bad_quotes", lines[2]),
        ("accounts", "too_many_fields", lines[3]),
    ]
    assert load_accounts(max_records=3) == [(1, "José"), (5, "A,5")]
    assert Quarantine(folder).counts() == {"accounts": 3}
    del lines[1:4]
    assert load_accounts(max_records=0) == [(1, "José"), (2, "A,5")]
    assert Quarantine(folder).counts() == {}


def test_accepts_byte_order_mark_and_unnamed_column(spark, tmp_path):
    (tmp_path / "train.csv").write_text("\ufeffaccount.id,,label\nA1,0,1.0\nA2,1,NA\n")
    labels_df = SourceFolder(spark, tmp_path)["train_labels"]
    assert rows_of(labels_df) == [(1, "A1", 1), (2, "A2", None)]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "has no train_labels source"),
        ("", "has no header"),
        ("account.id,ACCOUNT.ID,label\n", "collide"),
        ("account.id\nA1\n", "lacks required columns: label"),
    ],
)
def test_missing_or_invalid_source_raises_descriptive_error(
    spark, tmp_path, content, complaint
):
    if content is not None:
        (tmp_path / "train.csv").write_text(content)
    with pytest.raises(InputError, match=complaint):
        SourceFolder(spark, tmp_path)["train_labels"]


def test_rejects_source_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(InputError, match="different headers"):
        read_csv(spark, tmp_path)


def test_assigns_row_ids_and_validates_records_in_single_pass(
    spark, tmp_path, line_breaks, monkeypatch
):
    for name, lines in enumerate(["A1,x\n" * 300, "", ",\nid,\nA2,y,surplus\nA3\n"]):
        (tmp_path / f"{name}.csv").write_text(f"id,\n{lines}")
    dataframe_cls = type(spark.range(0))
    reads_parquet = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        reads_parquet.append(any(file.endswith(".parquet") for file in df.inputFiles()))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    scan = scan_csv(spark, tmp_path, line_breaks=line_breaks)
    assert sum(reads_parquet) == 1
    duplicate_rows = [(row_id, "A1", "x") for row_id in range(1, 301)]
    edge_case_rows = [(301, None, None), (302, "id", None), (304, "A3", None)]
    assert records(scan.records, "*") == duplicate_rows + edge_case_rows
    assert scan.rejected_count == 1 and records(
        scan.rejected, "record_no", "row_id"
    ) == [(3, 303)]


@pytest.mark.parametrize("content", ["b,a\na,b\n", "a,b,c\n", "a\n"])
def test_header_validation_compares_entire_first_record(
    spark, tmp_path, line_breaks, content
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text(content)
    with pytest.raises(InputError, match="different headers"):
        scan_csv(spark, tmp_path, line_breaks=line_breaks)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    sources = SourceFolder(spark, tmp_path)
    file = Path(tmp_path / "test.csv")
    file.write_text("id\nA1\n")
    before = sources.fingerprint(["score_requests"])
    assert sources.fingerprint(["score_requests"]) == before
    file.write_text("id\nA1\nA2\n")
    assert sources.fingerprint(["score_requests"]) != before


def test_reingestion_appends_only_new_lines(spark, folder):
    archive = ExportArchive(folder)
    lines = make_export_lines()
    archive.ingest(raw(spark, "account_exports", lines[:11]))
    for _ in range(2):
        archive.ingest(raw(spark, "account_exports", lines))
    assert records(
        archive.accepted.read(), "account_id", "shipping_zip_code", "shipping_city"
    ) == [
        ("A1", "00501", "José"),
        ("N1", None, 'Alpha, "old" town'),
        ("N1", "731", "Beta"),
        ("A2", None, None),
        *[(None, None, None)] * 3,
        ("A8", None, None),
        ("N2", None, None),
    ]
    assert records(archive.quarantine.read(), "raw_line", "reason") == [
        (b"A3,1,2,3,", "too_many_fields"),
        (b'A4,"cut off', "bad_quotes"),
        (b'A5,in"side,x', "bad_quotes"),
        (b'A6,"closed"early', "bad_quotes"),
        (b'A7, "padded"', "bad_quotes"),
        (b"A9,A9", "bad_header"),
        (b'"broken', "bad_header"),
        (b"Alpha", "bad_header"),
        (b"A10,Alpha", "bad_header"),
    ]
