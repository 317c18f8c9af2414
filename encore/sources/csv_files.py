"""Read and write CSV files with headers and RFC 4180 quoting, preserving row order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.operators.columns import clean_headers, create_small_table
from encore.operators.ordering import add_row_numbers
from encore.operators.partitioning import range_partition_by_row_count
from encore.operators.partitioning import look_up
from encore.storage.locations import PathLike

UTF_8 = "UTF-8"
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's parser requires a column limit. In multiline mode, exceeding it raises an error.
MAX_FIELDS = 1 << 20

TOO_MANY_FIELDS = "too_many_fields"
BAD_QUOTES = "bad_quotes"

# Matches a quoted field, or an unquoted field that does not start with a quote.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan, split into valid `records` and `rejected` records.

    Each rejected record has its `file`, its `record_no` within that file, the rejection `reason`,
    its text as `raw_record` and its `row_id`, which is skipped in the valid records.
    """

    records: DataFrame
    rejected: DataFrame
    rejected_count: int

    def complaint(self) -> str:
        """Return an error message with the location and reason for the first rejected record."""
        first = self.rejected.drop("raw_record").orderBy("row_id").first()
        return f"record {first.record_no} of {first.file} has {first.reason.replace('_', ' ')}"


class _CsvFile(NamedTuple):
    path: str
    first_row: int
    rejected: int
    has_known_header: bool
    ends_in_lines: bool


def read_csv(
    spark: SparkSession, path: PathLike, encoding: str = UTF_8, line_breaks: bool = True
) -> DataFrame:
    """Read records with `scan_csv`, raising `InputError` if any record is rejected."""
    scan = scan_csv(spark, path, encoding, line_breaks)
    if scan.rejected_count:
        raise InputError(scan.complaint())
    return scan.records


def scan_csv(
    spark: SparkSession, path: PathLike, encoding: str = UTF_8, line_breaks: bool = True
) -> CsvScan:
    """Parse a CSV source into string columns with normalized names and a 1-based `row_id`.

    `path` is a file, or a folder of files that are read in name order and share a normalized
    header. `line_breaks` allows multiline quoted fields. If set, each file is read by a single task,
    so a large source should consist of many files. Otherwise Spark splits files of any size.

    Blank lines are skipped and short records are padded with nulls. Records with values beyond the
    header's columns are rejected, as are lines with a misplaced or unclosed quote. In multiline
    mode, such a quote raises an error instead, because it makes the following record boundaries
    ambiguous.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        encoding=encoding,
        multiLine=line_breaks,
        maxColumns=MAX_FIELDS,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    try:
        expected_header = _read_header(reader, str(path))
        column_names = _column_names(expected_header, str(path))
        raw_columns = [f"cell_{i}" for i in range(len(column_names))]
        if line_breaks:
            parsed_df = _parse_multiline_files(reader, str(path), raw_columns)
        else:
            parsed_df = _parse_single_line_records(
                spark.read.text(str(path)), encoding, raw_columns
            )
        agg_exprs = _split_stats(raw_columns, expected_header)
        splits = []
        numbered_df = add_row_numbers(
            parsed_df, F.col("split"), "row_id", agg_exprs, splits.append
        )
    except Py4JJavaError as error:
        if "TextParsingException" not in str(error):
            raise
        cause = (
            "a quote out of place"
            if "Unescaped quote" in str(error)
            else "far too many fields"
        )
        raise InputError(
            f"{path} has {cause}: {error.java_exception.getMessage()}"
        ) from error

    df = numbered_df.withColumn("file", F.col("split.file_path"))
    files = _describe_files(splits)
    _check_unclosed_quotes(spark, [file.path for file in files if file.ends_in_lines])
    header_offsets = [
        (file.path, file.first_row, file_no)
        for file_no, file in enumerate(files, start=1)
    ]
    schema = "file string, header_row bigint, headers_so_far bigint"
    indexed_df = look_up(
        df, create_small_table(spark, header_offsets, schema), "file"
    ).withColumns(
        {
            "record_no": F.expr("row_id - header_row"),
            "row_id": F.expr("row_id - headers_so_far"),
        }
    )
    if not all(file.has_known_header for file in files):
        # Raw headers that differ may still match after normalization.
        headers_df = (
            indexed_df.filter("record_no = 0")
            .groupBy("reason", *raw_columns)
            .agg(F.min("file"))
        )
        for reason, *header, file in headers_df.collect():
            if reason or _column_names(header, file) != column_names:
                raise InputError(
                    f"the files of {path} have different headers: see {file}"
                )
    output_columns = [
        F.col(raw).alias(name)
        for raw, name in zip(raw_columns, column_names)
        if name != "row_id"
    ]
    rejected_df = indexed_df.filter("reason IS NOT NULL")
    return CsvScan(
        indexed_df.filter("record_no > 0 AND reason IS NULL").select(
            "row_id", *output_columns
        ),
        rejected_df.select("file", "record_no", "reason", "raw_record", "row_id"),
        sum(file.rejected for file in files),
    )


def _column_names(header: Sequence[str | None], source_path: str) -> list[str]:
    return clean_headers(
        (name or f"unnamed_{i}" for i, name in enumerate(header)), source_path
    )


def _read_header(reader: DataFrameReader, path: str) -> list[str | None]:
    header = reader.csv(path).first()
    if header is None:
        raise InputError(f"{path} has no header")
    return list(header)


def _file_split_column() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")


def _text_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _leading_fields_pattern(num_fields: int) -> str:
    return rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_fields - 1}}}+"


def _is_well_formed(record: Column, num_fields: int) -> Column:
    """Check that a record has valid quoting and only empty fields after the first `num_fields`."""
    return record.rlike(rf'{_leading_fields_pattern(num_fields)}(?:,(?:"")?+)*+\z')


def _with_rejection_columns(
    columns: Sequence[Column | str], record: Column, reason: Column
) -> list[Column | str]:
    raw_record = F.when(reason.isNotNull(), record)
    return [*columns, reason.alias("reason"), raw_record.alias("raw_record")]


def _parse_multiline_files(
    reader: DataFrameReader, path: str, columns: Sequence[str]
) -> DataFrame:
    """Parse whole files. Spark keeps the raw text of records whose field count differs from the schema."""
    schema = _text_schema([*columns, "uneven"])
    df = reader.csv(path, schema, columnNameOfCorruptRecord="uneven")
    corrupt_record = F.col("uneven")
    reason = F.when(~_is_well_formed(corrupt_record, len(columns)), TOO_MANY_FIELDS)
    return df.select(
        _file_split_column(), *_with_rejection_columns(columns, corrupt_record, reason)
    )


def _parse_single_line_records(
    lines_df: DataFrame, encoding: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each line as an independent record, so a malformed line does not affect the others."""
    text = (
        F.make_valid_utf8("value") if encoding == UTF_8 else F.decode("value", encoding)
    )
    line, reason = F.col("line"), F.col("reason")
    is_well_quoted = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    rejection_reason = F.when(is_well_quoted, TOO_MANY_FIELDS).otherwise(BAD_QUOTES)
    leading_fields = F.regexp_substr(line, F.lit(_leading_fields_pattern(len(columns))))
    fields = F.when(
        reason.isNull(), F.from_csv(leading_fields, _text_schema(columns), CSV_DIALECT)
    )
    return (
        lines_df.filter("value != ''")
        .select(_file_split_column(), text.alias("line"))
        .withColumn(
            "reason", F.when(~_is_well_formed(line, len(columns)), rejection_reason)
        )
        .withColumn("fields", fields)
        .select("split", *_with_rejection_columns(["fields.*"], line, reason))
    )


def _split_stats(columns: Sequence[str], header: list[str | None]) -> list[Column]:
    """Build per-split aggregates: rejected count, header match and whether the last field is multiline."""
    row_id = F.col("row_id")
    last_field = F.coalesce("raw_record", *reversed(columns))
    is_header = F.isnull("reason") & (
        F.array(*columns) == F.lit(header).cast("array<string>")
    )
    is_multiline = last_field.contains("\n") | last_field.contains("\r")
    return [
        F.count("reason").alias("rejected"),
        F.min_by(is_header, row_id).alias("has_known_header"),
        F.max_by(is_multiline.eqNullSafe(True), row_id).alias("ends_in_lines"),
    ]


def _describe_files(splits: Sequence[Row]) -> list[_CsvFile]:
    """Roll up split sizes and `_split_stats` per file. `splits` must be sorted by path and offset."""
    files, first_row = [], 1
    for path, group in groupby(splits, lambda split: split.run.file_path):
        file_splits = list(group)
        first = file_splits[0]
        last = file_splits[-1]
        rejected_count = sum(split.rejected for split in file_splits)
        files.append(
            _CsvFile(
                path,
                first_row,
                rejected_count,
                first.has_known_header,
                last.ends_in_lines,
            )
        )
        first_row += sum(split.size for split in file_splits)
    return files


def _check_unclosed_quotes(spark: SparkSession, files: Sequence[str]) -> None:
    """Raise if a file ends inside a quoted field, which Spark's reader silently closes at EOF.

    A file's last field may be multiline only if its closing quote is on the last non-blank line.
    """
    if not files:
        return
    position = F.struct(_file_split_column(), F.monotonically_increasing_id()).alias(
        "place"
    )
    lines_df = spark.read.text(list(map(unquote, files))).select(
        "_metadata.file_path", "value", position
    )
    lines_by_file = lines_df.filter(F.trim("value") != "").groupBy("file_path")
    last_lines_df = lines_by_file.agg(F.max_by("value", "place").alias("value"))
    unclosed_df = last_lines_df.filter(F.regexp_count("value", F.lit('"')) % 2 == 0)
    if bad_file := unclosed_df.select("file_path").first():
        raise InputError(f"{bad_file.file_path} has a quote that is never closed")


def write_csv(
    rows: DataFrame,
    path: PathLike,
    single_file: bool = False,
    row_count: int = 0,
    **options: str,
) -> None:
    """Write CSV files with headers to a new folder, sorted by `row_id` across files in name order.

    The `row_id` column is dropped. `single_file` writes all rows through one task, so use it only
    for small results. Otherwise `row_count` determines the partitioning and therefore the file
    sizes, which matter because readers load each file without splitting it.
    """
    if single_file:
        sorted_df = rows.repartition(1).sortWithinPartitions("row_id")
    else:
        sorted_df = range_partition_by_row_count(
            rows, ["row_id"], row_count
        ).sortWithinPartitions("row_id")
    sorted_df.drop("row_id").write.options(**CSV_DIALECT, **options).csv(
        str(path), header=True
    )
