"""Parse account export files: raw Latin-1 lines with headers that vary by file.

The input has one row per line: `row_id`, `file_name` and the bytes in `raw_line`. Lines are
parsed without a shuffle when the file layouts are small enough to broadcast. Even when they are
not, lines from large files are not shuffled, so a single huge file does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import cells
from encore.functions.csv_lines import split_fields, unquoted
from encore.operators.partitioning import look_up
from encore.sources.schemas import DONATION_COLUMNS, LATIN_1, SOURCES
from encore.storage.scratch import materialize

ACCOUNT_COLUMNS = tuple(SOURCES["accounts"].columns)
OK = "ok"


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.length("raw_line") > 0)


def _fields() -> Column:
    return split_fields(F.decode("raw_line", LATIN_1))


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line into `header_row_id`, `raw_names` and `clean_names`.

    Both arrays are null if the header has invalid quoting.
    """
    return (
        _drop_empty_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.min("row_id").alias("header_row_id"),
            F.min_by("raw_line", "row_id").alias("raw_line"),
        )
        .select(
            "file_name",
            "header_row_id",
            F.transform(_fields(), unquoted).alias("raw_names"),
        )
        .withColumn("clean_names", F.transform("raw_names", cells.header_name))
    )


def explode_header_fields(headers_df: DataFrame) -> DataFrame:
    """Return one row per header field, with flags for known and duplicate names."""
    name_count = F.count("*").over(Window.partitionBy("file_name", "clean_name"))
    return (
        headers_df.select(
            "file_name", F.posexplode("raw_names").alias("field_no", "raw_name")
        )
        .withColumn("field_no", F.col("field_no") + 1)
        .withColumn("clean_name", cells.header_name("raw_name"))
        .withColumn("is_known", F.col("clean_name").isin(*ACCOUNT_COLUMNS))
        .withColumn("collides", name_count > 1)
    )


def build_file_layouts(headers_df: DataFrame) -> DataFrame:
    """Build a fixed-size layout per file: header validity, field count and account column positions."""
    names = F.col("clean_names")
    has_unique_names = F.size(F.array_distinct(names)) == F.size(names)
    positions = [
        F.array_position(names, column).cast("int") - 1 for column in ACCOUNT_COLUMNS
    ]
    return headers_df.select(
        "file_name",
        "header_row_id",
        (
            names.isNotNull() & F.array_contains(names, "account_id") & has_unique_names
        ).alias("usable"),
        F.size(names).alias("width"),
        F.array(*positions).alias("places"),
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each data line into a `status` and either typed columns (if "ok") or its raw bytes."""
    status = (
        F.when(~F.col("usable"), "bad_header")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    raw_columns = {
        name: F.when(is_ok, F.get("fields", F.col("places")[i]))
        for i, name in enumerate(ACCOUNT_COLUMNS)
    }
    typed_columns = [
        (cells.number(name) if name in DONATION_COLUMNS else cells.text(name)).alias(
            name
        )
        for name in ACCOUNT_COLUMNS
    ]
    return (
        look_up(_drop_empty_lines(lines_df), layouts_df, "file_name")
        .filter("row_id != header_row_id")
        .withColumn("fields", _fields())
        .withColumn("status", status)
        .withColumns(raw_columns)
        .withColumns({name: unquoted(F.col(name)) for name in ACCOUNT_COLUMNS})
        .withColumn("raw_line", F.when(~is_ok, F.col("raw_line")))
        .select("row_id", "file_name", "status", *typed_columns, "raw_line")
    )


def parse_files(lines_df: DataFrame) -> DataFrame:
    """Parse complete files with `parse_lines`, deriving each layout from the file's header."""
    return parse_lines(
        lines_df, materialize(build_file_layouts(extract_file_headers(lines_df)))
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == OK).select(
        "row_id", "file_name", *ACCOUNT_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") != OK).select(
        "row_id", "file_name", "raw_line", F.col("status").alias("reason")
    )
