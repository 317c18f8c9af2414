"""Five-stage pipeline that cleans and tokenizes raw documents, each stage feeding the next.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last preserve their input columns, including extra columns with any name. Texts are
processed in full. Nulls, duplicate ids and duplicate rows are allowed, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import Tokenizer
from encore.llm.decontamination import drop_contaminated
from encore.llm.frames import stepwise
from encore.llm.language import fit_language_model, filter_by_language
from encore.llm.near_duplicates import drop_near_duplicates
from encore.llm.queries import read_table
from encore.llm.repeats import remove_repeats
from encore.storage.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their letters in one language learned from the labels.

    Null texts and texts without letters are dropped. A null `lang` is filled with the prediction.
    """
    return filter_by_language(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap).

    Identical rows are deduplicated. Null texts and texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated passages of 200 bytes or more.

    Documents emptied by this are dropped. Null and empty inputs are kept. `n_chars` is recomputed.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of any `benchmark` item.

    An item shorter than five words matches when all its words appear consecutively. Null texts,
    empty texts and duplicate rows of uncontaminated documents are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `token_ids`, `n_tokens` and `round_trips` for each row.

    `round_trips` is true if decoding the ids reproduces the text. Null text is treated as empty.
    """
    encoded_df = docs.select("doc_id", "lang", "source", "text").withColumn(
        "coded", Tokenizer(spark).round_trip(F.col("text"))
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with stepwise(spark) as materialize_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))
