"""Queries that run the corpus operators on a directory of tables. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.alignment import Aligner
from encore.llm.bpe import Tokenizer
from encore.llm.collocations import mine_collocations
from encore.llm.decontamination import find_contamination
from encore.llm.digests import token_digests
from encore.llm.language import fit_language_model, identify_languages
from encore.llm.minhash import MinHashConfig
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.neighbours import nearest_neighbours
from encore.llm.pii import find_pii
from encore.llm.recognizers import BASE_RECOGNIZERS
from encore.llm.repeats import find_repeats
from encore.llm.token_counts import length_histogram
from encore.llm.token_links import compute_link_statistics

# Exact DuckDB equivalent of `benchmark_contamination`, computed without sketches.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH spaced AS (
    SELECT is_item, id, regexp_replace(
        lower(text),
        '([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}'
            || '\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}])',
        ' \1 ',
        'g'
    ) AS text
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), worded AS (
    SELECT is_item, id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+') AS words FROM spaced
), shingled AS (
    SELECT is_item, id, list_distinct(list_transform(
        generate_series(1, len(words) - width + 1),
        lambda place: array_to_string(words[place:place + width - 1], ' ')
    )) AS shingles
    FROM worded
    JOIN (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item)
        ON width BETWEEN 1 AND len(words) AND (NOT is_item OR width = least(len(words), 5))
), shingles AS (
    SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT document.id AS doc_id, item.id AS item_id, item.size::INTEGER AS item_shingles,
    count(*)::INTEGER AS shared_shingles, count(*) / item.size AS containment
FROM shingles AS document JOIN shingles AS item USING (shingle)
WHERE item.is_item AND NOT document.is_item
GROUP BY document.id, item.id, item.size
HAVING 100 * count(*) >= 80 * item.size
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, with 25% of documents held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    digests = token_digests(Tokenizer(spark).round_trip(F.col("text")))
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated passages of at least 200 bytes, and hash the remainder."""
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a token length histogram with totals, percentiles and the effect of each limit."""
    return length_histogram(read_table(spark, data_dir, "documents"), Tokenizer(spark))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def format_spans(spans: str) -> Column:
        sql_expr = f"transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return F.array_join(F.expr(sql_expr), ",")

    counts = (
        F.expr(
            f"bigint(size(filter(pii, span -> span.kind = '{rec.kind}'))) AS n_{rec.kind}"
        )
        for rec in BASE_RECOGNIZERS
    )
    return find_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("filter(pii, span -> span.is_base)"), 256).alias(
            "base_sha256"
        ),
        format_spans("pii").alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are."""
    return compute_link_statistics(
        read_table(spark, data_dir, "documents"), Aligner(spark)
    ).documents
