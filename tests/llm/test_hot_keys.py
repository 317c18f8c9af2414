"""Tests that force the hot-key (data skew) code paths on small tables."""

from pyspark.sql import functions as F

from encore.llm import frames
from encore.llm.components import relabel
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.repeats import find_repeats
from tests.llm.support import (
    brute_force_duplicate_groups,
    brute_force_repeats,
    documents,
    generate_text,
)
from tests.support import in_order, rows_of

COMMON_PREFIX = generate_text(120, 0)
TEXTS = [
    *[generate_text(80, 1)] * 40,
    *(f"{COMMON_PREFIX} {generate_text(2, seed)}" for seed in range(100, 160)),
    *(generate_text(60, seed) for seed in range(200, 240)),
    None,
]
ROWS = list(enumerate(TEXTS))


def test_large_component_is_relabelled_without_shuffling_its_rows(
    spark, hot_keys, many_tasks
):
    nodes = spark.range(900, numPartitions=4)
    labels = nodes.selectExpr("id AS node", "IF(id % 3 = 0, 0, id) AS component")
    merged = spark.range(1).selectExpr("id AS node", "-1L AS component")
    rows = relabel(labels, merged).withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.component == -1]
    assert (len(rows), len(partition_ids), len(set(partition_ids))) == (900, 300, 4)


def test_large_details_are_broadcast_only_within_size_limit(
    spark, hot_keys, many_tasks, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_HEAVY_DETAIL_BYTES", 100)
    skewed_df = spark.range(900, numPartitions=4).selectExpr("least(id % 5, 2) AS key")
    details_df = spark.createDataFrame(
        [(0, 500), (1, 60), (2, 30), (2, 30)], "key bigint, size int"
    )
    joined_df = frames.join_large_details(skewed_df, details_df, "key", F.col("size"))
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [[row.task for row in rows if row.key == key] for key in range(3)]
    assert [(len(ids), len(set(ids))) for ids in partition_ids] == [
        (180, 1),
        (180, 1),
        (1080, 4),
    ]


def test_finds_large_groups_of_exact_and_near_duplicates(spark, hot_keys):
    groups = near_duplicate_groups(documents(spark, ROWS))
    assert rows_of(groups) == in_order(brute_force_duplicate_groups(ROWS, 5))


def test_finds_passage_repeated_across_many_documents(spark, hot_keys):
    repeats = find_repeats(documents(spark, ROWS))
    expected = [kept_bytes for _, kept_bytes in brute_force_repeats(TEXTS, 200)]
    assert dict(repeats.select("doc_id", "kept_bytes").collect()) == dict(
        enumerate(expected)
    )
