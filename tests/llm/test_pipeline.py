import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.bpe import Tokenizer
from encore.storage import scratch
from encore.storage.scratch import SHUFFLE_CLEANUP_OPTION, materialize
from tests.llm.support import DOCUMENT_SCHEMA, documents, create_df, generate_text
from tests.support import rows_of

SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("lang", "string"), ("source", "string"), ("n_chars", "int64")]
)
ITEM = generate_text(20, 1)
PASSAGE = generate_text(60, 2)
ORIGINAL = generate_text(300, 3)
TEXTS = [
    (1, ORIGINAL),
    (2, ORIGINAL),
    (3, f"{ORIGINAL} with a new ending"),
    (4, f"{generate_text(90, 4)}({PASSAGE})"),
    (5, f"[{PASSAGE}]{generate_text(90, 5)}"),
    (6, f"{generate_text(90, 6)} {ITEM}"),
    (7, None),
    (8, ""),
    (9, "12345"),
    (10, generate_text(30_000, 7)),
    (10, generate_text(30_000, 7)),
    (11, f"{generate_text(90, 9)} who wrote Moby Dick {generate_text(9, 10)}"),
    (12, f"{generate_text(90, 11)} 请问北京是中国的首都吗谢谢"),
    (None, generate_text(50, 8)),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None) for doc_id, text in TEXTS
    ]
    conflicting_cols = dict.fromkeys(
        ["key", "spans", "found", "prediction", "score", "coded"], F.lit("x")
    )
    create_df(spark, SCHEMA, rows).withColumns(conflicting_cols).write.parquet(
        f"{folder}/documents.parquet"
    )
    items = enumerate([ITEM, "Who wrote Moby Dick?", "北京是中国的首都吗"])
    benchmark = documents(spark, items).toDF("item_id", "text")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs, ids_by_stage = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 6, 10, 10, 11, 12],
        [0, 1, 4, 5, 6, 10, 11, 12],
        [0, 1, 4, 5, 6, 10, 11, 12],
        [0, 1, 4, 5, 10],
    ]
    assert all(
        row.n_chars == len(row.text) and row[-6:] == ("x",) * 6
        for row in docs.collect()
    )


def test_run_returns_tokens_of_cleaned_texts(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    texts = dict(
        result.select("doc_id", Tokenizer(spark).decode(F.col("token_ids"))).collect()
    )
    assert texts == {
        doc_id: dict(TEXTS)[doc_id].replace(PASSAGE, "")
        for doc_id in (None, 1, 4, 5, 10)
    }
    assert rows_of(result, "lang", "round_trips") == [("xx", True)] * 5


def test_every_step_recomputes_same_rows_after_shuffle_output_loss(
    spark, corpus, monkeypatch
):
    original_store = scratch._stored
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def store_after_shuffle_loss(df, folder):
        original_cleanup = spark.conf.get(SHUFFLE_CLEANUP_OPTION)
        spark.conf.set(SHUFFLE_CLEANUP_OPTION, "false")
        expected = sorted(map(repr, df.collect()))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(map(repr, df.collect())) == expected
        spark.conf.set(SHUFFLE_CLEANUP_OPTION, original_cleanup)
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_stored", store_after_shuffle_loss)
    result = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(row.doc_id or 0 for row in result) == [0, 1, 4, 5, 10]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, corpus, name, stage):
    assert stage(spark, create_df(spark, SCHEMA, []), corpus).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_all_null_row_is_dropped_only_by_language_id(spark, corpus, name, stage):
    result = stage(spark, create_df(spark, SCHEMA, [(None,) * 5]), corpus)
    assert len(result.collect()) == (name != "language_id")
