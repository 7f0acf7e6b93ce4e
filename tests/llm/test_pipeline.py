"""End-to-end tests for the corpus pipeline. The test rows, toxic word and benchmark item are synthetic."""

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_TEXT = generate_text(77, 20)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang, "web")
    for doc_id, lang in enumerate(["aa", "bb"] * 30)
]
CLEAN_ROWS += [
    (60, generate_text(60, 20_000), None, None),
    (None, generate_text(61), "aa", "web"),
]
REMOVED_ROWS_BY_STAGE = {
    "toxicity": [
        (100 + i, f"{generate_text(100 + i)} snarkwit", "aa", "web") for i in range(20)
    ],
    "language_id": [
        (200, None, "aa", "web"),
        (201, "", None, None),
        (202, "12 + 34", "bb", "web"),
    ],
    "near_duplicates": [
        (300, *CLEAN_ROWS[0][1:]),
        (301, f"{CLEAN_ROWS[1][1]} ber", "bb", "web"),
        CLEAN_ROWS[2],
    ],
    "decontamination": [
        (400, f"{generate_text(400)} {BENCHMARK_TEXT.upper()}", "aa", "web")
    ],
}


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": create_df(
            spark,
            "doc_id bigint, quality int, toxic int",
            [(n, 1, n // 100) for n in range(10, 115)],
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, out):
    rows = CLEAN_ROWS + sum(REMOVED_ROWS_BY_STAGE.values(), [])
    layout_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows), out)
    for stage, removed_rows in REMOVED_ROWS_BY_STAGE.items():
        for row in removed_rows:
            rows.remove(row)
        stage_output_df = spark.read.parquet(f"{out}/{stage}.parquet")
        assert collect_sorted_tuples(stage_output_df) == collect_sorted_tuples(
            with_conflicting_columns(documents(spark, rows))
        )
    assert collect_sorted_tuples(
        layout_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(documents(spark, CLEAN_ROWS), "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_or_null_input_returns_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).isEmpty()


def test_each_stage_handles_invalid_utf8(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS[:20])
    # Deliberately corrupt the text by appending a truncated UTF-8 sequence.
    corrupt_df = documents(spark, CLEAN_ROWS[:1]).withColumn(
        "text", expr("concat(text, cast(X'E282' AS string))")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corrupt_df, data_dir).count() == 1
