"""Test the corpus pipeline on handcrafted cases. The texts and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from glucostride.llm.frames import SMALL_ARROW_BATCHES, stored
from tests.llm.building import edge_case_rows, random_text, table


def write_data_dir(spark, data_dir, rows, benchmark_rows):
    doc_rows = [
        (doc_id, text, None if doc_id == 1 else "xx", None, text and len(text) or 0)
        for doc_id, text in rows
    ]
    column_types = dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    )
    table(spark, doc_rows, **column_types).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, benchmark_rows, item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    input_rows = [
        (1, random_text(1, 900)),
        (2, random_text(1, 900).upper()),
        (3, f"{random_text(3, 50)} {random_text(99, 20)}"),
        (4, "the password: made-up-for-this-test"),
        (5, "1 2 3"),
    ]
    data_dir = write_data_dir(
        spark, tmp_path, input_rows + edge_case_rows(), [(0, random_text(99, 20))]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        input_counts, output_counts = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
        )
        dropped_ids.append(set(input_counts - output_counts))
        docs_df = output_df
    assert dropped_ids == [{5, 900, 901, 902, None}, {2, 910}, {3}, set()]
    redacted = docs_df.filter("doc_id = 4").select("text", "n_chars").first()
    assert tuple(redacted) == ("the password: [SECRET]", 22)

    segments = (
        corpus_pipeline.pack(spark, docs_df, data_dir).filter("start = 0").collect()
    )
    assert Counter(segment.doc_id for segment in segments) == output_counts


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_run_on_empty_or_single_row_input_preserves_session_config(
    spark, tmp_path, rows
):
    for key in SMALL_ARROW_BATCHES:
        spark.conf.unset(key)
    original_settings = spark.conf.getAll
    segments = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows, []))
    assert [(segment.doc_id, segment.length) for segment in segments.collect()] == [
        (1, 2)
    ] * len(rows)
    assert spark.conf.getAll == original_settings
