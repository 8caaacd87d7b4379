"""Tests for the corpus pipeline. The toxic text and credentials are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_tables(spark, data_dir, texts: dict[int, str | None]) -> str:
    sources = ("web", "web", "web", "books", None)
    rows = [
        (doc_id, text, sources[doc_id % 5], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "1 AS secrets", "2 AS epoch", "3 AS is_toxic")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in texts if doc_id % 2],
        LABEL_SCHEMA,
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 200) + " stupid scum" * (doc_id < 60)
        for doc_id in range(400)
    }
    texts |= {
        400: texts[100],
        401: apply_random_edits(texts[101], 1, 2),
        402: "the password=hunter2hunter2 here",
        403: None,
    }
    data_dir = write_tables(spark, tmp_path, texts)
    docs_df, stage_outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == previous_df.schema
        stage_outputs[name] = {row.doc_id: row for row in docs_df.collect()}
    assert_conflicting_columns_preserved(docs_df)
    assert set(stage_outputs["toxicity"]) == set(range(60, 404))
    assert (
        set(stage_outputs["near_duplicates"])
        == set(stage_outputs["secrets"])
        == set(stage_outputs["toxicity"]) - {400, 401}
    )
    assert (
        stage_outputs["secrets"][402].text,
        stage_outputs["secrets"][402].n_chars,
    ) == ("the [REDACTED] here", 19)
    dropped_doc_sources = [
        row.source
        for doc_id, row in stage_outputs["secrets"].items()
        if doc_id not in stage_outputs["mixing"]
    ]
    assert (
        dropped_doc_sources.count("web") == pytest.approx(34, abs=2)
        and len(dropped_doc_sources) < 38
    )


def test_all_stages_handle_duplicate_rows_null_ids_and_long_text(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, {61: "clean"})
    long_text = f"{random_text(1, 60_000)} token=abcdefgh12"
    rows = [
        (1, long_text, "books", 0),
        (None, random_text(2, 50), "notes", None),
        *[(61, random_text(3, 50), None, 0)] * 2,
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert sorted(row.doc_id or 0 for row in docs_df.collect()) == [0, 1, 61] + [
            61
        ] * (name == "toxicity")
    assert docs_df.filter("doc_id = 1").first().text == long_text.replace(
        "token=abcdefgh12", "[REDACTED]"
    )
    chunk_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    ]
    assert (
        chunk_doc_ids.count(None) == chunk_doc_ids.count(61) == 1
        and chunk_doc_ids.count(1) > 15
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts)).count() == 0


def test_pipeline_packs_each_retained_document_once(spark, tiny_folder):
    doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, tiny_folder).filter("piece = 0").collect()
    ]
    assert 120 < len(doc_ids) == len(set(doc_ids)) < 190
