"""Tests that each corpus pipeline stage removes only the injected defects it targets."""

import corpus_pipeline
from eventmart.llm.substring_dedup import CHUNK_WORDS
from eventmart.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 70)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)} | {
    20: f"{generate_text(20, 150)} {PASSAGE}",
    None: "no id",
}
DIRTY_DOCUMENTS = {
    30: None,
    31: "12 345",
    -1: CLEAN_DOCUMENTS[1],
    33: CLEAN_DOCUMENTS[2] + " and more",
    34: f"{PASSAGE} {generate_text(34, 150)}",
}


def test_each_stage_removes_only_its_target_defects(spark):
    rows = [
        (doc_id, text, "xx", None, text and len(text))
        for doc_id, text in (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items()
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    schema = docs.dtypes
    remaining_ids = set(CLEAN_DOCUMENTS | DIRTY_DOCUMENTS)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{30, 31}, {-1}, {33}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, "unused")),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == schema
            and {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
            == remaining_ids
        )
    texts = dict(
        collect_rows(docs.filter("n_chars = length(text)").select("doc_id", "text"))
    )
    assert docs.count() == len(texts) and CLEAN_DOCUMENTS.items() <= texts.items()
    assert (
        texts[34].endswith(generate_text(34, 150))
        and len(texts[34].split()) <= 150 + 2 * CHUNK_WORDS
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert {
        doc_id for (doc_id,) in collect_rows(pieces_df.select("doc_id"))
    } == remaining_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
