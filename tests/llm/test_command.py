"""Tests for running a query from the command line."""

from eventmart.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import collect_rows


def test_writes_query_result_to_output_directory(spark, tmp_path):
    documents(spark, [(7, "two words")]).write.parquet(f"{tmp_path}/documents")
    main(["packed_pieces", str(tmp_path), f"{tmp_path}/pieces"])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/pieces").select("doc_id", "length")
    ) == [(7, 3)]
