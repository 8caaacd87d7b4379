import pyarrow.parquet as pq

from viewmart.llm.__main__ import main


def test_writes_query_output_to_subdirectory(spark, tiny_folder, tmp_path):
    main(["shard_documents", "--input", tiny_folder, "--output", str(tmp_path)])
    assert (
        pq.read_table(
            tmp_path / "shard_documents", columns=["doc_id", "shard"]
        ).num_rows
        == 200
    )
