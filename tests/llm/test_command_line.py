"""Tests for running corpus jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from barwright.llm.__main__ import main
from barwright.llm.token_store import TokenStore
from tests.builders import rows_of
from tests.llm.corpus import documents, reference_token_ids, unpack_token_ids


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    page = (1, "https://example.org/", "<ol><li>one<li>two")
    pages_df = spark.createDataFrame([page], "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    args = ["page_texts", str(tmp_path), f"{tmp_path}/texts"]

    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)

    assert rows_of(spark.read.parquet(f"{tmp_path}/texts")) == [
        (*page[:2], "1. one\n2. two")
    ]


def test_training_data_persists_at_output_path(spark, tmp_path):
    def run_job(job: str) -> str:
        main([job, str(tmp_path), f"{tmp_path}/{job}"])
        return f"{tmp_path}/{job}"

    documents(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    new_session = spark.newSession()

    stored_doc = TokenStore(new_session, run_job("token_store")).documents().first()
    assert unpack_token_ids(stored_doc.token_ids) == reference_token_ids("a", 0)
    sequence = new_session.read.parquet(run_job("training_sequences")).first()
    assert unpack_token_ids(sequence.token_ids) == reference_token_ids("a", 2)
    assert "a" in new_session.read.parquet(run_job("infilling_texts")).first().text
    assert new_session.read.parquet(run_job("piece_ids")).collect() == [(1, [264, 2])]
    assert (
        new_session.read.parquet(f"{run_job('aligned_tokens')}/groups").first().groups
        == "257|264"
    )
