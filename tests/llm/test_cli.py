"""Tests for running corpus jobs from the CLI with job-specific options."""

import pytest
from pyspark.errors import AnalysisException

from roadtick.llm.cli import main
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


def test_job_applies_options_and_does_not_overwrite_output(spark, folder):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 5), "aa") for doc_id in range(12)]
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    command = ["shard_documents", "--tables", folder, "--output", f"{folder}/listing"]
    main([*command, "--shards", "3", "--folder", f"{folder}/shards"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)

    for output_name in ("listing", "shards"):
        shard_sizes = (
            spark.read.parquet(f"{folder}/{output_name}").groupBy("shard").count()
        )
        assert_same_rows(shard_sizes, [(0, 4), (1, 4), (2, 4)])


def test_rejects_option_from_another_job(capsys):
    with pytest.raises(SystemExit):
        main(["score_toxicity", "--tables", "in", "--output", "out", "--shards", "3"])
    assert "--shards" in capsys.readouterr().err
