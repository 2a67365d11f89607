"""Tests for the training-data CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tallywick.llm.__main__ import main
from tests.llm.corpus import collect_by_doc_id, documents, generate_text


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path, output):
    documents(spark, [generate_text(1), "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path_args = ["--data-dir", str(tmp_path), "--output", output]
    main(["quality", *path_args])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["ablations", *path_args])
    assert collect_by_doc_id(spark.read.parquet(output), "kept") == [True, False]
