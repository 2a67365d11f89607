"""Stage-level and end-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    add_extra_columns,
    make_df,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = [
    (i, generate_text(i, 150, lang), lang) for i, lang in enumerate([*SYLLABLES] * 8)
]
# The trailing words also occur in another document, so they are not identifying.
LETTER_TEXT = f"{generate_text(104)} {generate_text(0, 10)}"
INJECTED_DOCS = [
    (100, "1234 5678 " * 20, None),
    (101, generate_text(101).replace(" ", "### "), "north"),
    (102, CLEAN_DOCS[0][1], "north"),
    (103, CLEAN_DOCS[3][1].replace(" ", "\n", 3).capitalize(), "north"),
    (104, f"{LETTER_TEXT} Quillfeather someone@post.test", "north"),
]


def table(spark, rows):
    return make_df(
        spark,
        [(*row, "web", row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS_DDL,
    )


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    docs_df, dropped_ids = table(spark, CLEAN_DOCS + INJECTED_DOCS), []
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids == [{100}, {101}, {102, 103}, set()]
    clean_vocabulary = {word for _, text, _ in CLEAN_DOCS for word in text.split()}
    redacted_text = " ".join(
        word if word in clean_vocabulary else "" for word in LETTER_TEXT.split()
    )
    assert_rows_equal(
        docs_df,
        table(spark, [*CLEAN_DOCS, (104, f"{redacted_text}  [EMAIL]", "north")]),
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).drop("ids"),
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).drop("ids"),
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(spark, name, stage):
    rows = [*CLEAN_DOCS, CLEAN_DOCS[0], (None, generate_text(50), None)]
    rows += [(200 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    colliding_columns = (
        "score",
        "kept",
        "fingerprint",
        "spans",
        "doc",
        "row",
        "length",
        "count",
    )
    docs_df = add_extra_columns(table(spark, rows), *colliding_columns)
    result_df = stage(spark, docs_df, "")
    assert {None, *range(len(CLEAN_DOCS))} <= {
        row.doc_id for row in result_df.collect()
    }
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_is_deterministic_under_task_retries(spark, name, stage):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made up for the test.")
            yield batch.slice(len(batch) // 2)

    docs_df = table(spark, CLEAN_DOCS + INJECTED_DOCS)
    flaky_df = docs_df.repartition(2).mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert_rows_equal(*(stage(spark, df, "").drop("ids") for df in (flaky_df, docs_df)))


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
