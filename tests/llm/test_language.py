"""Tests for language identification: held-out accuracy, rejection and edge cases."""

from __future__ import annotations

import zlib

import pytest

from tallywick.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    add_extra_columns,
    documents,
    make_df,
    generate_text,
    sample,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELLED_DDL = "doc_id long, text string, lang string"
EXAMPLES = [
    (i, generate_text(i, lang=lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_case_rows = [
        (None, generate_text(99), "north"),
        (70, None, "south"),
        (71, "?", "mute"),
        (72, "text", None),
    ]
    return language.fit(
        add_extra_columns(
            make_df(spark, EXAMPLES + edge_case_rows, LABELLED_DDL), "count", "word"
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample(sample_dir)}
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert sum(row.rejected for row in rows) < 0.01 * len(rows)


def test_fit_skips_languages_without_words(dictionaries):
    assert set(dictionaries) == set(SYLLABLES)


def test_prediction_uses_full_text(spark, dictionaries):
    text = f"{generate_text(100, 3000, 'south')} {generate_text(101, 12_000, 'east').upper()}"
    assert collect_by_doc_id(
        language.add_language_predictions(documents(spark, [text]), dictionaries),
        "lang_pred",
    ) == ["east"]


def test_handles_edge_case_texts(spark, dictionaries):
    result_df = language.add_language_predictions(
        add_extra_columns(documents(spark, EDGE_CASE_TEXTS), "score"), dictionaries
    )
    predictions = collect_by_doc_id(result_df, "lang_pred")
    assert predictions[:4] == ["und"] * 4 and set(predictions[4:]) <= set(SYLLABLES)
    assert predictions[-1] == "north" and all(
        0 <= score <= 1 for score in collect_by_doc_id(result_df, "score")
    )


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["north"], "a": dictionaries["north"]}
    (row,) = language.add_language_predictions(
        documents(spark, [generate_text(200)]), identical_dictionaries
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.0, True)


def test_filter_returns_passing_rows_unchanged(spark, dictionaries):
    docs_df = add_extra_columns(
        documents(spark, [generate_text(300), None, "ελληνικό κείμενο"]), "rejected"
    )
    assert (
        language.filter_identified(docs_df.union(docs_df), dictionaries).collect()
        == docs_df.take(1) * 2
    )


def test_training_sample_is_bounded_and_order_independent(spark):
    rows = [
        (i, f"word{chr(97 + i % 26)}{chr(97 + i // 26)}", "north") for i in range(300)
    ]
    forward, backward = (
        language.fit(make_df(spark, r, LABELLED_DDL), 20) for r in (rows, rows[::-1])
    )
    assert forward == backward and 5 < len(forward["north"].split()) <= 20


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = language.fit(make_df(spark, [], LABELLED_DDL))
    assert collect_by_doc_id(
        language.add_language_predictions(documents(spark, ["text"]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert (
        language.add_language_predictions(documents(spark, []), empty_model).collect()
        == []
    )
