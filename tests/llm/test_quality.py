"""Tests for quality metrics (checked against a pure-Python reference), policies and ablations."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tallywick.llm import quality, queries
from tests.compare import assert_rows_equal, index_rows_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_extra_columns,
    documents,
    make_df,
    generate_text,
    sample,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, mapped to the rules each is expected to fail.
LOW_QUALITY_TEXTS = {
    "too short": {"few_words"},
    f"{generate_text(1, 30)} {generate_text(1, 30)}": {"repeated_windows"},
    generate_text(2).replace(" ", "# "): {"symbols"},
    generate_text(3).upper(): {"capitals"},
    " ".join(f"{word} {word}" for word in generate_text(4).split()): {"stutter"},
    generate_text(5).replace(" ", "!!!!!! "): {
        "exclamations",
        "few_letters",
        "word_length",
    },
}
DUPLICATE_LINE_TEXT = generate_text(6) + "\nmenu\nmenu"


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#"], k=60)) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", *fuzzed_texts]
    metrics_df = quality.build_quality_metrics(
        add_extra_columns(documents(spark, texts), "n_words", "failure_bits")
    )
    expected = [(i, *compute_reference_metrics(text)) for i, text in enumerate(texts)]
    assert_rows_equal(metrics_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dir):
    results_by_doc_id = index_rows_by(
        queries.quality_verdicts(spark, sample_dir), "doc_id"
    )
    for doc in sample(sample_dir):
        row, counts = results_by_doc_id[doc["doc_id"]], compute_reference_metrics(
            doc["text"]
        )
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_results = [
        (results_by_doc_id[row["doc_id"]], row["quality"])
        for row in sample(sample_dir, "labels")
    ]
    is_correct = [
        row.kept == label for row, label in labelled_results if not row.base_failed
    ]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_low_quality_texts_set_expected_failure_bits(spark):
    metrics_df = quality.build_quality_metrics(
        documents(
            spark, [*LOW_QUALITY_TEXTS, DUPLICATE_LINE_TEXT, generate_text(7), None]
        )
    )
    expected = [*LOW_QUALITY_TEXTS.values(), {"repeated_lines"}, set(), {"few_words"}]
    assert collect_by_doc_id(metrics_df, "failure_bits") == list(
        map(quality.mask, expected)
    )


def test_policies_apply_to_stored_failure_bits(spark, output):
    metrics_df = quality.write_quality_metrics(
        documents(spark, [*LOW_QUALITY_TEXTS, DUPLICATE_LINE_TEXT]), output
    )
    base_policy_df = quality.apply_policy(
        metrics_df.select("doc_id", "failure_bits"), quality.BASE_POLICY
    )
    assert collect_by_doc_id(base_policy_df, "kept") == [
        False,
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert collect_by_doc_id(quality.apply_policy(base_policy_df), "kept") == [
        False
    ] * len(LOW_QUALITY_TEXTS) + [True]


def test_rules_are_reevaluated_from_stored_metrics(spark, output):
    docs_df = documents(
        spark, [generate_text(1, 20), generate_text(2), "TOO SHORT", None]
    )
    metrics_df = add_extra_columns(
        quality.write_quality_metrics(docs_df, output), "docs"
    )
    stricter_df = quality.reevaluate_rules(
        metrics_df, {"few_words": lambda m: m.n_words < 50}
    )
    expected = [{"few_words"}, set(), {"few_words", "capitals"}, {"few_words"}]
    assert collect_by_doc_id(stricter_df, "failure_bits") == list(
        map(quality.mask, expected)
    )
    assert sorted(quality.reevaluate_rules(stricter_df).collect()) == sorted(
        metrics_df.collect()
    )


def test_compare_policies_reports_changed_decisions(spark):
    failed_rules = [
        [],
        ["few_words", "symbols"],
        ["exclamations"],
        ["symbols"],
        ["symbols"],
    ]
    failed_rules.append(["word_length", "few_letters"])
    rows = [(quality.mask(rules), 10) for rules in failed_rules]
    metrics_df = add_extra_columns(
        make_df(spark, rows, "failure_bits long, n_words long"), "kept", "docs"
    )
    expected_changes = [(4, 2, 20, "symbols"), (48, 1, 10, "word_length,few_letters")]
    assert_rows_equal(
        quality.compare_policies(metrics_df),
        [(*row, False) for row in expected_changes],
    )
    reverse_diff_df = quality.compare_policies(
        metrics_df, quality.CURRENT_POLICY, quality.BASE_POLICY
    )
    assert_rows_equal(reverse_diff_df, [(*row, True) for row in expected_changes])


def test_ablations_match_policy_with_rule_removed(spark):
    rows = [
        (bits, 10)
        for bits in range(2 ** len(quality.RULES))
        for _ in range(1 + bits % 3)
    ]
    metrics_df = make_df(spark, rows, "failure_bits long, n_words long")
    policy = quality.CURRENT_POLICY
    ablations_by_rule = index_rows_by(quality.ablations(metrics_df), "rule")
    baseline_count = quality.apply_policy(metrics_df).filter("kept").count()
    for rule in quality.RULES:
        hard_rules, soft_rules = (
            tuple(set(rules) - {rule}) for rules in (policy.hard, policy.soft)
        )
        ablated_df = quality.apply_policy(
            metrics_df, replace(policy, hard=hard_rules, soft=soft_rules)
        )
        recovered_count, rule_bit = ablated_df.filter(
            "kept"
        ).count() - baseline_count, quality.mask([rule])
        failed_count = sum(1 for bits, _ in rows if bits & rule_bit)
        assert ablations_by_rule[rule][1:] == (
            rule_bit,
            failed_count,
            recovered_count,
            10 * recovered_count,
            rule_bit,
        )


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [(None, generate_text(1)), (None, generate_text(1)), (2, None), (3, "")]
    docs_df = add_extra_columns(
        make_df(spark, rows, "doc_id long, text string"), "kept", "failure_bits"
    )
    assert quality.filter_by_quality(docs_df).collect() == docs_df.take(2)


def test_handles_empty_input(spark, output):
    metrics_df = quality.write_quality_metrics(documents(spark, []), output)
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.ablations(metrics_df).collect()
        == []
    )
    assert (
        quality.compare_policies(quality.reevaluate_rules(metrics_df)).collect() == []
    )
