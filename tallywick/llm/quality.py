"""Document quality rules, with failures recorded as a bitmask.

Each text is scanned once to build a table of its metrics and one bit per failed rule. Policies,
policy comparisons and rule ablations are then evaluated from that table without rereading the text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallywick.llm.expressions import let, or_empty, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5

# Failure condition per rule. A rule's index is its bit in persisted metrics, so append new rules.
RULES = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "capitals": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "exclamations": lambda m: 100 * m.n_exclamations > 30 * m.n_words,
    "stutter": lambda m: 100 * m.n_stutters > 30 * m.n_words,
}


def mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``hard`` rule or more than ``tolerance`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a text with these failure bits passes the policy."""
        num_soft_failures = bit_count(failure_bits.bitwiseAND(mask(self.soft)))
        return (failure_bits.bitwiseAND(mask(self.hard)) == 0) & (
            num_soft_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, hard=("few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "symbols", "capitals", "stutter"),
    soft=("repeated_lines", "word_length", "few_letters", "exclamations"),
)


def measure_quality(text: Column | str) -> Column:
    """Return the full text's metrics and ``failure_bits`` as a struct. Null is treated as empty.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts
    words covered by repeated 5-grams, and ``n_stutters`` counts words equal to the previous word.
    An empty text has all-zero metrics and fails only ``few_words``.
    """

    def add_failure_bits(metrics: Column) -> Column:
        return metrics.withField("failure_bits", _failure_bits(metrics, RULES))

    def compute_metrics(words: Column, lines: Column, joined_words: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(joined_words, lit(pattern))

        counts = {
            "n_words": size(words),
            "word_chars": length(joined_words),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letters": length(joined_words) - count_matches(r"[^\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def metrics_from_words(words: Column) -> Column:
        lines = F.filter(
            split(or_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        inputs = struct(lines.alias("lines"), array_join(words, "").alias("solid"))
        return let(
            inputs, lambda fields: compute_metrics(words, fields.lines, fields.solid)
        )

    return let(
        let(
            regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0), metrics_from_words
        ),
        add_failure_bits,
    )


def build_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :func:`measure_quality` fields for each row, keeping duplicates."""
    return docs_df.select("doc_id", inline(array(measure_quality("text"))))


def write_quality_metrics(docs_df: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics as Parquet to a new ``path`` and read them back."""
    metrics_df = build_quality_metrics(docs_df)
    metrics_df.write.parquet(path)
    return docs_df.sparkSession.read.schema(metrics_df.schema).parquet(path)


def reevaluate_rules(
    metrics_df: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES
) -> DataFrame:
    """Recompute the failure bits for ``rules`` from the metrics, preserving all other bits.

    Use this to try a different threshold or backfill an older table without rereading the text.
    """
    other_bits = col("failure_bits").bitwiseAND(~mask(rules))
    return metrics_df.withColumn(
        "failure_bits", other_bits + _failure_bits(struct("*"), rules)
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns, overwriting any previous values."""
    is_accepted = policy.keeps(col("failure_bits"))
    return metrics_df.withColumns(
        {"kept": is_accepted, "policy_version": lit(policy.version)}
    )


def filter_by_quality(
    docs_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Null and empty texts are dropped."""
    return docs_df.filter(let(measure_quality("text")["failure_bits"], policy.keeps))


def ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of each rule under a policy. Empty input returns no rows.

    ``failed_docs`` counts documents that fail the rule. ``regained_docs`` and ``regained_words``
    count what would be recovered by disabling only that rule. ``implied_bits`` is the mask of rules
    failed by every text that fails this one, which reveals redundant rules; it is null if no text
    fails the rule.
    """
    rule_structs = (
        expr(f"struct('{rule}' AS rule, {mask([rule])}L AS bit)") for rule in RULES
    )
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_recovered = ~policy.keeps(failure_bits) & policy.keeps(
        failure_bits.bitwiseAND(bitwise_not(rule_bit))
    )
    return (
        _count_failure_patterns(metrics_df)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(fails_rule.cast("long") * col("docs")).alias("failed_docs"),
            F.sum(is_recovered.cast("long") * col("docs")).alias("regained_docs"),
            F.sum(is_recovered.cast("long") * col("words")).alias("regained_words"),
            bit_and(when(fails_rule, failure_bits)).alias("implied_bits"),
        )
    )


def compare_policies(
    metrics_df: DataFrame,
    old_policy: QualityPolicy = BASE_POLICY,
    new_policy: QualityPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Return one row per ``failure_bits`` value on which the two policies disagree, if any.

    Each row has the ``docs`` and ``words`` counts, the names of the ``broken_rules``, and whether
    those documents are ``kept`` under the new policy.
    """
    failure_bits = col("failure_bits")
    failed_rule_names = (
        when(failure_bits.bitwiseAND(mask([rule])) != 0, rule) for rule in RULES
    )
    changed_df = _count_failure_patterns(metrics_df).filter(
        old_policy.keeps(failure_bits) != new_policy.keeps(failure_bits)
    )
    return changed_df.withColumns(
        {
            "broken_rules": concat_ws(",", *failed_rule_names),
            "kept": new_policy.keeps(failure_bits),
        }
    )


def _failure_bits(
    metrics: Column, rules: Mapping[str, Callable[[Column], Column]]
) -> Column:
    bits = (
        predicate(metrics).cast("long") * mask([rule])
        for rule, predicate in rules.items()
    )
    return reduce(operator.add, bits, lit(0))


def _count_failure_patterns(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def build_ngram(first_word: Column, i: Column) -> Column:
        return concat_ws(
            " ", first_word, *(words[i + k] for k in range(1, WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(WINDOW_WORDS)
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("start"))
        )
        num_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(ngrams)) < size(ngrams), num_repeated
        ).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    return let(transform(first_words, build_ngram), count_repeated_words)
