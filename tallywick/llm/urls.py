"""URL filtering using explicit rules and a classifier over segmented host names.

Host names concatenate words, and a substring match would find "ads" in "railroads". Instead, a
unigram model segments each name into its most likely words, and multinomial naive Bayes scores
those together with the words in the path. Explicit rules take precedence over the classifier.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallywick.llm.expressions import or_empty
from tallywick.llm.runtime import stored

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24
NUM_FEATURES = 2**20
# Words that mark a host as unwanted, used for weak labelling when no labelled data is available.
SEED_WORDS = (
    *("ads", "adult", "bets", "betting", "casino", "gambling", "malware", "phishing"),
    *("pills", "poker", "porn", "spam", "viagra", "warez", "xxx"),
)


@dataclass(frozen=True)
class UrlRule:
    """Applies ``verdict`` to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, like ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model: log odds of blocking are ``prior`` plus the hashed tokens' ``weights``."""

    prior: float
    weights: np.ndarray


def split_urls(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` with the ``host`` and ``path`` parsed from its ``url``.

    The host follows the first ``://`` and has A to Z lower-cased; the path excludes any query or
    fragment. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        or_empty(regexp_extract("url", "://([^/?#]*)([^?#]*)", i)) for i in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def count_words(pages: DataFrame, seed_words: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Build the unigram model for host names: each ``word`` and its ``count`` over all pages.

    Words come from the ``html`` with tags stripped and from hyphenated host labels. Each of
    ``seed_words`` gets one extra count, so it is in the vocabulary even if no page contains it.
    """
    page_text = regexp_replace(or_empty("html"), r"<[^<>]*+>|&#?\w++;", " ")
    host = regexp_extract(or_empty("url"), "://([^/?#]*)", 1)
    hyphenated_labels = F.filter(split(host, r"\."), lambda label: label.contains("-"))
    page_words_df = pages.select(
        explode(
            _extract_letter_runs(concat_ws(" ", page_text, hyphenated_labels))
        ).alias("word")
    )
    seed_words_df = pages.sparkSession.range(1).select(
        explode(_extract_letter_runs(lit(" ".join(seed_words))))
    )
    return (
        page_words_df.union(seed_words_df)
        .filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )


def segment_words(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Segment ``name`` into its most likely words using the Viterbi algorithm.

    An out-of-vocabulary word has the probability of a word seen once, divided by ten per letter.
    """
    word_cost = math.log(total + 1)
    letter_cost = math.log(10)
    best = [(0.0, 0)]
    oov_candidate = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(oov_candidate, (best[-1][0] + word_cost, end - 1))
        oov_candidate = (cost + letter_cost, start)
        vocab_candidates = [
            (best[start][0] + word_cost - math.log(counts[name[start:end]]), start)
            for start in range(max(0, end - MAX_WORD_LENGTH), end)
            if name[start:end] in counts
        ]
        best.append(min([oov_candidate, *vocab_candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add segmented ``host_words`` and ``path_words`` to the output of :func:`split_urls`.

    Each distinct host is segmented once. Its substring counts are looked up with a join, so the
    vocabulary does not need to be truncated or broadcast.
    """
    counts = stored(word_counts, "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_hosts(letter_runs: pa.Array, substring_counts: pa.Array) -> pa.Array:
        hosts = zip(letter_runs.to_pylist(), map(dict, substring_counts.to_pylist()))
        words = [
            [w for run in runs for w in segment_words(run, vocab, total)]
            for runs, vocab in hosts
        ]
        return pa.array(words, pa.list_(pa.string()))

    def generate_prefixes(text: Column) -> Column:
        return transform(sequence(lit(1), length(text)), lambda n: left(text, n))

    letter_windows = regexp_extract_all(
        lower("host"), lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LENGTH}}}))"), 1
    )
    substrings = explode_outer(
        array_distinct(flatten(transform(letter_windows, generate_prefixes)))
    )
    count_entry = when(isnotnull("count"), struct("word", "count"))
    hosts = (
        urls.select("host")
        .distinct()
        .select("host", substrings.alias("word"))
        .join(counts, "word", "left")
        .groupBy("host")
        .agg(map_from_entries(collect_list(count_entry)).alias("found"))
        .select(
            "host",
            segment_hosts(_extract_letter_runs(col("host")), "found").alias(
                "host_words"
            ),
        )
    )
    joined = urls.join(stored(hosts, "host-words"), "host")
    return stored(
        joined.withColumn("path_words", _extract_letter_runs(col("path"))), "url-tokens"
    )


def label_by_words(
    tokenized: DataFrame, words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Add weak labels: a row is ``blocked`` if its ``host_words`` include any of ``words``."""
    blocklist = lit(list(words)).cast("array<string>")
    return tokenized.withColumn("blocked", arrays_overlap("host_words", blocklist))


def fit(labelled: DataFrame, smoothing: float = 0.1) -> UrlClassifier:
    """Train the classifier on all tokenized rows with a non-null ``blocked`` label.

    Rows with the same tokens and label are deduplicated, so one large site cannot dominate.
    Tokens are hashed into ``NUM_FEATURES`` buckets to bound the model size; unseen buckets have
    zero weight. Unless both classes have examples, predictions depend only on the prior.
    """
    examples = labelled.filter("blocked IS NOT NULL").select(
        "blocked", _hashed_features().alias("features")
    )
    # Append a sentinel feature to every example to count the examples in each class.
    exploded_features = examples.distinct().select(
        "blocked", explode(array_append("features", NUM_FEATURES))
    )
    feature_counts = (
        exploded_features.groupBy("col")
        .agg(count_if(~col("blocked")), count_if("blocked"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES + 1))
    counts[:, feature_counts[0].to_numpy()] = [
        feature_counts[1].to_numpy(),
        feature_counts[2].to_numpy(),
    ]
    (num_allowed, num_blocked), counts = counts[:, -1], counts[:, :-1]
    weights = np.zeros(NUM_FEATURES)
    is_observed = counts.any(axis=0)
    if num_allowed and num_blocked:
        smoothed = counts[:, is_observed] + smoothing
        log_prob_allowed, log_prob_blocked = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        weights[is_observed] = log_prob_blocked - log_prob_allowed
    return UrlClassifier(math.log((num_blocked + 1) / (num_allowed + 1)), weights)


def classify_urls(
    tokenized: DataFrame, classifier: UrlClassifier, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``log_odds``, the matching ``rule`` (if any) and a ``verdict`` to each tokenized row.

    The longest matching rule takes precedence, with ties going to the blocking rule. If no rule
    matches, a URL is blocked when its log odds are positive. Duplicate rows are preserved.
    """
    weights = tokenized.sparkSession.sparkContext.broadcast(classifier.weights)

    @arrow_udf("double")
    def sum_feature_weights(features: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(features)
        feature_weights = weights.value[features.flatten().to_numpy()]
        return pa.array(
            np.bincount(row_indices.to_numpy(), feature_weights, len(features)),
            pa.float64(),
        )

    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(rule.path), rule_struct
        )
    scored = tokenized.withColumn(
        "log_odds", sum_feature_weights(_hashed_features()) + classifier.prior
    )
    prediction = when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    verdict = coalesce(matched_rule.verdict, prediction)
    return scored.withColumns({"rule": matched_rule.rule, "verdict": verdict})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify every ``url`` in an unlabelled crawl, training both models on the crawl itself.

    Hosts containing a seed word are the positive examples, from which the classifier learns
    co-occurring words. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    tokenized = tokenize(split_urls(pages), count_words(pages, seed_words))
    return classify_urls(tokenized, fit(label_by_words(tokenized, seed_words)), rules)


def _extract_letter_runs(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _hashed_features() -> Column:
    def hash_words(column: str) -> Column:
        return transform(
            column, lambda word: pmod(F.hash(lit(column), word), NUM_FEATURES)
        )

    return concat(hash_words("host_words"), hash_words("path_words"))
