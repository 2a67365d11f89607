"""Tests for hostname segmentation, classification of unseen hosts and URL rule matching."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from tallywick.llm import queries, urls
from tests.compare import assert_rows_equal, index_rows_by
from tests.llm.corpus import add_extra_columns, make_df, sample

pytestmark = pytest.mark.usefixtures("side_by_side")

# All hosts in these tests are fictional.
SPAM_WORDS = ["cheap", "pills", "casino", "bonus", "win", "free"]
BENIGN_WORDS = ["garden", "library", "city", "news", "railroads", "school"]


def pages(spark, page_urls, html=None):
    rows = [(i, url, html) for i, url in enumerate(page_urls)]
    return make_df(spark, rows, "page_id long, url string, html string")


def enumerate_segmentations(name: str) -> list[list[str]]:
    ends = range(1, len(name) + 1)
    return (
        [
            [name[:end], *rest]
            for end in ends
            for rest in enumerate_segmentations(name[end:])
        ]
        if name
        else [[]]
    )


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(0)
    word_counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): n for n in range(1, 400, 25)
    }

    def neg_log_likelihood(words: list[str]) -> float:
        return sum(
            math.log(3001 / word_counts.get(word, 10.0 ** -len(word))) for word in words
        )

    for length in [*range(10)] * 15:
        name = "".join(rng.choices("abcx", k=length))
        words = urls.segment_words(name, word_counts, 3000)
        assert "".join(words) == name and neg_log_likelihood(words) == pytest.approx(
            min(map(neg_log_likelihood, enumerate_segmentations(name)))
        )


def test_classifies_unseen_hosts_by_their_words(spark):
    word_pairs = [
        (a, b)
        for words in (SPAM_WORDS, BENIGN_WORDS)
        for a, b in product(words, words)
        if a != b
    ]
    html = f"<p class='x'>{' '.join(SPAM_WORDS + BENIGN_WORDS).title()}</p>"
    pages_df = pages(spark, [f"http://{a}{b}.test/page/1" for a, b in word_pairs], html)
    tokenized_df = urls.tokenize(urls.split_urls(pages_df), urls.count_words(pages_df))
    label_expr = (
        f"IF(page_id % 3 = 0, NULL, page_id < {len(word_pairs) // 2}) AS blocked"
    )
    predictions = index_rows_by(
        urls.classify_urls(
            tokenized_df, urls.fit(tokenized_df.selectExpr("*", label_expr))
        ),
        "page_id",
    )

    counts_by_label = {True: Counter(), False: Counter()}
    for i, (a, b) in enumerate(word_pairs):
        counts_by_label[a in SPAM_WORDS].update(
            [a, b, "test", "/page"] if i % 3 else []
        )
    for i, (a, b) in enumerate(word_pairs):
        log_odds = sum(
            math.log(
                (counts_by_label[True][w] + 0.1) / (counts_by_label[False][w] + 0.1)
            )
            for w in (a, b)
        )
        assert predictions[i].host_words == [a, b, "test"] and predictions[
            i
        ].log_odds == pytest.approx(log_odds)
        assert predictions[i].verdict == ("block" if a in SPAM_WORDS else "allow")


def test_parses_edge_case_urls_and_matches_rules(spark):
    long_host = "ab" * 20_000
    cases = {
        None: ("", "", None),
        "a.net/en/": ("", "", None),
        "http://A.Éxample.NET/Path?x=/y#z": ("a.Éxample.net", "/Path", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "://net/\nx://y": ("net", "/\nx://y", "net/"),
        "x://example.net/en/1": ("example.net", "/en/1", "example.net/en/"),
        "x://myexample.net/en/1": ("myexample.net", "/en/1", "net/"),
        "x://a.b.example.com/de/#top": ("a.b.example.com", "/de/", "example.com/de/"),
        "x://example.com?/de/": ("example.com", "", None),
        "x://casino.org/fr/": ("casino.org", "/fr/", "org/fr/"),
        f"x://{long_host}": (long_host, "", None),
    }
    pages_df = add_extra_columns(pages(spark, cases), "host", "rule", "word")
    rows = urls.filter_urls(pages_df.union(pages_df), queries.URL_RULES).collect()
    expected = [(i, *parts) for i, parts in enumerate(cases.values())]
    assert_rows_equal(
        [(row.page_id, row.host, row.path, row.rule) for row in rows], expected * 2
    )
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdicts[row.rule] for row in rows if row.rule)


def test_classifier_blocks_only_spam_hosts_in_sample_crawl(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(sample(sample_dir, "pages"))
    unmatched_rows = [row for row in rows if row.rule is None]
    spam_flags = [
        any(word in row.host for word in urls.SEED_WORDS) for row in unmatched_rows
    ]
    assert (
        any(spam_flags)
        and [row.verdict == "block" for row in unmatched_rows] == spam_flags
    )


def test_handles_empty_vocabulary_and_empty_input(spark):
    assert [
        row.verdict for row in urls.filter_urls(pages(spark, [None])).collect()
    ] == ["allow"]
    assert urls.filter_urls(pages(spark, [])).collect() == []
