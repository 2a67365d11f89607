"""Tests for I-Match lexicon construction and fingerprint sensitivity to text edits."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest

from tallywick.llm import imatch
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_extra_columns,
    documents,
    make_df,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TEXTS = [f"the {generate_text(seed, 120)} serial{seed}" for seed in range(500)]


@pytest.fixture(scope="module")
def lexicon(spark):
    terms = imatch.build_lexicon(documents(spark, TEXTS)).collect()
    return make_df(spark, terms, "term string, idf double")


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = make_df(spark, pairs, "one string, other string")
    return [
        value
        for (value,) in pairs_df.select(
            imatch.signature_similarity("one", "other")
        ).collect()
    ]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    idfs = {
        term: math.log(len(TEXTS) / doc_freq) for term, doc_freq in doc_freqs.items()
    }
    assert_rows_equal(
        lexicon, [(term, idf) for term, idf in idfs.items() if 1.5 <= idf <= 6.0]
    )


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    docs_df = documents(spark, [*TEXTS, *[TEXTS[0]] * 250, *TEXTS[:9] * 2])
    assert_rows_equal(imatch.build_lexicon(docs_df), lexicon.collect())


@pytest.mark.parametrize("copies", [2, 500])
def test_secondary_lexicon_matches_near_duplicates_outside_idf_range(spark, copies):
    near_duplicates = [
        f"{generate_text(0, 60, 'east')} serial{i}" for i in range(copies)
    ]
    unrelated_texts = [
        generate_text(0, 60, "south"),
        *(generate_text(seed, 40) for seed in range(1000)),
    ]
    docs_df = documents(spark, near_duplicates + unrelated_texts)
    primary_df, secondary_df = imatch.build_lexicons(docs_df)
    primary_only = collect_by_doc_id(
        imatch.fingerprints(docs_df, primary_df), "fingerprint"
    )
    with_secondary = collect_by_doc_id(
        imatch.fingerprints(docs_df, primary_df, secondary=secondary_df), "fingerprint"
    )
    pairs = [
        primary_only[:2],
        with_secondary[:2],
        (with_secondary[0], with_secondary[copies]),
        (with_secondary[0], with_secondary[-1]),
    ]
    assert compute_similarities(spark, pairs) == [0, 1, 0, 0]
    assert with_secondary[copies + 1 :] == primary_only[copies + 1 :]


def test_fallback_uses_terms_closest_to_idf_range(spark):
    primary_df = make_df(spark, zip("ab"), "term string")
    secondary_df = make_df(
        spark, zip("cdefg", range(1, 6)), "term string, distance double"
    )
    texts = [
        "new g f e d c b a",
        "a b c d e",
        "a b c d f",
        "v w x y z",
        "Z y x w v",
        "a c",
        "c a",
    ]
    docs_df = documents(spark, [*texts, None])
    result_df = imatch.fingerprints(
        docs_df.union(docs_df), primary_df, secondary=secondary_df
    )
    first_hashes = [
        value.split("-")[0] for value in collect_by_doc_id(result_df, "fingerprint")
    ]
    assert collect_by_doc_id(result_df, "n_terms") == [5, 5, 5, 5, 5, 2, 2, 0]
    assert list(map(first_hashes.index, first_hashes)) == [0, 0, 2, 3, 3, 5, 6, 7]


def test_fingerprints_match_iff_lexicon_terms_match(spark, lexicon):
    words = generate_text(1, 120).split()
    variants = [
        words,
        words[::-1] * 2,
        ["The", "serial7!", *map(str.upper, words)],
        words[20:],
    ]
    texts = [*map(" ".join, variants), *TEXTS[:20]]
    lexicon_terms = {row.term for row in lexicon.collect()}
    matched_terms = [lexicon_terms & set(text.lower().split()) for text in texts]
    result_df = imatch.fingerprints(documents(spark, texts), lexicon)
    fingerprints = collect_by_doc_id(result_df, "fingerprint")
    assert (
        collect_by_doc_id(result_df, "n_terms") == list(map(len, matched_terms))
        and fingerprints[0] == fingerprints[2]
    )
    for a, b in combinations(range(len(texts)), 2):
        assert (fingerprints[a] == fingerprints[b]) == (
            matched_terms[a] == matched_terms[b]
        )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    edit_sizes, seeds = (0, 3, 20, 60, 120), range(20)
    texts = [
        f"{generate_text(s, 120 - n)} {generate_text(s + 50, n)}"
        for n in edit_sizes
        for s in seeds
    ]
    fingerprints = collect_by_doc_id(
        imatch.fingerprints(documents(spark, texts), lexicon), "fingerprint"
    )
    similarities = compute_similarities(
        spark, [(fingerprints[i % 20], other) for i, other in enumerate(fingerprints)]
    )
    means = [
        mean(similarities[start : start + 20])
        for start in range(0, len(similarities), 20)
    ]
    assert means == sorted(set(means), reverse=True)
    assert means[0] == 1 and means[1] > 0.4 and means[-1] < 0.05


@pytest.mark.parametrize("half", [20, 400])
def test_half_overlapping_texts_are_similar_regardless_of_length(spark, half):
    words = [f"word{i}" for i in range(42 * half)]
    texts = [" ".join(words[i * half : (i + 2) * half]) for i in range(41)]
    full_lexicon_df = make_df(spark, zip(words), "term string")
    fingerprints = collect_by_doc_id(
        imatch.fingerprints(documents(spark, texts), full_lexicon_df), "fingerprint"
    )
    assert (
        mean(
            value > 0
            for value in compute_similarities(
                spark, zip(fingerprints, fingerprints[1:])
            )
        )
        > 0.8
    )
    assert not any(compute_similarities(spark, zip(fingerprints, fingerprints[2:])))


def test_edge_case_texts_match_only_themselves(spark, lexicon):
    docs_df = add_extra_columns(
        documents(spark, EDGE_CASE_TEXTS), "term", "fingerprint", "sha256"
    )
    result_df = imatch.fingerprints(docs_df.union(docs_df), lexicon)
    digests = [
        hashlib.sha256((text or "").encode()).hexdigest() for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_doc_id(result_df, "sha256") == digests
    fingerprints = collect_by_doc_id(result_df, "fingerprint")
    assert compute_similarities(
        spark, [(fingerprints[0], fp) for fp in fingerprints]
    ) == [1, 1] + [0] * (len(fingerprints) - 2)


def test_handles_null_doc_id_and_empty_input(spark):
    empty_df = documents(spark, [])
    null_id_df = make_df(spark, [(None, "a")], "doc_id long, text string")
    assert imatch.fingerprints(empty_df, imatch.build_lexicon(empty_df)).collect() == []
    assert (
        imatch.fingerprints(null_id_df, imatch.build_lexicon(null_id_df)).first().doc_id
        is None
    )


def test_fingerprint_plan_has_no_explode_or_join(spark, lexicon):
    result_df = imatch.fingerprints(documents(spark, TEXTS), lexicon)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


@pytest.mark.parametrize("filled", [False, True])
def test_joined_lexicon_matches_inlined_lexicon(spark, monkeypatch, filled):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[:5],
        "a b c d",
        "a b c d e",
        "e d c b a a x",
        "quoted",
    ]
    rows = [
        *enumerate(texts),
        *((doc_id, text) for doc_id in (None, 0) for text in texts),
    ]
    docs_df = make_df(spark, rows * 2, "doc_id long, text string")
    lexicon_terms = [
        *"aabcde",
        *TEXTS[0].split(),
        None,
        hashlib.sha256(b"quoted").hexdigest(),
    ]
    primary_df = make_df(spark, zip(lexicon_terms), "term string")
    secondary_df = (
        make_df(spark, [("x", 1.0)], "term string, distance double") if filled else None
    )
    inlined_rows = imatch.fingerprints(
        docs_df, primary_df, secondary=secondary_df
    ).collect()
    assert len(inlined_rows) == len({(doc_id, text or "") for doc_id, text in rows})
    monkeypatch.setattr(imatch, "_LISTED_TERMS", 0)
    assert_rows_equal(
        imatch.fingerprints(docs_df, primary_df, secondary=secondary_df), inlined_rows
    )
