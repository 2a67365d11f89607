"""PII detection and disclosure scores against reference implementations. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from tallywick.llm import personal_data, queries, sanitising
from tests.compare import index_rows_by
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


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

LETTER_TEXTS = [
    "Ask Quillfeather of Marrowby at q@post.test about the roof.",
    "The bill goes to Q@post.test, that is quillfeather, Marrowby.",
    "A fair is held in Marrowby.",
    *(f"the {generate_text(seed, 12)}" for seed in range(197)),
]
MIN_TWO_TEXTS_PROTECTION = sanitising.ProtectionConfig(min_texts=2)


def plain_mentions(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def build_reference_sanitiser(texts: list[str]):
    """Return a sanitiser for texts with no PII mentions, using all term-entity counts in ``texts``."""
    chars = {c for text in texts for c in text + text.lower()}
    term_pattern = re.compile(
        f"[{''.join(c for c in chars if unicodedata.category(c)[0] in 'LMN')}]+"
    )
    doc_freq = Counter()
    pair_counts = Counter()
    unmasked_terms = set()
    max_scores = Counter()
    for text in texts:
        masked_text, entities = text, set()
        for kind, start, end in plain_mentions(text):
            value = text[start:end].lower()
            entities.add(
                (kind, *(extract_digits(value) if kind in ("card", "phone") else value))
            )
            masked_text = masked_text[:start].ljust(end) + masked_text[end:]
        words = set(term_pattern.findall(f"{text} {masked_text}".lower()))
        unmasked_terms.update(
            term_pattern.findall(masked_text.lower()) if entities else ()
        )
        doc_freq.update(words | entities)
        pair_counts.update((word, entity) for word in words for entity in entities)
    for (word, entity), pair_count in pair_counts.items():
        score = 1 + math.log(pair_count / doc_freq[word]) / math.log(
            len(texts) / doc_freq[entity]
        )
        max_scores[word] = max(max_scores[word], score if word in unmasked_terms else 0)

    def sanitise_term(match: re.Match) -> str:
        score = max_scores[match[0].lower()]
        return "" if score >= 0.95 else "[TERM]" if score >= 0.8 else match[0]

    return lambda text: term_pattern.sub(sanitise_term, text)


def collect_mentions(
    spark, texts, kinds=personal_data.ENTITY_TYPES
) -> list[list[tuple]]:
    mentions_df = documents(spark, texts).withColumn(
        "m", personal_data.mentions("text", kinds)
    )
    return [
        [(m.kind, m.start, m.end) for m in mentions]
        for mentions in collect_by_doc_id(mentions_df, "m")
    ]


def test_mentions_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = [
        *"..-- @@+_(😀é\n",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "0" * 30,
        "1.2.3." + "9" * 30,
    ]
    expected = list(map(plain_mentions, texts))
    assert collect_mentions(spark, texts) == expected
    assert {kind for mentions in expected for kind, _, _ in mentions} == set(
        REFERENCE_DETECTORS
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    assert collect_mentions(spark, texts) == [[], [], [], [("email", 0, 200_003)]]


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = index_rows_by(queries.personal_data_spans(spark, sample_dir), "doc_id")
    reference_sanitiser = build_reference_sanitiser(
        [doc["text"] for doc in sample(sample_dir)]
    )
    for doc in sample(sample_dir):
        row, mentions = rows[doc["doc_id"]], plain_mentions(doc["text"])
        expected_spans = [":".join(map(str, mention)) for mention in mentions]
        assert row[1:5] == tuple(
            sum(kind == m[0] for m in mentions) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected_spans
        sanitised = reference_sanitiser(doc["text"])
        assert (
            mentions
            or row.sanitised_sha256 == hashlib.sha256(sanitised.encode()).hexdigest()
        )


def test_disclosure_is_mutual_information_over_information_content(spark):
    doc_freq = {"quillfeather": 2, "marrowby": 3, "the": 199}
    scores_df = sanitising.compute_disclosure_scores(
        documents(spark, LETTER_TEXTS), MIN_TWO_TEXTS_PROTECTION
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {
            term: math.log(200 / doc_count) / math.log(200 / 2)
            for term, doc_count in doc_freq.items()
        }
    )


def test_generalises_or_removes_disclosive_terms_and_preserves_clean_texts(spark):
    docs_df = add_extra_columns(documents(spark, LETTER_TEXTS), "spans", "mentions")
    annotated_df = sanitising.annotate(docs_df, MIN_TWO_TEXTS_PROTECTION)
    assert collect_by_doc_id(annotated_df, "sanitised") == [
        "Ask  of [TERM] at [EMAIL] about the roof.",
        "The bill goes to [EMAIL], that is , [TERM].",
        "A fair is held in [TERM].",
        *LETTER_TEXTS[3:],
    ]
    spans = [span[:3] for span in collect_by_doc_id(annotated_df, "spans")[0]]
    assert spans == [(4, 16, "removed"), (20, 28, "generalised"), (32, 43, "email")]


def test_sanitises_disclosive_name_in_texts_without_its_email(spark):
    name_only_text = "😀 İ saw\nQUILLFEATHER, the quillfeather" + "." * 100_000
    texts = [
        "q@post.test +4222 2222 2222 2 Quillfeather",
        name_only_text,
        name_only_text,
        None,
        *["the"] * 300,
    ]
    annotated_df = sanitising.annotate(documents(spark, texts))
    assert collect_by_doc_id(annotated_df, "sanitised") == [
        "[EMAIL] [PHONE] [TERM]",
        *["😀 İ saw\n[TERM], the [TERM]" + "." * 100_000] * 2,
        *texts[3:],
    ]
    spans = [span[:3] for span in collect_by_doc_id(annotated_df, "spans")[1]]
    assert spans == [(8, 20, "generalised"), (26, 38, "generalised")]


def test_removes_all_occurrences_of_name_next_to_unique_email(spark):
    filler = "the " * 10
    letter = f"Quillfeather, rarity {filler}Quillfeather q@post.test"
    docs_df = documents(spark, [letter, *LETTER_TEXTS[2:]])
    assert collect_by_doc_id(sanitising.sanitise(docs_df), "text") == [
        f",  {filler} [EMAIL]",
        *LETTER_TEXTS[2:],
    ]


def test_removes_name_far_from_email_in_same_document(spark):
    filler = "the " * 500
    docs_df = documents(
        spark, [f"Quillfeather, {filler}q@post.test", *LETTER_TEXTS[2:]]
    )
    assert collect_by_doc_id(sanitising.sanitise(docs_df), "text") == [
        f", {filler}[EMAIL]",
        *LETTER_TEXTS[2:],
    ]


def test_cooccurrence_counts_name_near_far_from_and_inside_email(spark):
    prefixes = ["Quillfeather", "Quillfeather" + " the" * 50, "To"]
    docs_df = documents(
        spark,
        [
            *(f"{prefix} quillfeather@post.test" for prefix in prefixes),
            *LETTER_TEXTS[2:],
        ],
    )
    assert dict(sanitising.compute_disclosure_scores(docs_df).collect())[
        "quillfeather"
    ] == pytest.approx(1)


def test_disclosure_scores_and_sanitised_texts_match_brute_force(spark):
    rng = random.Random(0)
    rows = []
    for seed in range(300):
        people = {int(rng.paretovariate(0.5)) for _ in range(rng.choice([0, 0, 1, 4]))}
        names = [f"name{person}" for person in people if rng.random() < 0.8]
        rows.append(
            (
                [*names, *generate_text(seed, 40).split()],
                [f"{p}@post.test" for p in people],
            )
        )
    rows += rows[:30]
    doc_freq = Counter(item for words, emails in rows for item in {*words, *emails})
    pair_counts = Counter(
        (w, e) for words, emails in rows for w in set(words) for e in emails
    )
    expected = {}
    for (word, email), pair_count in pair_counts.items():
        score = 1 + math.log(pair_count / doc_freq[word]) / math.log(
            len(rows) / doc_freq[email]
        )
        expected[word] = max(score, expected.get(word, score))

    def sanitise_term(word: str) -> str:
        score = expected.get(word, 0)
        return "" if score >= 0.95 else "[TERM]" if score >= 0.8 else word

    docs_df = documents(spark, [" ".join(words + emails) for words, emails in rows])
    assert dict(
        sanitising.compute_disclosure_scores(docs_df).collect()
    ) == pytest.approx(expected)
    assert collect_by_doc_id(sanitising.sanitise(docs_df), "text") == [
        " ".join([*map(sanitise_term, words), *["[EMAIL]"] * len(emails)])
        for words, emails in rows
    ]


def test_removes_all_names_from_contact_list(spark):
    contact_list = "".join(f"the name{i} box{i}@post.test\n" for i in range(5000))
    docs_df = documents(spark, [contact_list, contact_list, *LETTER_TEXTS[2:]])
    assert (
        collect_by_doc_id(sanitising.sanitise(docs_df), "text")[:2]
        == ["the  [EMAIL]\n" * 5000] * 2
    )


def test_supports_named_entities_and_broader_terms(spark):
    broader_terms = [("marrowby", "town"), ("marrowby", "post")]
    config = sanitising.ProtectionConfig(
        kinds=[personal_data.named("name", ["Quillfeather"])],
        min_texts=2,
        broader=make_df(spark, broader_terms, "term string, broader string"),
    )
    texts = collect_by_doc_id(
        sanitising.sanitise(documents(spark, LETTER_TEXTS), config), "text"
    )
    assert texts[0] == "Ask [NAME] of town at @. about the roof."


def test_handles_edge_cases_overlapping_mentions_and_duplicate_rows(spark):
    expected_by_text = {
        "\ufeff😀 +4222 2222 2222 2\ufeff10.0.0.1": "\ufeff😀 [PHONE]\ufeff[IP]",
        "Only copies say x@y.test": "Only copies say [EMAIL]",
        "é a@b.c " * 5000: "é [EMAIL] " * 5000,
    }
    docs_df = add_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *expected_by_text]), "doc", "row", "spans"
    )
    result_df = sanitising.sanitise(docs_df.union(docs_df), MIN_TWO_TEXTS_PROTECTION)
    assert result_df.columns == docs_df.columns
    assert collect_by_doc_id(result_df, "text") == [
        t for t in [*EDGE_CASE_TEXTS, *expected_by_text.values()] for _ in range(2)
    ]


def test_handles_entity_in_every_row_and_empty_input(spark):
    docs_df = make_df(
        spark, [(None, "to a@b.c"), (None, "to a@b.c!")], "doc_id long, text string"
    )
    texts = {row.text for row in sanitising.sanitise(docs_df).collect()}
    assert texts == {"to [EMAIL]", "to [EMAIL]!"}
    assert sanitising.annotate(documents(spark, [])).collect() == []
