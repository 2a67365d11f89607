"""I-Match document fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common terms are uninformative, and very rare ones are often typos or serial numbers, so a
signature hashes a text's sorted, distinct mid-IDF terms. Changing one term changes the signature,
so additional signatures use random subsets of the lexicon, each of which may exclude that term.
Sparser subsets tolerate larger edits. A text with too few lexicon terms, such as one in a rare
language or one with very many near-duplicates, is padded from a secondary lexicon.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    greatest,
    left,
    lit,
    log,
    posexplode,
    rint,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywick.execution import broadcast_if_small
from tallywick.llm.expressions import hex_digits, let, or_empty, terms
from tallywick.llm.runtime import stored

IDF_BAND = (1.5, 6.0)
MIN_TERMS = 5
# How many times each subset halves the lexicon. A subset tolerates a large edit only if it keeps
# just one or two of a text's terms, so the sparsest target texts with about 1,000 lexicon terms.
HALVINGS = tuple(halvings for halvings in range(1, 11) for _ in range(6))
# Lexicons up to this size are inlined in the query plan as an IN list; larger ones are joined.
_LISTED_TERMS = 100_000


def build_lexicon(
    docs_df: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the ``term`` and ``idf``, ln(texts / texts with the term), of terms in ``idf_band``.

    Duplicate texts count once. The default band keeps terms found in 0.25% to 22% of the texts, so
    the lexicon is at most about 400 times the mean distinct terms per text, for any corpus size.
    """
    return build_lexicons(docs_df, idf_band)[0]


def build_lexicons(
    docs_df: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> tuple[DataFrame, DataFrame]:
    """Build the primary (see :func:`build_lexicon`) and secondary lexicons from one term count.

    The secondary lexicon contains each out-of-band ``term`` found in at least two texts, with the
    ``distance`` of its IDF from the band.
    """
    min_idf, max_idf = idf_band
    idf_df = stored(_compute_term_idf(docs_df), "terms")
    idf = col("idf")
    out_of_band_df = idf_df.filter(~idf.between(min_idf, max_idf) & (col("texts") > 1))
    return (
        idf_df.filter(idf.between(min_idf, max_idf)).select("term", "idf"),
        out_of_band_df.select(
            "term", greatest(min_idf - idf, idf - max_idf).alias("distance")
        ),
    )


def fingerprints(
    docs_df: DataFrame,
    lexicon_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[int] = HALVINGS,
    seed: int = 0,
    secondary: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keys``, ``sha256``, ``n_terms`` and ``fingerprint`` of each full ``text``.

    A fingerprint is the full-lexicon signature followed by one signature per subset, joined by
    dashes. A subset containing none of the text's terms has an empty signature. Given a
    ``secondary`` lexicon, a text is padded to ``MIN_TERMS`` with its terms nearest the IDF band,
    then with those in neither lexicon. If it still has too few, the first signature is a hash of
    the exact text instead. A null text is treated as empty, and rows are deduplicated on keys and
    text. If ``docs_df`` is partitioned by a subset of the keys and the lexicon is small, only texts
    that need padding are shuffled.
    """
    term_ids_df = _collect_term_ids(docs_df, lexicon_df, keys)
    rng = random.Random(seed)
    subset_masks = [
        sum(1 << bit for bit in rng.sample(range(63), num_bits))
        for num_bits in halvings
    ]
    full_signature = when(
        size("term_ids") >= MIN_TERMS, hex_digits(xxhash64("term_ids"))
    )
    signatures = [
        full_signature.otherwise(left("sha256", lit(16))),
        *map(_signature, subset_masks),
    ]
    output_cols = (
        *keys,
        "sha256",
        size("term_ids").alias("n_terms"),
        concat_ws("-", *signatures).alias("fingerprint"),
    )
    if secondary is None:
        return term_ids_df.select(*output_cols)
    # The secondary lexicon grows with the corpus, so join it only to texts that need padding.
    short_text = when(
        size("term_ids") < MIN_TERMS, struct("text_hash", "term_ids", "text")
    )
    fingerprints_df = stored(
        term_ids_df.select(*output_cols, short_text.alias("short_text")), "fingerprints"
    )
    short_texts_df = fingerprints_df.filter("short_text IS NOT NULL").select(
        *keys, "sha256", "short_text.*"
    )
    padded_df = _pad_with_secondary_terms(short_texts_df, secondary, keys).select(
        *output_cols
    )
    return (
        fingerprints_df.filter("short_text IS NULL").drop("short_text").union(padded_df)
    )


def signature_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""
    matches = zip_with(
        split(one, "-"),
        split(other, "-"),
        lambda a, b: when(concat(a, b) != "", a == b),
    )
    return let(array_compact(matches), lambda v: size(array_remove(v, False)) / size(v))


def _compute_term_idf(docs_df: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of distinct ``texts`` containing it and its ``idf``."""
    hashed_df = docs_df.select("text", xxhash64(or_empty("text")).alias("text_hash"))
    text_counts_df = stored(hashed_df.groupBy("text_hash").count(), "copies")
    # Weight each of n duplicates by 1 / n to avoid shuffling the texts to deduplicate them.
    weighted_df = hashed_df.join(
        broadcast_if_small(text_counts_df.filter("count > 1")), "text_hash", "left"
    )
    terms_df = weighted_df.select(
        "count", explode(array_distinct(terms("text"))).alias("term")
    )
    doc_frequency = rint(F.sum(1 / coalesce("count", lit(1)))).alias("texts")
    idf = log(lit(text_counts_df.count()) / col("texts"))
    return terms_df.groupBy("term").agg(doc_frequency).withColumn("idf", idf)


def _collect_term_ids(
    docs_df: DataFrame, lexicon_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per keys and ``text``, with its hashes and sorted lexicon ``term_ids``."""
    text = or_empty("text")
    lookup_df = broadcast_if_small(
        lexicon_df.select("term", xxhash64("term").alias("term_id"))
    )
    hashed_df = docs_df.select(*keys, "text", xxhash64(text).alias("text_hash"))
    # Prepend the digest as a sentinel term, which also preserves texts with no lexicon terms.
    digest_and_terms = array_prepend(array_distinct(terms(text)), sha2(text, 256))
    collect_terms = (
        _collect_terms_by_filter
        if lookup_df.count() <= _LISTED_TERMS
        else _collect_terms_by_join
    )
    return collect_terms(hashed_df, digest_and_terms, lookup_df, keys)


def _collect_terms_by_filter(
    hashed: DataFrame, listed: Column, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter each row's terms against an inlined lexicon, so tasks hold one small row per text."""
    id_literals = (
        ", ".join(f"{term_id}L" for (term_id,) in lookup.select("term_id").collect())
        or "NULL"
    )
    filter_expr = f"filter(transform(text_terms, term -> xxhash64(term)), id -> id IN ({id_literals}))"
    terms_df = hashed.withColumn("text_terms", listed)
    terms_df = terms_df.withColumn("term_ids", array_distinct(expr(filter_expr)))
    projected_df = terms_df.select(
        *keys,
        "text_hash",
        "term_ids",
        col("text_terms")[0].alias("sha256"),
        # The text is only needed downstream if it requires padding.
        when(size("term_ids") < MIN_TERMS, col("text")).alias("text"),
    )
    # All rows in a group are identical, so this aggregation only deduplicates.
    return projected_df.groupBy(*keys, "text_hash").agg(
        F.max("sha256").alias("sha256"),
        sort_array(collect_set("term_ids")[0]).alias("term_ids"),
        F.max("text").alias("text"),
    )


def _collect_terms_by_join(
    hashed: DataFrame, listed: Column, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join terms to a lexicon of any size, at the cost of sorting one row per term to regroup."""
    terms_df = hashed.select("*", posexplode(listed).alias("term_place", "term"))
    terms_df = terms_df.withColumn("text", when(col("term_place") == 0, col("text")))
    matched_df = terms_df.join(lookup, "term", "left").filter(
        "term_place = 0 OR term_id IS NOT NULL"
    )
    return matched_df.groupBy(*keys, "text_hash").agg(
        F.max(when(col("term_place") == 0, col("term"))).alias("sha256"),
        sort_array(array_distinct(collect_list("term_id"))).alias("term_ids"),
        F.max("text").alias("text"),
    )


def _pad_with_secondary_terms(
    term_ids_df: DataFrame, secondary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pad each row's ``term_ids`` to ``MIN_TERMS``, breaking ties by the smaller term ID."""
    lookup_df = broadcast_if_small(
        secondary.select(xxhash64("term").alias("term_id"), "distance")
    )
    num_missing = greatest(MIN_TERMS - size("term_ids"), lit(0))
    all_term_ids = transform(
        terms(when(num_missing > 0, col("text"))), lambda term: xxhash64(term)
    )
    # Prepend the text hash as a sentinel ID to preserve texts with no candidate terms.
    exploded_ids = posexplode(
        array_prepend(array_except(all_term_ids, "term_ids"), col("text_hash"))
    )
    candidates_df = term_ids_df.select("*", exploded_ids.alias("term_place", "term_id"))
    sort_key = struct(coalesce(lookup_df.distance, lit(math.inf)), "term_id")
    grouped = candidates_df.join(lookup_df, "term_id", "left").groupBy(
        *keys, "text_hash", "sha256"
    )
    aggregated_df = grouped.agg(
        first("term_ids").alias("term_ids"),
        sort_array(collect_list(when(col("term_place") > 0, sort_key))).alias(
            "spare_terms"
        ),
    )
    padding_ids = F.slice("spare_terms.term_id", 1, num_missing)
    return aggregated_df.withColumn(
        "term_ids", sort_array(concat("term_ids", padding_ids))
    )


def _signature(subset: int) -> Column:
    """Compute the signature of the terms whose IDs share no set bits with the ``subset`` bitmask."""
    subset_ids = F.filter("term_ids", lambda term_id: term_id.bitwiseAND(subset) == 0)
    return let(
        subset_ids,
        lambda ids: when(size(ids) > 0, hex_digits(xxhash64(ids), 8)).otherwise(""),
    )
