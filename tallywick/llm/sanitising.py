"""Information-theoretic sanitisation (Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words identify it. A term's *disclosure* score
for a protected entity is their pointwise mutual information (PMI) in the corpus, divided by the
entity's information content: 0 if they are independent, 1 if the term only occurs with the entity.
Terms that reach one threshold are generalised, and those that reach a second are removed.

A revealing term can identify its entity in any context, so it is also redacted from texts that
contain no mention.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_union,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallywick.execution import broadcast_if_small
from tallywick.llm.expressions import (
    TERM_PATTERN,
    document_frequencies,
    extract_span_texts,
    let,
    evaluate_once,
    prefix_scan,
    make_span,
    terms,
)
from tallywick.llm.personal_data import ENTITY_TYPES, EntityType, mentions
from tallywick.llm.runtime import stored

GENERALISED, REMOVED = "generalised", "removed"

_BLOOM_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class ProtectionConfig:
    """Entity types to protect and the disclosure thresholds to apply.

    A term co-occurs with an entity if it appears anywhere in a text that mentions the entity.
    Most people are mentioned only once, so by default a single text is sufficient; a higher
    ``min_texts`` preserves rare words that co-occur by chance. ``broader`` optionally maps each
    lower-case ``term`` to a ``broader`` one. A term with no mapping, or whose broader term is also
    revealing, is generalised to ``[TERM]``.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 1
    broader: DataFrame | None = None


def annotate(
    docs: DataFrame, config: ProtectionConfig = ProtectionConfig()
) -> DataFrame:
    """Add ``spans`` and ``sanitised`` text columns, replacing existing columns of those names.

    A span has a ``start``, ``end``, ``kind`` and ``replacement``. Spans are ordered by start, then
    by the configured order of kinds. Mentions of different kinds may overlap; term spans never do.
    A null text has no spans and stays null. Duplicate rows are all counted and returned.
    """
    annotated_doc = (
        col("doc")
        .withField("spans", col("spans"))
        .withField("sanitised", _apply_replacements())
    )
    return (
        _with_redaction_spans(docs, config)
        .select(annotated_doc.alias("doc"))
        .select("doc.*")
    )


def sanitise(
    docs: DataFrame, config: ProtectionConfig = ProtectionConfig()
) -> DataFrame:
    """Replace each row's ``text`` with the sanitised text from :func:`annotate`."""
    sanitised_doc = col("doc").withField("text", _apply_replacements())
    return (
        _with_redaction_spans(docs, config)
        .select(sanitised_doc.alias("doc"))
        .select("doc.*")
    )


def compute_disclosure_scores(
    docs: DataFrame, config: ProtectionConfig = ProtectionConfig()
) -> DataFrame:
    """Return the maximum ``disclosure`` of each ``term`` that co-occurs with an entity.

    The pair must co-occur in at least ``min_texts`` distinct texts. Terms that mention masking
    already removes from every text with a mention are excluded.
    """
    return _score_terms(docs, _detect_mentions(docs, config)[1], config)


def _detect_mentions(
    docs: DataFrame, config: ProtectionConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``mentions``, and the rows that have any with a ``row`` id."""
    mentions_col = evaluate_once(mentions("text", config.kinds)).alias("mentions")
    scanned_docs = docs.select(struct("*").alias("doc"), "text").select(
        "doc", mentions_col
    )
    mention_docs = scanned_docs.filter("size(mentions) > 0")
    indexed_docs = mention_docs.withColumn("row", monotonically_increasing_id())
    return scanned_docs, stored(indexed_docs, "mentions")


def _with_redaction_spans(docs: DataFrame, config: ProtectionConfig) -> DataFrame:
    scanned_docs, mention_docs = _detect_mentions(docs, config)
    term_scores = _score_terms(docs, mention_docs, config, config.generalise_from)
    hashed_docs = scanned_docs.withColumn("digest", unhex(sha2("doc.text", 256)))
    joined = hashed_docs.join(
        _find_revealing_terms(hashed_docs, _choose_replacements(term_scores, config)),
        "digest",
        "left",
    )

    def to_mask_span(mention: Column) -> Column:
        label = format_string("[%s]", upper(mention.kind))
        return mention.dropFields("entity").withField("replacement", label)

    term_spans = when(
        isnotnull("hits"), _locate_term_spans(_mask_mentions(), col("hits"))
    ).otherwise(array())
    all_spans = concat(transform("mentions", to_mask_span), term_spans)
    spans = transform(sort_array(all_spans), lambda span: span.dropFields("precedence"))
    return joined.select("doc", spans.alias("spans"))


def _find_revealing_terms(hashed_docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Collect the revealing terms for each text ``digest``, sorted by term index (``place``)."""
    masked_texts = hashed_docs.select("digest", _mask_mentions().alias("text"))
    exploded_terms = posexplode(regexp_extract_all("text", lit(TERM_PATTERN), 0)).alias(
        "place", "value"
    )
    words = masked_texts.select("digest", exploded_terms).withColumn(
        "term", lower("value")
    )
    matches = _apply_bloom_filter(words, replacements).join(replacements, "term")
    hit = struct("place", length("value").alias("length"), "kind", "replacement")
    hits = matches.groupBy("digest").agg(sort_array(collect_set(hit)).alias("hits"))
    return stored(hits, "hits")


def _apply_bloom_filter(words: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Prefilter ``words`` by ``term`` with a fixed-size Bloom filter of ``target_terms``.

    All matches are retained, along with a few false positives. The set of target terms grows with
    the corpus, so joining against it directly would shuffle every word.
    """
    bucket = pmod(xxhash64("term"), _BLOOM_FILTER_SIZE)
    bitmask = expr(
        " | ".join(
            f"(1L << int((xxhash64(term) >> {shift}) & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = target_terms.groupBy(bucket.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    probed = words.withColumn("cell", bucket).join(broadcast(bloom_filter), "cell")
    return probed.filter(col("bits").bitwiseAND(bitmask) == bitmask).drop(
        "cell", "bits"
    )


def _locate_term_spans(text: Column, hits: Column) -> Column:
    """Convert a text's sorted ``hits`` to character spans."""

    def compute_offset_deltas(chunks: Column) -> Column:
        def compute_offset_delta(hit: Column, i: Column) -> Column:
            consumed = when(i == 0, 0).otherwise(hits[i - 1].place + 1)
            return length(
                array_join(F.slice(chunks, consumed + 1, hit.place + 1 - consumed), "")
            )

        return transform(hits, compute_offset_delta)

    def to_span(hit: Column, end: Column) -> Column:
        return struct(
            (end - hit.length).alias("start"),
            lit(0).alias("precedence"),
            end.alias("end"),
            hit.kind.alias("kind"),
            hit.replacement.alias("replacement"),
        )

    # Each chunk is a term plus all the text between it and the previous term.
    chunks = regexp_extract_all(text, lit(rf"(?s)\G.*?{TERM_PATTERN}"), 0)
    return zip_with(hits, prefix_scan(let(chunks, compute_offset_deltas)), to_span)


def _score_terms(
    docs: DataFrame,
    mention_docs: DataFrame,
    config: ProtectionConfig,
    min_score: float | None = None,
) -> DataFrame:
    """Return the maximum ``disclosure`` per ``term``, dropping any below ``min_score`` if set."""
    information_content = log(lit(docs.count()) / col("entity_docs"))

    def compute_disclosure(joint_count: Column) -> Column:
        return try_divide(
            information_content + log(joint_count / col("docs")), information_content
        )

    pairs = _terms_by_row(docs, mention_docs).join(
        broadcast_if_small(_entities_by_row(mention_docs)), "row"
    )
    if min_score is not None:
        # A pair's count cannot exceed the smaller of its two document frequencies, which gives an
        # exact upper bound on its score for pruning.
        pairs = pairs.filter(
            compute_disclosure(least("docs", "entity_docs")) >= min_score
        )
    pair_scores = pairs.groupBy("row_set", "entity_docs", "term", "docs").agg(
        compute_disclosure(count("*")).alias("share"),
        count_distinct("text_hash").alias("texts"),
    )
    if config.min_texts > 1:
        pair_scores = pair_scores.filter(col("texts") >= config.min_texts)
    max_scores = pair_scores.groupBy("term").agg(F.max("share").alias("disclosure"))
    return (
        max_scores
        if min_score is None
        else max_scores.filter(col("disclosure") >= min_score)
    )


def _terms_by_row(docs: DataFrame, mention_docs: DataFrame) -> DataFrame:
    """Return each ``row`` and ``term`` with its ``text_hash`` and document frequency (``docs``)."""
    gaps = _uncovered_segments(col("doc.text"), col("mentions"))
    unmasked_terms = terms(array_join(gaps["text"], " "))
    row_terms = mention_docs.select(
        "row",
        xxhash64("doc.text").alias("text_hash"),
        array_distinct(terms("doc.text")).alias("written"),
        array_distinct(unmasked_terms).alias("unmasked"),
    )
    row_terms = stored(row_terms, "terms")
    # Masking can leave a word fragment, which counts as an additional term of its text.
    fragments = row_terms.select(
        explode(array_except("unmasked", "written")).alias("term")
    )
    frequencies = (
        row_terms.select(explode("unmasked").alias("term"))
        .distinct()
        .join(fragments.groupBy("term").count(), "term", "left")
        .join(document_frequencies(docs), "term", "left")
        .select("term", (zeroifnull("docs") + zeroifnull("count")).alias("docs"))
    )
    exploded_terms = explode(array_union("written", "unmasked")).alias("term")
    return row_terms.select("row", "text_hash", exploded_terms).join(
        broadcast_if_small(frequencies), "term"
    )


def _entities_by_row(mention_docs: DataFrame) -> DataFrame:
    """Return the entities of each ``row``, as a document frequency and a ``row_set`` hash.

    Entities that occur in the same set of rows have identical scores and are deduplicated. This
    avoids pairing every address in a directory with every name in it.
    """
    row_entities = mention_docs.select(
        "row", explode(array_distinct("mentions.entity")).alias("entity")
    )
    entity_stats = row_entities.groupBy("entity").agg(
        count("*").alias("entity_docs"), bit_xor(xxhash64("row")).alias("row_set")
    )
    return (
        row_entities.join(stored(entity_stats, "entities"), "entity")
        .drop("entity")
        .distinct()
    )


def _choose_replacements(term_scores: DataFrame, config: ProtectionConfig) -> DataFrame:
    """Return the redaction ``kind`` and ``replacement`` for each revealing ``term``."""
    revealing_terms = stored(term_scores, "risky")
    generalisation = lit("[TERM]")
    if config.broader is not None:
        unsafe_terms = revealing_terms.select(col("term").alias("broader"))
        safe_mappings = config.broader.join(
            unsafe_terms, "broader", "left_anti"
        ).groupBy("term")
        revealing_terms = revealing_terms.join(
            safe_mappings.agg(F.min("broader").alias("broader")), "term", "left"
        )
        generalisation = coalesce("broader", generalisation)
    should_remove = col("disclosure") >= config.remove_from
    return revealing_terms.select(
        "term",
        when(should_remove, REMOVED).otherwise(GENERALISED).alias("kind"),
        when(should_remove, "").otherwise(generalisation).alias("replacement"),
    )


def _uncovered_segments(text: Column, spans: Column) -> Column:
    """Return the ``offset`` and ``text`` of the gap before each span and after the last one."""
    gap_starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
    gap_ends = array_append(spans["start"], length(text))
    return let(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: make_span(start, greatest(start, end)),
        ),
        lambda gaps: zip_with(
            gaps,
            extract_span_texts(text, gaps),
            lambda gap, gap_text: struct(
                gap.start.alias("offset"), gap_text.alias("text")
            ),
        ),
    )


def _mask_mentions() -> Column:
    """Replace every character of each mention with a space, preserving offsets."""

    def append_mask(gap: Column, span: Column) -> Column:
        mask_length = span.end - gap.offset - length(gap.text)
        return concat_ws("", gap.text, repeat(lit(" "), mask_length))

    text, spans = col("doc.text"), col("mentions")
    masked_text = array_join(
        zip_with(_uncovered_segments(text, spans), spans, append_mask), ""
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def _apply_replacements() -> Column:
    def append_replacement(gap: Column, span: Column) -> Column:
        return concat_ws("", gap.text, when(span.end > gap.offset, span.replacement))

    text, spans = col("doc.text"), col("spans")
    sanitised_text = array_join(
        zip_with(_uncovered_segments(text, spans), spans, append_replacement), ""
    )
    return when(size(spans) > 0, sanitised_text).otherwise(text)
