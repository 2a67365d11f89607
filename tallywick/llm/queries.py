"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    md5,
    octet_length,
    sha2,
    size,
    transform,
)

from tallywick.execution import make_scratch_path
from tallywick.llm import (
    language,
    packing,
    quality,
    sanitising,
    sharding,
    simhash,
    subwords,
    tokens,
    urls,
)
from tallywick.llm.expressions import hex_digits, or_empty
from tallywick.llm.personal_data import ENTITY_TYPES

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SHARDS = 64
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    docs_df = table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = language.add_language_predictions(
        docs_df, language.fit(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    encoded_df = subwords.encode(
        table(spark, data_dir).select("doc_id", "text"), PIECE_MODEL
    )
    hashed_df = encoded_df.withColumn("text", md5(or_empty("text")))
    return subwords.decode(hashed_df, PIECE_MODEL).select(
        "doc_id",
        size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        (md5("decoded") == col("text")).alias("round_trip"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by its words if no rule matches."""
    classified_df = urls.filter_urls(table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", "host_words"
    )


def token_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that each fit one sequence, with ``ids`` and ``ids_crc32``."""
    pieces_df = tokens.tokenize_into_pieces(
        docs_df, WORD_TOKENIZER, packing.CAPACITY, EOS_TOKEN_ID, by_word=True
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return packing.pack(token_pieces(table(spark, data_dir)).drop("ids"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate cluster."""
    components_df = simhash.near_duplicates(table(spark, data_dir))
    return components_df.withColumn("fingerprint", hex_digits(col("fingerprint")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return one row per document read back from the files."""
    path = make_scratch_path(spark, "shards")
    return sharding.write_shards(table(spark, data_dir), path, range(SHARDS)).select(
        "doc_id",
        "shard",
        "slot",
        octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        crc32(or_empty("text")).alias("text_crc32"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII mention counts by entity type, and all spans to sanitise."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    type_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return sanitising.annotate(table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in type_names
        ),
        sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        sha2(or_empty("sanitised"), 256).alias("sanitised_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its result under the base and current policies."""
    metrics_df = quality.write_quality_metrics(
        table(spark, data_dir), make_scratch_path(spark, "quality-ledger")
    )
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failure_bits"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule, and those that disabling it would recover."""
    return quality.ablations(quality.build_quality_metrics(table(spark, data_dir)))
