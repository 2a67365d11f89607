"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of its frequent words. A text is compressed
with every dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    md5,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallywick.llm.expressions import terms

UNDETERMINED = "und"
SAMPLE_DOCS = 2000
DICTIONARY_WORDS = 4000
MAX_LANGUAGES = 512
MIN_MARGIN = 0.005
HALF_CONFIDENCE_MARGIN = 0.02

_PREDICTION_TYPE = pa.struct(
    dict(
        lang_pred=pa.string(),
        score=pa.float64(),
        margin=pa.float64(),
        rejected=pa.bool_(),
    )
)
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# Compress in blocks: a long text mostly matches its own earlier content, which shrinks the margin.
_BLOCK_BYTES = 8192
# Zstandard stores a block raw unless it compresses enough, so unpadded short texts would all tie.
_PADDING = bytes(64)


def fit(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    dictionary_words: int = DICTIONARY_WORDS,
) -> dict[str, bytes]:
    """Train a dictionary for each ``lang`` from the columns ``doc_id``, ``text`` and ``lang``.

    Samples at most ``sample_docs`` distinct texts per language, using a hash of ``doc_id``. Rows
    with a null label or no words are ignored. A word that is more than twice as frequent in another
    language is assumed to be a quotation and excluded.
    """
    words_df = _sample_labelled_docs(labelled_df, sample_docs).select(
        "lang", explode(array_distinct(terms("text"))).alias("word")
    )
    lang_window = Window.partitionBy("lang")
    word_window = Window.partitionBy("word")
    top_words_df = (
        words_df.groupBy("lang", "word")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(lang_window))
        .withColumn("highest", F.max("share").over(word_window))
        .where("2 * share >= highest AND length(word) <= 40")
        .withColumn(
            "rank", F.row_number().over(lang_window.orderBy(desc("count"), md5("word")))
        )
        .where(col("rank") <= dictionary_words)
    )
    words_by_lang: dict[str, list[str]] = {}
    # Put the most frequent words last, where match offsets are cheapest to encode.
    for lang, _, word in sorted(
        top_words_df.select("lang", -col("rank"), "word").collect()
    ):
        words_by_lang.setdefault(lang, []).append(word)
    return {
        lang: _normalize_text(" ".join(words)).rjust(8)
        for lang, words in words_by_lang.items()
    }


def predict_language(
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return the language prediction for the full text as a struct.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``margin`` is the relative size reduction over the runner-up, or 1 if there is only one language.
    ``score`` increases with the margin from 0 to 1, and ``rejected`` is true when the margin is
    below ``min_margin``. If the text is null or has no letters, or ``dictionaries`` is empty, the
    prediction is ``und``, rejected, with zero score and margin.
    """
    languages = sorted(dictionaries)

    def classify(text: str | None, compressors: list) -> tuple[str, float, float, bool]:
        if not (text and languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, 0.0, True
        normalized = _normalize_text(text)
        sizes = np.zeros(len(languages))
        for start in range(0, len(normalized), _BLOCK_BYTES):
            block = normalized[start : start + _BLOCK_BYTES] + _PADDING
            sizes += [len(compressor.compress(block)) for compressor in compressors]
        best, runner_up, *_ = *sorted(sizes.tolist()), np.inf
        margin = 1 - best / runner_up
        score = 1 - 0.5 ** (margin / HALF_CONFIDENCE_MARGIN)
        return languages[sizes.argmin()], score, margin, margin < min_margin

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(dictionaries[lang]) for lang in languages]
        for texts in batches:
            yield pa.array(
                [classify(text.as_py(), compressors) for text in texts],
                _PREDICTION_TYPE,
            )

    return predict(text)


def add_language_predictions(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add the fields of :func:`predict_language` as columns, overwriting any of the same name."""
    prediction = predict_language("text", dictionaries, min_margin)
    return docs_df.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def filter_identified(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the rows that :func:`predict_language` does not reject, unchanged."""
    return docs_df.where(
        ~predict_language("text", dictionaries, min_margin)["rejected"]
    )


def _sample_labelled_docs(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    docs_df = labelled_df.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    lang_counts = docs_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    # Downsample during the scan to avoid sorting all rows of a large language in a single task.
    sampled_df = (
        docs_df.join(
            broadcast(docs_df.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .where(pmod(xxhash64("doc_id"), "count") < sample_size)
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    )
    return sampled_df.withColumn("place", row_number).where(col("place") <= sample_size)


def _normalize_text(text: str) -> bytes:
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use lazy matching: the fast levels take the first match, which often costs more than it saves.
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
