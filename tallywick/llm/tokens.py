"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallywick.llm.expressions import or_empty
from tallywick.llm.runtime import chunk_by_size, broadcast_tokenizer_file

ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_CHUNK_BYTES = 2**21
_MAX_CACHED_WORDS = 500_000
# In scripts without spaces a "word" is a whole paragraph, too large and too rare to be worth caching.
_MAX_CACHED_WORD_CHARS = 40
# Latin letters never combine with each other, so each can be normalised independently of context.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it every ``max_length`` ids.

    Each output row has the ``piece`` index within its document, its token offset (``start``), its
    ``length`` and its ``ids`` packed as little-endian unsigned 32-bit integers. A null or empty
    text yields only ``eos_id``. Duplicate rows each produce their own pieces.

    ``by_word`` tokenizes each distinct word once per task, which is several times faster. It is
    only correct for tokenizers that drop whitespace and treat each run of letters as a word.
    """
    tokenizer_broadcast = broadcast_tokenizer_file(docs.sparkSession, tokenizer_file)
    eos_bytes = _pack_ids([eos_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _make_cached_word_encoder(tokenizer)
            if by_word
            else partial(_encode, tokenizer)
        )
        for batch in batches:
            for chunk in chunk_by_size(
                batch, pc.binary_length(batch["text"]), _CHUNK_BYTES
            ):
                yield _pieces(
                    chunk["doc_id"],
                    [ids + eos_bytes for ids in encode(chunk["text"])],
                    max_length,
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", or_empty("text").alias("text")).mapInArrow(
        tokenize_batches, output_schema
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return [_pack_ids(encoding.ids) for encoding in encodings]


def _make_cached_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder like :func:`_encode` that keeps the ids of short words in an LRU cache.

    A tokenizer spends most of its time tracking offsets during normalisation and pre-tokenization.
    A run of Latin letters is already a single word, so it is split from any trailing punctuation,
    normalised with a translation table and passed directly to the model.
    """
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenized = {
        c: tokenizer.pre_tokenizer.pre_tokenize_str(normalise(c))
        for c in _LATIN_LETTERS
    }
    letter_map = {
        letter: parts[0][0]
        for letter, parts in pre_tokenized.items()
        if len(parts) == 1
    }
    translation_table = str.maketrans(letter_map)
    tokenize = tokenizer.model.tokenize

    @lru_cache(_MAX_CACHED_WORDS)
    def encode_latin_word(word: str) -> bytes:
        return (
            _pack_ids(
                [token.id for token in tokenize(word.translate(translation_table))]
            )
            if word
            else b""
        )

    @lru_cache(_MAX_CACHED_WORDS)
    def encode_any_word(word: str) -> bytes:
        return _pack_ids(tokenizer.encode(word, add_special_tokens=False).ids)

    def encode_words(
        words: pa.Array, encode_cached: Callable[[str], bytes]
    ) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        encode_uncached = encode_cached.__wrapped__
        ids = [
            (
                encode_uncached(word)
                if len(word) > _MAX_CACHED_WORD_CHARS
                else encode_cached(word)
            )
            for word in distinct_words
        ]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def encode(texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        suffixes = pc.utf8_ltrim(words, "".join(letter_map))
        is_latin_word = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
        stems = pc.if_else(is_latin_word, pc.ascii_rtrim(words, string.punctuation), "")
        if letter_map["A"] == letter_map["a"]:
            stems = pc.ascii_lower(stems)
        parts = encode_words(stems, encode_latin_word), encode_words(
            pc.if_else(is_latin_word, suffixes, words), encode_any_word
        )
        ids = pc.binary_join_element_wise(*parts, b"").take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    return encode


def _pieces(doc_ids: pa.Array, encoded: list[bytes], max_length: int) -> pa.RecordBatch:
    row_indices, pieces = [], []
    for row_index, ids in enumerate(encoded):
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_length)):
            piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
            row_indices.append(row_index)
            pieces.append((piece_index, start, len(piece_ids) // ID_BYTES, piece_ids))
    batch = pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
    return batch.add_column(0, "doc_id", doc_ids.take(row_indices))
