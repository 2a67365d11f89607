"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from tallywick.llm.components import connected_components
from tallywick.llm.pivots import find_hamming_pairs
from tallywick.llm.runtime import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BLOCK_BYTES = 2**16
_WHITESPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting repeats.
    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than one
    shingle is treated as a single shingle; a null text or one with no words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        bit_counts = np.zeros(64, np.int32)
        num_shingles = 0
        for shingles in _shingle_blocks(text, shingle_size):
            digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
            bits = np.unpackbits(
                np.fromiter(digests, np.uint64).view(np.uint8)
            ).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
            num_shingles += len(bits)
        return np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0]

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [compute_fingerprint(text.as_py() or b"") for text in encoded], pa.int64()
        )

    return simhash(text)


def near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component, and is
    null only if all of its ids are null. Fingerprints are deduplicated before the search, so exact
    duplicates do not add to its cost.
    """
    fingerprints = stored(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("fingerprint")),
        "prints",
    )
    clusters = _cluster_fingerprints(fingerprints, F.min("doc_id"), max_distance)
    component_ids = clusters.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(
        clusters.join(stored(component_ids, "components"), "root"), "labels"
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one unmodified row from each component of :func:`near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text; if both id and text are equal, an arbitrary row is kept.
    """
    dedup_keys = {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    hash_cols = [column.alias(name) for name, column in dedup_keys.items()]
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", *hash_cols).alias("rank")
    fingerprints = docs.select(
        rank, fingerprint("text", shingle_size).alias("fingerprint")
    )
    clusters = _cluster_fingerprints(fingerprints, F.min("rank"), max_distance)
    representatives = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    # dropDuplicates and the join use the same plain key columns, so texts are shuffled only once.
    distinct_docs = docs.select(*hash_cols, struct("*").alias("doc")).dropDuplicates(
        list(dedup_keys)
    )
    return distinct_docs.join(representatives, list(dedup_keys), "left_semi").select(
        "doc.*"
    )


def _shingle_blocks(
    text: bytes, shingle_size: int
) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield a text's shingles in blocks, since split words use far more memory than raw bytes."""
    words, start, is_too_short = [], 0, True
    while start < len(text):
        whitespace_match = _WHITESPACE.search(text, start + _BLOCK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= shingle_size:
            yield zip(*(islice(words, i, None) for i in range(shingle_size)))
            words, is_too_short = words[len(words) - shingle_size + 1 :], False
    if words and is_too_short:
        yield iter([tuple(words)])


def _cluster_fingerprints(
    fingerprints: DataFrame, first_doc_agg: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and component ``root``."""
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(first_doc_agg.alias("first")), "classes"
    )
    roots = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return stored(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
