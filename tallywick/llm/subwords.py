"""SentencePiece n-best encoding and decoding.

Texts are not normalised apart from the standard leading space, so they round-trip exactly. For a
BPE vocabulary, the best path is a valid segmentation but may differ from the one its merges give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallywick.llm.lattice import NO_ALTERNATIVE, SCORE_SCALE, Lattice, PieceVocabulary
from tallywick.llm.runtime import chunk_by_size, broadcast_tokenizer_file

N_BEST = 4

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {"ids": _IDS_TYPE, "score": pa.float64(), "alternatives": _ALTERNATIVES_TYPE}
)
_CHUNK_BYTES = 2**21


def encode(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Add up to ``n_best`` top-scoring segmentations of each row's full ``text``.

    ``ids`` and ``score`` (a log probability) describe the best segmentation. The others differ from
    it in only a few words, so ``alternatives`` lists them in rank order, each as a ``score`` and
    the ``edits`` that replace the ids in ``[start, end)``. Existing columns with these names are
    replaced. Ties are broken in favour of the longer last piece. A null or empty text has no ids,
    a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    model = broadcast_tokenizer_file(docs.sparkSession, model_file)
    input_df = docs.drop(*_ENCODED_SCHEMA.names)
    schema = StructType([*input_df.schema, *from_arrow_schema(_ENCODED_SCHEMA)])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = None
        for batch in batches:
            vocab = vocab or PieceVocabulary(model.value)
            text_sizes = pc.binary_length(batch["row"].field("text"))
            for chunk in chunk_by_size(batch["row"], text_sizes, _CHUNK_BYTES):
                columns = [
                    *chunk.flatten(),
                    *_encode(vocab, chunk.field("text"), n_best),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return input_df.select(struct("*").alias("row")).mapInArrow(encode_batches, schema)


def segmentations(encoded: DataFrame) -> DataFrame:
    """Explode :func:`encode` output into one row per segmentation.

    Each row has a 1-based ``rank`` and the full ``ids`` of that segmentation.
    """

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.end + 1, size(ids))
        return concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    alternative = get("alternatives", col("rank") - 2)
    ranked = encoded.withColumn(
        "rank", explode(sequence(lit(1), size("alternatives") + 1))
    )
    expanded_cols = {
        "ids": coalesce(
            aggregate(reverse(alternative.edits), col("ids"), apply_edit), "ids"
        ),
        "score": coalesce(alternative.score, "score"),
    }
    return ranked.withColumns(expanded_cols).drop("alternatives")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, which is null if ``ids`` is null.

    Control ids, null ids and out-of-vocabulary ids are skipped. Bytes that are not valid UTF-8 are
    replaced with U+FFFD.
    """
    model = broadcast_tokenizer_file(encoded.sparkSession, model_file)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = None
        for batch in batches:
            surfaces = surfaces or PieceVocabulary(model.value).surfaces
            for ids in chunk_by_size(
                batch, pc.list_value_length(batch), _CHUNK_BYTES // 4
            ):
                yield _decode(surfaces, ids)

    return encoded.withColumn("decoded", decode_batches("ids"))


def _encode(vocab: PieceVocabulary, texts: pa.Array, n_best: int) -> list[pa.Array]:
    prefixed_texts = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    # Append a sentinel space, outside any text, so the lattice is never empty.
    data = np.frombuffer(b"".join([*prefixed_texts, b" "]), np.uint8)
    text_starts = np.cumsum([0, *map(len, prefixed_texts)])

    # Every path has a boundary between two bytes that are never adjacent within a piece. Splitting
    # there gives roughly word-sized segments, and each distinct one needs its lattice only once.
    is_boundary = np.concatenate([[True], ~vocab.joined[data[:-1], data[1:]], [True]])
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    dict_encoded = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lattice = Lattice(vocab, dict_encoded.dictionary)
    segments = dict_encoded.indices.to_numpy()

    paths = lattice.paths.take(dict_encoded.indices)
    first_segments = np.searchsorted(offsets, text_starts)
    ids = paths.values.to_numpy()
    id_offsets = paths.offsets.to_numpy()
    scores = np.diff(np.append(0, np.cumsum(lattice.scores[segments]))[first_segments])
    alternatives = [
        _find_alternatives(
            lattice,
            segments[start:end],
            ids,
            id_offsets[start : end + 1],
            score,
            n_best,
        )
        for start, end, score in zip(
            first_segments[:-1], first_segments[1:], scores.tolist()
        )
    ]
    best_ids = pa.ListArray.from_arrays(id_offsets[first_segments], paths.values)
    return [
        best_ids,
        pa.array(scores / SCORE_SCALE),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
    ]


def _find_alternatives(
    lattice: Lattice,
    segments: np.ndarray,
    ids: np.ndarray,
    id_offsets: np.ndarray,
    best_score: int,
    n_best: int,
) -> list[tuple]:
    """Return one text's next-best segmentations as ``(score, edits)`` tuples.

    ``id_offsets`` delimits each segment's best path within ``ids``.
    """
    # Only the n_best - 1 segments with the least slack can vary within the top n_best paths, since
    # changing any one of them already yields a path at least as good as any change elsewhere.
    slack = lattice.slack[segments]
    candidates = np.sort(np.argsort(slack, kind="stable")[: n_best - 1])
    candidates = candidates[slack[candidates] < NO_ALTERNATIVE]
    if not len(candidates):
        return []
    id_ranges = list(
        zip(id_offsets[candidates].tolist(), id_offsets[candidates + 1].tolist())
    )
    base_offset, alternatives = id_offsets.item(0), []
    for loss, paths in islice(lattice.search(segments[candidates].tolist()), 1, n_best):
        edits = [
            (start - base_offset, end - base_offset, path)
            for (start, end), path in zip(id_ranges, paths)
            if path != ids[start:end].tolist()
        ]
        alternatives.append(((best_score - loss) / SCORE_SCALE, edits))
    return alternatives


def _decode(surfaces: pa.Array, ids: pa.Array) -> pa.Array:
    flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
    pieces = surfaces.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
    )
    offsets = np.append(
        0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
    )
    piece_lists = pa.ListArray.from_arrays(
        offsets, pc.fill_null(pieces, b""), mask=ids.is_null()
    )
    raw_texts = pc.binary_join(piece_lists, b"").to_pylist()
    texts = [
        text and text.removeprefix(b" ").decode(errors="replace") for text in raw_texts
    ]
    return pa.array(texts, pa.string())
