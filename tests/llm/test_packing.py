"""Tests comparing token pieces with direct tokenizer output, and packing with best-fit decreasing."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tallywick.llm import packing, queries, tokens
from tallywick.llm.runtime import stored
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_extra_columns,
    documents,
    make_df,
    generate_text,
    sample,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

PIECES_DDL = "doc_id long, piece int, length long"


def get_file_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_ids = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids),
                )
            )
    return pieces


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def assert_well_packed(rows: list, capacity: int) -> None:
    sequence_lengths: dict[int, int] = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    assert len(sequence_lengths) <= 1.01 * count_best_fit_bins(
        [row.length for row in rows], capacity
    )


@pytest.mark.parametrize(
    "file, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_tokenizer_output(spark, file, by_word):
    unicode_rows = [
        (30, f"A{c}b. {c}'s {c}\u0301! {c}{c}#'t") for c in map(chr, range(0x400))
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *unicode_rows,
        (None, "a " * 99),
        (20, "a " * 100),
        (20, "a " * 100),
    ]
    docs_df = add_extra_columns(
        make_df(spark, rows, "doc_id long, text string"), "ids", "length"
    )
    actual = tokens.tokenize_into_pieces(docs_df, file, 100, 1, by_word).collect()
    assert_rows_equal(
        [(*row[:4], bytes(row.ids)) for row in actual], get_file_pieces(rows, file, 100)
    )


def test_tokenizes_and_packs_sample_corpus(spark, sample_dir):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    docs = [(row["doc_id"], row["text"]) for row in sample(sample_dir)]
    expected = get_file_pieces(docs, queries.WORD_TOKENIZER, 4096)
    assert_rows_equal(
        [row[:5] for row in rows], [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    assert_well_packed(rows, 4096)


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 1000,
        [100] * 5,
        [51, 49] * 20,
        random.Random(0).choices(range(20, 55), k=600),
    ],
    ids=["tiny", "full", "halves", "thirds"],
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, lengths):
    pieces_df = make_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES_DDL
    )
    rows = packing.pack(pieces_df, 100).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert_well_packed(rows, 100)


def test_longer_piece_takes_priority_regardless_of_input_order(spark):
    rows = [(0, 0, 7), (1, 0, 6), (2, 0, 2), (3, 0, 3)]
    for input_rows in (rows, rows[::-1]):
        packed_df = packing.pack(make_df(spark, input_rows, PIECES_DDL), 10)
        assert_rows_equal(
            packed_df.drop("piece", "length"),
            [(0, 0, 0), (3, 0, 7), (1, 1, 0), (2, 1, 6)],
        )


def test_tiny_piece_with_large_gaps_does_not_cause_row_explosion(spark, monkeypatch):
    row_counts = []

    def store_and_count(df, name):
        stored_df = stored(df, name)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(packing, "stored", store_and_count)
    pieces_df = make_df(
        spark, [(i, 0, 2049 if i else 1) for i in range(100)], PIECES_DDL
    )
    assert_well_packed(packing.pack(pieces_df).collect(), 4096)
    assert max(row_counts) == 100


def test_handles_nulls_duplicates_and_invalid_lengths(spark):
    rows = [(None, None, 4), (1, 0, 3), (1, 0, 3), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    packed_df = packing.pack(
        add_extra_columns(make_df(spark, rows, PIECES_DDL), "offset", "row", "size"), 10
    )
    expected = [
        (None, 0, 0),
        (1, 0, 4),
        (1, 0, 7),
        *((i, None, None) for i in (2, 3, 4)),
    ]
    assert_rows_equal(
        packed_df.filter("row = 'extra'").select("doc_id", "sequence_id", "offset"),
        expected,
    )


def test_assembled_sequences_contain_pieces_at_their_offsets(spark):
    docs_df = documents(
        spark, [generate_text(num_words, num_words) for num_words in (3, 9, 20, 40)]
    )
    packed_df = packing.pack(
        tokens.tokenize_into_pieces(docs_df, queries.WORD_TOKENIZER, 64, 1), 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert len(sequence.ids) == 4 * sequence.length


def test_handles_empty_input(spark):
    assert packing.pack(queries.token_pieces(documents(spark, []))).collect() == []
