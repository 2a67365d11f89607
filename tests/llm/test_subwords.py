"""Test n-best segmentation against a reference n-best Viterbi search, and lossless round trips."""

from __future__ import annotations

import os
import random
import struct
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallywick.llm import queries, subwords
from tallywick.llm.lattice import SCORE_SCALE, PieceVocabulary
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

MODEL = queries.PIECE_MODEL


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], MODEL).read_bytes()


def compute_best_scores(
    text: str, n: int, piece_ids: dict[str, int], scores
) -> list[int]:
    text = "▁" + text.replace(" ", "▁")
    best_scores = [[0]]
    for end, character in enumerate(text, 1):
        edges = [
            (s, scores[piece_ids[text[s:end]]])
            for s in range(end)[-20:]
            if text[s:end] in piece_ids
        ]
        if character not in piece_ids:
            edges.append(
                (
                    end - 1,
                    sum(scores[piece_ids[f"<0x{b:02X}>"]] for b in character.encode()),
                )
            )
        best_scores.append(
            sorted(
                (
                    prefix_score + s
                    for start, s in edges
                    for prefix_score in best_scores[start]
                )
            )[::-1][:n]
        )
    return best_scores[-1]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return a SentencePiece unigram model protobuf with the given piece scores and byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{b:02X}>", 0, byte_type) for b in range(256)),
    ]
    pieces += [
        encode_piece(piece, score, normal_type) for piece, score in scores.items()
    ]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    return b"".join(
        [*pieces, encode_field(2, unigram_with_fallback), encode_field(3, keep_spaces)]
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    ngrams = [
        "".join(letters) for n in range(4) for letters in product("abé", repeat=n)
    ]
    pieces = [piece for ngram in ngrams for piece in (ngram, f"▁{ngram}") if piece]
    (tmp_path / "model").write_bytes(
        build_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    )
    processor = SentencePieceProcessor(model_file=f"{tmp_path}/model")
    texts = ["".join(rng.choices("aabbé ", k=length)) for length in range(1, 40)]
    encoded_df = subwords.encode(documents(spark, texts), f"{tmp_path}/model", 8)
    rows = sorted(
        subwords.segmentations(encoded_df).collect(), key=lambda row: row["rank"]
    )

    def score_paths(paths: list) -> list[float]:
        return [sum(processor.get_score(ids)) for ids in paths]

    for text in texts:
        actual_paths = [row.ids for row in rows if row.text == text]
        assert processor.decode(actual_paths) == [text] * len(actual_paths)
        assert score_paths(actual_paths) == pytest.approx(
            score_paths(processor.nbest_encode_as_ids(text, 8))
        )


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_segmentations_are_top_scoring_and_distinct(spark, model, n_best):
    texts = [
        "a",
        "\n",
        "unbelievable",
        "é😀𝔘 漢字",
        "a" * 70,
        " " * 40,
        "in in in in",
        "x\r\n\ty",
    ]
    texts += [
        generate_text(seed, 30, lang)
        for seed in range(3)
        for lang in ("north", "south", "east")
    ]
    processor = SentencePieceProcessor(model_proto=model)
    scores = PieceVocabulary(model).scores
    piece_ids = {processor.id_to_piece(i): i for i in range(3, len(processor))}
    rows_by_text = defaultdict(list)
    segmentations_df = subwords.segmentations(
        subwords.encode(documents(spark, texts), MODEL, n_best)
    )
    for row in sorted(segmentations_df.collect(), key=lambda row: row["rank"]):
        assert (
            processor.decode(row.ids) == row.text
            and scores[row.ids].sum() == row.score * SCORE_SCALE
        )
        rows_by_text[row.text].append(row)
    for text in texts:
        assert [
            row.score * SCORE_SCALE for row in rows_by_text[text]
        ] == compute_best_scores(text, n_best, piece_ids, scores)
        assert len({tuple(row.ids) for row in rows_by_text[text]}) == len(
            rows_by_text[text]
        )


def test_all_segmentations_of_edge_case_texts_round_trip(spark):
    docs_df = add_extra_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "score", "rank", "decoded"
    )
    encoded_df = subwords.encode(docs_df.coalesce(2), MODEL)
    rows = subwords.decode(subwords.segmentations(encoded_df), MODEL).collect()
    assert {row.doc_id for row in rows} == set(range(len(EDGE_CASE_TEXTS)))
    assert all(
        row.decoded == (row.text or "") and min(row.ids, default=3) > 2 for row in rows
    )
    assert [(row.ids, row.score) for row in rows if not row.text] == [([], 0.0)] * 2


def test_encoding_is_independent_of_batching(spark):
    docs_df = documents(
        spark, [generate_text(1), None, generate_text(2), generate_text(1)]
    )
    partitioned_df, coalesced_df = (
        subwords.encode(df, MODEL) for df in (docs_df, docs_df.coalesce(1))
    )
    assert sorted(partitioned_df.collect()) == sorted(coalesced_df.collect())


def test_decode_skips_special_and_invalid_ids(spark, model):
    word_id = SentencePieceProcessor(model_proto=model).piece_to_id("▁word")
    rows = enumerate([None, [], [1, word_id, None, -5, 10**6, 2], [3 + 0xC3]])
    decoded_df = subwords.decode(
        make_df(spark, rows, "doc_id long, ids array<int>").coalesce(1), MODEL
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [None, "", "word", "\ufffd"]


def test_sample_corpus_round_trips_through_sentencepiece(spark, sample_dir, model):
    rows = sorted(queries.piece_segmentations(spark, sample_dir).collect())
    texts = [
        row["text"] for row in sorted(sample(sample_dir), key=lambda row: row["doc_id"])
    ]
    assert (
        SentencePieceProcessor(model_proto=model).decode([row.ids for row in rows])
        == texts
    )
    assert all(row.round_trip for row in rows)


def test_handles_empty_input(spark):
    assert (
        subwords.decode(subwords.encode(documents(spark, []), MODEL), MODEL).collect()
        == []
    )
