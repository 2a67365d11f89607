"""Tests for chat branch selection and lossless transcript round trips. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tallywick.llm import chat
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, add_extra_columns, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

MESSAGES_DDL = "conv_id long, message_id long, parent_id int, role string, text string, score double"
TURNS_DDL = "conv_id long, turn long, role string, text string"


def parse_transcripts(transcripts_df) -> dict:
    text_col = col("text")
    turns_col = chat.DEFAULT_TEMPLATE.read_turns(text_col)
    parsed_df = transcripts_df.select(
        "conv_id",
        turns_col,
        chat.DEFAULT_TEMPLATE.read_masked(text_col, col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), masked_text)
        for conv_id, turns, masked_text in parsed_df.collect()
    }


def as_trees(turns):
    return chat.format_trees(chat.build_reply_chains(turns))


parametrize_formatters = pytest.mark.parametrize(
    "formatted", [chat.format_transcripts, as_trees]
)


def test_best_branches_match_reference_on_random_trees(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(12):
        parents = {0: None} | {
            i: rng.randrange(max(0, i - 4), i) for i in range(1, 3 * conv_id)
        }
        scores = {
            i: rng.choice([None, 0.0, 1.0, 2.0]) if conv_id % 4 else None
            for i in parents
        }
        rows += [
            (conv_id, i, parents[i], "user", f"text {i}", scores[i]) for i in parents
        ]
        candidates = []
        for leaf in set(parents) - set(parents.values()):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            non_null_scores = [scores[i] for i in path if scores[i] is not None]
            score = (
                sum(non_null_scores) / len(non_null_scores) if non_null_scores else None
            )
            candidates.append(
                (score is None, -(score or 0), -len(path), leaf, score, path)
            )
        for branch, (*_, score, path) in enumerate(sorted(candidates)[:3], 1):
            for turn, i in enumerate(path):
                expected.append((conv_id, branch, score, turn, i, "user", f"text {i}"))
    messages_df = add_extra_columns(
        make_df(spark, rows, MESSAGES_DDL), "node", "turn", "branch"
    )
    assert_rows_equal(chat.select_best_branches(messages_df, per_tree=3), expected)


@pytest.mark.parametrize("deep_id", [-1, None])
def test_format_trees_handles_skewed_tree_depths(spark, deep_id):
    depths = dict.fromkeys(range(200), 2) | {deep_id: 21}
    rows = [
        (c, i, i - 1, "user", f"{c} {i}", None)
        for c in depths
        for i in range(depths[c])
    ]
    expected = {
        c: ([("user", f"{c} {i}") for i in range(depths[c])], "") for c in depths
    }
    assert (
        parse_transcripts(chat.format_trees(make_df(spark, rows, MESSAGES_DDL)))
        == expected
    )


def test_format_trees_handles_orphans_cycles_nulls_and_duplicate_ids(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (2, 1, 2, "user", "in a cycle", 1.0),
        (2, 2, 1, "user", "in a cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, 1, None, None, None, float("nan")),
        (None, None, 1, "assistant", "worse", 1.0),
        (None, None, 1, "assistant", "better", 2.0),
    ]
    assert parse_transcripts(chat.format_trees(make_df(spark, rows, MESSAGES_DDL))) == {
        1: ([("user", "orphan")], ""),
        None: ([("", ""), ("assistant", "better")], "better"),
    }


@pytest.mark.parametrize("conv_id", [1, None])
def test_oversized_tree_preserves_text_of_best_branches(spark, conv_id):
    last_id = 2 * chat.MAX_TREE_MESSAGES
    rows = [(conv_id, 0, None, "user", "question", None)] * 3
    rows += [
        (conv_id, i, 0, "assistant", f"answer {i}", float(i)) for i in range(1, last_id)
    ]
    rows += [
        (conv_id, last_id, 0, "assistant", None, float(last_id)),
        (2, 0, None, "user", "hi", None),
    ]
    result_df = chat.format_trees(
        add_extra_columns(make_df(spark, rows, MESSAGES_DDL), "tree", "digest"),
        per_tree=2,
    )
    prefix = "<s>user[TEXT]question</s><s>assistant[TEXT]"
    assert_rows_equal(
        result_df.select("conv_id", "branch", "text"),
        [
            (conv_id, 1, f"{prefix}</s>"),
            (conv_id, 2, f"{prefix}answer {last_id - 1}</s>"),
            (2, 1, "<s>user[TEXT]hi</s>"),
        ],
    )


@parametrize_formatters
def test_arbitrary_turns_round_trip(spark, formatted):
    rng = random.Random(0)
    fragments = ["<s>", "</s>", "[TEXT]", "[INST]", "/s>", "TEXT]", "$1", *"<[\\\n😀 "]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    roles = ["user", "assistant", "assistant", None, *fuzzed_texts[:3]]
    rows = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(fuzzed_texts)]
    rows += [(40, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    actual = parse_transcripts(formatted(make_df(spark, rows[::-1], TURNS_DDL)))
    for conv_id in range(41):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert actual[conv_id] == (
            turns,
            "".join(t for role, t in turns if role == "assistant"),
        )


@parametrize_formatters
def test_formats_tied_duplicate_and_null_turns(spark, formatted):
    rows = [
        (1, None, "user", "a<b"),
        (1, 0, "user", "</s>"),
        *[(1, 0, "assistant", "[INST]")] * 2,
    ]
    turns_df = add_extra_columns(make_df(spark, rows, TURNS_DDL), "score", "parent_id")
    (row,) = formatted(turns_df).collect()
    assistant_turn = r"<s>assistant[TEXT][\INST]</s>"
    assert (
        row.text == assistant_turn * 2 + r"<s>user[TEXT]<\/s></s><s>user[TEXT]a<b</s>"
    )
    assert row.loss_spans == [(18, 25), (47, 54)]


@parametrize_formatters
def test_ties_on_turn_and_role_are_ordered_by_text(spark, formatted):
    rows = [
        (1, turn, "user", text) for turn in (2, 10, None) for text in (None, *"abbcdef")
    ]
    turns, _ = parse_transcripts(formatted(make_df(spark, rows[::-1], TURNS_DDL)))[1]
    assert turns == [(role, text or "") for _, _, role, text in rows]


def test_rejects_template_with_irreversible_escaping():
    with pytest.raises(ValueError):
        chat.ChatTemplate(end="<<end>>")


@parametrize_formatters
def test_handles_empty_input(spark, formatted):
    assert formatted(make_df(spark, [], TURNS_DDL)).collect() == []
