"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from xxhash import xxh64_intdigest

from tallywick.llm import queries, sharding
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_extra_columns,
    documents,
    make_df,
    sample,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_slot_counts_are_balanced_and_proportional_to_weights():
    slot_counts = Counter(sharding.build_lookup_table(range(100)))
    assert (
        len(slot_counts) == 100
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert Counter(sharding.build_lookup_table([7, 3, 7, 7], 101)) == {3: 26, 7: 75}


def test_removing_shard_reassigns_few_other_slots():
    before = sharding.build_lookup_table(range(50))
    after = sharding.build_lookup_table(range(49, 0, -1))
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, slots", [([], 7), ([1], 9), ([1], 1), (range(8), 7)])
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, slots)


def test_sample_corpus_shards_match_lookup_table(spark, sample_dir):
    lookup_table = sharding.build_lookup_table(range(queries.SHARDS))
    expected = []
    for doc in sample(sample_dir):
        id_hash = xxh64_intdigest(doc["doc_id"].to_bytes(8, "little", signed=True), 42)
        slot = ((id_hash + 2**63) % 2**64 - 2**63) % sharding.SLOTS
        expected.append(
            (doc["doc_id"], lookup_table[slot], slot, len(doc["text"].encode()))
        )
    assert_rows_equal(
        queries.document_shards(spark, sample_dir).drop("text_crc32"), expected
    )


def test_writes_all_edge_case_rows(spark, output):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "a"), (3, "b")] * 5]
    docs_df = add_extra_columns(
        make_df(spark, rows, "doc_id long, text string"), "shard", "slot"
    )
    written_df = sharding.write_shards(docs_df, output, [4, 9], slots=11)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert sorted(path.name for path in Path(output).glob("shard=*")) == [
        "shard=4",
        "shard=9",
    ]


def test_handles_empty_input(spark, output):
    assert sharding.write_shards(documents(spark, []), output, range(3)).collect() == []
