from collections import Counter

import pytest

from clickyield.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    number_within_shards,
    write_shards,
)
from tests.building import physical_plan
from tests.comparing import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, documents, sort_rows, prose

ROWS = [(n, prose(n // 2, n // 2 % 90)) for n in range(3000)]


def collect_shard_assignments(df, slot_map):
    return collect_sorted_rows(
        assign_shards(df, slot_map).select("doc_id", "text", "size", "shard")
    )


def assert_balanced(rows, num_shards):
    shard_bytes = Counter()
    for *_, size, shard in rows:
        shard_bytes[shard] += size
    assert sorted(shard_bytes) == list(range(num_shards)) and max(
        shard_bytes.values()
    ) < 1.02 * min(shard_bytes.values())


def test_balances_bytes_and_splits_only_oversized_duplicate_groups(spark):
    df = documents(spark, ROWS + [(n, prose(-1)) for n in range(3000, 4500)])
    slot_map = SlotMap.blank().rebalanced(df, 8)
    assignments = collect_shard_assignments(df, slot_map)
    assert_balanced(assignments, 8)
    shards_per_text = Counter(
        text for text, _ in {(text, shard) for _, text, _, shard in assignments}
    )
    assert (
        shards_per_text[prose(-1)] == 8
        and sum(count > 1 for count in shards_per_text.values()) <= 3
    )
    assert "Exchange" not in physical_plan(assign_shards(df, slot_map))


def test_rebalance_minimizes_data_movement_and_retains_all_versions(spark, tmp_path):
    df = documents(spark, ROWS)
    store = SlotMapStore(spark, str(tmp_path))
    assert [store.rebalance(df, num_shards) for num_shards in (8, 8, 9, 4)] == [
        1,
        1,
        2,
        3,
    ]
    v1_rows, v2_rows, v3_rows = (
        collect_shard_assignments(df, store.load(version))
        for version in store.versions()
    )
    for rows, num_shards in ((v1_rows, 8), (v2_rows, 9), (v3_rows, 4)):
        assert_balanced(rows, num_shards)
    moved_bytes = sum(old[2] for old, new in zip(v1_rows, v2_rows) if old != new)
    assert moved_bytes < 1.1 * sum(row[2] for row in v1_rows) / 9
    assert all(old == new for old, new in zip(v2_rows, v3_rows) if old[3] < 4)


def test_skips_incomplete_version(spark, tmp_path):
    (tmp_path / "version=1").mkdir()
    store = SlotMapStore(spark, str(tmp_path))
    assert store.rebalance(documents(spark, []), 8) == 2 and store.versions() == [2]
    assert set(store.load(2).shards) == set(range(8))


@pytest.mark.parametrize(
    "rows", [ROWS[:200] + EDGE_CASE_ROWS * 2, []], ids=["odd", "empty"]
)
def test_assigns_sizes_and_contiguous_row_numbers_per_shard(strained, rows):
    input_df = documents(strained, rows)
    assigned_df = assign_shards(input_df, SlotMap.blank().rebalanced(input_df, 8))
    projected_df = assigned_df.select("doc_id", "size", "shard", "slot")
    actual = number_within_shards(projected_df, ["doc_id"], "slot").collect()
    expected_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        expected_sizes
    )
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )


def test_written_shards_match_assignments(spark, tmp_path):
    df = documents(spark, ROWS[:200] + EDGE_CASE_ROWS)
    slot_map = SlotMap.blank().rebalanced(df, 3)
    write_shards(df, slot_map, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "size", "shard"
    )
    assert collect_sorted_rows(written_df) == collect_shard_assignments(df, slot_map)
