import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.flow import min_cost_transfers, min_cost_flow
from encore.llm.sharding import Block, ShardedCorpus, plan_moves
from tests.llm.support import documents, generate_text
from tests.support import in_order


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supply = rng.multinomial(6, [1 / 3] * 3)
    capacities = rng.multinomial(6 + seed % 3, [1 / 3] * 3)
    cost = rng.integers(0, 6, (3, 3))
    flow = min_cost_flow(supply, capacities, cost)
    unit_sources = np.repeat(range(3), supply)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacities).all()
    )
    assert (flow * cost).sum() == min(
        cost[unit_sources, sinks].sum()
        for sinks in itertools.product(range(3), repeat=6)
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )


@pytest.mark.parametrize("seed", range(40))
def test_grouping_shards_by_site_preserves_optimal_cost(seed):
    rng = np.random.default_rng(seed)
    shares = rng.dirichlet(np.ones(9), 2)
    sizes = rng.multinomial(60, shares[0])
    capacities = rng.multinomial(60 + seed % 4, shares[1])
    sites = rng.integers(3, size=9)
    site_costs = rng.integers(0, 9, (3, 3))
    cost = site_costs[np.ix_(sites, sites)] * (1 - np.eye(9, dtype=int))
    by_shard = (dict(enumerate(amounts.tolist())) for amounts in (sizes, capacities))
    transfers = min_cost_transfers(
        *by_shard, lambda src, dst: site_costs[src, dst], sites.item
    )
    flow = np.array([[transfers[src][dst] for dst in range(9)] for src in range(9)])
    assert (flow.sum(1) == sizes).all() and (flow.sum(0) <= capacities).all()
    assert (flow * cost).sum() == (min_cost_flow(sizes, capacities, cost) * cost).sum()


def test_plan_moves_scales_to_100k_shards_without_dense_cost_matrix():
    blocks = [
        Block(shard, i, 0, 1)
        for shard in range(100_000)
        for i in range(1 + shard % 2 * 2)
    ]
    moves, _ = plan_moves(blocks, dict.fromkeys(range(100_000), 2), None, bulky=1)
    assigned_shards = [moves.get(block, block.shard) for block in blocks]
    assert len(moves) == 50_000 and set(np.bincount(assigned_shards)) == {2}


@pytest.mark.parametrize("cost", [None, lambda src, dst: 1], ids=["one site", "priced"])
@pytest.mark.parametrize("seed", range(60))
def test_plan_moves_respects_capacity_and_minimizes_bytes_moved_with_large_blocks(
    seed, cost
):
    rng = np.random.default_rng(seed)
    large_blocks = [
        Block(int(rng.integers(4)), i, 0, int(rng.integers(11, 20))) for i in range(3)
    ]
    source_shards = rng.choice(
        4, 80 - sum(block.size for block in large_blocks), p=[0.6, 0.3, 0.1, 0]
    )
    blocks = large_blocks + [
        Block(int(shard), i, 0, 1) for i, shard in enumerate(source_shards, start=3)
    ]

    def min_bytes_moved(targets):
        free_capacity = 20 - np.bincount(
            targets, [block.size for block in large_blocks], minlength=4
        )
        displaced = np.maximum(
            np.bincount(source_shards, minlength=4) - free_capacity, 0
        ).sum()
        moved = sum(
            block.size
            for block, target in zip(large_blocks, targets)
            if target != block.shard
        )
        return moved + displaced if free_capacity.min() >= 0 else np.inf

    moves, unplaced = plan_moves(blocks, dict.fromkeys(range(4), 20), cost, bulky=1)
    assigned_shards = [moves.get(block, block.shard) for block in blocks]
    assert not unplaced and set(
        np.bincount(assigned_shards, [block.size for block in blocks])
    ) == {20}
    optimal_bytes = min(map(min_bytes_moved, itertools.product(range(4), repeat=3)))
    assert sum(block.size for block in moves) == optimal_bytes


@pytest.mark.parametrize(
    "groups, copies, whole", [(3, 190, 3), (2, 240, 2), (9, 200, 8)]
)
def test_large_duplicate_groups_stay_colocated_when_capacity_allows(
    spark, folder, groups, copies, whole
):
    rows = [
        (n, f"{n // copies if n < groups * copies else n:040}") for n in range(2000)
    ]
    corpus = ShardedCorpus(folder)
    corpus.write(
        documents(spark, rows), F.expr(f"IF(doc_id < {groups * copies}, 0, doc_id % 7)")
    )
    corpus.reshard(capacities := corpus.even_capacities(8))
    rows_after = corpus.read().collect()
    assert get_shard_sizes(rows_after) == pytest.approx(capacities, rel=0.01)
    text_shard_pairs = {
        (row.text, row.shard) for row in rows_after if row.doc_id < groups * copies
    }
    assert (
        list(Counter(text for text, _ in text_shard_pairs).values()).count(1) == whole
    )


def get_shard_sizes(rows) -> Counter:
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_reshard_moves_only_excess_bytes_and_leaves_other_files_untouched(
    spark, folder, many_tasks
):
    rows = [(n, generate_text(5 + n % 40, n)) for n in range(2000)]
    corpus = ShardedCorpus(folder / "a corpus")
    corpus.write(
        documents(spark, rows), F.expr("IF(doc_id < 300, 1, IF(doc_id < 400, 9, NULL))")
    )
    rows_before = corpus.read().collect()
    old_files = corpus.files()
    capacities = corpus.even_capacities(3)
    result = corpus.reshard(capacities)
    rows_after = corpus.read().collect()

    assert in_order(row[:2] for row in rows_after) == in_order(rows)
    assert get_shard_sizes(rows_after) == pytest.approx(capacities, abs=100)
    old_shard_by_id = {row.doc_id: row.shard for row in rows_before}
    moved_bytes = sum(
        row.size for row in rows_after if row.shard != old_shard_by_id[row.doc_id]
    )
    excess_bytes = sum((get_shard_sizes(rows_before) - Counter(capacities)).values())
    assert (
        moved_bytes
        == sum(result.transfers.values())
        == pytest.approx(excess_bytes, abs=100)
    )
    assert len(set(old_files) & set(corpus.files())) == result.untouched_files >= 3
    assert {file for file in old_files if file.shard == 1} <= set(corpus.files())


def test_reshard_picks_cheapest_transfers_and_rejects_insufficient_capacity(
    spark, folder
):
    corpus = ShardedCorpus(folder)
    corpus.write(documents(spark, [(0, "aaa"), (1, "bbb")]), F.col("doc_id"))
    result = corpus.reshard(
        {2: 4, 3: 4}, cost=lambda src, dst: 1 if src + dst == 3 else 5
    )
    assert result.transfers == {(0, 3): 4, (1, 2): 4}
    with pytest.raises(InputError, match="capacities"):
        corpus.reshard({0: 7})


def test_reshard_preserves_edge_case_rows_and_splits_oversized_duplicate_group(
    spark, folder
):
    rows = [
        (n, "the same text " * 9 if n % 2 else generate_text(20, n // 6))
        for n in range(900)
    ]
    rows += [(None, None), (1, ""), (1, ""), (2, "é" * 3000)]
    corpus = ShardedCorpus(folder)
    conflicting_columns = dict.fromkeys(
        ["shard", "size", "place", "path", "document"], F.lit("x")
    )
    corpus.write(documents(spark, rows).withColumns(conflicting_columns), F.lit(None))
    corpus.reshard(capacities := corpus.even_capacities(4))
    rows_after = corpus.read().collect()
    assert in_order(
        (*row[:2], row.place, row.document) for row in rows_after
    ) == in_order((*row, "x", "x") for row in rows)
    assert get_shard_sizes(rows_after) == pytest.approx(capacities, rel=0.02)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows_after}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same text " * 9
    ]


def test_reshard_handles_empty_corpus(spark, folder):
    corpus = ShardedCorpus(folder)
    corpus.write(documents(spark, []), F.lit(0))
    assert (
        corpus.reshard(corpus.even_capacities(8)) == ({}, 0, 0)
        and corpus.read().count() == 0
    )
