"""Gradient boosting with logistic loss and early stopping on exact validation AUC.

All folds are trained together on pre-binned, pre-aggregated examples. One split search finds every
fold's splits for several rounds, each using a seeded feature subsample. Each round then aggregates
gradients by leaf once, to prune the splits and compute leaf values with regularisation and
shrinkage.

Each example's margin is checkpointed to shared storage, so losing an executor only costs its share
of one search. Trees are passed to Spark as data, so all rounds reuse the same compiled code. Rounds
are evaluated in short blocks that the caller can checkpoint, so an interruption loses one block.
The next search runs concurrently with evaluation if training will continue regardless of the
block's metrics, or has already run for many rounds.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.functions.literals import lookup_by_index
from encore.models.splits import find_splits
from encore.models.trees import Forest, Tree, predict_leaves, staged_log_odds
from encore.operators.auc import auc_from_counts
from encore.operators.keyed import union_all
from encore.operators.partitioning import repartition_by_row_count, task_count
from encore.session import run_concurrently
from encore.settings import Boosting
from encore.storage.scratch import materialize, rolling_table

ROUNDS_PER_BLOCK = 5

# After this many rounds, one wasted search at the end costs less than waiting for every evaluation.
LONG_RUN_ROUNDS = 50

# A split search replicates each example per round. Tasks are large, but small inputs are still
# spread over several tasks.
EXAMPLES_PER_TASK = 1_000_000
SMALL_TASK_EXAMPLES = 40_000
MIN_TASKS = 8

# Gradients are quantised to multiples of a power of two, so their sums are order-independent.
_QUANTIZATION_SCALE = 2.0**20
_EXAMPLE_COLUMNS = ("fold", "held_out", "bins", "accounts", "positives")


class BoostingRound(NamedTuple):
    """One round's tree, with the resulting mean training loss and validation AUC, if defined."""

    tree: Tree
    train_loss: float
    valid_auc: float | None


@dataclass(frozen=True)
class BoostingState:
    """A fold's base log-odds and completed boosting rounds."""

    base: float
    rounds: Sequence[BoostingRound] = ()

    @property
    def best_round(self) -> int:
        """The first round with the highest AUC."""
        aucs = [result.valid_auc or 0 for result in self.rounds]
        return 1 + aucs.index(max(aucs)) if aucs else 1

    @property
    def grown(self) -> Forest:
        return Forest(self.base, [result.tree for result in self.rounds])

    @property
    def model(self) -> Forest:
        return self.grown.cut(self.best_round)

    def rounds_due(self, boosting: Boosting) -> int:
        """Return the minimum number of rounds remaining, or 0 once the fold has stopped."""
        return min(self.best_round + boosting.patience, boosting.max_rounds) - len(
            self.rounds
        )

    def extended(
        self, rounds: Sequence[BoostingRound], boosting: Boosting
    ) -> BoostingState:
        """Return the state with `rounds` appended, discarding any past the stopping point."""
        if not rounds or not self.rounds_due(boosting):
            return self
        return BoostingState(self.base, (*self.rounds, rounds[0])).extended(
            rounds[1:], boosting
        )


def finalize_tree(
    splits: Tree, sums: Mapping[int, Sequence[float]], boosting: Boosting
) -> Tree:
    """Keep the best splits up to `max_leaves`, and set each leaf to its Newton step with shrinkage.

    `sums` holds the residual sum, Hessian sum and account count for each leaf index of `splits`.
    """

    # A node is identified by its path of child indices from the root: 2 for left, 3 for right.
    def get_node(path: tuple[int, ...]) -> Tree:
        return get_node(path[:-1])[path[-1]] if path else splits

    def children(path: tuple[int, ...]) -> list[tuple[int, ...]]:
        return [(*path, 2), (*path, 3)] if isinstance(get_node(path), list) else []

    @cache
    def node_sums(path: tuple[int, ...]) -> Sequence[float]:
        if not children(path):
            return sums.get(get_node(path), (0, 0, 0))
        return list(map(sum, zip(*map(node_sums, children(path)))))

    def step_and_score(path: tuple[int, ...]) -> tuple[float, float]:
        residual, hessian, _ = node_sums(path)
        thresholded = math.copysign(
            max(abs(residual) - boosting.l1_penalty, 0), residual
        )
        step = thresholded / max(hessian + boosting.l2_penalty, 1 / _QUANTIZATION_SCALE)
        return step, step * thresholded

    @cache
    def gain(path: tuple[int, ...]) -> float:
        if (
            min((node_sums(child)[2] for child in children(path)), default=0)
            < boosting.min_leaf_accounts
        ):
            return -math.inf
        return (
            sum(step_and_score(child)[1] for child in children(path))
            - step_and_score(path)[1]
        )

    leaves = [()]
    while len(leaves) < boosting.max_leaves and gain(best := max(leaves, key=gain)) > 0:
        leaves.remove(best)
        leaves += children(best)

    def build_subtree(path: tuple[int, ...]) -> Tree:
        if path in leaves:
            return boosting.learning_rate * step_and_score(path)[0]
        return [*get_node(path)[:2], *map(build_subtree, children(path))]

    return build_subtree(())


def _leaf_values(splits: Tree, pruned: Tree) -> list[float]:
    """Return the pruned tree's prediction for each leaf of the unpruned `splits`."""
    if not isinstance(splits, list):
        return [pruned]
    left, right = pruned[2:] if isinstance(pruned, list) else (pruned, pruned)
    return _leaf_values(splits[2], left) + _leaf_values(splits[3], right)


def sample_features(
    width: int, round_no: int, boosting: Boosting, seed: int
) -> list[int]:
    """Sample a round's features, seeded by round number so that restarts are reproducible."""
    count = max(round(boosting.feature_fraction * width), 1)
    return sorted(random.Random(f"{seed}:{round_no}").sample(range(width), count))


def _training_predictions(examples: DataFrame) -> DataFrame:
    return examples.filter("NOT held_out").selectExpr(
        "*", "1 / (1 + exp(-margin)) AS chance"
    )


def _leaf_sums(examples: DataFrame, leaf: Column) -> dict[int, dict[int, list[float]]]:
    """Sum the training examples' residuals, Hessians and account counts by fold and leaf."""
    aggregated = (
        _training_predictions(examples)
        .groupBy("fold", leaf)
        .agg(
            F.expr(
                f"sum(positives - accounts * rint(chance * {_QUANTIZATION_SCALE}D) / {_QUANTIZATION_SCALE}D)"
            ),
            F.expr(
                f"sum(accounts * rint(chance * (1 - chance) * {_QUANTIZATION_SCALE}D) / {_QUANTIZATION_SCALE}D)"
            ),
            F.sum("accounts"),
        )
    )
    sums = defaultdict(dict)
    for fold, leaf_id, *stats in aggregated.collect():
        sums[fold][leaf_id] = stats
    return sums


def _add_trees(
    examples: DataFrame,
    splits: Mapping[int, Sequence[Tree]],
    index: int,
    boosting: Boosting,
) -> tuple[DataFrame, dict[int, Tree]]:
    """Finalise each fold's tree at `index` and add its output to `margin`. Requires `leaves`."""
    leaf = F.col("leaves")[index]
    sums = _leaf_sums(examples, leaf)
    trees = {
        fold: finalize_tree(unpruned[index], sums[fold], boosting)
        for fold, unpruned in splits.items()
    }
    values = {
        fold: _leaf_values(unpruned[index], trees[fold])
        for fold, unpruned in splits.items()
    }
    step = lookup_by_index(values, "fold", "array<double>")[leaf]
    return examples.withColumn("margin", F.col("margin") + step), trees


def _compute_aucs(
    staged: DataFrame, num_tasks: int | None = None
) -> dict[tuple[int, int], float | None]:
    counts = staged.withColumn("negatives", F.expr("accounts - positives"))
    aucs = auc_from_counts(counts, "margin", ["fold", "step"], num_tasks)
    return {(row.fold, row.step): row.auc for row in aucs.collect()}


def _compute_losses(staged: DataFrame) -> dict[tuple[int, int], float]:
    loss_sql = "accounts * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - positives * margin"
    losses = staged.groupBy("fold", "step").agg(
        F.expr(f"sum({loss_sql}) / sum(accounts)")
    )
    return {(fold, step): loss for fold, step, loss in losses.collect()}


def aucs_by_round(examples: DataFrame, forest: Forest) -> list[float | None]:
    """Compute one fold's exact AUC after each round, sharing Spark jobs across all rounds."""
    margins = F.posexplode(staged_log_odds(forest, F.col("bins"))).alias(
        "step", "margin"
    )
    materialized = materialize(examples)
    margin_count = len(forest.trees) * materialized.count()
    staged = repartition_by_row_count(materialized, ["bins"], margin_count).select(
        "*", margins
    )
    aucs = _compute_aucs(
        repartition_by_row_count(staged, ["step", "margin"], margin_count),
        task_count(staged, margin_count),
    )
    by_step = {step: auc for (_, step), auc in aucs.items()}
    return [by_step.get(step) for step in range(len(forest.trees))]


def _evaluate_rounds(
    examples: DataFrame, block: Sequence[Mapping[int, Tree]], num_tasks: int
) -> dict[int, list[BoostingRound]]:
    """Return each fold's rounds in the block, with metrics computed from the per-round margins."""
    margins = F.array(*(f"margin_{step}" for step in range(len(block))))
    staged = examples.select(
        *_EXAMPLE_COLUMNS, F.posexplode(margins).alias("step", "margin")
    )
    losses, aucs = run_concurrently(
        examples.sparkSession,
        lambda: _compute_losses(staged.filter("NOT held_out")),
        lambda: _compute_aucs(staged.filter("held_out"), num_tasks),
    )

    def build_round(fold: int, step: int) -> BoostingRound:
        return BoostingRound(
            block[step][fold], losses[fold, step], aucs.get((fold, step))
        )

    return {
        fold: [build_round(fold, step) for step in range(len(block))]
        for fold in block[0]
    }


def _collect_training_totals(examples: DataFrame) -> dict[int, Row]:
    totals = (
        examples.filter("NOT held_out")
        .groupBy("fold")
        .agg(
            F.count("*").alias("examples"),
            F.sum("accounts").alias("accounts"),
            F.sum("positives").alias("positives"),
            F.max(F.size("bins")).alias("width"),
        )
    )
    return {row.fold: row for row in totals.collect()}


def _base_log_odds(totals: Row) -> float:
    return math.log(
        max(totals.positives, 0.5) / max(totals.accounts - totals.positives, 0.5)
    )


def _with_margins(examples: DataFrame, folds: Mapping[int, BoostingState]) -> DataFrame:
    """Filter to the given folds and add each example's `margin` after the completed rounds."""
    base_margin = lookup_by_index(
        {fold: folds[fold].base for fold in folds}, "fold", "double"
    )
    unstarted = examples.filter(
        F.col("fold").isin([fold for fold in folds if not folds[fold].rounds])
    )
    resumed = (
        examples.filter(F.col("fold") == fold).withColumn(
            "margin", staged_log_odds(state.grown, F.col("bins"), len(state.rounds))[0]
        )
        for fold, state in folds.items()
        if state.rounds
    )
    return union_all([unstarted.withColumn("margin", base_margin), *resumed])


def _task_count(examples: int, cores: int) -> int:
    """Round the task count up to full waves to avoid idle cores in the many short jobs."""
    wave_size = min(math.ceil(examples / SMALL_TASK_EXAMPLES), max(MIN_TASKS, cores))
    return wave_size * math.ceil(examples / (wave_size * EXAMPLES_PER_TASK))


def boost(
    examples: DataFrame,
    history: Mapping[int, Sequence[BoostingRound]],
    boosting: Boosting,
    seed: int,
    record: Callable[[Mapping[int, BoostingState]], None] = lambda folds: None,
    pause_at: int | None = None,
) -> dict[int, BoostingState]:
    """Add trees to each fold until its validation AUC has not improved for `patience` rounds.

    `examples` is the materialised output of `bin_examples`. `history` maps each fold to train to
    its completed rounds. `record` is called with all fold states after every block. If `pause_at`
    is set, training stops after the block in which any fold reaches that round.
    """
    totals = _collect_training_totals(examples)
    rounds_per_search = boosting.rounds_per_search
    if not history.keys() <= totals.keys():
        raise InputError("there are too few labelled accounts to fit trees on")
    account_counts = {fold: totals[fold].accounts for fold in history}
    folds = {
        fold: BoostingState(_base_log_odds(totals[fold]), tuple(history[fold]))
        for fold in history
    }

    def remaining_rounds(pending: int = 0) -> dict[int, int]:
        """Return each fold's minimum remaining rounds beyond the `pending` unevaluated ones."""
        if (
            pause_at
            and max(len(state.rounds) for state in folds.values()) + pending >= pause_at
        ):
            return {}
        remaining = {
            fold: state.rounds_due(boosting) - pending for fold, state in folds.items()
        }
        return {fold: count for fold, count in remaining.items() if count > 0}

    def sample_feature_subsets(fold: int, pending: int) -> list[list[int]]:
        first_round = len(folds[fold].rounds) + pending + 1
        rounds = range(first_round, first_round + rounds_per_search)
        return [
            sample_features(totals[fold].width, round_no, boosting, seed)
            for round_no in rounds
        ]

    def prepare_search(
        df: DataFrame, pending: int
    ) -> Callable[[], dict[int, list[Tree]]]:
        residuals = _training_predictions(df).selectExpr(
            "*", "positives / accounts - chance residual"
        )
        subsets = {
            fold: sample_feature_subsets(fold, pending) for fold in remaining_rounds()
        }
        return partial(find_splits, residuals, subsets, account_counts, boosting)

    def evaluate_and_record(df: DataFrame, block: Sequence[Mapping[int, Tree]]) -> None:
        for fold, rounds in _evaluate_rounds(df, block, num_tasks).items():
            folds[fold] = folds[fold].extended(rounds, boosting)
        record(folds)

    spark, prefetched = examples.sparkSession, None
    replicated_count = rounds_per_search * sum(totals[fold].examples for fold in folds)
    num_tasks = _task_count(replicated_count, spark.sparkContext.defaultParallelism)
    with rolling_table(spark) as checkpoint:
        df = checkpoint(_with_margins(examples, folds).repartition(num_tasks, "bins"))
        while remaining := remaining_rounds():
            df = df.filter(F.col("fold").isin(list(remaining))).select(
                *_EXAMPLE_COLUMNS, "margin"
            )
            block = []
            while (
                len(block) < max(remaining.values())
                and len(block) + rounds_per_search <= ROUNDS_PER_BLOCK
            ):
                all_splits, prefetched = (
                    prefetched or prepare_search(df, len(block))(),
                    None,
                )
                splits = {fold: all_splits[fold] for fold in remaining}
                with_leaves = df.withColumn(
                    "leaves", predict_leaves(splits, "fold", "bins")
                )
                df = checkpoint(with_leaves).coalesce(num_tasks)
                for index in range(rounds_per_search):
                    df, trees = _add_trees(df, splits, index, boosting)
                    df = df.withColumn(f"margin_{len(block)}", F.col("margin"))
                    block.append(trees)
            is_long_run = any(
                len(folds[fold].rounds) >= LONG_RUN_ROUNDS for fold in remaining
            )
            if is_long_run or remaining_rounds(len(block)):
                search = prepare_search(df, len(block))
                _, prefetched = run_concurrently(
                    spark, partial(evaluate_and_record, df, block), search
                )
            else:
                evaluate_and_record(df, block)
    return folds
