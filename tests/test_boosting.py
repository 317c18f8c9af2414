"""Tests for binning, splits, leaf values, early stopping and resuming on a small synthetic table."""

from dataclasses import replace
from threading import Semaphore

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.models import boosting, histograms, splits
from encore.models.binning import bin_examples, fit_edges, unbin_forest
from encore.models.boosting import boost, sample_features
from encore.models.scaling import Scaler, fold_distribution
from encore.models.trees import mean_probability
from encore.plans.progress import RoundLog
from encore.settings import Boosting
from encore.storage.scratch import materialize
from encore.storage.store import Store
from tests.support import pairwise_auc, rows_of, table

FEATURES, FOLDS = ["a", "b", "c"], [1, 2, 3]
MATRIX_SCHEMA = "a double, b double, c double, label int, fold int"
LOW_LEARNING_RATE_PARAMS = Boosting(
    0.05, 12, 12, max_leaves=18, min_leaf_accounts=5, l1_penalty=0.4, l2_penalty=1.5
)
EARLY_STOPPING_PARAMS = replace(
    LOW_LEARNING_RATE_PARAMS,
    learning_rate=0.3,
    max_rounds=40,
    patience=3,
    rounds_per_search=1,
)


@pytest.fixture(scope="module")
def sample():
    """Generate features, a noisy label that depends on two of them, and a three-fold assignment."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=900).round(1), rng.integers(0, 4, (900, 2))])
    y = (x[:, 0] * (x[:, 1] - 1) + rng.normal(size=900) > 0.8).astype(int)
    return x, y, rng.integers(1, 4, 900)


@pytest.fixture(scope="module")
def matrix(spark, sample):
    x, y, folds = sample
    return table(spark, MATRIX_SCHEMA, *zip(*x.T, y, folds))


def fit_bin_edges(matrix, max_bins=255):
    return fit_edges(
        fold_distribution(matrix, FEATURES, FOLDS), FEATURES, FOLDS, max_bins
    )


@pytest.fixture(scope="module")
def edges(matrix):
    return fit_bin_edges(matrix)


@pytest.fixture(scope="module")
def examples(matrix, edges):
    return materialize(bin_examples(matrix, FEATURES, edges))


@pytest.fixture(scope="module")
def runs(examples):
    """Map each parameter set to its fully trained folds and the number of MLlib fits required."""
    original_fit = DecisionTreeRegressor.fit
    results = {}
    for schedule in (EARLY_STOPPING_PARAMS, LOW_LEARNING_RATE_PARAMS):
        fit_calls = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DecisionTreeRegressor,
                "fit",
                lambda *args: fit_calls.append(1) or original_fit(*args),
            )
            results[schedule] = boost(
                examples, dict.fromkeys(FOLDS, ()), schedule, 42
            ), len(fit_calls)
    return results


def assign_bins(x, edges):
    return np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, x.T)
        ]
    )


def find_leaf(tree, row, path=""):
    if not isinstance(tree, list):
        return path, tree
    feature, threshold, left, right = tree
    goes_left = row[feature] <= threshold
    return find_leaf(left if goes_left else right, row, path + "RL"[int(goes_left)])


def staged_margins(forest, bins):
    """Return the initial margins followed by the margins after each boosting round."""
    leaf_values = [[find_leaf(tree, row)[1] for row in bins] for tree in forest.trees]
    return np.cumsum([[forest.base] * len(bins), *leaf_values], axis=0)


def assert_best_splits(tree, bins, residuals, features):
    """Assert that each split maximizes gain over all thresholds of the tree's features."""

    def score_split(goes_left):
        sides = residuals[goes_left], residuals[~goes_left]
        return (
            sum(side.sum() ** 2 / len(side) for side in sides)
            if min(map(len, sides)) > 4
            else 0
        )

    if isinstance(tree, list):
        best_score = max(
            score_split(bins[:, i] <= threshold)
            for i in features
            for threshold in set(bins[:, i])
        )
        goes_left = bins[:, tree[0]] <= tree[1]
        assert tree[0] in features and score_split(goes_left) == pytest.approx(
            best_score, abs=1e-3
        )
        for subtree, mask in zip(tree[2:], (goes_left, ~goes_left)):
            assert_best_splits(subtree, bins[mask], residuals[mask], features)


def test_binning_fits_on_training_folds_and_aggregates_identical_rows(
    matrix, sample, edges, examples
):
    x, y, folds = sample
    for fold in FOLDS:
        for feature_edges, values in zip(edges[fold], x[folds != fold].T):
            assert feature_edges == pytest.approx(
                (np.unique(values)[1:] + np.unique(values)[:-1]) / 2
            )
    fold_rows = examples.filter("fold = 2").collect()
    accounts = [
        (row.held_out, row.bins, i < row.positives)
        for row in fold_rows
        for i in range(row.accounts)
    ]
    assert sorted(accounts) == sorted(
        zip(folds == 2, assign_bins(x, edges[2]).tolist(), y == 1)
    )
    assert len(fold_rows) < 0.75 * len(y)
    bin_counts = np.bincount(
        assign_bins(x[folds != 1], fit_bin_edges(matrix, max_bins=5)[1])[:, 0]
    )
    assert len(bin_counts) == 5 and bin_counts.max() < 1.4 * bin_counts.min()


@pytest.mark.parametrize("schedule", [EARLY_STOPPING_PARAMS, LOW_LEARNING_RATE_PARAMS])
def test_trees_have_optimal_splits_and_regularized_newton_leaf_values(
    sample, edges, runs, schedule
):
    depths = set()
    leaf_counts = set()
    rounds_per_search = schedule.rounds_per_search
    for fold, result in runs[schedule][0].items():
        x, y = (values[sample[2] != fold] for values in sample[:2])
        bins = assign_bins(x, edges[fold])
        assert result.base == pytest.approx(np.log(y.mean() / (1 - y.mean())))
        staged_probs = 1 / (1 + np.exp(-staged_margins(result.grown, bins)))
        for i, (tree, probs) in enumerate(zip(result.grown.trees, staged_probs)):
            features = sample_features(3, i + 1, schedule, 42)
            assert len(features) == 2
            assert_best_splits(
                tree, bins, y - staged_probs[i - i % rounds_per_search], features
            )
            paths, values = map(np.array, zip(*(find_leaf(tree, row) for row in bins)))
            for leaf_mask in (paths == path for path in set(paths)):
                residual = (y - probs)[leaf_mask].sum()
                hessian = (probs * (1 - probs))[leaf_mask].sum()
                step = np.sign(residual) * max(abs(residual) - 0.4, 0) / (hessian + 1.5)
                assert values[leaf_mask][0] / schedule.learning_rate == pytest.approx(
                    step, abs=3e-5
                )
                assert leaf_mask.sum() >= 5
            depths.update(map(len, paths))
            leaf_counts.add(len(set(paths)))
    assert (max(depths), max(leaf_counts)) == (schedule.max_depth, schedule.max_leaves)


def test_folds_stop_early_on_exact_auc_and_share_mllib_fits(
    sample, edges, examples, runs
):
    (x, y, folds), (results, fit_count) = sample, runs[EARLY_STOPPING_PARAMS]
    assert fit_count == max(len(result.rounds) for result in results.values())
    assert runs[LOW_LEARNING_RATE_PARAMS][1] == 3
    for fold, result in results.items():
        margins, held_out = (
            staged_margins(result.grown, assign_bins(x, edges[fold]))[1:],
            folds == fold,
        )
        valid_aucs = [pairwise_auc(scores[held_out], y[held_out]) for scores in margins]
        losses = (np.logaddexp(0, margins) - y * margins)[:, ~held_out].mean(axis=1)
        assert [
            round_result.valid_auc for round_result in result.rounds
        ] == pytest.approx(valid_aucs, abs=1e-12)
        assert [
            round_result.train_loss for round_result in result.rounds
        ] == pytest.approx(losses, abs=1e-12)
        assert (
            len(valid_aucs)
            == result.best_round + EARLY_STOPPING_PARAMS.patience
            < EARLY_STOPPING_PARAMS.max_rounds
        )
        assert result.model.trees == result.grown.trees[: 1 + np.argmax(valid_aucs)]
    train_df = examples.filter(f"fold = {fold} AND NOT held_out")
    train_aucs = boosting.aucs_by_round(train_df, result.grown)
    assert train_aucs == pytest.approx(
        [pairwise_auc(scores[~held_out], y[~held_out]) for scores in margins]
    )


def test_unbinned_forest_on_scaled_features_matches_binned_predictions(
    matrix, sample, edges, runs
):
    forest = runs[EARLY_STOPPING_PARAMS][0][1].model
    scaler = Scaler(
        dict(zip(FEATURES, (0.1, 2.0, -7.0))), dict(zip(FEATURES, (1.3, 1.0, 900.0)))
    )
    unbinned = unbin_forest(forest, FEATURES, edges[1], scaler)
    scores = matrix.select(
        mean_probability([unbinned], [scaler.array(FEATURES)])
    ).collect()
    margins = staged_margins(forest, assign_bins(sample[0], edges[1]))[-1]
    assert [row[0] for row in scores] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_single_fold_matches_joint_training_after_repartition_and_shuffle_loss(
    spark, examples, runs, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_leaf_sums = boosting._leaf_sums
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())

    def leaf_sums_after_shuffle_loss(*args):
        assert set(get_cached_rdds()) <= cached_before
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_leaf_sums(*args)

    monkeypatch.setattr(boosting, "_leaf_sums", leaf_sums_after_shuffle_loss)
    monkeypatch.setattr(boosting, "SMALL_TASK_EXAMPLES", 80)
    monkeypatch.setattr(boosting, "ROUNDS_PER_BLOCK", 2)
    results = boost(
        examples.repartition(5),
        {3: ()},
        replace(EARLY_STOPPING_PARAMS, max_rounds=3),
        42,
    )
    assert results[3].grown == runs[EARLY_STOPPING_PARAMS][0][3].grown.cut(3)


def test_interrupted_run_resumes_from_last_committed_block(
    examples, runs, folder, monkeypatch
):
    original_commit = Store.commit
    original_fit = DecisionTreeRegressor.fit
    fit_calls = []

    def inject_failure(_):
        raise RuntimeError("stopped")

    def run_attempt(attempt_number):
        log = RoundLog(folder)
        completed_rounds = {fold: log.rounds(fold) for fold in FOLDS}
        boost(
            examples,
            completed_rounds,
            LOW_LEARNING_RATE_PARAMS,
            42,
            lambda folds: log.record(folds, attempt_number),
        )

    def failing_commit(store, note, part):
        return original_commit(
            store, note, part, inject_failure if part == "block-2" else None
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Store, "commit", failing_commit)
        run_attempt(1)
    monkeypatch.setattr(
        DecisionTreeRegressor,
        "fit",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    run_attempt(2)
    log = RoundLog(folder)
    assert len(fit_calls) == 2
    assert all(
        log.folds[fold].grown == runs[LOW_LEARNING_RATE_PARAMS][0][fold].grown
        for fold in FOLDS
    )
    attempts_df = (
        log.read()
        .groupBy("attempt")
        .agg(F.min("round_no"), F.max("round_no"), F.count("*"))
    )
    assert rows_of(attempts_df) == [(1, 1, 5, 15), (2, 6, 12, 21)]


def test_required_split_search_runs_concurrently_with_scoring(
    examples, runs, monkeypatch
):
    original_find_splits = boosting.find_splits
    searches = Semaphore(0)
    overlapped = []

    def record_overlap(folds):
        if len(folds[1].rounds) == 5:
            overlapped.extend(searches.acquire(timeout=60) for _ in range(2))

    monkeypatch.setattr(
        boosting,
        "find_splits",
        lambda *args: searches.release() or original_find_splits(*args),
    )
    paused = boost(
        examples,
        dict.fromkeys(FOLDS, ()),
        LOW_LEARNING_RATE_PARAMS,
        42,
        record_overlap,
        pause_at=10,
    )
    assert overlapped == [True, True] and not searches.acquire(blocking=False)
    assert all(
        paused[fold].grown == runs[LOW_LEARNING_RATE_PARAMS][0][fold].grown.cut(10)
        for fold in FOLDS
    )


@pytest.mark.parametrize(
    "schedule, rounds, dense_cells",
    [(LOW_LEARNING_RATE_PARAMS, 10, 1 << 20), (EARLY_STOPPING_PARAMS, 2, 0)],
)
def test_histogram_split_search_matches_mllib_trees(
    examples, runs, monkeypatch, schedule, rounds, dense_cells
):
    monkeypatch.setattr(splits, "MAX_CACHED_COPIES", 1000)
    monkeypatch.setattr(histograms, "MAX_DENSE_CELL", dense_cells)
    monkeypatch.setattr(boosting, "SMALL_TASK_EXAMPLES", 2000)
    monkeypatch.delattr(splits, "DecisionTreeRegressor")
    results = boost(
        examples, dict.fromkeys(FOLDS, ()), replace(schedule, max_rounds=rounds), 42
    )
    for fold in FOLDS:
        assert results[fold].grown == runs[schedule][0][fold].grown.cut(rounds)


@pytest.mark.parametrize("limit, passes", [(0, [6]), (250, range(2, 6)), (1000, [1])])
def test_small_subtrees_are_built_in_one_pass(examples, monkeypatch, limit, passes):
    train_df = examples.filter("NOT held_out").selectExpr(
        "*", "positives / accounts - 0.3 residual"
    )
    account_counts = dict(train_df.groupBy("fold").sum("accounts").collect())
    search_args = (
        train_df.repartition(3),
        dict.fromkeys(FOLDS, [[0, 1], [0, 2]]),
        account_counts,
        LOW_LEARNING_RATE_PARAMS,
    )
    expected = splits.find_splits(*search_args)
    original_task_sums = histograms._task_sums
    calls = []
    monkeypatch.setattr(splits, "MAX_CACHED_COPIES", 0)
    monkeypatch.setattr(histograms, "MAX_SUBTREE_EXAMPLES", limit)
    monkeypatch.setattr(
        histograms,
        "_task_sums",
        lambda *args: calls.append(1) or original_task_sums(*args),
    )
    assert splits.find_splits(*search_args) == expected
    assert len(calls) in passes


def test_last_fold_of_large_run_still_uses_histogram_search(examples, monkeypatch):
    monkeypatch.delattr(splits, "DecisionTreeRegressor")
    train_df = examples.filter("fold = 1 AND NOT held_out").selectExpr(
        "fold",
        "bins",
        "positives / accounts - 0.3 AS residual",
        "500 * accounts AS accounts",
    )
    account_counts = dict(train_df.groupBy("fold").sum("accounts").collect())
    (tree,) = splits.find_splits(
        train_df, {1: [[0, 1]]}, account_counts, LOW_LEARNING_RATE_PARAMS
    )[1]
    assert tree[0] in (0, 1)


def test_long_run_searches_speculatively_despite_possible_early_stop(
    examples, runs, monkeypatch
):
    original_find_splits = boosting.find_splits
    searches = Semaphore(0)
    overlapped = []

    def record_overlap(folds):
        if len(folds[1].rounds) == 5:
            overlapped.extend(searches.acquire(timeout=30) for _ in range(2))

    monkeypatch.setattr(boosting, "LONG_RUN_ROUNDS", 0)
    monkeypatch.setattr(
        boosting,
        "find_splits",
        lambda *args: searches.release() or original_find_splits(*args),
    )
    result = boost(
        examples,
        {1: ()},
        replace(LOW_LEARNING_RATE_PARAMS, max_rounds=10, patience=4),
        42,
        record_overlap,
    )[1]
    assert overlapped == [True, True]
    assert len(result.rounds) == min(result.best_round + 4, 10)
    assert result.grown == runs[LOW_LEARNING_RATE_PARAMS][0][1].grown.cut(
        len(result.rounds)
    )


def test_task_count_is_multiple_of_cores_for_large_inputs():
    sizes = (1000, 5_000_000, 13_000_000)
    assert [boosting._task_count(size, cores=12) for size in sizes] == [1, 12, 24]


def test_boost_accepts_small_training_set_and_rejects_empty_one(spark):
    rows = [(float(n), 0.0, None, n % 2, 2) for n in range(9)] + [
        (0.0, 0.0, None, 1, 1)
    ]
    small_df = table(spark, MATRIX_SCHEMA, *rows)
    examples = materialize(bin_examples(small_df, FEATURES, fit_bin_edges(small_df)))
    result = boost(
        examples, {1: ()}, replace(EARLY_STOPPING_PARAMS, patience=1), seed=42
    )[1]
    assert len(result.model.trees) == 1 and result.rounds[0].valid_auc is None
    with pytest.raises(InputError, match="too few"):
        boost(examples.filter("held_out"), {1: ()}, EARLY_STOPPING_PARAMS, seed=42)
