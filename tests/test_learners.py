import pickle
import re
from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.learning import binning, boosting, shards, training
from clickyield.learning.boosting import fit_boosted_trees
from clickyield.learning.matrix import Predictors
from clickyield.learning.params import BoostingParams, Metric, auc
from clickyield.learning.tree_bag import TreeBag
from clickyield.learning.trees import FIXED_POINT_SCALE, Trees
from clickyield.operators.skew import size_in_bytes
from tests.building import physical_plan, with_settings
from tests.comparing import pairwise_auc, collect_sorted_rows

PREDICTORS = Predictors(("code", "size", "gap", "noise"), ("code",))
PARAMS = BoostingParams(min_leaf_rows=20, positive_weight=5, max_rounds=40, patience=5)
STUMP_PARAMS = BoostingParams(
    max_depth=1,
    learning_rate=1,
    row_share=1,
    predictor_share=1,
    max_rounds=1,
    min_leaf_rows=20,
)
SHARDED_CONF = {"spark.clickyield.shardMaxRows": "500"}


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate data where every third code, a large size or a missing gap favors label 1."""
    rng, num_rows = np.random.default_rng(3), 3000
    code = rng.integers(30, size=num_rows)
    size = rng.integers(40, size=num_rows)
    gap = np.where(rng.random(num_rows) < 0.3, np.nan, rng.integers(20, size=num_rows))
    log_odds = 2.5 * (code % 3 == 1) + size / 15 + np.isnan(gap) - 4.5
    label = (rng.logistic(size=num_rows) < log_odds).astype(np.int32)
    columns = {
        "code": code,
        "size": size,
        "gap": gap,
        "noise": rng.integers(50, size=num_rows),
    }
    return pd.DataFrame({"id": np.arange(num_rows), **columns, "is_attributed": label})


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table))


def scores(model, df, **kwargs):
    scored_df = model.score(df, **kwargs).select("id", "score")
    return np.array([score for _, score in collect_sorted_rows(scored_df)])


def fit(df, params=PARAMS, **kwargs):
    is_training = F.col("id") < 2000
    return fit_boosted_trees(
        df, PREDICTORS, params, is_training, ~is_training, **kwargs
    )


def assert_trees_equal(actual, expected):
    member_dicts = [
        {key: asdict(member) for key, member in bag.members.items()}
        for bag in (actual, expected)
    ]
    np.testing.assert_equal(*member_dicts)


def test_best_split_matches_exhaustive_search(rows, table):
    params = replace(STUMP_PARAMS, positive_weight=5, l2=2)
    label = table.is_attributed.to_numpy()
    weight = np.where(label, 5, 1)
    prior = np.average(label, weights=weight)
    grad = (prior - label) * weight
    hess = prior * (1 - prior) * weight

    def newton_step(mask):
        return -grad[mask].sum() / (hess[mask].sum() + 2)

    features = ("size", "gap", "noise")
    splits = [
        table[name] > threshold for name in features for threshold in range(-1, 50)
    ]
    splits += [
        ~(table[name] <= threshold) for name in features for threshold in range(50)
    ]
    best = min(
        splits,
        key=lambda s: sum(newton_step(mask) * grad[mask].sum() for mask in (s, ~s)),
    )
    expected = 1 / (
        1
        + (1 - prior)
        / prior
        * np.exp(-np.where(best, newton_step(best), newton_step(~best)))
    )
    model = fit_boosted_trees(rows, Predictors(features), params)
    assert scores(model, rows) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    "rule",
    [
        "code % 3 = 1",
        "gap IS NULL",
        "gap IS NULL OR gap < 5",
        "gap IS NULL OR gap > 15",
    ],
)
def test_single_split_separates_noncontiguous_categories_and_nulls(rows, rule):
    labeled_df = rows.withColumn("is_attributed", F.expr(rule).cast("int"))
    scored_df = fit_boosted_trees(labeled_df, PREDICTORS, STUMP_PARAMS).score(
        labeled_df
    )
    assert scored_df.where("int(score > 0.5) <> is_attributed").isEmpty()


def test_early_stopping_respects_patience_and_keeps_best_round(rows, table):
    model = fit(rows, replace(PARAMS, max_rounds=500))
    member = model.only
    assert (
        member.tree_count
        == member.curve.argmax() + 1
        == len(member.curve) - PARAMS.patience
    )
    validation_auc = pairwise_auc(
        table.is_attributed[2000:], scores(model, rows)[2000:]
    )
    assert (
        member.best_value == pytest.approx(validation_auc, abs=1e-12)
        and validation_auc > 0.8
    )


def test_trees_respect_depth_leaf_count_and_leaf_size(rows, table):
    params = replace(PARAMS, max_depth=4, max_leaves=9, min_leaf_rows=60, row_share=1)
    model = fit_boosted_trees(rows, PREDICTORS, params)
    trees = model.only.trees
    bins = model.only.binning.apply([table[name] for name in PREDICTORS.names])
    leaf_ids = (
        trees.leaves(bins, np.arange(3000), np.full(3000, root))
        for root in trees.roots[1:]
    )
    leaf_sizes = [np.unique_counts(leaves).counts for leaves in leaf_ids]

    def get_depth(node):
        left = trees.left[node]
        return 0 if left == node else 1 + max(get_depth(left), get_depth(left + 1))

    assert max(map(get_depth, trees.roots)) == 4
    assert max(map(len, leaf_sizes)) == 9 and min(map(min, leaf_sizes)) >= 60


def test_leaf_values_are_newton_steps_from_previous_trees(rows, table):
    params = replace(
        PARAMS, max_depth=4, max_leaves=6, row_share=1, positive_weight=1, max_rounds=9
    )
    model = fit_boosted_trees(rows, PREDICTORS, params).only
    trees = model.trees
    bins = model.binning.apply([table[name] for name in PREDICTORS.names])
    log_odds = np.full(3000, trees.ticks[0] / FIXED_POINT_SCALE)
    for root in trees.roots[1:]:
        leaves, probs = trees.leaves(bins, np.arange(3000), np.full(3000, root)), expit(
            log_odds
        )
        derivatives = table.is_attributed - probs, probs * (1 - probs)
        neg_grad_sum, hess_sum = (
            np.bincount(leaves, deriv)[leaves] for deriv in derivatives
        )
        values = trees.ticks[leaves] / FIXED_POINT_SCALE
        assert values == pytest.approx(
            params.learning_rate * neg_grad_sum / hess_sum, abs=3e-4
        )
        log_odds += values


def expit(log_odds):
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize("kind", ["categories", "rated"])
def test_learns_signal_in_rare_categories_of_high_cardinality_feature(strained, kind):
    code_expr = "int(IF(id < 36000, id % 300, 300 + id % 300))"
    label_expr = f"int({code_expr} >= 300 AND hash({code_expr}) > 0) AS is_attributed"
    clicks = strained.range(54_000).selectExpr("id", f"{code_expr} AS code", label_expr)
    model = fit_boosted_trees(
        clicks, Predictors(("code",), **{kind: ("code",)}), STUMP_PARAMS
    )
    assert model.score(clicks).where("int(score > 0.5) <> is_attributed").isEmpty()


def test_target_encoding_does_not_leak_labels(rows):
    model = fit_boosted_trees(rows, Predictors(("id",), rated=("id",)), STUMP_PARAMS)
    assert len(set(scores(model, rows))) == 1


def test_rejects_categorical_feature_above_max_cardinality(rows, monkeypatch):
    monkeypatch.setattr(binning, "_MAX_LEVELS", 29)
    with pytest.raises(ValueError, match="list it as rated"):
        fit(rows)


def test_scoring_rejects_model_above_size_limit(spark, rows):
    model = fit(rows, STUMP_PARAMS)
    with with_settings(spark, {"spark.clickyield.modelMaxBytes": "100"}):
        with pytest.raises(ValueError, match="modelMaxBytes"):
            model.score(rows)


def test_reloaded_ensemble_member_matches_member_trained_alone(spark, rows, tmp_path):
    bagged_df = rows.withColumn("member", F.col("id") % 6)
    params = replace(PARAMS, max_rounds=8)
    predictors = replace(PREDICTORS, rated=("noise",))
    ensemble, single_model = (
        fit_boosted_trees(bagged_df, predictors, params, members=m)
        for m in (range(6), [3])
    )
    ensemble.save(spark, str(tmp_path))
    member_df = rows.withColumn("member", F.lit(3))
    reloaded_scores = scores(
        TreeBag.load(spark, str(tmp_path)), member_df, member="member"
    )
    assert (reloaded_scores == scores(single_model, rows)).all()


def test_validation_labels_only_affect_round_selection(rows):
    params = replace(PARAMS, max_rounds=1)
    flipped_df = rows.withColumn(
        "is_attributed", F.expr("is_attributed ^ int(id >= 2000)")
    )
    assert (
        scores(fit(rows, params), rows) == scores(fit(flipped_df, params), rows)
    ).all()


def test_custom_metric_can_be_minimized(rows, table):
    def mean_squared_error(labels, probs, counts):
        return np.average((labels - probs) ** 2, weights=counts)

    model = fit(
        rows, replace(PARAMS, metric=Metric(mean_squared_error, higher_is_better=False))
    )
    errors = (table.is_attributed - scores(model, rows))[2000:] ** 2
    assert (
        model.only.best_value == model.only.curve.min() == pytest.approx(errors.mean())
    )


def test_sharding_does_not_change_the_trees(spark, rows, monkeypatch):
    df = rows.withColumn("member", F.col("id") % 2 * 7)
    params = replace(PARAMS, max_rounds=4)
    unsharded_model = fit(df, params, members=[7, 0])
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    with with_settings(spark, SHARDED_CONF):
        assert_trees_equal(
            fit(df.repartition(5), params, members=[7, 0]), unsharded_model
        )
        monkeypatch.setattr(training, "_CACHED_SHARDS_PER_CORE", 0)
        assert_trees_equal(fit(df, params, members=[7, 0]), unsharded_model)


def test_row_order_and_rounding_noise_do_not_change_the_model(rows):
    df = rows.withColumn("noise", F.col("id") / 7)
    perturbed_df = df.orderBy(F.rand(1)).withColumn(
        "noise", F.col("noise") * (1 + 1e-15)
    )
    assert (scores(fit(perturbed_df), perturbed_df) == scores(fit(df), df)).all()


def test_training_recovers_from_eviction_of_all_cached_shards(spark, rows, monkeypatch):
    params = replace(PARAMS, max_rounds=5)
    real_grow = shards.DistributedShards.grow
    baseline_model = fit(rows, params)

    def evict_and_grow(self, growths):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd.id(), True
            )
        return real_grow(self, growths)

    monkeypatch.setattr(shards.DistributedShards, "grow", evict_and_grow)
    monkeypatch.setattr(shards, "_ROUNDS_PER_REFRESH", 2)
    monkeypatch.setattr(shards, "_REFRESHES_PER_CHECKPOINT", 2)
    with with_settings(spark, SHARDED_CONF):
        recovered_model = fit(rows, params)
    assert_trees_equal(recovered_model, baseline_model)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_ensemble_scores_by_mean_or_by_assigned_member(rows):
    df = rows.withColumn("member", F.col("id") % 2)
    model = fit(df, members=[0, 1])
    even, odd = (
        scores(replace(model, members={0: model.members[n]}), rows) for n in (0, 1)
    )
    assert scores(model, rows) == pytest.approx((even + odd) / 2)
    assert (
        scores(model, df, member="member") == np.where(np.arange(3000) % 2, odd, even)
    ).all()


@pytest.mark.parametrize(
    "kept", ["is_attributed = 0", "is_attributed = 1", "id = 1", "false"]
)
def test_degenerate_training_sets_yield_valid_probabilities(rows, kept):
    probs = scores(fit(rows.where(kept)), rows)
    assert len(set(probs)) == 1 and 0 < probs[0] < 1


def test_save_preserves_other_files_in_model_directory(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    fit(rows, STUMP_PARAMS).save(spark, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_feature_importance_accounts_for_every_split(spark, rows):
    model = fit(rows)
    ranked = sorted(model.importance(spark).collect(), key=lambda row: row.gain_rank)
    assert [row.feature for row in ranked] == list(PREDICTORS.names)
    assert sum(row.gain_share for row in ranked) == pytest.approx(1)
    num_internal_nodes = (len(model.only.trees.left) - len(model.only.trees.roots)) // 2
    assert sum(row.split_count for row in ranked) == num_internal_nodes


@pytest.mark.parametrize("bad", [{"max_depth": 0}, {"row_share": 0}, {"patience": 0}])
def test_rejects_invalid_hyperparameters(bad):
    with pytest.raises(ValueError):
        BoostingParams(**bad)


def test_driver_receives_splits_not_histograms_above_collect_limit(
    spark, rows, monkeypatch
):
    params = replace(PARAMS, max_rounds=3, metric=Metric(lambda *args: auc(*args)))
    driver_model = fit(rows, params)
    real_collect = RDD.collect
    result_sizes = []

    def spy_collect(rdd):
        results = real_collect(rdd)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    with with_settings(
        spark, {**SHARDED_CONF, "spark.clickyield.collectMaxBytes": "1"}
    ):
        assert_trees_equal(fit(rows, params), driver_model)
    assert len(result_sizes) == 6 and max(result_sizes[1:]) < 2000


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_sparse_histogram_serialization_is_lossless_and_compact(count):
    rng = np.random.default_rng(count)
    keys = rng.integers(1, 9, count).cumsum()
    sums = rng.integers(-999, 999, (3, count))
    sums[:, :1] = [[-(2**52)], [2**52], [0]]
    payload = shards.SparseHistogram(keys, sums.astype(float)).to_bytes()
    np.testing.assert_equal(
        tuple(shards.SparseHistogram.from_bytes(payload)), (keys, sums)
    )
    assert len(payload) < 100 + 8 * count


@pytest.mark.parametrize("depth", [3, 6])
def test_large_members_are_added_up_by_column_to_the_same_totals(
    table, depth, monkeypatch
):
    pdf = pd.concat([table] * 12)
    rng = np.random.default_rng(depth)
    binner = binning.Binning(
        PREDICTORS, dict.fromkeys(PREDICTORS.names, list(range(30)))
    )
    is_training = rng.random(len(pdf)) < 0.9
    raw_scores = rng.integers(-9000, 9000, len(pdf))
    shard = shards.Shard(
        team=0,
        number=0,
        bins=binner.apply([pdf[name] for name in PREDICTORS.names]),
        owner=np.arange(len(pdf)) // 20_000,
        label=pdf.is_attributed.to_numpy(),
        ticket=rng.integers(2**32, size=len(pdf), dtype=np.uint32),
        trains=is_training,
        watched=~is_training,
    )
    loss = boosting._WeightedLogLoss(
        replace(PARAMS, max_leaves=64, predictor_share=0.75)
    )
    members, states = [training.Member(i, binner, (1, 1), (1, 1)) for i in (0, 1)], []
    for i in range(depth):
        states.append(
            training.init_growth_state(members, loss, Trees.stumps([0, 1]), i)
        )
        rounds = [state.trees for state in states]
        with monkeypatch.context() as row_wise_patch:
            row_wise_patch.setattr(shards, "_MIN_COLUMN_ROWS", len(pdf))
            expected = shard.totals(raw_scores, states), shard.scored(
                raw_scores, rounds
            )
        with monkeypatch.context() as no_traversal_patch:
            no_traversal_patch.delattr(Trees, "leaves")
            actual = shard.totals(raw_scores, states), shard.scored(raw_scores, rounds)
        np.testing.assert_equal(actual, expected)
        states = [
            s.grown(s.next_level(*totals)) for s, totals in zip(states, actual[0])
        ]


def test_workers_receive_small_blocks_with_compact_dtypes(spark, monkeypatch):
    numeric_exprs = [f"abs(hash(id, {i})) % 50 AS size_{i}" for i in range(12)]
    label_expr = "int(id % 700 < 100 + id % 90) AS is_attributed"
    clicks = spark.range(80_000).selectExpr(
        "id", label_expr, "id % 700 AS code", *numeric_exprs
    )
    predictors = Predictors(clicks.columns[2:], ("code",))
    params = replace(STUMP_PARAMS, learning_rate=0.1, max_rounds=7)
    real_close = shards.DistributedShards.close
    block_sizes = []

    def spy_close(self):
        block_sizes.extend(
            self._blocks.map(lambda block: len(pickle.dumps(block))).collect()
        )
        real_close(self)

    with monkeypatch.context() as patch:
        patch.setattr(shards.DistributedShards, "close", spy_close)
        model = fit_boosted_trees(clicks, predictors, params)
    assert max(block_sizes) < 2**19 and sum(block_sizes) < 23 * 80_000
    with with_settings(spark, {"spark.clickyield.shardMaxRows": "12000"}):
        assert_trees_equal(fit_boosted_trees(clicks, predictors, params), model)


def test_rows_are_binned_before_shuffle(rows, monkeypatch):
    real_into_shards = training._into_shards
    bytes_per_row = []

    def spy_into_shards(*args):
        shuffled_df = real_into_shards(*args)
        bytes_per_row.append(size_in_bytes(shuffled_df) / shuffled_df.count())
        return shuffled_df

    ratio_cols = {f"ratio_{i}": F.col("id") / i for i in range(1, 41)}
    monkeypatch.setattr(training, "_into_shards", spy_into_shards)
    fit_boosted_trees(
        rows.withColumns(ratio_cols), Predictors(tuple(ratio_cols)), STUMP_PARAMS
    )
    assert len(bytes_per_row) == 1 and bytes_per_row[0] < 100


def test_checkpoint_truncates_input_lineage_and_is_cleaned_up(rows, monkeypatch):
    real_grow = shards.DistributedShards.grow
    lineages = []
    checkpoint_paths = set()

    def spy_grow(self, growths):
        steps = real_grow(self, growths)
        lineages.append(self._scored.toDebugString().decode())
        checkpoint_paths.add(self._blocks.getCheckpointFile())
        return steps

    monkeypatch.setattr(shards.DistributedShards, "grow", spy_grow)
    fit(rows, STUMP_PARAMS)
    assert len(lineages) == 2 and not any(
        "ShuffledRowRDD" in lineage for lineage in lineages
    )
    assert not any(folders.exists(rows.sparkSession, path) for path in checkpoint_paths)


def test_bins_are_computed_without_grouping_by_feature_name(spark):
    size_expr = "IF(id < 100, id, double('nan')) AS size"
    code_exprs = "int(id % 3) AS code", "IF(id < 100, 5000000000, NULL) AS wide"
    clicks = spark.range(120).selectExpr(
        "0 AS member", size_expr, "-id AS gap", *code_exprs
    )
    edges_df = binning._quantile_edges(clicks, ["size", "gap"], 4)
    cuts_df = edges_df.union(
        binning._frequent_category_codes(clicks, ["code", "wide"], 30)
    )
    assert {row.name: row.cuts for row in cuts_df.collect()} == {
        "size": [24, 49, 74],
        "gap": [-90, -60, -30],
        "code": [0, 1, 2],
        "wide": [5_000_000_000],
    }
    assert not re.search(r"Aggregate\(keys=\[[^\]]*name#", physical_plan(cuts_df))


def test_bundled_feature_histograms_match_row_wise_traversal(table, monkeypatch):
    real_bundles = shards._bundles
    recorded_bundles = []

    def spy_bundles(*args):
        recorded_bundles.append(list(real_bundles(*args)))
        return recorded_bundles[-1]

    monkeypatch.setattr(shards, "_MIN_ROWS_PER_CELL", 0.1)
    monkeypatch.setattr(shards, "_bundles", spy_bundles)
    test_large_members_are_added_up_by_column_to_the_same_totals(table, 3, monkeypatch)
    assert {len(passes) for passes in recorded_bundles} == {2}
    assert list(real_bundles({0: 900, 1: 5, 2: 60, 3: 50, 4: 70}, 3600)) == [
        [0],
        [3, 4],
        [1, 2],
    ]


@pytest.mark.parametrize(
    "allowance", ["0", "1000000000"], ids=["shuffled", "collected"]
)
def test_tasks_per_round_do_not_grow_with_row_count(spark, allowance, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    real_grow = shards.DistributedShards.grow
    task_counts = set()
    label_expr = "int(id % 30 < id % 13) AS is_attributed"
    df = spark.range(500 * cores).selectExpr(
        "id", label_expr, "id % 30 AS code", "id % 13 AS size"
    )
    predictors = Predictors(("code", "size"), ("code",))
    params = replace(PARAMS, max_rounds=3)
    baseline_model = fit_boosted_trees(df, predictors, params)

    def spy_grow(self, growths):
        task_counts.add(self._scored.getNumPartitions())
        return real_grow(self, growths)

    monkeypatch.setattr(shards.DistributedShards, "grow", spy_grow)
    monkeypatch.setattr(shards, "_ROUNDS_PER_REFRESH", 2)
    monkeypatch.setattr(shards, "_REFRESHES_PER_CHECKPOINT", 1)
    limits = {
        "spark.clickyield.shardMaxRows": "100",
        "spark.clickyield.collectMaxBytes": allowance,
    }
    with with_settings(spark, limits):
        assert_trees_equal(fit_boosted_trees(df, predictors, params), baseline_model)
    assert task_counts == {2 * cores}
    assert not spark.sparkContext._jsc.getPersistentRDDs()
