"""Train all trees of a bagged ensemble through repeated Spark aggregations.

Rows are shuffled into shards of bounded size. Each job sums gradients by node, predictor and bin
across all shards, and uses these histograms to grow every unfinished tree by one level.

Each member's rows span several shards, and small members are grouped to share shards. A member
trains only on its own rows, so its trees do not depend on its group or on how rows are sharded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, chain
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.keys import ticket
from clickyield.functions.scores import is_labelled
from clickyield.learning.binning import Binning
from clickyield.learning.blocks import as_records, get_record_dtype
from clickyield.learning.ensemble import Ensemble
from clickyield.learning.growth import GrowthState, Objective, derive_seeds
from clickyield.learning.matrix import Predictors
from clickyield.learning.params import TreeParams
from clickyield.learning.rates import target_encode_out_of_fold
from clickyield.learning.shards import DistributedShards, get_tasks_per_group
from clickyield.learning.tree_bag import TreeBag
from clickyield.learning.trees import Trees
from clickyield.operators.sampling import MEMBER
from clickyield.schemas import LABEL, require_columns
from clickyield.session import get_setting
from clickyield.workspace import ship_package

_CACHED_SHARDS_PER_CORE = 8


@dataclass(frozen=True)
class Member:
    """A bag member to fit, with (negative, positive) row counts for training and evaluation."""

    number: int
    binning: Binning
    class_sizes: Sequence[int]
    watched_sizes: Sequence[int]

    def ensemble(
        self, trees: Trees, curve: Sequence[float] = (), average_output: bool = False
    ) -> Ensemble:
        """Build this member's fitted ensemble from its trained trees."""
        class_counts = map(np.array, (self.class_sizes, self.watched_sizes))
        return Ensemble(
            self.binning,
            trees,
            average_output,
            np.array(curve, np.float64),
            *class_counts,
        )


MemberGroup = Sequence[Member]
Learner = Callable[[DistributedShards, Sequence[MemberGroup]], Mapping[int, Ensemble]]


def fit_bag(
    rows: DataFrame,
    predictors: Predictors,
    learner: Learner,
    params: TreeParams,
    *,
    train_on: Column,
    watch: Column,
    members: Sequence[int] | None,
    identity: Sequence[str],
) -> TreeBag:
    """Run ``learner`` for each ID in ``members`` on the labelled rows with that ``member`` value.

    If ``members`` is ``None``, a single model is fitted on all rows. ``train_on`` selects training
    rows, ``watch`` selects evaluation rows, and the ``identity`` columns seed per-row sampling.
    """
    spark = rows.sparkSession
    require_columns(rows, [*predictors.names, LABEL, *identity], "training rows")
    ship_package(spark)
    member_ids = [0] if members is None else list(members)
    labelled_df = rows.filter(is_labelled()).select(
        *predictors.names,
        (F.lit(0) if members is None else F.col(MEMBER)).cast("int").alias(MEMBER),
        F.col(LABEL).cast("byte").alias("_label"),
        ticket(params.seed, F.lit("rows per tree"), *identity).alias("_ticket"),
        train_on.eqNullSafe(True).alias("_trains"),
        watch.eqNullSafe(True).alias("_watched"),
    )
    labelled_df = labelled_df.filter(
        (F.col("_trains") | F.col("_watched")) & F.col(MEMBER).isin(member_ids)
    )
    class_counts = _count_class_sizes(labelled_df)
    rates = {}
    for name in predictors.rated:
        priors = {
            m: counts[1] / max(counts[0] + counts[1], 1)
            for m, counts in class_counts.items()
        }
        labelled_df, rates[name] = target_encode_out_of_fold(
            labelled_df, name, _lookup_by_member(priors)
        )
    binnings = Binning.per_member(
        labelled_df.filter("_trains"), member_ids, predictors, params
    )

    untrained = Trees.stumps([0])
    models = {
        m: Member(m, binnings[m], (0, 0), (0, 0)).ensemble(untrained)
        for m in member_ids
    }
    max_member_rows = max(map(sum, class_counts.values()), default=0)
    num_shards, group_size = _plan_shard_layout(
        spark, max_member_rows, len(predictors.names), len(class_counts)
    )
    pending_members = [
        Member(m, binnings[m], counts[:2], counts[2:])
        for m, counts in sorted(class_counts.items())
    ]
    # Shards stay cached while their group trains, so large bags are trained in batches of groups.
    groups_per_batch = max(
        1, _CACHED_SHARDS_PER_CORE * spark.sparkContext.defaultParallelism // num_shards
    )
    for groups in batched(batched(pending_members, group_size), groups_per_batch):
        record_dtype = get_record_dtype(_get_binnings(groups))
        with closing(
            DistributedShards(
                _into_shards(labelled_df, groups, num_shards), record_dtype, num_shards
            )
        ) as shards:
            models |= learner(shards, groups)
    return TreeBag(predictors, models, rates)


def init_growth_state(
    team: MemberGroup,
    objective: Objective,
    stumps: Trees,
    tree_indices: np.ndarray | int,
) -> GrowthState:
    """Create a growth state from ``stumps``, seeding each tree by its index within its member."""
    predictors = team[0].binning.predictors
    num_trees = len(stumps.roots)
    seeds = np.full(num_trees, objective.params.seed % 2**64, np.uint64)
    member_ids = np.array([member.number for member in team])[stumps.owner]
    tree_seeds = derive_seeds(
        derive_seeds(derive_seeds(seeds, 0), member_ids), tree_indices
    )
    return GrowthState(
        objective,
        is_category=np.isin(predictors.names, predictors.categories),
        bin_counts=np.array([member.binning.sizes for member in team]),
        trees=stumps,
        tree_keys=tree_seeds,
        leaf_counts=np.ones(num_trees, np.intp),
        nodes=stumps.roots,
        tree_of=stumps.roots,
        node_keys=tree_seeds,
    )


def _count_class_sizes(rows: DataFrame) -> dict[int, list[int]]:
    """Count each member's negative and positive rows, first for training, then for evaluation."""
    count_exprs = [
        F.count_if(F.col(flag_col) & (F.col("_label") == label))
        for flag_col in ("_trains", "_watched")
        for label in (0, 1)
    ]
    return {
        member: counts
        for member, *counts in rows.groupBy(MEMBER).agg(*count_exprs).collect()
    }


def _lookup_by_member(values: Mapping[int, float]) -> Column:
    pairs = ", ".join(map(repr, chain(*values.items())))
    return F.expr(f"map({pairs})").cast("map<int,double>")[F.col(MEMBER)]


def _plan_shard_layout(
    spark: SparkSession, rows: int, predictors: int, members: int
) -> tuple[int, int]:
    """Return the number of shards and the number of members per group.

    Use enough shards to cap their size, and more if idle cores would get a worthwhile workload.
    For large shards, round the count up to fill the last wave of tasks, which every job waits for.
    When tasks process several shards, each task gets the same number.
    """
    cores = spark.sparkContext.defaultParallelism
    max_shard_rows = get_setting(spark, "shardMaxRows")
    max_useful_shards = rows * predictors // get_setting(spark, "shardMinValues")
    num_shards = max(
        2, ceil(rows / max_shard_rows), min(max_useful_shards, cores // max(members, 1))
    )
    if rows > max_shard_rows:
        num_shards = ceil(members * num_shards / cores) * cores // members
    num_shards += -num_shards % get_tasks_per_group(spark, num_shards)
    return num_shards, max(
        1,
        min(
            ceil(members * num_shards / cores),
            num_shards * max_shard_rows // max(rows, 1),
        ),
    )


def _get_binnings(teams: Sequence[MemberGroup]) -> list[list[Binning]]:
    return [[member.binning for member in group] for group in teams]


def _into_shards(
    rows: DataFrame, teams: Sequence[MemberGroup], width: int
) -> DataFrame:
    """Bin and repartition the rows so that each partition is one random shard of one group.

    Rows are sorted deterministically so that a recomputed shard stays aligned with its scores.
    """
    group_by_member = {
        member.number: i for i, group in enumerate(teams) for member in group
    }
    index_by_member = {
        member.number: i for group in teams for i, member in enumerate(group)
    }
    group_id, owner = (
        _lookup_by_member(mapping).cast("int")
        for mapping in (group_by_member, index_by_member)
    )
    shard_id = (
        group_id * width + F.pmod(F.shiftright("_ticket", 32), F.lit(width))
    ).cast("int")
    return (
        rows.filter(F.col(MEMBER).isin(*group_by_member))
        .withColumns({"_team": group_id, "_owner": owner, "_shard": shard_id})
        .transform(as_records, _get_binnings(teams))
        .repartitionById(len(teams) * width, "_shard")
        .sortWithinPartitions("_record")
    )
