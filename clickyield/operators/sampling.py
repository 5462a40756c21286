"""Seeded, exact-size sampling without sorting or shuffling the rows.

Each row gets a seeded hash of its id (see ``ticket``), and a sample of size n is the n rows with
the lowest hashes. Hashes are uniform, so the n-th lowest lies in a narrow band around its expected
value: one pass counts the rows below the band and ranks the few inside it (Meng, "Scalable Simple
Random Sampling and Stratified Sampling", 2013). The sample itself is then a plain filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import exp, factorial, floor, log1p, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.keys import ticket, hash_threshold
from clickyield.functions.scores import is_labelled
from clickyield.schemas import LABEL
from clickyield.session import ensure_min_partitions

MEMBER = "member"

_BAND_DEVIATIONS = 6
_OVERSAMPLING_STDDEVS = 12


def poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, ..., 16. Intended for a ``mean`` of at most one."""
    return list(accumulate(exp(-mean) * mean**k / factorial(k) for k in range(17)))


@dataclass(frozen=True)
class SampleQuota:
    """A proportional sample size: one row in ``one_in``, capped at ``at_most``."""

    one_in: int
    at_most: int

    def of(self, population: int) -> int:
        """Return the sample size for ``population`` rows, rounded up."""
        return min(self.at_most, -(-population // self.one_in))


def for_each_member(rows: DataFrame, members: Sequence[int]) -> DataFrame:
    """Replicate each row once per ensemble member, map-side so the copies are never shuffled."""
    if not members:
        raise ValueError("a bag needs at least one member")
    return ensure_min_partitions(rows).select(
        F.explode(_int_array_literal(members)).alias(MEMBER), "*"
    )


def exact_sample(
    rows: DataFrame, size: int | SampleQuota, seed: int, identity: str = "row_id"
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement. ``identity`` must be unique."""
    spec = _make_sample_spec(rows.count(), size)
    return rows.filter(
        _exact_sample_condition(rows, F.lit(0), ticket(seed, identity), {0: spec})
    )


def downsample_negatives(
    rows: DataFrame,
    num_negatives: int | SampleQuota,
    seed: int,
    identity: str = "row_id",
) -> DataFrame:
    """Keep all positive rows and a random sample of exactly ``num_negatives`` negative rows."""
    negatives = rows.filter(F.col(LABEL) == 0)
    is_sampled = _exact_sample_condition(
        negatives,
        F.lit(0),
        ticket(seed, identity),
        {0: _make_sample_spec(negatives.count(), num_negatives)},
    )
    return rows.filter(_is_positive_or_sampled(is_sampled))


def sample_negatives_by_fraction(
    rows: DataFrame, share: float, seed: int, identity: str = "row_id"
) -> DataFrame:
    """Keep all positive rows, and each negative row independently with probability ``share``."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    return rows.filter(
        _is_positive_or_sampled(ticket(seed, identity) <= hash_threshold(share))
    )


def downsample_per_member(
    rows: DataFrame,
    members: Sequence[int],
    num_negatives: int | SampleQuota,
    seed: int,
    identity: str = "row_id",
) -> DataFrame:
    """Downsample negatives independently for each ensemble member, sharing passes over the data.

    A member's sample depends only on its own index, not on which other members are sampled with it.
    """
    negatives = rows.filter(F.col(LABEL) == 0)
    spec = _make_sample_spec(negatives.count(), num_negatives)
    share = _oversampled_size(spec.size) / max(spec.population, 1)
    if share < 0.5:
        candidates = _poisson_draws(
            negatives, members, -log1p(-share), seed, identity, repeats=False
        )
        candidates = candidates.drop("draw_no")
        spec = _SampleSpec(_oversampled_size(spec.size), spec.size)
    else:
        candidates = for_each_member(negatives, members)
    row_hash = ticket(seed, MEMBER, identity)
    is_sampled = _exact_sample_condition(
        candidates, F.col(MEMBER), row_hash, dict.fromkeys(members, spec)
    )
    return for_each_member(rows.filter(F.col(LABEL) == 1), members).union(
        candidates.filter(is_sampled)
    )


def stratified_split(
    rows: DataFrame, holdout_share: float, seed: int, identity: str = "row_id"
) -> DataFrame:
    """Return the labelled rows with ``split`` set to ``holdout`` or ``train``, stratified by label.

    Each class holds out exactly ``holdout_share`` of its rows, rounded half up.
    """
    share = Fraction(str(holdout_share))
    if not 0 <= share <= 1:
        raise ValueError(f"holdout share must lie between 0 and 1, not {holdout_share}")
    labelled = rows.filter(is_labelled())
    specs = {
        label: _SampleSpec(count, floor(share * count + Fraction(1, 2)))
        for label, count in labelled.groupBy(LABEL).count().collect()
    }
    is_holdout = _exact_sample_condition(
        labelled, F.col(LABEL), ticket(seed, identity), specs
    )
    return labelled.withColumn(
        "split", F.when(is_holdout, "holdout").otherwise("train")
    )


def balanced_resamples(
    rows: DataFrame, members: int, seed: int, identity: str = "row_id"
) -> DataFrame:
    """Draw a class-balanced bootstrap sample of the labelled rows for each ensemble member.

    There is one output row per draw, and ``draw_no`` distinguishes a member's repeated draws of a
    row. Draws per row are Poisson(1), which needs no coordination between rows. The majority class
    uses a lower rate to avoid generating most of the draws that downsampling would discard.
    """
    class_sizes = rows.agg(
        *[F.count_if(F.col(LABEL) == label) for label in (0, 1)]
    ).first()
    means = [
        min(1.0, _oversampled_size(min(class_sizes)) / max(size, 1))
        for size in class_sizes
    ]
    negatives, positives = (
        _poisson_draws(
            rows.filter(F.col(LABEL) == label), range(members), mean, seed, identity
        )
        for label, mean in enumerate(means)
    )
    candidates = negatives.union(positives)
    stratum = F.shiftleft(MEMBER, 1).bitwiseOR(F.col(LABEL))
    totals = dict(candidates.groupBy(stratum).count().collect())
    specs = {
        index: _SampleSpec(total, min(total, totals.get(index ^ 1, 0)))
        for index, total in totals.items()
    }
    return candidates.filter(
        _exact_sample_condition(
            candidates, stratum, ticket(seed, MEMBER, "draw_no", identity), specs
        )
    )


def _oversampled_size(size: int) -> int:
    """Return a target size with enough margin to almost certainly yield at least ``size`` rows."""
    return round(size + _OVERSAMPLING_STDDEVS * (sqrt(size) + _OVERSAMPLING_STDDEVS))


def _poisson_draws(
    rows: DataFrame,
    members: Sequence[int],
    mean: float,
    seed: int,
    identity: str,
    repeats: bool = True,
) -> DataFrame:
    """Sample each row Poisson(``mean``) times per member, without cross joining rows and members.

    Members are grouped into blocks that each draw a row about once in total. Each row gets a draw
    count per block, and the draws are then assigned to members, so cost follows input plus output.
    """
    block_size = floor(1 / mean)
    blocks = for_each_member(rows, sorted({member // block_size for member in members}))
    row_hash = ticket(seed, F.lit("draws"), MEMBER, identity)
    cdf = poisson_cdf(block_size * mean)
    num_draws = F.coalesce(
        *[
            F.when(row_hash < hash_threshold(prob), count)
            for count, prob in enumerate(cdf)
        ],
        F.lit(len(cdf)),
    )
    member_ids = F.transform(
        F.sequence(F.lit(1), num_draws),
        lambda draw: (
            F.col(MEMBER) * block_size + F.pmod(F.xxhash64(row_hash, draw), block_size)
        ).cast("int"),
    )
    member_ids = F.posexplode(member_ids if repeats else F.array_distinct(member_ids))
    return (
        blocks.filter(row_hash >= hash_threshold(cdf[0]))
        .select(*rows.columns, member_ids.alias("draw_no", "_taker"))
        .select(F.col("_taker").alias(MEMBER), *rows.columns, "draw_no")
        .filter(F.expr(f"{MEMBER} IN ({', '.join(map(str, members))})"))
    )


@dataclass(frozen=True)
class _SampleSpec:
    population: int
    size: int

    def band(self, num_stddevs: float) -> tuple[int, int]:
        """Return the hash range expected to contain the sample's threshold."""
        margin = num_stddevs * (sqrt(self.size) + num_stddevs)
        low, high = self.size - margin, self.size + margin
        return hash_threshold(low / self.population), hash_threshold(
            high / self.population
        )


def _make_sample_spec(population: int, size: int | SampleQuota) -> _SampleSpec:
    size = size.of(population) if isinstance(size, SampleQuota) else size
    if not 0 <= size <= population:
        raise ValueError(f"cannot draw {size} rows from a population of {population}")
    return _SampleSpec(population, size)


def _is_positive_or_sampled(is_sampled: Column) -> Column:
    return (F.col(LABEL) == 1) | ((F.col(LABEL) == 0) & is_sampled)


def _int_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value:d}' for value in values)})")


def _lookup_by_stratum(stratum: Column, values: Mapping[int, int]) -> Column:
    """Look up a 64-bit integer by stratum index, returning null if it is missing."""
    literals = [
        f"{values[i]}L" if i in values else "NULL" for i in range(max(values) + 1)
    ]
    return F.get(F.expr(f"array({', '.join(literals)})"), stratum)


def _exact_sample_condition(
    rows: DataFrame, stratum: Column, row_hash: Column, specs: Mapping[int, _SampleSpec]
) -> Column:
    """Build a predicate that selects exactly the requested number of rows from each stratum."""
    pending = {index: spec for index, spec in specs.items() if spec.size}
    thresholds: dict[int, int] = {}
    num_stddevs = _BAND_DEVIATIONS
    while pending:
        thresholds |= _find_sample_thresholds(
            rows, stratum, row_hash, pending, num_stddevs
        )
        pending = {
            index: spec for index, spec in pending.items() if index not in thresholds
        }
        if any(num_stddevs**2 > spec.population for spec in pending.values()):
            raise ValueError(
                "no sample has exactly that size: the rows' ids are not unique"
            )
        num_stddevs *= 4
    return (
        row_hash <= _lookup_by_stratum(stratum, thresholds)
        if thresholds
        else F.lit(False)
    )


def _find_sample_thresholds(
    rows: DataFrame,
    stratum: Column,
    row_hash: Column,
    specs: Mapping[int, _SampleSpec],
    num_stddevs: float,
) -> dict[int, int]:
    """Return the highest sampled hash per stratum, omitting strata where it is outside the band.

    All hashes below the band are aggregated into one row, so the window ranks only the band itself,
    whose row count grows with the square root of the sample size.
    """
    stratum_col = F.col("stratum")
    bands = {index: spec.band(num_stddevs) for index, spec in specs.items()}
    low = _lookup_by_stratum(
        stratum_col, {index: band[0] for index, band in bands.items()}
    )
    high = _lookup_by_stratum(
        stratum_col, {index: band[1] for index, band in bands.items()}
    )
    size = _lookup_by_stratum(
        stratum_col, {index: spec.size for index, spec in specs.items()}
    )
    return dict(
        rows.select(stratum.alias("stratum"), row_hash.alias("ticket"))
        .filter(F.col("ticket") <= high)
        .groupBy(stratum_col, F.greatest("ticket", low).alias("ticket"))
        .count()
        .withColumn(
            "rank",
            F.sum("count").over(Window.partitionBy(stratum_col).orderBy("ticket")),
        )
        .filter(F.col("rank") == size)
        .select(stratum_col, "ticket")
        .collect()
    )
