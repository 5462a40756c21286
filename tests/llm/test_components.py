import random

import pyarrow as pa
from pyspark.sql import functions as F

from clickyield.llm.components import connected_components
from clickyield.llm.groups import with_group_aggregates, with_weighted_buckets
from clickyield.llm.rows import bounded_sample
from tests.comparing import collect_sorted_rows
from tests.llm.building import table


def test_connected_components_handles_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(500, spoke) for spoke in range(200, 500)]]
    edges += [(700, 700), (701, None), (None, None), (801, 800), (800, 801), (800, 801)]
    components_df = connected_components(
        table(spark, edges, a=pa.int64(), b=pa.int64())
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 501)
    ]
    assert collect_sorted_rows(components_df) == [*expected, (801, 800)]


def test_hot_key_is_aggregated_correctly_and_split_into_buckets(strained):
    df = strained.range(3000).withColumn("key", F.greatest("id", F.lit(999)))
    aggregated_df = with_group_aggregates(df, ["key"], ["id"], size=F.count("*")).drop(
        "key"
    )
    assert collect_sorted_rows(aggregated_df) == [
        (n, 1000 if n < 1000 else 1) for n in range(3000)
    ]
    bucketed_df = with_weighted_buckets(
        df.withColumn("weight", F.lit(2)), "key", "id", "weight", limit=200
    )
    assert (
        bucketed_df.groupBy("key", "part").count().agg(F.max("count")).first()[0] < 150
    )


def test_sample_is_bounded_and_independent_of_row_order_and_partitioning(spark):
    sample = bounded_sample(spark.range(5000), 70).collect()
    assert len(sample) == 70
    assert sample == bounded_sample(spark.range(4999, -1, -1, 3), 70).collect()
    assert bounded_sample(spark.range(5), 70).count() == 5
