from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, collect_filtered_ids
from tests.support import setting, collect_tuples
from visatide.llm.joins import skew_join_with_counts, anti_join_by_id
from visatide.operators.joins import split_by_bitmap_filter


def test_anti_join_resolves_bitmap_filter_collisions(spark):
    colliding_id = 5 + (1 << 26)
    docs = make_documents_df(
        spark,
        [(doc_id, "text") for doc_id in (None, -1, 5, 6, colliding_id, 2**63 - 1)],
    )
    excluded_df = spark.createDataFrame([(5,), (5,), (-1,), (None,)], "doc_id long")
    assert [
        collect_filtered_ids(df)
        for df in split_by_bitmap_filter(docs, excluded_df, "doc_id")
    ] == [[-1, 5, colliding_id, 2**63 - 1], [None, 6]]
    assert collect_filtered_ids(anti_join_by_id(docs, excluded_df)) == [
        None,
        6,
        colliding_id,
        2**63 - 1,
    ]


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 16),
    ):
        joined_df = skew_join_with_counts(
            df, df.groupBy("key").agg(F.count("*").alias("n")), ["key"], ["id"]
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.5 * 30_000 / 16
