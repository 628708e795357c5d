"""Physical plans: what Catalyst makes of the reports.

Broadcasts are switched off so the plans look as they would with tables
too large to broadcast.
"""

import pytest

from reelstats.plans import movie_reports

from .conftest import data_dir


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_rated_movies", "top_male_movies", "top_female_movies",
                                  "most_rated_movies", "most_active_users"])
def test_top_k_without_global_sort(no_broadcast, name):
    plan = _plan(getattr(movie_reports, name)(no_broadcast, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["top_rated_per_genre", "top_rated_movies_by_decade",
                                  "top_rated_by_age_band"])
def test_top_k_per_group_limits_before_the_shuffle(no_broadcast, name):
    plan = _plan(getattr(movie_reports, name)(no_broadcast, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(no_broadcast):
    df = movie_reports.top_rated_movies(no_broadcast, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), " \
           "LessThanOrEqual(rating,5)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in plan
    assert "PushedFilters: [In(gender, [F,M])" in plan


def test_gender_statistics_take_one_aggregation_shuffle(no_broadcast):
    plan = _plan(movie_reports.movie_gender_stats(no_broadcast, data_dir("sf0.001")))
    # Two exchanges for the join to users, one for the per-movie aggregate.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_count" in plan or "partial_avg" in plan


def test_hot_user_is_split_across_tasks(spark):
    # Made-up ratings: user 1 holds a third of all rows.
    from pyspark.sql import functions as F
    from reelstats.operators.rankings import movie_gender_stats
    n = 90_000
    ratings = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("user_id"),
        (F.col("id") % 101).alias("movie_id"), (F.col("id") % 5 + 1).cast("int").alias("rating"))
    users = spark.range(1, 1000).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") % 2 == 0, "M").otherwise("F").alias("gender"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = movie_gender_stats(ratings, users)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sum(r.n for r in rows) == n
    assert "SortMergeJoin(skew=true)" in plan


def test_joint_offsets_never_shuffle_the_ratings_again(no_broadcast):
    from reelstats.operators import biases
    train = no_broadcast.range(1000).selectExpr("id % 50 user_id", "id % 70 movie_id", "cast(id % 5 + 1 as int) rating")
    pairs = biases._pairs_by_user(train, 3.0).persist()
    pairs.count()
    state = no_broadcast.createDataFrame([("user", 1, 1.0, 1.0), ("movie", 1, 1.0, 1.0)], "kind string, id bigint, diag double, p double")
    lines = _plan(biases._matvec(pairs, state, True)).splitlines()
    pairs.unpersist()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
    assert len(scans) == 2
    for i in scans:
        above, least = [], depth[i]
        for k in range(i - 1, -1, -1):
            if depth[k] < least:
                above.append(lines[k])
                least = depth[k]
        first = next(line for line in above if "Exchange" in line or "Aggregate" in line)
        assert "Aggregate" in first
