"""Publishing the collected ratings as anonymous ``::`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.factorization import numbered
from reelstats.operators.ratings import current_ratings
from reelstats.plans.csv_release import joined_line
from reelstats.session import materialize, scratch_path
from reelstats.sources import tables
from reelstats.sources.sinks import path_exists

AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)


def _lines(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with their ``line``, without those whose line would not read back."""
    fields = [F.col(name).cast("string") for name in columns]
    line, fits = joined_line(*fields)
    return records.withColumn("line", line).where(fits & (fields[-1] != ""))


def publish_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame, output_path: str,
                    least_ratings: int = 20, salt: str = "release:42") -> None:
    """Write ``movies``, ``users`` and ``ratings`` below ``output_path``, with users renumbered.

    Released are movies whose line reads back, users with complete profiles and ``least_ratings``
    current ratings of such movies, and these ratings. Users get the numbers from 1 in the order of
    a digest of the salt and their id, which itself is written nowhere.
    """
    spark = ratings.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder {output_path} already exists")
    released = materialize(_lines(movies, "movie_id", "raw_title", "raw_genres"))
    rated = current_ratings(ratings).where("ts IS NOT NULL").join(released.select("movie_id"), "movie_id", "left_semi")
    complete = users.where(F.col("gender").isin("M", "F") & F.col("age").isin(*AGE_BANDS) & F.col("occupation").between(0, 20))
    active = rated.groupBy("user_id").count().where(F.col("count") >= least_ratings)
    people = materialize(_lines(complete, "user_id", "gender", "age", "occupation", "zip").drop("line")
                         .join(active, "user_id", "left_semi").withColumn("id", F.md5(F.concat(F.lit(f"{salt}:"), F.col("user_id").cast("string")))))
    people = materialize(people.join(numbered(people.select("id"), in_order=True), "id").withColumn("no", F.col("number") + 1))
    released.select("line").write.text(f"{output_path}/movies")
    _lines(people, "no", "gender", "age", "occupation", "zip").select("line").write.text(f"{output_path}/users")
    _lines(rated.join(people.select("user_id", "no"), "user_id"), "no", "movie_id", "rating", "ts").select("line").write.text(f"{output_path}/ratings")


def run_publish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, line`` of all released files, read back."""
    path = scratch_path(spark, "release")
    publish_ratings(tables.ratings(spark, data_dir), tables.users(spark, data_dir), tables.movies(spark, data_dir), path)
    files = [spark.read.text(f"{path}/{name}").select(F.lit(name).alias("file"), F.col("value").alias("line"))
             for name in ("movies", "users", "ratings")]
    return files[0].union(files[1]).union(files[2])
