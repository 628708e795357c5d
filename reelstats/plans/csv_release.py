"""Turning a ratings release in quoted CSV files into the ``::`` files that the other jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.sinks import path_exists

SEPARATOR = "::"


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str], multiline: bool) -> DataFrame:
    """Records of CSV files with a header line, as text, with empty fields as empty texts.

    Quotes inside quoted fields are doubled. With ``multiline``, quoted fields may hold line breaks; Spark
    then reads each file in one task, so large files are better read without.
    """
    schema = ", ".join(f"{name} string" for name in columns)
    rows = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("maxCharsPerColumn", -1).option("mode", "FAILFAST").csv(path))
    return rows.select(*(F.coalesce(name, F.lit("")).alias(name) for name in columns))


def joined_line(*fields: Column) -> tuple[Column, Column]:
    """Fields joined by ``::``, and whether the line stays whole and splits into the same fields."""
    line = F.concat_ws(SEPARATOR, *fields)
    return line, ~line.rlike(r"[\n\r]") & (F.split(line, SEPARATOR, -1) == F.array(*fields))


def convert_csv_release(spark: SparkSession, movies_path: str, ratings_path: str, output_path: str) -> None:
    """Write ``<output>/movies`` with lines ``movie::title::genres`` and ``<output>/ratings`` with lines
    ``user::movie::star::timestamp``.

    Stars such as ``4.0`` become whole numbers; all other text stays as it is. Records that the format
    cannot hold, because a field contains a line break or makes another separator, are written to
    ``<output>/movies-rejects`` and ``<output>/ratings-rejects`` as Parquet rows instead.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder {output_path} already exists")
    movies = read_quoted_csv(spark, movies_path, ["movieId", "title", "genres"], multiline=True)
    ratings = read_quoted_csv(spark, ratings_path, ["userId", "movieId", "rating", "timestamp"], multiline=False)
    ratings = ratings.withColumn("rating", F.regexp_replace("rating", r"\.0+$", ""))
    for name, records in (("movies", movies), ("ratings", ratings)):
        line, fits = joined_line(*map(F.col, records.columns))
        records.where(fits).select(line.alias("value")).write.text(f"{output_path}/{name}")
        records.where(~fits).write.parquet(f"{output_path}/{name}-rejects")
