"""Jointly fitted, regularised user and movie rating offsets.

Minimises, over training rows, the sum of (r - mu - b_user - b_movie)^2
plus ``reg_user`` times the squared user offsets plus ``reg_movie`` times
the squared movie offsets, with ``mu`` the mean training star held fixed.
The minimiser solves a sparse symmetric positive-definite linear system

    (reg_user + n_u) b_u + sum_m c_um b_m = sum_m (s_um - c_um mu)
    (reg_movie + n_m) b_m + sum_u c_um b_u = sum_u (s_um - c_um mu)

with ``c_um`` and ``s_um`` the count and star sum of a user and movie.
Alternating the two half-updates converges slowly when users and movies
have many ratings, so the system is solved by conjugate gradients with a
diagonal preconditioner.  Vectors are DataFrames keyed by ``(kind, id)``;
a matrix-vector product is two joins and two aggregations over the
per-pair table.  That table is kept partitioned and sorted by user and the
movies' values are broadcast (unless there are very many), so that an
iteration shuffles vectors only, never pairs.  Every iteration's state is checkpointed to the
session's checkpoint folder, so lineage stays short and a lost executor
costs at most one iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from reelstats.session import materialize

USER, MOVIE = "user", "movie"


def _pairs_by_user(train: DataFrame, mu: float) -> DataFrame:
    """``user_id, movie_id, c, s, g`` per user and movie, partitioned and sorted by user."""
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (train.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).cast("double").alias("c"),
                 F.sum("rating").cast("double").alias("s"))
            .withColumn("g", F.col("s") - F.col("c") * F.lit(mu))
            .repartition(parts, "user_id").sortWithinPartitions("user_id"))


def _matvec(pairs: DataFrame, state: DataFrame, few_movies: bool) -> DataFrame:
    """``kind, id, ap``: the system matrix times the state's ``p`` column."""
    pm = state.where(F.col("kind") == MOVIE).select(F.col("id").alias("movie_id"),
                                                    F.col("p").alias("pv"))
    pu = state.where(F.col("kind") == USER).select(F.col("id").alias("user_id"),
                                                   F.col("p").alias("pv"))
    pm = F.broadcast(pm) if few_movies else pm
    to_users = (pairs.join(pm, "movie_id").groupBy("user_id")
                .agg(F.sum(F.col("c") * F.col("pv")).alias("off"))
                .select(F.lit(USER).alias("kind"), F.col("user_id").alias("id"), "off"))
    to_movies = (pairs.join(pu, "user_id").groupBy("movie_id")
                 .agg(F.sum(F.col("c") * F.col("pv")).alias("off"))
                 .select(F.lit(MOVIE).alias("kind"), F.col("movie_id").alias("id"), "off"))
    off = to_users.unionByName(to_movies)
    return (state.join(off, ["kind", "id"], "left")
            .withColumn("ap", F.col("diag") * F.col("p") + F.coalesce("off", F.lit(0.0)))
            .drop("off"))


def _total(df: DataFrame, expr) -> float:
    value = df.agg(F.sum(expr)).first()[0]
    return float(value or 0.0)


def fit_joint_biases(train: DataFrame, reg_user: float = 10.0, reg_movie: float = 25.0,
                     rel_tol: float = 1e-8, max_iter: int = 200,
                     checkpoint_every: int = 1) -> DataFrame:
    """``kind, id, bias``: one row per training user ('user') and movie ('movie').

    Iterates until the preconditioned residual falls below ``rel_tol``
    relative to the right-hand side; raises RuntimeError if ``max_iter``
    iterations do not suffice.  Scalars (step sizes, residual norms)
    are the only values that reach the driver.  Each iteration's state is
    cached; every ``checkpoint_every`` iterations it is checkpointed to the
    checkpoint folder, which cuts the lineage and lets older caches go.
    """
    mu = train.agg(F.avg("rating").cast("double")).first()[0]
    if mu is None:
        return train.sparkSession.createDataFrame([], "kind string, id bigint, bias double")
    pairs = _pairs_by_user(train, mu).persist(StorageLevel.MEMORY_AND_DISK)
    users = pairs.groupBy("user_id").agg(F.sum("c").alias("n"), F.sum("g").alias("b")).select(
        F.lit(USER).alias("kind"), F.col("user_id").alias("id"),
        (F.lit(reg_user) + F.col("n")).alias("diag"), "b")
    movies = pairs.groupBy("movie_id").agg(F.sum("c").alias("n"), F.sum("g").alias("b")).select(
        F.lit(MOVIE).alias("kind"), F.col("movie_id").alias("id"),
        (F.lit(reg_movie) + F.col("n")).alias("diag"), "b")
    # x = 0, r = b, z = r / diag, p = z
    state = (users.unionByName(movies)
             .select("kind", "id", "diag", F.lit(0.0).alias("x"), F.col("b").alias("r"),
                     (F.col("b") / F.col("diag")).alias("p")))
    state = materialize(state)
    few_movies = state.where(F.col("kind") == MOVIE).count() <= DEFAULT_MAX_BROADCAST_ROWS
    rz = _total(state, F.col("r") * F.col("r") / F.col("diag"))
    norm0 = rz ** 0.5
    iterations = 0
    cached: list[DataFrame] = []
    while iterations < max_iter and norm0 > 0.0 and rz ** 0.5 > rel_tol * norm0:
        with_ap = _matvec(pairs, state, few_movies).persist(StorageLevel.MEMORY_AND_DISK)
        # This sum computes A p once and fills the cache that the rest reads.
        alpha = rz / _total(with_ap, F.col("p") * F.col("ap"))
        iterations += 1
        if iterations % checkpoint_every == 0:
            checkpointed = with_ap.checkpoint(eager=True)
            for old in cached + [with_ap]:
                old.unpersist()
            cached, with_ap = [], checkpointed
        else:
            cached.append(with_ap)
        r_new = F.col("r") - F.lit(alpha) * F.col("ap")
        rz_new = _total(with_ap, r_new * r_new / F.col("diag"))
        beta = rz_new / rz
        state = with_ap.select(
            "kind", "id", "diag",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            r_new.alias("r"),
            (r_new / F.col("diag") + F.lit(beta) * F.col("p")).alias("p"))
        rz = rz_new
    if rz ** 0.5 > rel_tol * norm0:
        raise RuntimeError(f"the offsets did not converge within {max_iter} iterations")
    result = materialize(state.select("kind", "id", F.col("x").alias("bias")))
    for old in cached:
        old.unpersist()
    pairs.unpersist()
    return result
