"""Command-line entry to the file jobs.

Run with ``spark-submit`` (or ``python -m reelstats.plans.cli``)::

    python -m reelstats.plans.cli key-totals INPUT OUTPUT [--rejects PATH]
    python -m reelstats.plans.cli text-word-count INPUT OUTPUT
    python -m reelstats.plans.cli title-word-count MOVIES OUTPUT [--sql]
    python -m reelstats.plans.cli best-rated RATINGS USERS MOVIES OUTPUT [--k 10] [--min-each 10]
    python -m reelstats.plans.cli gender-gap RATINGS USERS MOVIES OUTPUT [--k 10] [--min-each 10]
    python -m reelstats.plans.cli favourite-genres RATINGS USERS MOVIES OUTPUT
    python -m reelstats.plans.cli evaluate-models RATINGS OUTPUT
    python -m reelstats.plans.cli predict RATINGS OUTPUT [--requests CSV]
    python -m reelstats.plans.cli ingest LANDING STATE

Inputs are folders of text files unless ``--input-format parquet`` names
landed-lines tables.  Outputs must not exist yet; tabular outputs that are
not text lines are written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from reelstats.plans import file_jobs, maintenance
from reelstats.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelstats", description=__doc__.split("\n\n")[0])
    p.add_argument("--input-format", choices=["text", "parquet"], default="text")
    p.add_argument("--encoding", default="UTF-8", help="encoding of text files")
    p.add_argument("--master", default=None, help="Spark master (spark-submit sets it)")
    sub = p.add_subparsers(dest="job", required=True)
    kt = sub.add_parser("key-totals", help="total 'name,count' lines per name")
    kt.add_argument("input")
    kt.add_argument("output")
    kt.add_argument("--rejects", default=None, help="folder for malformed lines")
    wc = sub.add_parser("text-word-count", help="word counts of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    tw = sub.add_parser("title-word-count", help="word counts of movie titles")
    tw.add_argument("movies")
    tw.add_argument("output")
    tw.add_argument("--sql", action="store_true", help="count with the SQL statement")
    helps = {"best-rated": "the k best-rated movies as 'title::score' lines",
             "gender-gap": "the k movies most preferred by men and by women",
             "favourite-genres": "genres ranked per gender by mean rating (Parquet)",
             "evaluate-models": "test MSE of the three baseline predictors (Parquet)",
             "predict": "bias-model predictions for every test rating (Parquet)"}
    for name in ("best-rated", "gender-gap", "favourite-genres"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("ratings")
        s.add_argument("users")
        s.add_argument("movies")
        s.add_argument("output")
        if name != "favourite-genres":
            s.add_argument("--k", type=int, default=10)
            s.add_argument("--min-each", type=int, default=10)
    for name in ("evaluate-models", "predict"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("ratings")
        s.add_argument("output")
        if name == "predict":
            s.add_argument("--requests", default=None,
                           help="folder of 'user,movie' lines to predict instead of test ratings")
    ing = sub.add_parser("ingest", help="ingest newly landed rating files")
    ing.add_argument("landing")
    ing.add_argument("state")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"reelstats {args.job}", master=args.master)
    fmt = args.input_format, args.encoding
    if args.job == "key-totals":
        file_jobs.key_totals_job(spark, args.input, args.output, args.rejects, *fmt)
    elif args.job == "text-word-count":
        file_jobs.text_word_count_job(spark, args.input, args.output, *fmt)
    elif args.job == "title-word-count":
        job = file_jobs.title_word_count_sql_job if args.sql else file_jobs.title_word_count_job
        job(spark, args.movies, args.output, *fmt)
    elif args.job == "best-rated":
        file_jobs.best_rated_movies_job(spark, args.ratings, args.users, args.movies, args.output,
                                        args.k, args.min_each, *fmt)
    elif args.job == "gender-gap":
        file_jobs.gender_gap_movies_job(spark, args.ratings, args.users, args.movies, args.output,
                                        args.k, args.min_each, *fmt)
    elif args.job == "favourite-genres":
        file_jobs.favourite_genres_job(spark, args.ratings, args.users, args.movies, *fmt) \
            .write.mode("errorifexists").parquet(args.output)
    elif args.job == "evaluate-models":
        file_jobs.rating_model_evaluation_job(spark, args.ratings, *fmt) \
            .write.mode("errorifexists").parquet(args.output)
    elif args.job == "predict" and args.requests:
        file_jobs.requested_predictions_job(spark, args.ratings, args.requests, args.output, *fmt)
    elif args.job == "predict":
        file_jobs.rating_prediction_job(spark, args.ratings, *fmt) \
            .write.mode("errorifexists").parquet(args.output)
    elif args.job == "ingest":
        landed = file_jobs.read_lines_landed(spark, args.landing, *fmt)
        maintenance.ingest_rating_files(spark, landed, args.state)
    return 0


if __name__ == "__main__":
    sys.exit(main())
