"""Final tables of the maintenance jobs stated in plain SQL over views of the
data folder's tables.

Each constant computes the rows that the ``run_*`` function it is named
after in ``reelstats.plans.maintenance`` ends with.
"""

from reelstats.functions.titles import YEAR_SUFFIX
from reelstats.plans.line_reports_sql import (MOVIE_CATALOGUE_SQL, PARSED_RATINGS_SQL,
                                              USER_PROFILES_SQL)
from reelstats.plans.movie_reports_sql import CLEAN_RATINGS_SQL, UPSERT_CURRENT_RATINGS_SQL

INCREMENTAL_MOVIE_STATS_MERGE_SQL = """
SELECT movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS total,
       sum(rating) / count(*) AS avg_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

WRITE_RATINGS_BY_MONTH_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts, received_at,
       CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
FROM ratings WHERE rating BETWEEN 1 AND 5
"""

INGEST_RATING_FILES_SQL = PARSED_RATINGS_SQL

LOAD_USER_PROFILES_SQL = USER_PROFILES_SQL

LOAD_MOVIE_CATALOG_SQL = MOVIE_CATALOGUE_SQL

CLEAN_RATINGS_TABLE_SQL = CLEAN_RATINGS_SQL

CURRENT_RATINGS_TABLE_SQL = UPSERT_CURRENT_RATINGS_SQL

ENRICHED_RATINGS_SQL = f"""
WITH pieces AS (
  SELECT movie_id, unnest(p) AS g, generate_subscripts(p, 1) AS pos
  FROM (SELECT movie_id, string_split(raw_genres, '|') AS p FROM movies)),
firsts AS (SELECT movie_id, g, min(pos) AS pos FROM pieces WHERE g <> '' GROUP BY movie_id, g),
lists AS (SELECT movie_id, list(g ORDER BY pos) AS genres FROM firsts GROUP BY movie_id)
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.received_at, u.gender, u.age, u.occupation, u.zip,
       regexp_replace(m.raw_title, '{YEAR_SUFFIX}', '') AS title,
       CASE WHEN regexp_matches(m.raw_title, '{YEAR_SUFFIX}')
            THEN CAST(regexp_extract(m.raw_title, '{YEAR_SUFFIX}', 1) AS INTEGER) END AS year,
       coalesce(l.genres, []) AS genres
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
LEFT JOIN lists l ON r.movie_id = l.movie_id
WHERE r.rating BETWEEN 1 AND 5
"""
