"""The line-parsing reports and file jobs stated in plain SQL over views of
the landed-lines tables (``rating_lines``, ``user_lines``, ``movie_lines``,
``count_lines``).

Each constant computes the same rows as the function it is named after in
``reelstats.plans.line_reports`` or ``reelstats.plans.file_jobs``.
"""

from reelstats.functions.text import WORD_PATTERN
from reelstats.functions.titles import YEAR_SUFFIX


def _fields(table: str, sep: str, extra: str = "") -> str:
    """Rows of ``table`` with ``f``: fields split at ``sep``, trailing empty ones dropped."""
    return f"""
  SELECT path, line_no, line{extra},
         list_slice(p, 1, coalesce(list_max(list_transform(
           range(1, len(p) + 1), lambda i: CASE WHEN p[i] <> '' THEN i ELSE 0 END)), 0)) AS f
  FROM (SELECT *, string_split(line, '{sep}') AS p FROM {table})"""


def _int(expr: str, bits: int = 32) -> str:
    typ = "INTEGER" if bits == 32 else "BIGINT"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END"


_EARLIEST_RATING_LINES = """
  SELECT r.path, r.line_no, r.line FROM rating_lines r
  JOIN (SELECT path, min(landed_at) AS landed_at FROM rating_lines GROUP BY path) f
    ON r.path = f.path AND r.landed_at = f.landed_at"""

_PARSED_RATINGS = f"""
parsed_ratings AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields'
                 WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL
                      OR (nf >= 4 AND ts IS NULL) THEN 'bad_integer'
                 WHEN rating NOT BETWEEN 1 AND 5 THEN 'star_out_of_range' END AS reason
  FROM (SELECT path, line_no, line, len(f) AS nf,
               {_int('f[1]')} AS user_id, {_int('f[2]')} AS movie_id,
               {_int('f[3]')} AS rating, {_int('f[4]', 64)} AS ts
        FROM ({_fields('earliest', '::')})))"""

_PARSED_USERS = f"""
parsed_users AS (
  SELECT *, CASE WHEN nf < 5 THEN 'too_few_fields'
                 WHEN user_id IS NULL OR age IS NULL OR occupation IS NULL THEN 'bad_integer'
            END AS reason
  FROM (SELECT path, line_no, line, len(f) AS nf, {_int('f[1]')} AS user_id,
               f[2] AS gender, {_int('f[3]')} AS age, {_int('f[4]')} AS occupation, f[5] AS zip
        FROM ({_fields('user_lines', '::')})))"""

_PARSED_MOVIES = f"""
parsed_movies AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields'
                 WHEN movie_id IS NULL THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, len(f) AS nf, {_int('f[1]')} AS movie_id,
               f[2] AS raw_title, f[3] AS raw_genres
        FROM ({_fields('movie_lines', '::')})))"""

_PARSED_COUNTS = f"""
parsed_counts AS (
  SELECT *, CASE WHEN nf < 2 THEN 'too_few_fields' WHEN count IS NULL THEN 'bad_count' END
              AS reason
  FROM (SELECT path, line_no, line, len(f) AS nf, f[1] AS name, {_int('f[2]')} AS count
        FROM ({_fields('count_lines', ',')})))"""

# Every parsed input, then the typed tables the movie jobs use.
_ALL = f"""
WITH earliest AS ({_EARLIEST_RATING_LINES}),
{_PARSED_RATINGS},
{_PARSED_USERS},
{_PARSED_MOVIES},
{_PARSED_COUNTS},
ratings AS (SELECT path, line_no, user_id, movie_id, rating, ts FROM parsed_ratings
            WHERE reason IS NULL),
users AS (SELECT user_id, gender, age, occupation, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY path DESC, line_no DESC) AS r
  FROM parsed_users WHERE reason IS NULL) WHERE r = 1),
movies AS (SELECT movie_id, raw_title, raw_genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) AS r
  FROM parsed_movies WHERE reason IS NULL) WHERE r = 1),
kept AS (
  SELECT r.movie_id, r.rating, u.gender FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE u.gender IN ('M', 'F')),
gstats AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
         count(*) FILTER (WHERE gender = 'M') AS n_male,
         count(*) FILTER (WHERE gender = 'F') AS n_female,
         avg(rating) FILTER (WHERE gender = 'M') AS avg_male,
         avg(rating) FILTER (WHERE gender = 'F') AS avg_female
  FROM kept GROUP BY movie_id),
eligible AS (
  SELECT s.*, regexp_replace(m.raw_title, '{YEAR_SUFFIX}', '') AS title
  FROM gstats s JOIN movies m ON s.movie_id = m.movie_id
  WHERE n_male >= 10 AND n_female >= 10),
genres AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS g FROM movies)
  WHERE g <> ''),
split AS (
  SELECT *, CAST(concat('0x', substr(md5(concat_ws(':', 'split', '42', user_id, movie_id)),
                                     1, 8)) AS BIGINT) / 4294967296 < 0.7 AS is_train
  FROM ratings),
train AS (SELECT * FROM split WHERE is_train),
test AS (SELECT * FROM split WHERE NOT is_train)
"""

RATING_LINE_REJECTS_SQL = _ALL + """
SELECT path, line_no, line, reason FROM parsed_ratings WHERE reason IS NOT NULL
"""

COUNT_LINE_REJECTS_SQL = _ALL + """
SELECT path, line_no, line, reason FROM parsed_counts WHERE reason IS NOT NULL
"""

USER_LINE_REJECTS_SQL = _ALL + """
SELECT path, line_no, line, reason FROM parsed_users WHERE reason IS NOT NULL
"""

MOVIE_LINE_REJECTS_SQL = _ALL + """
SELECT path, line_no, line, reason FROM parsed_movies WHERE reason IS NOT NULL
"""

PARSED_RATINGS_SQL = _ALL + "SELECT * FROM ratings"

USER_PROFILES_SQL = _ALL + "SELECT * FROM users"

MOVIE_CATALOGUE_SQL = _ALL + "SELECT * FROM movies"

KEY_TOTALS_SQL = _ALL + """
SELECT name, CAST(sum(count) AS BIGINT) AS total FROM parsed_counts WHERE reason IS NULL
GROUP BY name
"""

TITLE_WORD_COUNT_FROM_FILES_SQL = _ALL + f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(raw_title, '{YEAR_SUFFIX}', '')),
                                   '{WORD_PATTERN}')) AS word
  FROM movies)
GROUP BY word
"""

BEST_RATED_MOVIES_SQL = _ALL + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_rating AS score
FROM eligible ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

GENDER_GAP_MOVIES_SQL = _ALL + """
SELECT * FROM (
  SELECT 'male' AS list,
         CAST(row_number() OVER (ORDER BY avg_male - avg_female DESC, movie_id) AS INTEGER)
           AS rank, movie_id, title, avg_male - avg_female AS score
  FROM eligible ORDER BY score DESC, movie_id LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'female' AS list,
         CAST(row_number() OVER (ORDER BY avg_female - avg_male DESC, movie_id) AS INTEGER)
           AS rank, movie_id, title, avg_female - avg_male AS score
  FROM eligible ORDER BY score DESC, movie_id LIMIT 10)
"""

FAVOURITE_GENRES_FROM_FILES_SQL = _ALL + """
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, genre) AS INTEGER)
         AS rank,
       genre, n, avg_rating
FROM (SELECT k.gender, g.genre, count(*) AS n, avg(k.rating) AS avg_rating
      FROM kept k JOIN genres g ON k.movie_id = g.movie_id GROUP BY k.gender, g.genre)
"""

RATING_MODEL_EVALUATION_SQL = _ALL + """
, scored AS (
  SELECT rating,
         2.5::DOUBLE AS p_static,
         1 + 4 * CAST(concat('0x', substr(md5(concat_ws(':', 'random', '42', user_id, movie_id)),
                                          1, 8)) AS BIGINT) / 4294967296 AS p_random,
         (SELECT avg(rating) FROM train) AS p_mean
  FROM test)
SELECT 'static 2.5' AS model, avg(power(rating - p_static, 2)) AS mse FROM scored
UNION ALL SELECT 'random', avg(power(rating - p_random, 2)) FROM scored
UNION ALL SELECT 'global average', avg(power(rating - p_mean, 2)) FROM scored
"""

RATING_PREDICTION_SQL = _ALL + """
, mu AS (SELECT avg(rating) AS mu FROM train),
mb AS (SELECT movie_id, sum(rating - (SELECT mu FROM mu)) / (25 + count(*)) AS b_movie
       FROM train GROUP BY movie_id),
ub AS (SELECT t.user_id,
              sum(t.rating - (SELECT mu FROM mu) - coalesce(mb.b_movie, 0)) / (10 + count(*))
                AS b_user
       FROM train t LEFT JOIN mb ON t.movie_id = mb.movie_id GROUP BY t.user_id)
SELECT t.path, t.line_no, t.user_id, t.movie_id, t.rating,
       least(greatest((SELECT mu FROM mu) + coalesce(mb.b_movie, 0) + coalesce(ub.b_user, 0),
                      1.0), 5.0) AS prediction
FROM test t LEFT JOIN mb ON t.movie_id = mb.movie_id LEFT JOIN ub ON t.user_id = ub.user_id
"""
