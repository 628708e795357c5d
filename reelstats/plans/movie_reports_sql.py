"""The movie reports stated in plain SQL over views ``ratings``, ``users``
and ``movies``.

Each constant computes the same rows as the function of the same name in
``reelstats.plans.movie_reports``; the test suite runs both and compares.
The statements use only portable SQL plus ``regexp_*``, ``string_split``
and ``unnest``.
"""

from reelstats.functions.titles import YEAR_SUFFIX

# Shared definitions: valid and gender-kept ratings, clean titles, genres,
# per-movie statistics by gender and the eligible movies (10 per gender).
_COMMON = f"""
WITH valid AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5),
kept AS (
  SELECT v.movie_id, v.rating, u.gender
  FROM valid v JOIN users u ON v.user_id = u.user_id
  WHERE u.gender IN ('M', 'F')),
titles AS (
  SELECT movie_id,
         regexp_replace(raw_title, '{YEAR_SUFFIX}', '') AS title,
         CASE WHEN regexp_matches(raw_title, '{YEAR_SUFFIX}')
              THEN CAST(regexp_extract(raw_title, '{YEAR_SUFFIX}', 1) AS INTEGER) END AS year
  FROM movies),
genres AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS g FROM movies)
  WHERE g <> ''),
gstats AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
         count(*) FILTER (WHERE gender = 'M') AS n_male,
         count(*) FILTER (WHERE gender = 'F') AS n_female,
         avg(rating) FILTER (WHERE gender = 'M') AS avg_male,
         avg(rating) FILTER (WHERE gender = 'F') AS avg_female
  FROM kept GROUP BY movie_id),
eligible AS (
  SELECT s.*, t.title, t.year FROM gstats s JOIN titles t ON s.movie_id = t.movie_id
  WHERE n_male >= 10 AND n_female >= 10),
genre_gender AS (
  SELECT k.gender, g.genre, count(*) AS n, avg(k.rating) AS avg_rating
  FROM kept k JOIN genres g ON k.movie_id = g.movie_id GROUP BY k.gender, g.genre)
"""

MOVIE_RATING_STATS_SQL = _COMMON + """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM valid GROUP BY movie_id
"""

MOVIE_GENDER_STATS_SQL = _COMMON + "SELECT * FROM gstats"

TOP_RATED_MOVIES_SQL = _COMMON + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_rating AS score
FROM eligible ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

TOP_MALE_MOVIES_SQL = _COMMON + """
SELECT CAST(row_number() OVER (ORDER BY avg_male - avg_female DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_male - avg_female AS score
FROM eligible ORDER BY score DESC, movie_id LIMIT 10
"""

TOP_FEMALE_MOVIES_SQL = _COMMON + """
SELECT CAST(row_number() OVER (ORDER BY avg_female - avg_male DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_female - avg_male AS score
FROM eligible ORDER BY score DESC, movie_id LIMIT 10
"""

ELIGIBLE_MOVIE_SCORES_SQL = _COMMON + """
SELECT movie_id, title, n_male, n_female, avg_rating AS score, avg_male - avg_female AS gap
FROM eligible
"""

TOP_RATED_PER_GENRE_SQL = _COMMON + """
SELECT * FROM (
  SELECT g.genre,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY e.avg_rating DESC, e.movie_id)
              AS INTEGER) AS rank,
         e.movie_id, e.title, e.avg_rating AS score
  FROM eligible e JOIN genres g ON e.movie_id = g.movie_id)
WHERE rank <= 10
"""

TOP_RATED_MOVIES_BY_DECADE_SQL = _COMMON + """
SELECT * FROM (
  SELECT year - year % 10 AS decade,
         CAST(row_number() OVER (PARTITION BY year - year % 10
                                 ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
         movie_id, title, avg_rating AS score
  FROM eligible WHERE year IS NOT NULL)
WHERE rank <= 10
"""

TOP_RATED_BY_AGE_BAND_SQL = _COMMON + """
, per_age AS (
  SELECT u.age, v.movie_id, count(*) AS n, avg(v.rating) AS score
  FROM valid v JOIN users u ON v.user_id = u.user_id
  WHERE u.age IN (1, 18, 25, 35, 45, 50, 56)
  GROUP BY u.age, v.movie_id HAVING count(*) >= 20)
SELECT * FROM (
  SELECT p.age,
         CAST(row_number() OVER (PARTITION BY p.age ORDER BY p.score DESC, p.movie_id)
              AS INTEGER) AS rank,
         p.movie_id, t.title, p.n, p.score
  FROM per_age p JOIN titles t ON p.movie_id = t.movie_id)
WHERE rank <= 10
"""

MOST_RATED_MOVIES_SQL = _COMMON + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, title, n
FROM (SELECT v.movie_id, t.title, count(*) AS n
      FROM valid v JOIN titles t ON v.movie_id = t.movie_id GROUP BY v.movie_id, t.title)
ORDER BY n DESC, movie_id LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = _COMMON + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 10
"""

GENRE_GENDER_STATS_SQL = _COMMON + "SELECT * FROM genre_gender"

FAVOURITE_GENRES_BY_GENDER_SQL = _COMMON + """
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, genre) AS INTEGER)
         AS rank,
       genre, n, avg_rating
FROM genre_gender
"""

FAVOURITE_GENRES_BY_COUNT_SQL = _COMMON + """
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY n DESC, genre) AS INTEGER) AS rank,
       genre, n, avg_rating
FROM genre_gender
"""

FAVOURITE_GENRES_BY_AGE_BAND_SQL = _COMMON + """
, s AS (
  SELECT u.age, g.genre, count(*) AS n, avg(v.rating) AS avg_rating
  FROM valid v JOIN users u ON v.user_id = u.user_id JOIN genres g ON v.movie_id = g.movie_id
  WHERE u.age IN (1, 18, 25, 35, 45, 50, 56) GROUP BY u.age, g.genre)
SELECT age,
       CAST(row_number() OVER (PARTITION BY age ORDER BY avg_rating DESC, genre) AS INTEGER)
         AS rank,
       genre, n, avg_rating
FROM s
"""

FAVOURITE_GENRES_BY_OCCUPATION_SQL = _COMMON + """
, s AS (
  SELECT u.occupation, g.genre, count(*) AS n, avg(v.rating) AS avg_rating
  FROM valid v JOIN users u ON v.user_id = u.user_id JOIN genres g ON v.movie_id = g.movie_id
  WHERE u.occupation BETWEEN 0 AND 20 GROUP BY u.occupation, g.genre)
SELECT occupation,
       CAST(row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC, genre)
            AS INTEGER) AS rank,
       genre, n, avg_rating
FROM s
"""

GENDER_GAP_BY_GENRE_SQL = _COMMON + """
SELECT m.genre, m.n AS n_male, f.n AS n_female, m.avg_rating AS avg_male,
       f.avg_rating AS avg_female, m.avg_rating - f.avg_rating AS gap
FROM genre_gender m JOIN genre_gender f ON m.genre = f.genre
WHERE m.gender = 'M' AND f.gender = 'F'
"""

GENRE_POPULARITY_SQL = _COMMON + """
SELECT g.genre, count(*) AS n, count(DISTINCT v.movie_id) AS n_movies, avg(v.rating) AS avg_rating
FROM valid v JOIN genres g ON v.movie_id = g.movie_id GROUP BY g.genre
"""

USER_FAVOURITE_GENRE_SQL = _COMMON + """
, s AS (
  SELECT v.user_id, g.genre, count(*) AS n, avg(v.rating) AS avg_rating
  FROM valid v JOIN genres g ON v.movie_id = g.movie_id GROUP BY v.user_id, g.genre)
SELECT user_id, genre, n, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY n DESC, avg_rating DESC, genre) AS r
  FROM s)
WHERE r = 1
"""

GLOBAL_MEAN_RATING_SQL = _COMMON + "SELECT CAST(avg(rating) AS DOUBLE) AS mu FROM valid"

CLEAN_MOVIE_TITLES_SQL = _COMMON + "SELECT movie_id, title, year FROM titles"

MOVIE_GENRES_EXPLODED_SQL = _COMMON + "SELECT movie_id, genre FROM genres"

RATINGS_BY_RELEASE_YEAR_SQL = _COMMON + """
SELECT t.year, count(DISTINCT v.movie_id) AS n_movies, count(*) AS n, avg(v.rating) AS avg_rating
FROM valid v JOIN titles t ON v.movie_id = t.movie_id
WHERE t.year IS NOT NULL GROUP BY t.year
"""

USER_RATING_STATS_SQL = _COMMON + """
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY user_id
"""

MOVIE_STAR_HISTOGRAM_SQL = _COMMON + """
SELECT movie_id, rating AS star, count(*) AS n FROM valid GROUP BY movie_id, rating
"""

MONTHLY_RATING_ACTIVITY_SQL = _COMMON + """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month,
       count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM valid WHERE ts IS NOT NULL GROUP BY 1
"""

MOVIE_RATING_TREND_SQL = _COMMON + """
SELECT movie_id, CAST(date_trunc('quarter', make_timestamp(ts * 1000000)) AS DATE) AS quarter,
       count(*) AS n, avg(rating) AS avg_rating
FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2
"""

RE_RATED_PAIRS_SQL = _COMMON + """
SELECT user_id, movie_id, count(*) AS n_rows, min(rating) AS min_rating, max(rating) AS max_rating
FROM valid GROUP BY user_id, movie_id HAVING min(rating) <> max(rating)
"""

DECODE_USER_DEMOGRAPHICS_SQL = """
SELECT user_id, gender, age, occupation,
       CASE age WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34'
                WHEN 35 THEN '35-44' WHEN 45 THEN '45-49' WHEN 50 THEN '50-55'
                WHEN 56 THEN '56+' END AS age_band,
       CASE occupation
         WHEN 0 THEN 'other or not specified' WHEN 1 THEN 'academic/educator'
         WHEN 2 THEN 'artist' WHEN 3 THEN 'clerical/admin' WHEN 4 THEN 'college/grad student'
         WHEN 5 THEN 'customer service' WHEN 6 THEN 'doctor/health care'
         WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer' WHEN 9 THEN 'homemaker'
         WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer' WHEN 12 THEN 'programmer'
         WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing' WHEN 15 THEN 'scientist'
         WHEN 16 THEN 'self-employed' WHEN 17 THEN 'technician/engineer'
         WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed' WHEN 20 THEN 'writer'
       END AS occupation_name
FROM users
"""

USER_DEMOGRAPHICS_SUMMARY_SQL = """
SELECT gender, age, occupation, count(*) AS n_users FROM users GROUP BY gender, age, occupation
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT r.*, m.movie_id IS NULL AS orphan_movie, u.user_id IS NULL AS orphan_user
  FROM ratings r
  LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON r.movie_id = m.movie_id
  LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON r.user_id = u.user_id),
c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)
           AS rating_out_of_range,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
         count(*) FILTER (WHERE orphan_movie) AS orphan_movie,
         count(*) FILTER (WHERE orphan_user) AS orphan_user,
         count(*) FILTER (WHERE ts IS NOT NULL
                          AND epoch_us(received_at) - ts * 1000000 > 86400000000) AS late
  FROM r)
SELECT 'rows' AS issue, rows AS n FROM c
UNION ALL SELECT 'null_rating', null_rating FROM c
UNION ALL SELECT 'rating_out_of_range', rating_out_of_range FROM c
UNION ALL SELECT 'null_ts', null_ts FROM c
UNION ALL SELECT 'repeated_row', repeated_row FROM c
UNION ALL SELECT 'orphan_movie', orphan_movie FROM c
UNION ALL SELECT 'orphan_user', orphan_user FROM c
UNION ALL SELECT 'late', late FROM c
"""

ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.received_at,
       CASE WHEN m.movie_id IS NULL AND u.user_id IS NULL THEN 'both'
            WHEN m.movie_id IS NULL THEN 'movie' ELSE 'user' END AS missing
FROM ratings r
LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON r.movie_id = m.movie_id
LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON r.user_id = u.user_id
WHERE m.movie_id IS NULL OR u.user_id IS NULL
"""

CLEAN_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts, received_at FROM ratings
WHERE rating BETWEEN 1 AND 5
"""

UPSERT_CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC NULLS LAST, received_at DESC, rating DESC) AS r
  FROM ratings WHERE rating BETWEEN 1 AND 5)
WHERE r = 1
"""

DUPLICATE_MOVIE_ENTRIES_SQL = f"""
WITH keyed AS (
    SELECT movie_id, year, trim(regexp_replace(nfc_normalize(lower(title)), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS key
    FROM ({CLEAN_MOVIE_TITLES_SQL}))
SELECT movie_id, CASE WHEN key = '' THEN movie_id ELSE min(movie_id) OVER (PARTITION BY key, year) END AS main_id
FROM keyed
"""
