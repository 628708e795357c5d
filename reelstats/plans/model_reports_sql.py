"""The deterministic model reports stated in plain SQL over a ``ratings`` view.

Each constant computes the same rows as the function it is named after in
``reelstats.plans.model_reports``.
"""

# Valid ratings with the keyed 70/30 draw, and the damped bias model.
_SPLIT = """
WITH split AS (
  SELECT user_id, movie_id, rating, ts, received_at,
         CASE WHEN CAST(concat('0x', substr(md5(concat_ws(':', 'split', '42', user_id, movie_id)),
                                            1, 8)) AS BIGINT) / 4294967296 < 0.7
              THEN 'train' ELSE 'test' END AS side
  FROM ratings WHERE rating BETWEEN 1 AND 5),
train AS (SELECT * FROM split WHERE side = 'train'),
test AS (SELECT * FROM split WHERE side = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train),
mb AS (SELECT movie_id, sum(rating - (SELECT mu FROM mu)) / (25 + count(*)) AS b_movie
       FROM train GROUP BY movie_id),
ub AS (SELECT t.user_id,
              sum(t.rating - (SELECT mu FROM mu) - coalesce(mb.b_movie, 0)) / (10 + count(*))
                AS b_user
       FROM train t LEFT JOIN mb ON t.movie_id = mb.movie_id GROUP BY t.user_id),
biased AS (
  SELECT t.*, least(greatest((SELECT mu FROM mu) + coalesce(mb.b_movie, 0)
                             + coalesce(ub.b_user, 0), 1.0), 5.0) AS prediction
  FROM test t LEFT JOIN mb ON t.movie_id = mb.movie_id LEFT JOIN ub ON t.user_id = ub.user_id)
"""

TRAIN_TEST_SPLIT_SQL = _SPLIT + "SELECT * FROM split"

PREDICT_USER_MOVIE_BIAS_SQL = _SPLIT + """
SELECT user_id, movie_id, rating, ts, received_at, prediction FROM biased
"""

COMPARE_RATING_MODELS_SQL = _SPLIT + """
SELECT 'static 2.5' AS model, avg(power(rating - 2.5, 2)) AS mse FROM test
UNION ALL
SELECT 'random', avg(power(rating - (1 + 4 * CAST(concat('0x', substr(md5(concat_ws(
         ':', 'random', '42', user_id, movie_id)), 1, 8)) AS BIGINT) / 4294967296), 2))
FROM test
UNION ALL SELECT 'global average', avg(power(rating - (SELECT mu FROM mu), 2)) FROM test
UNION ALL SELECT 'bias', avg(power(rating - prediction, 2)) FROM biased
"""
