"""The word reports stated in plain SQL over views ``text_lines`` and ``movies``.

Each constant computes the same rows as the function it is named after in
``reelstats.plans.text_reports`` or ``reelstats.plans.file_jobs``.
"""

from reelstats.functions.text import WORD_PATTERN
from reelstats.functions.titles import YEAR_SUFFIX

TEXT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '{WORD_PATTERN}')) AS word FROM text_lines)
GROUP BY word
"""

TEXT_TOKENS_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT path, line_no, regexp_extract_all(lower(line), '{WORD_PATTERN}') AS w
      FROM text_lines)
"""

DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT path, word, count(*) AS n
FROM (SELECT path, unnest(regexp_extract_all(lower(line), '{WORD_PATTERN}')) AS word
      FROM text_lines)
GROUP BY path, word
"""

TITLE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(regexp_replace(raw_title, '{YEAR_SUFFIX}', '')),
                                       '{WORD_PATTERN}')) AS word
      FROM movies)
GROUP BY word
"""

TITLE_WORD_COUNT_BY_GENRE_SQL = f"""
WITH genres AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS g FROM movies)
  WHERE g <> ''),
title_words AS (
  SELECT movie_id,
         unnest(regexp_extract_all(lower(regexp_replace(raw_title, '{YEAR_SUFFIX}', '')),
                                   '{WORD_PATTERN}')) AS word
  FROM movies)
SELECT g.genre, w.word, count(*) AS n
FROM title_words w JOIN genres g ON w.movie_id = g.movie_id
GROUP BY g.genre, w.word
"""
