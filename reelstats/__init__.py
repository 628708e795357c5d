"""reelstats: ratings and text analytics on Apache Spark.

The library reads movie ratings, user profiles, a movie catalogue and raw
text lines, and turns them into rankings, word counts, data-quality reports,
rating predictors and incrementally maintained tables.  Every operator is a
function from DataFrames to DataFrames, so Catalyst plans the whole job;
input and output happen only at the edges (``reelstats.sources``) and in the
runnable jobs of ``reelstats.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
