"""Structured Streaming jobs over landed files.

Streams read a landing folder of Parquet files (rating events or landed
text lines) in file order, and every job keeps its progress in a checkpoint
folder, so it can be stopped and started again without losing or repeating
input.  Results go to versioned folders written per micro-batch (see
``reelstats.sources.versioned``); a replayed micro-batch rewrites the same
version, which makes every sink idempotent.
"""
