"""Splitting delimited lines into fields.

Lines are split at every occurrence of the separator, and empty fields at
the end of the line are dropped, so ``'a::b::'`` has two fields and a blank
line has none.  Nothing is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, separator: str) -> Column:
    """Array of the line's fields without trailing empty ones."""
    parts = F.split(line, re.escape(separator), -1)
    # 1-based index of the last non-empty field, 0 when every field is empty.
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(parts, 1, F.coalesce(last, F.lit(0)))


def field(fields: Column, position: int) -> Column:
    """The 1-based field, NULL when the line has fewer fields."""
    return F.get(fields, position - 1)
