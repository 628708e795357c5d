"""Movie titles with a trailing release year.

A stored title such as ``'Quiet Harbour, The (1990)'`` ends with the release
year in parentheses.  Only that suffix is recognised: optional ASCII white
space, ``(``, four ASCII digits, ``)``, optional ASCII white space, at the
very end.  Other parentheses, leading or doubled blanks and a trailing
article stay part of the title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The release-year suffix; group 1 is the year (\z: the very end of the text).
YEAR_SUFFIX = r"[ \t\n\x0B\f\r]*\(([0-9]{4})\)[ \t\n\x0B\f\r]*\z"


def title_without_year(raw_title: Column) -> Column:
    """The title with the release-year suffix removed, if it has one."""
    return F.regexp_replace(raw_title, YEAR_SUFFIX, "")


def release_year(raw_title: Column) -> Column:
    """The release year as an integer, NULL when the title has no suffix."""
    return F.when(raw_title.rlike(YEAR_SUFFIX),
                  F.regexp_extract(raw_title, YEAR_SUFFIX, 1).cast("int"))
