"""Reading the date texts of the filings.

Filings carry dates as ``YYYY-MM-DD``, unpadded ``YYYY-M-D``, ``M/D/YYYY``, ``YYYY.MM.DD`` and
junk (``00/00/0000``, ``TBD``, two-digit years, empty). A text is only read when its whole
trimmed form matches one of the three layouts exactly *and* names a real calendar date, so a
bad text becomes NULL instead of failing the job (ANSI ``cast`` would throw) or being read
leniently (``try_cast`` accepts ``2015`` and ``2015-03-15 junk``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted layouts: regular expression of the whole text, and the Spark pattern
# that reads it (single M and d accept one or two digits).
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$", "yyyy.M.d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """Date of a raw text in one of ``layouts`` (after trimming), else NULL."""
    t = F.trim(_col(c))
    expr = None
    for regex, pattern in layouts:
        branch = F.try_to_date(t, pattern)
        expr = (F.when(t.rlike(regex), branch) if expr is None
                else expr.when(t.rlike(regex), branch))
    return expr.otherwise(F.lit(None).cast("date"))


def read_ymd_text(c: Column | str) -> Column:
    """Date of an untrimmed ``Y-M-D`` text with a four-digit year, else NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_LAYOUTS[0][0]), F.try_to_date(t, "yyyy-M-d"))


def rewrite_date_text(c: Column | str) -> Column:
    """The text rewrite of the first trial run: ``Y.M.D`` becomes ``Y-M-D`` and ``M/D/Y``
    becomes ``Y-M-D``, parts kept as written; other text is unchanged."""
    t = _col(c)

    def part(delim: str, i: int) -> Column:
        return F.split_part(t, F.lit(delim), F.lit(i))

    dotted = F.concat_ws("-", part(".", 1), part(".", 2), part(".", 3))
    slashed = F.concat_ws("-", part("/", 3), part("/", 1), part("/", 2))
    return F.when(t.contains("."), dotted).when(t.contains("/"), slashed).otherwise(t)
