"""Occupation (SOC) code cleaning rules.

Raw codes arrive as ``NN-NNNN``, ``NNNNNN``, ``NN-NNNN.00``, ``NN.NNNN``, ``NN/NNNN`` and
worse. Each rule below is a single ``CASE WHEN`` chain over built-in string functions; the
first matching branch wins and digits are never validated. NULL input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hyphenate(c: Column | str) -> Column:
    """First two characters, a dash, then the next four: ``151121`` -> ``15-1121``."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 2), F.lit("-"), F.substring(c, 3, 4))


def _no_dots(c: Column) -> Column:
    return F.replace(c, F.lit("."), F.lit(""))


def clean_soc_code(c: Column | str) -> Column:
    """The final cleaning rule: returns ``NN-NNNN`` text or NULL, never drops the row.

    1. contains ``-``: length 6 gives NULL, otherwise the first 7 characters;
    2. contains ``.``: remove all dots; new length 6 or over 7 is hyphenated, otherwise NULL;
    3. length 7 and contains ``/``: the ``/`` becomes ``-``;
    4. otherwise length 6 is hyphenated, anything else is NULL.
    """
    c = _col(c)
    dotless = _no_dots(c)
    return (
        F.when(c.contains("-"), F.when(F.length(c) == 6, F.lit(None)).otherwise(F.substring(c, 1, 7)))
        .when(c.contains("."),
              F.when((F.length(dotless) == 6) | (F.length(dotless) > 7), hyphenate(dotless)))
        .when((F.length(c) == 7) & c.contains("/"), F.replace(c, F.lit("/"), F.lit("-")))
        .when(F.length(c) == 6, hyphenate(c))
        .otherwise(F.lit(None))
        .cast("string")
    )


def lenient_soc_code(c: Column | str) -> Column:
    """The earlier lenient rule, which never turns text into NULL.

    A dotted code loses its dots, and is cut to 7 characters if it has a dash. Then a code
    without a dash of length 6, 8, 9 or 10 is hyphenated; anything else stays as it is.
    """
    c = _col(c)
    dotless = _no_dots(c)
    step1 = F.when(c.contains("."),
                   F.when(dotless.contains("-"), F.substring(dotless, 1, 7)).otherwise(dotless)
                   ).otherwise(c)
    return (F.when(~step1.contains("-") & F.length(step1).isin(6, 8, 9, 10), hyphenate(step1))
            .otherwise(step1))


def sample_soc_code(c: Column | str) -> Column:
    """The rule of the first trial run: remove dots, then hyphenate codes that *have* a dash
    and length 6, 8, 9 or 10 (so ``23-1011.00`` becomes ``23--101``)."""
    dotless = _no_dots(_col(c))
    return (F.when(dotless.contains("-") & F.length(dotless).isin(6, 8, 9, 10), hyphenate(dotless))
            .otherwise(dotless))


def repair_short_soc_code(c: Column | str) -> Column:
    """The short-code repair rule: codes of length 8 or less lose their dots and are
    hyphenated when the result has length 6 or 8; longer codes stay unchanged."""
    c = _col(c)
    dotless = _no_dots(c)
    repaired = F.when(F.length(dotless).isin(6, 8), hyphenate(dotless)).otherwise(dotless)
    return F.when(F.length(c) <= 8, repaired).otherwise(c)
