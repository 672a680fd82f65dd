"""Column -> Column rules shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python in the executors."""

from wagegrid.functions.dates import parse_date_text, rewrite_date_text, read_ymd_text
from wagegrid.functions.keys import content_key
from wagegrid.functions.soc import (
    clean_soc_code,
    hyphenate,
    lenient_soc_code,
    repair_short_soc_code,
    sample_soc_code,
)

__all__ = [
    "clean_soc_code", "lenient_soc_code", "sample_soc_code", "repair_short_soc_code",
    "hyphenate", "parse_date_text", "rewrite_date_text", "read_ymd_text", "content_key",
]
