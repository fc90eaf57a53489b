"""String normalisation shared by every job that keys on names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of names: ASCII white space and the
# ideographic space U+3000 that full-width input methods leave behind.
NAME_PAD = " \t\n\r\x0b\x0c　"


def trim_name(c: Column) -> Column:
    """Trim ASCII white space and U+3000 at both ends; inner text and case stay."""
    return F.btrim(c, F.lit(NAME_PAD))


def clean_name(c: Column) -> Column:
    """Trimmed name, with empty strings turned into NULL."""
    t = trim_name(c)
    return F.when(t != F.lit(""), t)
