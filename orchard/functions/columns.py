"""Column expressions shared by the jobs.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_list(col: Column | str) -> Column:
    """A comma-joined id list as array<bigint>: entries trimmed, blanks and
    non-numeric entries ignored, order and repeats kept. NULL stays NULL."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, ",")
    trimmed = F.transform(parts, lambda x: F.trim(x))
    numeric = F.filter(trimmed, lambda x: x.rlike(r"^-?[0-9]+$"))
    return F.transform(numeric, lambda x: x.cast("bigint"))


def ratio_half_up(num: Column, den: Column, digits: int = 1) -> Column:
    """num / den rounded half up to `digits` decimals, exact for integers.

    Uses integer arithmetic so no binary fraction can tip a tie the wrong way.
    Both inputs must be non-negative; NULL when den is 0.
    """
    scale = 10 ** digits
    scaled = F.floor((num.cast("bigint") * (2 * scale) + den) / (den * 2))
    return F.when(den > 0, scaled / F.lit(float(scale)))


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round a double half up through decimal, as written in decimal text."""
    return F.round(col.cast("decimal(38,12)"), digits)


def ipv4_to_long(col: Column | str) -> Column:
    """Dotted IPv4 text (octets may be zero-padded) as an unsigned 32-bit
    number; NULL unless it has exactly four octets of 0..255."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.trim(c), r"\.")
    octets = [F.get(parts, i).cast("bigint") for i in range(4)]
    valid = (F.size(parts) == 4) & F.trim(c).rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    for o in octets:
        valid = valid & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, value)


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL, empty or white-space-only text, else the trimmed text."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t != "", t)


def epoch_ms_day(col: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.timestamp_millis(c))
