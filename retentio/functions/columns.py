"""Column expressions shared by the operators; all run inside generated JVM code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.config import DAY_MS, HOUR_MS

# Residues of 2^96, 2^64 and 2^32 modulo 1,000,000: they reduce a 128-bit
# integer given as four 32-bit words to its value modulo 1,000,000 in 64-bit math.
_WORD_RESIDUES = (950_336, 551_616, 967_296, 1)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs included, Unicode aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def user_key(col: Column) -> Column:
    """Identity used for matching: the stripped user id, '' when null."""
    return F.coalesce(strip_ws(col), F.lit(""))


def floor_div(col: Column, unit: int) -> Column:
    """floor(col / unit) on longs, negatives floored too."""
    return F.floor(col / F.lit(unit)).cast("bigint")


def day_number(ms: Column) -> Column:
    """Days since 1970-01-01 UTC of an epoch-millisecond value."""
    return floor_div(ms, DAY_MS)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(day_number(ms).cast("int"))


def utc_hour(ms: Column) -> Column:
    """UTC hour of day 0-23."""
    return F.pmod(floor_div(ms, HOUR_MS), F.lit(24)).cast("int")


def utc_weekday(ms: Column) -> Column:
    """UTC weekday, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(day_number(ms) + F.lit(3), F.lit(7)).cast("int")


def div0(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def md5_mod_million(text: Column) -> Column:
    """MD5 of the UTF-8 text read as an unsigned big-endian 128-bit integer, modulo 1,000,000."""
    digest = F.md5(text)
    total = F.lit(0).cast("bigint")
    for i, residue in enumerate(_WORD_RESIDUES):
        word = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        total = total + word * F.lit(residue)
    return F.pmod(total, F.lit(1_000_000)).cast("bigint")


def location_code(location: Column) -> Column:
    """Numeric location code: md5_mod_million, or 0 for a null or empty location."""
    return F.when(location.isNull() | (location == ""), F.lit(0).cast("bigint")).otherwise(
        md5_mod_million(location))
