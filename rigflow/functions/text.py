"""Text helpers with the NULL rules of the maintenance reports.

Two concatenations coexist in the reports: a strict one, NULL as soon as any
part is NULL, and a lenient one that reads NULL parts as empty strings while
keeping the separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*parts: Column | str) -> Column:
    """``a + b``: NULL if any part is NULL."""
    return F.concat(*[col(p) for p in parts])


def concat_lenient(*parts: Column | str) -> Column:
    """``CONCAT(a, b)``: NULL parts count as ''; literal separators stay."""
    return F.concat_ws("", *[col(p) for p in parts])


def lit(s: str) -> Column:
    return F.lit(s)


def strip_spaces(c: Column | str) -> Column:
    """Remove every space, inner ones too (object keys are compared this way)."""
    return F.translate(col(c), " ", "")


def is_blank(c: Column | str) -> Column:
    """Empty once trailing spaces are ignored; NULL stays unknown."""
    return F.rtrim(col(c)) == ""


def platform_code(location: Column | str) -> Column:
    """First six characters of a functional location: the platform code."""
    return F.substring(col(location), 1, 6)


def system_code(location: Column | str) -> Column:
    """Four characters after the first '.', or the first four when there is no dot."""
    loc = col(location)
    return F.substring(loc, F.instr(loc, ".") + 1, F.lit(4))


def norm_code(c: Column | str) -> Column:
    """Upper-case and drop trailing spaces, for comparing type and status codes."""
    return F.upper(F.rtrim(col(c)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in days, as a double."""
    return hours_between(later, earlier) / F.lit(24.0)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(c).cast("timestamp_ntz")
    )


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in hours, as a double (microsecond precision)."""
    micros = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)
