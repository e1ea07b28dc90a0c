"""Column helpers shared by the marts.  All are JVM-side expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name_strict(last="last_name", first="first_name", middle="patronymic") -> Column:
    """"Last First Middle" joined by single spaces; NULL if any part is NULL."""
    return F.concat(col_(last), F.lit(" "), col_(first), F.lit(" "), col_(middle))


def full_name_padded(last="last_name", first="first_name", middle="patronymic") -> Column:
    """"Last First Middle" with NULL parts as '' (both spaces are kept)."""
    return F.concat(F.coalesce(col_(last), F.lit("")), F.lit(" "),
                    F.coalesce(col_(first), F.lit("")), F.lit(" "),
                    F.coalesce(col_(middle), F.lit("")))


def first_word(c) -> Column:
    """Text up to the first space (the whole text when it has none)."""
    return F.substring_index(col_(c), " ", 1)


def plain_name(c) -> Column:
    """Lower-case text without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.lower(col_(c))), " +", " ")


def money(c, digits: int = 2) -> Column:
    """Round a decimal half to even and hand it out as a double."""
    return F.bround(col_(c), digits).cast("double")


def pct_of(part, whole, scale: int = 100) -> Column:
    """scale * part / whole, 0 when whole is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(col_(part).cast("double") * F.lit(scale),
                                   col_(whole).cast("double")), F.lit(0.0))


def to_day(c) -> Column:
    return F.to_date(col_(c))


def month_start(c) -> Column:
    return F.trunc(F.to_date(col_(c)), "MM")


def month_end(c) -> Column:
    return F.last_day(F.to_date(col_(c)))


def whole_months_between(earlier, later) -> Column:
    """Signed number of complete months from ``earlier`` to ``later`` (dates).

    From the smaller date to the larger: the difference of month numbers, less
    one when the larger date's day of month is smaller; then the sign.
    """
    a, b = F.to_date(col_(earlier)), F.to_date(col_(later))
    lo = F.least(a, b)
    hi = F.greatest(a, b)
    months = ((F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)
              - F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0))
    return F.when(b >= a, months).otherwise(-months).cast("long")


def round_double(c, digits: int) -> Column:
    """Half-to-even rounding of a double at ``digits`` places: rint(x * 10^d) / 10^d."""
    scale = 10.0 ** digits
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def moment(value: dt.date | dt.datetime | str) -> Column:
    """A date or time of day as a timestamp without zone, the type of all stored times.

    A plain literal of a Python datetime would be an instant and move with the
    time zone of the process.
    """
    return F.lit(str(value)).cast("timestamp_ntz")
