"""Reading the text dates of articles.

A date such as ``December 31, 2017`` or ``Dec 31, 2017`` is read by deleting
commas and splitting at single blanks: piece 1 is the month, piece 2 the day,
piece 3 the year; later pieces (such as the empty one a trailing blank
leaves) are ignored. The month must be a full English month name or its
three-letter abbreviation, in any case. Day and year must be whole numbers
and together a real calendar date; otherwise every derived value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; the first three letters of each are
# its accepted abbreviation.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

WHOLE_NUMBER = r"^[0-9]+\z"


def utc_day(moment: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def _month_lookup() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name.lower()), F.lit(number)]
        if len(name) > 3:
            pairs += [F.lit(name[:3].lower()), F.lit(number)]
    return F.create_map(*pairs)


def _whole_number(piece: Column) -> Column:
    return F.when(piece.rlike(WHOLE_NUMBER), piece.try_cast("int"))


def date_pieces(raw: Column) -> dict[str, Column]:
    """Derived columns of a text date: month_name, year, month, day, date, date_value.

    ``date`` is ``year-MM-day`` with the day as written (``2017-12-9``);
    ``date_value`` is the calendar date. All are null together when the text
    cannot be read.
    """
    parts = F.split(F.regexp_replace(raw, ",", ""), " ")
    month_piece, day_piece, year_piece = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    month = F.try_element_at(_month_lookup(), F.lower(month_piece))
    day = _whole_number(day_piece)
    year = _whole_number(year_piece)
    in_range = (
        month.isNotNull() & day.isNotNull() & year.isNotNull()
        & year.between(1, 9999) & day.between(1, 31)
    )
    value = F.when(
        in_range,
        F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"),
    )
    ok = value.isNotNull()
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return {
        "month_name": F.when(ok, F.element_at(names, month)),
        "year": F.when(ok, year),
        "month": F.when(ok, month),
        "day": F.when(ok, day),
        "date": F.when(
            ok, F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), day_piece)
        ),
        "date_value": value,
    }
