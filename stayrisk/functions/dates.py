"""SQL date expressions for month names, seasons, weekdays and UTC dates."""

from __future__ import annotations

from stayrisk.functions.sql import lookup, literal_at

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Each season spans three months, with winter starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Arrival dates outside this year range are treated as invalid.
FIRST_YEAR, LAST_YEAR = 1678, 2261

FRIDAY, SATURDAY = 4, 5


def month_number(name: str) -> str:
    """Map a full English month name (case-sensitive) to 1-12, or null if unrecognized."""
    return lookup(
        name, {month: float(number) for number, month in enumerate(MONTHS, 1)}
    )


def month_name(number: str) -> str:
    """Map an integer month to its English name, or null if outside 1-12."""
    return literal_at([None, *MONTHS], number)


def season(name: str) -> str:
    """Map a month name to its season, or null if unrecognized."""
    return lookup(
        name,
        {month: SEASONS[number % 12 // 3] for number, month in enumerate(MONTHS, 1)},
    )


def weekday(year: str, month: str, day: str) -> str:
    """Return the day of the week (Monday = 0), defaulting to 0 for invalid dates."""
    has_valid_parts = (
        f"{year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31"
        f" AND {year} = rint({year}) AND {month} = rint({month}) AND {day} = rint({day})"
    )
    # Offset from the 1st so make_date cannot fail; an out-of-range day rolls over into the next month.
    date = f"date_add(make_date(int({year}), int({month}), 1), int({day}) - 1)"
    return f"IF({has_valid_parts}, IF(month({date}) = {month}, weekday({date}), 0), 0)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
