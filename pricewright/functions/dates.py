"""Date, week and month helpers, all independent of the session time zone."""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a `yyyy-MM` string."""
        first_day = date.fromisoformat(f"{text}-01")
        return cls(first_day.year, first_day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    def plus(self, months: int) -> "Month":
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    def contains(self, day: ColumnOrName = "dates") -> Column:
        """Check whether a date is in this month. Nulls return false, so negating it keeps them."""
        day = as_column(day)
        return day.isNotNull() & day.between(self.first_day, self.last_day)


def consecutive_dates(first_day: date, count: int) -> list[date]:
    return [first_day + timedelta(offset) for offset in range(count)]


def parse_day(text: ColumnOrName) -> Column:
    """Parse a string in exact `yyyy-MM-dd` format. Return null if it is not a valid date."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading `yyyy-MM-dd` date, ignoring any time component that follows."""
    return parse_day(F.substring(text, 1, len("yyyy-MM-dd")))


def format_date(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return as_column(day).cast("string")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def calendar_fields(day: ColumnOrName = "dates") -> dict[str, Column]:
    """Return the date parts used as join keys for the weekly and monthly tables.

    The year is the calendar year and the week is the ISO week, so 2019-12-30 is week 1 of 2019.
    Features and prices are defined on this key; `year_end_week_key_impact` quantifies the effect.
    """
    return {
        "year_num": F.year(day),
        "month_num": F.month(day),
        "day_num": F.dayofmonth(day),
        "week_num": F.weekofyear(day),
    }


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), as_column(day))


def month_start(day: ColumnOrName = "dates") -> Column:
    return F.trunc(day, "month")


def week_start(day: ColumnOrName = "dates") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def iso_week_start(
    year: ColumnOrName = "year_num", week: ColumnOrName = "week_num"
) -> Column:
    """Return the Monday of the given ISO year and week, or null if that week does not exist."""
    year, week = as_column(year), as_column(week)
    year = F.when(year.between(1, 9999), year)
    week_offset = F.when(week.between(1, 53), week) - 1
    monday = F.date_add(
        week_start(F.make_date(year, F.lit(1), F.lit(4))), week_offset * 7
    )
    return F.when(iso_year(monday) == year, monday)


def dates_for_week_key(
    year: ColumnOrName = "year_num", week: ColumnOrName = "week_num"
) -> Column:
    """Return all dates that `calendar_fields` maps to this (year, week) key.

    Besides the week itself, this can include the first or last three days of the year, which may
    fall in the week with the same number in an adjacent ISO year.
    """
    year, week = as_column(year), as_column(week)

    def make_date(month: int, day: int) -> Column:
        return F.make_date(year, F.lit(month), F.lit(day))

    monday = F.date_add(week_start(make_date(1, 4)), (week - 1) * 7)
    boundary_dates = F.concat(
        F.sequence(make_date(1, 1), make_date(1, 3)),
        F.sequence(make_date(12, 29), make_date(12, 31)),
    )
    candidates = F.array_union(
        F.sequence(monday, F.date_add(monday, 6)), boundary_dates
    )
    days = F.filter(
        candidates, lambda day: (F.year(day) == year) & (F.weekofyear(day) == week)
    )
    return F.when(year.between(1, 9999) & week.between(1, 53), days)
