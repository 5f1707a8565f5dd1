"""Parse and repair datetime strings with out-of-range hours, minutes or seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?: [0-9]{1,4}:[0-9]{1,4}(?::[0-9]{1,4})?)? *+\z"


def split_datetime(datetime_col: str) -> Column:
    """Split ``year-month-day[ hours:minutes[:seconds]]`` into an array of date and time parts.

    Trailing spaces are ignored. Returns null for any other format.
    """
    validated = (
        f"if({datetime_col} RLIKE r'{_DATETIME_PATTERN}', rtrim({datetime_col}), NULL)"
    )
    return expr(f"split(replace({validated}, ' ', ':'), ':')")


class RawTimestamp:
    """A raw terminal timestamp backed by a ``split_datetime`` column. Missing time parts are 0."""

    def __init__(self, parts_col: str) -> None:
        self._date = f"try_cast(get({parts_col}, 0) AS date)"
        self._clock = [
            f"coalesce(int(get({parts_col}, {index})), 0)" for index in (1, 2, 3)
        ]

    def date(self) -> Column:
        """Return the date part, or null if the string is malformed or the date does not exist."""
        return expr(self._date)

    def is_in_range(self) -> Column:
        """Check that hours, minutes and seconds are all within their valid ranges."""
        hours, minutes, seconds = self._clock
        return expr(f"{hours} < 24 AND {minutes} < 60 AND {seconds} < 60")

    def full_carry(self) -> Column:
        """Return the UTC timestamp, carrying any overflow: ``23:59:60`` is the next midnight."""
        hours, minutes, seconds = self._clock
        midnight_epoch = f"unix_date({self._date}) * 86400L"
        offset_seconds = f"{hours} * 3600 + {minutes} * 60 + {seconds}"
        return expr(f"timestamp_seconds({midnight_epoch} + {offset_seconds})")

    def single_carry(self) -> Column:
        """Return ``full_carry`` if one carry per part, hours first, gives a valid time, else null.

        Each part may overflow once, and a carry must not overflow the part that receives it.
        So ``24:10:00`` and ``10:60:05`` are repaired, while ``48:00:00`` and ``23:60:00`` are null.
        """
        hours, minutes, seconds = self._clock
        within_carry_limit = f"{hours} < 48 AND {minutes} < 120 AND {seconds} < 120"
        hours_in_range = f"{hours} % 24 + {minutes} DIV 60 < 24"
        minutes_in_range = f"{minutes} % 60 + {seconds} DIV 60 < 60"
        is_repairable = expr(
            f"{within_carry_limit} AND {hours_in_range} AND {minutes_in_range}"
        )
        return when(is_repairable, self.full_carry())
