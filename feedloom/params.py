"""Run parameters shared by the operators: clock, lookback window and list size."""

from __future__ import annotations

import re

SECONDS_PER_DAY = 86400

# The default clock of an ingest run: 2024-04-01 00:00 UTC, in epoch seconds.
DEFAULT_AS_OF = 1711929600

# The default lower bound of the list queries: seven days before 2024-03-01 UTC.
DEFAULT_LIST_SINCE = 1709251200 - 7 * SECONDS_PER_DAY

# The default clock of the snapshot refresh: 2024-03-01 00:00 UTC.
DEFAULT_SNAPSHOT_AS_OF = 1709251200

# Rows per page of the list queries.
PAGE_SIZE = 25

# The largest lookback, in days, that a run accepts; anything else means one day.
MAX_LOOKBACK_DAYS = 89

# The name of the counter and snapshot that cover every source.
ALL = "all"


def lookback_days(days) -> int:
    """Days to look back: an integer below 90 is used as is (zero and negatives
    included); anything else, including None, text and 90 or more, means 1."""
    if isinstance(days, bool):
        return 1
    if isinstance(days, int):
        return days if days <= MAX_LOOKBACK_DAYS else 1
    if isinstance(days, str):
        text = days.strip()
        if re.fullmatch(r"[+-]?[0-9]+", text):
            value = int(text)
            return value if value <= MAX_LOOKBACK_DAYS else 1
    return 1


def cutoff(as_of: int, days=1) -> int:
    """Entries newer than this epoch second are fresh (strict bound)."""
    return int(as_of) - SECONDS_PER_DAY * lookback_days(days)
