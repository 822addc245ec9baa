"""Defaults shared by the report entry points.

Jobs never read the wall clock: every windowed report takes an ``as_of`` date. The entry
points in :mod:`tidemark.jobs` report as of the last day of the landed activity year.
"""

from __future__ import annotations

import datetime as dt

REPORT_AS_OF = dt.date(2025, 12, 31)

# The timestamp stamped on warehouse rows written by the entry points (``synced_at``).
SYNCED_AT = dt.datetime(2026, 1, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def days_before(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)
