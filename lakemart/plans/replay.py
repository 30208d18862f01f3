"""Replay a scheduled job over data that has already landed."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from lakemart.sources.raw import RawTables

QUARTER_CLOSES = (datetime(2024, 7, 1), datetime(2024, 10, 1), datetime(2025, 1, 1))
PREVIOUS_CLOSE, LAST_CLOSE = QUARTER_CLOSES[-2:]

# Replication runs every morning; these are its last two runs.
REPLICATION_HOUR = 6
PREVIOUS_MORNING = datetime(2024, 12, 31, REPLICATION_HOUR)
LAST_MORNING = datetime(2025, 1, 1, REPLICATION_HOUR)


def iter_replay_runs(
    raw: RawTables, run_times: Sequence[datetime] = QUARTER_CLOSES
) -> Iterator[tuple[datetime, RawTables]]:
    """Yield each run time with the raw tables as of that time. The last run includes all rows."""
    *earlier_run_times, last_run_at = run_times
    for run_at in earlier_run_times:
        yield run_at, raw.as_of(run_at)
    yield last_run_at, raw
