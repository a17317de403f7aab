"""Deduplicate events that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.operators.ranking import with_group_row_number
from touchline.operators.relational import get_max_row_per_key

EVENT_KEY = ("match_id", "event_id")
HAS_EVENT_KEY = "match_id IS NOT NULL AND event_id IS NOT NULL"

# Keep the latest delivery. The other columns are deterministic tiebreakers.
VERSION_ORDER = (
    "landed_at",
    "filename",
    "event_type",
    "event_subtype",
    "player_id",
    "team_id",
    "frame_start",
    "duration",
    "distance_covered",
    "speed_avg",
    "xthreat",
)


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest row's `VERSION_ORDER` columns and a `versions` count for each non-null event key."""
    return get_max_row_per_key(
        events.filter(HAS_EVENT_KEY), EVENT_KEY, VERSION_ORDER, "count(*) AS versions"
    )


def latest_rows(events: DataFrame, groups: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Return the latest full row for each non-null event key, using the remaining columns as final tiebreakers.

    `groups` may add columns that are functionally dependent on the key. This avoids another shuffle when the
    events are already partitioned by them.
    """
    tiebreakers = [
        name for name in events.columns if name not in (*groups, *VERSION_ORDER)
    ]
    order_by = [f"-{name}" for name in (*VERSION_ORDER, *tiebreakers)]
    return with_group_row_number(
        events.filter(HAS_EVENT_KEY), groups, order_by, limit=1
    ).drop("position")
