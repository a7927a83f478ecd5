"""Time column expressions.

Match start times arrive as epoch milliseconds (UTC).  The helpers build
``TIMESTAMP_NTZ`` wall-clock values without going through the session time
zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.config import LOCAL_TIME_ZONE


def epoch_ms_to_utc_wall_time(ms: Column) -> Column:
    """Epoch milliseconds to UTC wall-clock time (``TIMESTAMP_NTZ``), ms precision."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_ms_to_local_wall_time(ms: Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Epoch milliseconds to the wall clock of ``zone``, with historical offsets."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_ms_to_utc_wall_time(ms))


def month_text(ts: Column) -> Column:
    """'yyyy-MM' text of a wall-clock timestamp."""
    return F.date_format(ts, "yyyy-MM")
