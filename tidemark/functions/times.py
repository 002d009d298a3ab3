"""Event-time parsing for tracking rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?![\s\S])"


def parse_event_time(c: Column | str) -> Column:
    """Timestamp without zone from ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    Only the exact shape is accepted (no 'T', zone, fraction, epoch number or
    extra space), and only valid calendar times ('0000-00-00 00:00:00' and
    '2026-02-30 ...' are NULL). The zone offset column is not applied.
    """
    c = F.col(c) if isinstance(c, str) else c

    def part(start: int, length: int) -> Column:
        return c.substr(start, length).cast("int")

    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), c.substr(18, 2).cast("decimal(8,6)")
    )
    # Year 0000 and leap seconds are not calendar times here.
    valid_shape = c.rlike(_EVENT_TIME_SHAPE) & (part(1, 4) >= 1) & (part(18, 2) < 60)
    return F.when(valid_shape, built)
