"""Wall-clock hours of ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


_HOUR_MICROS = 3_600_000_000


def hour_start(c: Column | str) -> Column:
    """Wall-clock hour of a ``timestamp_ntz`` value, still ``timestamp_ntz``.

    ``date_trunc`` would return a zoned ``timestamp``; truncating epoch microseconds
    keeps the type and does not depend on the session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)
    hours = F.floor(micros / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS)
    return F.timestamp_add("MICROSECOND", hours, F.expr(_EPOCH_NTZ))
