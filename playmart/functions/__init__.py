"""Column expressions (JVM-side, codegen-friendly) used across the builders."""

from playmart.functions.text import (
    region_of,
    strict_int,
    strict_long,
    strict_double,
    trim_ws,
    utf8_bytes,
)
from playmart.functions.time import (
    date_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
    epoch_ms_to_instant_ntz,
    hour_start_utc,
    week_start,
    weekday_sunday0,
)

__all__ = [
    "date_parts", "epoch_ms_to_timestamp", "epoch_ms_to_utc_date", "epoch_ms_to_instant_ntz",
    "hour_start_utc", "region_of", "strict_double", "strict_int", "strict_long", "trim_ws",
    "utf8_bytes", "week_start", "weekday_sunday0",
]
