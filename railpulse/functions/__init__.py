"""Column functions: each takes and returns ``Column`` expressions.

They stay inside Spark's generated code (no Python UDF), so they can be used
in any select, filter or aggregate of any size.
"""

from railpulse.functions.measures import (
    disruption_rate,
    health_score,
    reliability_grade,
    round_ratio,
    service_status,
    wait_minutes,
)
from railpulse.functions.text import fill_default, normalize_key, title_case
from railpulse.functions.time import hour_of_day, parse_iso_instant, utc_date, utc_hour

__all__ = [
    "disruption_rate",
    "fill_default",
    "health_score",
    "hour_of_day",
    "normalize_key",
    "parse_iso_instant",
    "reliability_grade",
    "round_ratio",
    "service_status",
    "title_case",
    "utc_date",
    "utc_hour",
    "wait_minutes",
]
