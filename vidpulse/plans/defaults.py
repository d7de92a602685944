"""Default parameters for the report functions.

A report run without explicit instants is computed "now", where now is the
latest time in the table it reads.  Each default costs one small aggregate
(a max over one column); production schedules pass the instant instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vidpulse.functions.columns import earliest_micros, latest_micros

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def latest(df: DataFrame, column: str) -> int:
    value = latest_micros(df, column)
    return 0 if value is None else value


def earliest(df: DataFrame, column: str) -> int:
    value = earliest_micros(df, column)
    return 0 if value is None else value


def floor_hour(micros: int) -> int:
    return micros - micros % HOUR_MICROS


def ceil_hour(micros: int) -> int:
    return micros if micros % HOUR_MICROS == 0 else floor_hour(micros) + HOUR_MICROS
