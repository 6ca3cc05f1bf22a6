"""Loading wire records into typed draws.

A wire record is nine strings (see ``drawstats.schema``).  Loading parses the
day, cleans every number and splits tiers into arrays.  Records whose day is
not a real ``d-M-yyyy`` date are rejects: they are kept aside with their raw
fields instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from drawstats.functions.columns import clean_number, parse_wire_date, unpack_tier
from drawstats.schema import DATE_FIELD, PRIZE_COLUMNS, SPECIAL_FIELD, TIER_FIELDS


def typed_draw_columns() -> list[Column]:
    """Typed draw columns built from the nine wire fields of the current row."""
    return [parse_wire_date(DATE_FIELD).alias("draw_date"), clean_number(SPECIAL_FIELD).alias("special")] + [
        unpack_tier(field).alias(col) for field, col in zip(TIER_FIELDS, PRIZE_COLUMNS)
    ]


def wire_date_is_valid() -> Column:
    return parse_wire_date(DATE_FIELD).isNotNull()


def load_wire_history(raw: DataFrame, keep: tuple[str, ...] = ("series",)) -> DataFrame:
    """Typed draws of every raw record whose day is valid.

    Repeated records stay: every analysis counts rows as given.  ``keep``
    names raw columns carried in front of the draw columns.
    """
    return raw.where(wire_date_is_valid()).select(*keep, *typed_draw_columns())


def history_rejects(raw: DataFrame) -> DataFrame:
    """Raw records whose day is not valid (NULL, ISO, impossible dates, header lines), with all their fields."""
    return raw.where(~wire_date_is_valid())
