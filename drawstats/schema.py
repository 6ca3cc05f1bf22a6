"""Draw record layout: prize tiers, wire fields and the typed schemas.

A draw has 27 numbers in eight prize tiers.  On the wire (pages, messages,
the appended history) a draw is nine strings: the day as ``dd-mm-YYYY`` and
one field per tier with the tier's numbers joined by single spaces.  The typed
form keeps numbers as text (leading zeros matter) and tiers 1 to 7 as arrays.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Prize tiers in order: (tier, wire field, typed column, slots per draw).
# Tier 0 is the special prize; tiers 1 to 7 are the first to seventh prizes.
TIERS: tuple[tuple[int, str, str, int], ...] = (
    (0, "dacbiet", "special", 1),
    (1, "giainhat", "prize1", 1),
    (2, "giainhi", "prize2", 2),
    (3, "giaiba", "prize3", 6),
    (4, "giaitu", "prize4", 4),
    (5, "giainam", "prize5", 6),
    (6, "giaisau", "prize6", 3),
    (7, "giaibay", "prize7", 4),
)

DATE_FIELD = "ngay"
SPECIAL_FIELD = TIERS[0][1]
TIER_FIELDS: tuple[str, ...] = tuple(t[1] for t in TIERS[1:])
WIRE_FIELDS: tuple[str, ...] = (DATE_FIELD, SPECIAL_FIELD) + TIER_FIELDS
PRIZE_COLUMNS: tuple[str, ...] = tuple(t[2] for t in TIERS[1:])
DRAW_COLUMNS: tuple[str, ...] = ("draw_date", "special") + PRIZE_COLUMNS
SLOTS: dict[int, int] = {t[0]: t[3] for t in TIERS}

# Text a non-numeric slot takes on the wire.
NULL_TEXT = "null"

WIRE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])

DRAW_FIELDS = [T.StructField("draw_date", T.DateType()), T.StructField("special", T.StringType())] + [
    T.StructField(c, T.ArrayType(T.StringType())) for c in PRIZE_COLUMNS
]
DRAW_SCHEMA = T.StructType(DRAW_FIELDS)
HISTORY_SCHEMA = T.StructType([T.StructField("series", T.StringType())] + DRAW_FIELDS)
RAW_HISTORY_SCHEMA = T.StructType([T.StructField("series", T.StringType())] + list(WIRE_SCHEMA.fields))

FREQUENCY_SCHEMA = T.StructType([T.StructField("number", T.StringType()), T.StructField("count", T.LongType())])
LATEST_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("date", T.DateType()),
                              T.StructField("number", T.StringType())])
RESULTS_SCHEMA = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("number", T.StringType()),
    T.StructField("count", T.LongType()),
])


def slot_ids() -> list[tuple[int, int]]:
    """Every (tier, slot) pair in tier order, slots from 0."""
    return [(tier, s) for tier, _, _, slots in TIERS for s in range(slots)]
