"""Repair of damaged wire records: padding, day forms, digits of other scripts, lost leading zeros."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import clean_number, parse_wire_date
from drawstats.operators.load import typed_draw_columns
from drawstats.schema import DATE_FIELD, DRAW_COLUMNS, PRIZE_COLUMNS, SPECIAL_FIELD, TIER_FIELDS, WIRE_FIELDS

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@cache
def _foreign_digits() -> tuple[str, str]:
    """Every decimal digit outside ASCII, and the ASCII digits of equal value."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def stripped(c: str | Column) -> Column:
    """Text without spaces, tabs and line breaks at both ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r\n"))


def repair_date(c: Column) -> Column:
    """The day of wire or ISO text; NULL when it is neither or no real day."""
    return F.coalesce(parse_wire_date(c), F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")))


def repair_number(c: Column, digits: int) -> Column:
    """A number in ASCII digits, filled with zeros on the left to ``digits``; NULL when it is no number.

    Longer numbers stay as they are.
    """
    # Translating looks at every character, so only text that needs it is translated.
    number = clean_number(F.when(c.rlike(r"[^\x00-\x7F]"), F.translate(c, *_foreign_digits())).otherwise(c))
    return F.when(F.length(number) < digits, F.lpad(number, digits, "0")).otherwise(number)


def repair_history(raw: DataFrame, digits: dict[int, int], keep: tuple[str, ...] = ("series",)) -> DataFrame:
    """Every raw record with its repaired draw and whether loading alone gives another one.

    ``digits`` is the usual number of digits per tier.  ``draw_date`` is NULL
    in records beyond repair.  ``keep`` and the nine wire fields are kept in front.
    """
    def tier(field: str, k: int) -> Column:
        return F.transform(F.split(stripped(field), " "), lambda x: repair_number(x, digits.get(k, 0)))

    fixed = [repair_date(stripped(DATE_FIELD)).alias("draw_date"),
             repair_number(stripped(SPECIAL_FIELD), digits.get(0, 0)).alias("special"),
             *[tier(field, k).alias(c) for k, (field, c) in enumerate(zip(TIER_FIELDS, PRIZE_COLUMNS), start=1)]]
    both = raw.select(*keep, *WIRE_FIELDS, *fixed, F.struct(*typed_draw_columns()).alias("loaded"))
    same = F.struct(*DRAW_COLUMNS).eqNullSafe(F.col("loaded"))
    return both.withColumn("repaired", ~same).drop("loaded")
