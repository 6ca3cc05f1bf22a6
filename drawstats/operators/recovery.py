"""Draws of misaligned pages, whose lists of dates and numbers differ in length.

Pairing by position would shift numbers onto wrong dates there.  The order of the
elements on the page still tells them apart: a number belongs to the last date
heading before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.operators.pages import TEXT_LISTS, draw_selectors, element_texts, page_udf
from drawstats.session import ship_package


def under_headings(lists: Sequence[Sequence[str]], order: Sequence[int]) -> list[list[str | None]] | None:
    """The element lists with one entry for every heading (list 0), None where a heading has no such cell.

    ``order`` holds the list number of every element in document order.  The
    result is None if a cell stands before all headings, or if a heading has two
    cells of one kind: then nothing tells which number is meant.
    """
    placed: list[list[str | None]] = [[None] * len(lists[0]) for _ in lists]
    taken, heading, last = [0] * len(lists), -1, [-1] * len(lists)
    for i in order:
        heading += i == 0
        if heading < 0 or last[i] == heading:
            return None
        placed[i][heading] = lists[i][taken[i]]
        taken[i], last[i] = taken[i] + 1, heading
    return placed


def _page_lists(html: str | None) -> dict[str, list | None]:
    order: list[int] = []
    lists = element_texts(html, draw_selectors(), order)
    aligned = len({len(found) for found in lists}) == 1
    return {"lists": lists, "placed": None if aligned else under_headings(lists, order)}


def lists_by_heading(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Every page's 28 element ``lists``, and whether they are ``aligned``; if not, ``placed`` by heading.

    ``placed`` is NULL on aligned pages and where the right heading is ambiguous.
    Pages are parsed once and never leave their task.
    """
    ship_package(pages.sparkSession)
    page_lists = page_udf(_page_lists, pa.struct([("lists", TEXT_LISTS), ("placed", TEXT_LISTS)]))
    parsed = pages.select(*keep, page_lists("html").alias("page"))
    sizes = F.transform("page.lists", F.size)
    return parsed.select(*keep, "page.*", (F.array_min(sizes) == F.array_max(sizes)).alias("aligned"))


def usable_lists(parsed: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Lists with equal lengths, ready for pairing by position; ``recovered`` tells those placed by heading."""
    lists = F.when(F.col("aligned"), F.col("lists")).otherwise(F.col("placed"))
    return parsed.where("aligned OR placed IS NOT NULL").select(
        *keep, (~F.col("aligned")).alias("recovered"), lists.alias("lists")).withColumn(
        "draws", F.size(F.get("lists", F.lit(0))))
