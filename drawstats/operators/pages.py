"""Draw extraction from saved result pages.

A result page lists many draws.  Each draw is a ``span`` with id
``result_date`` followed by one ``div`` per number with id ``rs_<tier>_<slot>``;
the ids repeat once per draw and draws pair up by position.

The only Python step is one pass of a compiled-regex markup scanner per page, run
as an Arrow UDF, which returns the text of every wanted element in document order.  Pairing, cleaning and date parsing are
Spark expressions over those lists.  Pages are independent, so extraction
needs no shuffle: it scales with the number of scan tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from drawstats.functions.columns import clean_number, date_token, parse_wire_date, slot_id
from drawstats.schema import PRIZE_COLUMNS, TIERS, slot_ids
from drawstats.session import ship_package

Selector = tuple[str, str, str]

# Elements that never have content or an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

DATE_SELECTOR: Selector = ("span", "id", "result_date")

PART_CHARS = 2_000_000  # HTML whose parsed elements are held at once, unless one page alone is longer
TEXT_LISTS = pa.list_(pa.list_(pa.string()))


def draw_selectors() -> list[Selector]:
    """The 28 element lists of a page: the draw dates, then every slot in tier order."""
    return [DATE_SELECTOR] + [("div", "id", slot_id(t, s)) for t, s in slot_ids()]


# One token of markup, tried at each '<'.  First a simple element: a start
# tag with double-quoted attributes, plain text and its own end tag, taken in
# one step since most cells look like that.  Otherwise a comment (an unclosed
# one runs to the end), a declaration or processing instruction, an end tag,
# or the name of a start tag.  Text is what lies between tokens.
_TOKEN = re.compile(
    r"<([a-zA-Z][a-zA-Z0-9]*)((?:\s+[^\s=/>\"'<]+=\"[^\"<>&]*\")*)\s*>([^<&]*)</\1>"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*>?"
    r"|</([a-zA-Z][^\s/>]*)[^>]*>?"
    r"|<([a-zA-Z][^\s/>]*)",
    re.S)
_TAG_NAME = re.compile(r"<([a-zA-Z][^\s/>]*)")
# The rest of a start tag; quoted attribute values may hold '>'.
_TAG_REST = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_SIMPLE_ATTR = re.compile(r"([^\s=/>\"'<]+)=\"([^\"]*)\"")
_ATTR = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# Elements without markup inside: their content is no text at all, or plain text.
_HIDDEN, _PLAIN = ("script", "style"), ("title", "textarea")
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in _HIDDEN + _PLAIN}


def _attributes(text: str) -> dict[str, str]:
    """Attribute names (lower case) to decoded values; the last of a repeated name wins."""
    out = {}
    for m in _ATTR.finditer(text):
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        if value and "&" in value:
            value = unescape(value)
        out[m.group(1).lower()] = value
    return out


def element_texts(html: str | None, selectors: Sequence[Selector], order: list[int] | None = None) -> list[list[str]]:
    """Texts of the elements matching each selector, in document order.

    A selector is (tag, attribute, value): the tag name is matched without
    regard to case, the attribute value exactly.  An element's text is all
    its descendant text joined, untrimmed, with character references decoded;
    comments and script or style content are not text, and markup inside
    comments, scripts, titles, text areas and attribute values is never an
    element.  An end tag closes the most recent open element of its name and any
    left open inside it; a stray end tag is ignored.  A '<' with no '>' behind it
    is text; once a quote is never closed, quotes no longer protect a '>'.  Time
    is linear in the length of the page.  A NULL page has no elements.  The number of
    the selector of every element found, in document order, is added to ``order``.
    """
    order = [] if order is None else order
    found: list[list[str]] = [[] for _ in selectors]
    if html is None:
        return found
    # tag -> attribute -> value -> selectors asking for it
    by_tag: dict[str, dict[str, dict[str, list[int]]]] = {}
    for i, (tag, attr, value) in enumerate(selectors):
        by_tag.setdefault(tag.lower(), {}).setdefault(attr.lower(), {}).setdefault(value, []).append(i)
    # Open elements: (tag, captures started by it); a capture is
    # (selector, place in document order, text pieces).
    open_: list[tuple[str, list]] = []
    active: list[list[str]] = []

    def close(depth: int) -> None:
        while len(open_) > depth:
            _, captures = open_.pop()
            for i, j, pieces in captures:
                found[i][j] = "".join(pieces)
            # The innermost element's captures are the newest ones.
            del active[len(active) - len(captures):]

    def add_text(text: str) -> None:
        if active and text:
            text = unescape(text) if "&" in text else text
            for pieces in active:
                pieces.append(text)

    pos = 0
    n = len(html)
    last_end, quotes = html.rfind(">"), True
    while pos < n:
        m = _TOKEN.search(html, pos)
        stop = m.start() if m else n
        add_text(html[pos:stop])
        if not m:
            break
        pos = m.end()
        simple, simple_attrs, simple_text, end_name, start_name = m.groups()
        if simple is not None:
            name = simple.lower()
            if name not in _RAW_END and name not in _VOID:
                text = unescape(simple_text) if "&" in simple_text else simple_text
                for pieces in active:
                    pieces.append(text)
                wanted = by_tag.get(name)
                if wanted:
                    attrs = {k.lower(): v for k, v in _SIMPLE_ATTR.findall(simple_attrs)}
                    for attr, values in wanted.items():
                        for i in values.get(attrs.get(attr), ()):
                            found[i].append(text)
                            order.append(i)
                continue
            # Raw-text and void elements take the general path.
            m = _TAG_NAME.match(html, m.start())
            pos, start_name = m.end(), m.group(1)
        if end_name is not None:
            name = end_name.lower()
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    close(depth)
                    break
        elif start_name is not None:
            if pos > last_end:
                add_text(html[stop:])
                break
            rest = _TAG_REST.match(html, pos) if quotes else None
            if rest:
                attr_text, pos = rest.group(1), rest.end()
            else:
                quotes, end = False, html.index(">", pos)
                attr_text, pos = html[pos:end], end + 1
            name = start_name.lower()
            captures = []
            wanted = by_tag.get(name)
            if wanted:
                attrs = _attributes(attr_text)
                for attr, values in wanted.items():
                    for i in values.get(attrs.get(attr), ()):
                        # Reserve the element's place in document order; its
                        # text is known only when it closes.
                        found[i].append("")
                        order.append(i)
                        captures.append((i, len(found[i]) - 1, []))
            if name in _RAW_END:
                raw_end = _RAW_END[name].search(html, pos)
                if name in _PLAIN:
                    active += [pieces for _, _, pieces in captures]
                    add_text(html[pos:raw_end.start() if raw_end else n])
                    for i, j, pieces in captures:
                        found[i][j] = "".join(pieces)
                    del active[len(active) - len(captures):]
                pos = raw_end.end() if raw_end else n
                continue
            if name in _VOID or attr_text.rstrip().endswith("/"):
                continue
            open_.append((name, captures))
            for _, _, pieces in captures:
                active.append(pieces)
    close(0)
    return found


def page_udf(parse: Callable[[str | None], object], result: pa.DataType):
    """Arrow UDF that applies ``parse`` to the HTML of every page.

    Pages stay in Arrow memory until their turn, and results leave as soon as pages
    of ``PART_CHARS`` are parsed, so a task holds few of them however many a batch has.
    """
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            rows, chars = [], 0
            for page in pages:
                html = page.as_py()
                rows.append(parse(html))
                chars += len(html or "")
                if chars >= PART_CHARS:
                    yield pa.array(rows, result)
                    rows, chars = [], 0
            if rows:
                yield pa.array(rows, result)

    # Marked nondeterministic so the optimizer never copies the call into a
    # pushed-down filter: each page is parsed exactly once per query.
    return F.arrow_udf(parsed, from_arrow_type(result)).asNondeterministic()


def element_lists_udf(selectors: Sequence[Selector]):
    """Page HTML to ``array<array<string>>``, one list per selector."""
    selectors = [tuple(s) for s in selectors]
    return page_udf(lambda html: element_texts(html, selectors), TEXT_LISTS)


def element_counts_udf(selectors: Sequence[Selector]):
    """Page HTML to ``array<int>``, the number of elements of every selector."""
    selectors = [tuple(s) for s in selectors]
    return page_udf(lambda html: [len(found) for found in element_texts(html, selectors)], pa.list_(pa.int32()))


def page_element_lists(pages: DataFrame, selectors: Sequence[Selector], keep: Sequence[str] = ("page_id",),
                       html: str = "html") -> DataFrame:
    """One row per page with ``lists``: the element texts of every selector."""
    ship_package(pages.sparkSession)
    return pages.select(*keep, element_lists_udf(selectors)(F.col(html)).alias("lists"))


def _positions(n: Column) -> Column:
    """0 .. n-1 as an array; empty when n is 0."""
    return F.filter(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), lambda k: k < n)


def extract_elements(pages: DataFrame, value: str, tag: str = "div", attr: str = "id",
                     keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per matching element: the page's ``keep`` columns, pos (document order) and text."""
    lists = page_element_lists(pages, [(tag, attr, value)], keep)
    return lists.select(*keep, F.posexplode(F.get("lists", 0)).alias("pos", "text")).select(
        *keep, F.col("pos").cast("int"), "text")


def extract_tier(pages: DataFrame, tier: int, slots: int | None = None,
                 keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per page and draw position with the tier's cleaned numbers in slot order.

    Slot k of every list belongs to draw k; the shortest slot list sets the
    number of draws, so a missing cell drops the page's last draws.
    """
    slots = slots if slots is not None else dict((t[0], t[3]) for t in TIERS)[tier]
    lists = page_element_lists(pages, [("div", "id", slot_id(tier, s)) for s in range(slots)], keep)
    n = F.array_min(F.transform("lists", F.size))
    rows = F.transform(_positions(n), lambda k: F.struct(
        k.alias("pos"), F.array(*[clean_number(F.get(F.get(F.col("lists"), s), k)) for s in range(slots)])
        .alias("numbers")))
    return lists.select(*keep, F.inline(rows)).select(*keep, F.col("pos").cast("int"), "numbers")


def draw_counts(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``draw_lists`` without the lists: only their lengths come back from parsing."""
    ship_package(pages.sparkSession)
    counted = pages.select(*keep, element_counts_udf(draw_selectors())(F.col("html")).alias("sizes"))
    return counted.select(*keep, "sizes", *_pairing("sizes"))


def _pairing(sizes: str) -> list[Column]:
    shortest, longest = F.array_min(sizes), F.array_max(sizes)
    return [shortest.alias("draws"), (shortest == longest).alias("aligned")]


def draw_lists(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Per page: the 28 element lists of ``draw_selectors`` and their lengths.

    Adds ``sizes`` (list lengths), ``draws`` (the shortest length: the number
    of draws pairing can make) and ``aligned`` (all lengths equal).
    """
    lists = page_element_lists(pages, draw_selectors(), keep)
    sizes = F.transform("lists", F.size)
    return lists.select(*keep, "lists", sizes.alias("sizes")).select(
        *keep, "lists", "sizes", *_pairing("sizes"))


def draw_at(k: Column) -> Column:
    """Draw ``k`` of a page as a struct: entry k of each of the 28 ``lists``, dated and cleaned."""
    lists = F.col("lists")
    fields = [k.alias("pos"),
              parse_wire_date(date_token(F.get(F.get(lists, 0), k))).alias("draw_date"),
              clean_number(F.get(F.get(lists, 1), k)).alias("special")]
    index = 2
    for (_, _, _, slots), col in zip(TIERS[1:], PRIZE_COLUMNS):
        fields.append(F.array(*[clean_number(F.get(F.get(lists, index + s), k)) for s in range(slots)]).alias(col))
        index += slots
    return F.struct(*fields)


def draws_from_lists(lists: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per page and position k, pairing entry k of all 28 lists."""
    rows = F.transform(_positions(F.col("draws")), draw_at)
    return lists.select(*keep, F.inline(rows)).select(*keep, F.col("pos").cast("int"), "draw_date", "special",
                                                      *PRIZE_COLUMNS)


def extract_draws(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Every draw of every page: page columns, pos, draw_date, special and prize1..prize7."""
    return draws_from_lists(draw_lists(pages, keep), keep)


def misaligned(lists: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Pages whose 28 lists differ in length, where pairing shifts values onto wrong dates."""
    return lists.where(~F.col("aligned")).select(*keep, F.col("draws").cast("int").alias("shortest"),
                                                 F.array_max("sizes").cast("int").alias("longest"))
