"""Main text of web pages, by rules on the text blocks of the markup.

A page is cut into blocks at its block-level tags. The first pass decides on each block
by the element it lies in, its link density, its length and the density of stop words.
Short blocks that stay undecided take, in the second pass, the label of the nearest
decided blocks of the same section.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page; a browser reads it up to the closing tag.
RAW_TAGS = frozenset("script style noscript template textarea title iframe svg".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu select button dialog head".split())
MAIN_TAGS = frozenset(("article", "main"))
# Elements that hold the page or its text; their names say how it is laid out, not what it is.
WHOLE_TAGS = frozenset(("html", "body", *MAIN_TAGS))
# Names in class, id or role attributes that mark menus, notices, adverts and comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Words that such a name may have besides: site-footer is a footer, but has-sidebar is no sidebar.
PLACE_NAMES = frozenset(
    "area bar block body bottom box container content group inner item left link links list main outer page panel post primary "
    "right secondary section site text title top wrap wrapper".split()
)
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it not of on or she that the their they this to was "
    "were which will with you au aux ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une "
    "al como con del el es las lo los más no para por su y das dem den der die ein eine für im ist mit nicht sich sie "
    "und von zu auf auch".split()
)

# Only a quote right after an equals sign encloses a value, which may hold a closing bracket; others are stray.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Rules(NamedTuple):
    """Thresholds of the first pass."""

    max_link_density: float = 0.5
    short_chars: int = 60
    min_stop_density: float = 0.1


class TextBlock(NamedTuple):
    text: str
    linked_chars: int
    boilerplate: bool
    section: int  # number of the article or main element around the block; 0: none


def names_boilerplate(attributes: str) -> bool:
    """Whether a whole class, id or role among the attributes of an element marks boilerplate."""
    for name in " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower().split():
        parts = set(re.findall(r"[^\W\d_]+", name))
        if not BOILERPLATE_NAMES.isdisjoint(parts) and parts <= BOILERPLATE_NAMES | PLACE_NAMES:
            return True
    return False


def text_blocks(page: str) -> Iterator[TextBlock]:
    """Blocks of a page that hold text, with decoded character references and single spaces."""
    stack: list[tuple[str, bool, int]] = []  # open elements: tag, boilerplate, section
    parts: list[str] = []
    linked = links = sections = at = 0

    def block() -> Iterator[TextBlock]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, boilerplate, section = stack[-1] if stack else ("", False, 0)
            yield TextBlock(text, linked, boilerplate, section)
        parts.clear()
        linked = 0

    while at < len(page):
        mark, start = None, at - 1
        while not mark and (start := page.find("<", start + 1)) >= 0:
            mark = MARKUP.match(page, start)  # a sign that opens no markup is text
        text = page[at : mark.start() if mark else len(page)]
        parts.append(text)
        linked += len(text.strip()) if links else 0
        if not mark:
            break
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in RAW_TAGS:
            if not mark["close"] and not mark["rest"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            links = 0 if mark["close"] else 1
            continue
        named = not mark["close"] and tag not in VOID_TAGS and NAMES.search(mark["rest"])
        if tag not in BLOCK_TAGS and tag not in BOILERPLATE_TAGS and not named:
            if mark["close"] and any(tag == x[0] for x in stack):
                yield from block()
                while stack.pop()[0] != tag:
                    pass
            continue
        yield from block()
        if mark["close"]:
            if any(tag == x[0] for x in stack):
                while stack.pop()[0] != tag:
                    pass
            links = 0
        elif tag not in VOID_TAGS:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == tag:
                stack.pop()  # its end tag was left out
            _, boilerplate, section = stack[-1] if stack else ("", False, 0)
            if tag in MAIN_TAGS and not boilerplate:
                sections += 1
                section = sections
            inside_main = section and tag == "header"  # an article's own heading
            boilerplate |= (tag in BOILERPLATE_TAGS and not inside_main) or (
                bool(named) and tag not in WHOLE_TAGS and names_boilerplate(mark["rest"])
            )
            stack.append((tag, boilerplate, section))
    yield from block()


def first_label(block: TextBlock, rules: Rules) -> bool | None:
    """Whether a block is main text; None where it is too short or too unusual to tell."""
    if block.boilerplate or block.linked_chars > rules.max_link_density * len(block.text):
        return False
    if len(block.text) < rules.short_chars:
        return None
    found = block.text.lower().split()
    stops = sum(map(STOP_WORDS.__contains__, found))
    return True if stops >= rules.min_stop_density * len(found) else None


def main_text(page: str | None, rules: Rules = Rules()) -> str:
    """Blocks of main text, one per line; empty for a null or empty page.

    An undecided block takes the label of the nearest decided text block in its own
    section, of the earlier one at equal distance. Without any, it is kept inside an article or
    main element, and outside of one only on pages that have no such element and no
    decided main text at all.
    """
    blocks = list(text_blocks(page or ""))
    labels = [first_label(b, rules) for b in blocks]
    has_main = any(b.section for b in blocks if not b.boilerplate)
    keep = [bool(x) and (b.section > 0 or not has_main) for b, x in zip(blocks, labels, strict=True)]
    decided: dict[int, list[int]] = {}
    for i, (b, label) in enumerate(zip(blocks, labels, strict=True)):
        if label is not None and not b.boilerplate:
            decided.setdefault(b.section, []).append(i)
    for i, (b, label) in enumerate(zip(blocks, labels, strict=True)):
        if label is None and (b.section or not has_main):
            near = nearest(decided.get(b.section, []), i)
            keep[i] = True if near is None else bool(labels[near])
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def nearest(sorted_places: list[int], place: int) -> int | None:
    """The entry nearest to ``place``, the smaller one if two are as near."""
    k = bisect(sorted_places, place)
    return min(sorted_places[max(0, k - 1) : k + 1], key=lambda x: abs(x - place), default=None)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Add the main text of each page; every row and every other column stays."""

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py(), rules) for x in column), pa.string())

    return pages.withColumn(text_column, extracted(F.col(html_column)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length in code points for every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
