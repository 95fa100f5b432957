"""Main text of web pages by tree scoring.

Every block of text passes points for its length and commas to the elements
around it, in full to the nearest and less to those further out. An element's
points are discounted by the share of its text that sits in links. The best
element is the article, together with its siblings, unless they are mostly links.
Beside an element marked as the article, only siblings that score well are kept.
Parts that say what they are (menus, footers, adverts, comments and the like)
are left out before anything is scored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
PARAGRAPHS = set("p pre blockquote li dd dt td th figcaption h1 h2 h3 h4 h5 h6".split())
NOT_TEXT = set("head title script style noscript template nav header footer aside form button "
               "select textarea iframe object svg canvas audio video dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form "
            "menu menubar toolbar".split())
#: Words in class names and ids that mark what is not, and what is, the article.
ASIDE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
            "banner sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead "
            "footer cookie cookies consent notice notices alert popup modal overlay newsletter "
            "subscribe signup login share sharing social related recommended comment comments "
            "disqus reply replies respond widget toolbar pagination pager".split())
ARTICLE = set("article content main post entry story text body page".split())
#: Elements that a start tag ends if they are open, up to the element that bounds the search.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: What a head may hold; anything else ends it, as its end tag can be left out.
IN_HEAD = set("html head title base meta link script style noscript template".split())
#: Elements whose tags may close themselves.
FOREIGN = {"svg", "math"}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_aside(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element says that it isn't part of the article."""
    if tag in NOT_TEXT or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES:
        return True
    if tag in ("html", "body", "main"):
        return False
    found = False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if not words or words[0] in ("has", "with", "no"):
            continue
        if words[-1] in ARTICLE:
            return False
        found |= words[-1] in ASIDE or not ASIDE.isdisjoint(words) and ARTICLE.isdisjoint(words)
    return found


class Element:
    __slots__ = ("tag", "parent", "first", "last", "chars", "linked", "points", "muted")

    def __init__(self, tag: str, parent: Element | None, first: int, chars: int, linked: int, muted: bool = False):
        self.tag, self.parent, self.first, self.last, self.muted = tag, parent, first, first, muted
        self.chars, self.linked, self.points = chars, linked, 0.0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars))


class Page(HTMLParser):
    """Reads a page into blocks of text and the scored elements that hold them.

    Parts that don't belong to the article are muted. They are elements like
    any other, so they end where HTML says, also if their end tag is left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.open = [Element("#page", None, 0, 0, 0)]
        #: Where in ``open`` the elements of each tag stand, and those that are not inline.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.outer = [0]
        self.elements: list[Element] = []
        self.parts: list[str] = []
        self.chars = self.linked = self.links = self.muted = 0
        self.feed(html)
        self.close()
        self._pop(0)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if not text:
            return
        self.blocks.append(text)
        at = self.open[self.outer[-1]]
        if at.tag in PARAGRAPHS and at.parent:
            at = at.parent
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1
        while at and share <= 4:
            at.points += points / share
            at, share = at.parent, share + 1

    def _pop(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        if self.outer[-1] >= depth:
            self._end_block()
        while self.outer and self.outer[-1] >= depth:
            self.outer.pop()
        for e in self.open[depth:]:
            if e.parent:
                self.places[e.tag].pop()
            e.last = len(self.blocks)
            e.chars, e.linked = self.chars - e.chars, self.linked - e.linked
            self.links -= e.tag == "a"
            self.muted -= e.muted
            if e.last > e.first and e.tag not in INLINE:
                self.elements.append(e)
        del self.open[depth:]

    def _close_nearest(self, tags: Iterable[str], bounds: Iterable[str] | None) -> None:
        """Close the last open element of ``tags`` unless one of ``bounds`` opened since; None: any block."""
        def last(names: Iterable[str]) -> int:
            return max((self.places[t][-1] for t in names if self.places[t]), default=0)

        depth = last(tags)
        if depth > (self.outer[-1] if bounds is None else last(bounds)):
            self._pop(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._close_nearest(("head",), ())
        if tag not in INLINE:
            if tag not in VOID:
                self._close_nearest(("p",), ("td", "th", "table", "button"))
            self._end_block()
        if tag in VOID:
            return
        if tag in ENDS:
            self._close_nearest(*ENDS[tag])
        muted = not self.muted and is_aside(tag, dict(attrs))
        self.muted += muted
        self.links += tag == "a"
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append(Element(tag, self.open[-1], len(self.blocks), self.chars, self.linked, muted))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash has a meaning in drawings and formulas only.
        if tag not in FOREIGN and not any(self.places[t] for t in FOREIGN):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._close_nearest((tag,), None)
        else:
            self._close_nearest((tag,), () if tag in ("table", "tr", "body", "html") else {"td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._pop(len(self.open) - 1)
        if not self.muted:
            self.parts.append(data)
            n = len(data)
            self.chars += n
            self.linked += n * (self.links > 0)

    def main_text(self) -> str:
        """The best element's text with that of fitting siblings, in page order."""
        if not self.elements:
            return ""
        best = max(self.elements, key=lambda e: e.score)
        around = best
        while around and around.tag not in ("article", "main"):
            around = around.parent
        best = around or best
        least = 0.2 * best.score if around else 0  # a marked article says itself what it holds
        while not around and best.parent and (best.parent.first, best.parent.last) == (best.first, best.last):
            best = best.parent  # a mere wrapper, whose siblings are meant
        kept = [e for e in self.elements if e is best or e.parent is best.parent and e.parent
                and e.linked * 3 <= e.chars
                and (e.tag in PARAGRAPHS or e.score >= least)]
        blocks = sorted({i for e in kept for i in range(e.first, e.last)})
        return " ".join(self.blocks[i] for i in blocks)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; other columns stay, one named ``text`` is replaced.

    White space inside a block becomes one space, and blocks are joined by one.
    A null or empty page, or one without an article, has the empty text. Pages
    are independent: nothing is shuffled.
    """
    kept = pages.drop(text)
    schema = StructType([*kept.schema, StructField(text, StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(html)
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [Page(h.as_py() or "").main_text() for h in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                                 names=[*part.schema.names, text])

    return kept.mapInArrow(extract, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text and its length for each page."""
    return extract_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
