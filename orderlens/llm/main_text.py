"""Main text of web pages by the maximum-scoring subsequence of their words and tags.

Menus, footers and the like are passed over; of an article's header, the headings stay.  Forms and
elements whose class, id or role names furniture, such as adverts, are read apart from the rest,
and what they hold counts ``NAMED_SHARE`` of its score, since they may also stand around a whole
text.  Reader comments count only on a page without any other text.  Elements around the first
article or a ``main`` element are never taken for furniture.

Each part of the page is read as a sequence of words and tags.  Each word scores +1; each tag scores zero
or less, by how much more often labelled pages have it outside their main text than inside.  One
linear scan finds the contiguous region with the highest total; the blocks of text of the best
region of all parts are the main text.

Labelled pages are those whose authors marked the main text with an ``article`` or ``main``
element.  The marks are used for learning only; a page without them is read the same way.

Defined results: a null or empty page, and one without words, has an empty text; of regions
with equal totals the first is taken; an unclosed comment, script or style runs to the end of
the page; repeated rows are read alike; only the named columns are read, so other columns may
have any name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML's own grouping of elements.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
FURNITURE = {"nav", "footer", "aside", "header", "button", "dialog", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
MARKED = {"article", "main"}
# What furniture by name, or a form, counts of its score; reader comments count where nothing else does.
NAMED_SHARE = 0.25
COMMENT_SHARE = 1e-9
COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "replies"}
# Words beside "comments" that tell of a page's state, as in "comments-open".
STATES = {"closed", "has", "no", "open", "with", "without"}
# Words in class names and ids that often name furniture.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                   "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}

# Elements that HTML ends without an end tag: what an opening tag ends, and where the search for it stops.
_TABLE = {"table", "caption", "td", "th"}
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
           "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"} | _TABLE), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | _TABLE)),
         **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"tr", "table"})), "tr": ({"tr", "caption"}, {"table"}),
         **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"}))}
_ENDS_P = {"p"}, (_BLOCKS - {"p"}) | _TABLE | {"button", "object"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")  # in names such as commentList
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in RAW}


def tokens_of(html: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """(kind, value, names): kind "text", "open" or "close"; names are those in class, id and role."""
    at = start = 0
    while (at := html.find("<", at)) != -1:
        tag = None if html.startswith("<!", at) or html.startswith("<?", at) else _TAG.match(html, at)
        if tag:
            end = tag.end()
        elif html.startswith(("<!", "<?"), at):
            close = "-->" if html.startswith("<!--", at) else ">"
            end = html.find(close, at)
            end = len(html) if end == -1 else end + len(close)
        else:  # a lone angle bracket is text
            at += 1
            continue
        if at > start:
            yield "text", html[start:at], ()
        if tag:
            name = tag[2].lower()
            if name in RAW and not tag[1]:
                close = _RAW_END[name].search(html, end)
                end = close.end() if close else len(html)
            elif name not in RAW:
                named = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[3])) if tag[3] else ""
                yield "close" if tag[1] else "open", name, tuple(_HUMP.sub("-", named).lower().split())
        at = start = end
    if start < len(html):
        yield "text", html[start:], ()


def share_of(name: str, names: tuple[str, ...]) -> float:
    """How much of its score an element's content counts."""
    if name in MARKED or name in ("html", "body"):
        return 1
    if name in FURNITURE:
        return 0
    words = [set(re.split("[-_]", x)) for x in names]
    if any(COMMENT_NAMES & parts and not STATES & parts for parts in words):
        return COMMENT_SHARE
    return NAMED_SHARE if name == "form" or any((COMMENT_NAMES | FURNITURE_NAMES) & parts for parts in words) else 1


class _OpenElements:
    """The elements open at a point of the page, each with the part of the page it is in."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.count = Counter()

    def part(self) -> int:
        return self.stack[-1][1] if self.stack else 0

    def push(self, name: str, part: int) -> None:
        self.stack.append((name, part))
        self.count[name] += 1

    def end(self, names: set[str], stops: set[str]) -> None:
        """End the innermost element of ``names``, and all in it, unless one of ``stops`` is met first."""
        if any(self.count[name] for name in names):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in names:
                    self.count.subtract(name for name, _ in self.stack[i:])
                    del self.stack[i:]
                    return
                if self.stack[i][0] in stops:
                    return


def parts_of(html: str) -> list[tuple[float, list[tuple[str, str]]]]:
    """(share, tokens) of the page outside furniture, then of each piece of furniture that counts.
    A piece of furniture leaves a close tag without a name where it was."""
    shares, outer, around_text = [1.0], [0], {0}
    tokens: list[tuple[int, str, str]] = []
    elements, articles = _OpenElements(), 0
    titles = {}  # the parts that are headers of an article or main element, with the part they are in

    def left(before: int) -> None:
        if elements.part() != before:
            tokens.append((elements.part(), "close", ""))

    for kind, value, names in tokens_of(html):
        part = elements.part()
        if kind == "open":
            if value in _BLOCKS:
                elements.end(*_ENDS_P)
            if value in _ENDS:
                elements.end(*_ENDS[value])
            left(part)
            part = elements.part()
            if value == "main" or value == "article" and not articles:
                articles += value == "article"
                around = part
                while around not in around_text:
                    around_text.add(around)
                    around = outer[around]
            if value not in VOID:
                share = share_of(value, names)
                if value in HEADINGS:  # an article's title belongs to its text
                    part = titles.get(part, part)
                if share < 1:
                    outer.append(part)
                    shares.append(share)
                    if value == "header" and any(elements.count[name] for name in MARKED):
                        titles[len(shares) - 1] = part
                    part = len(shares) - 1
                elements.push(value, part)
        tokens.append((part, kind, value))
        if kind == "close":  # the end of an inline element ends no block, that of a block no table cell around it
            elements.end({value}, _BLOCKS | _TABLE if value in INLINE else set() if value in _TABLE | {"tr", "tbody", "thead", "tfoot"}
                         else _TABLE)
            left(part)
    home = [0] * len(shares)  # the part that each part's tokens are read with
    for part in range(1, len(shares)):
        above = home[outer[part]]
        if part not in around_text:
            home[part] = part if shares[above] else above
    found: dict[int, list[tuple[str, str]]] = {0: []}
    for part, kind, value in tokens:
        if shares[home[part]]:
            found.setdefault(home[part], []).append((kind, value))
    return [(shares[part], found[part]) for part in sorted(found)]


def learn_tag_scores(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = 5_000) -> dict[str, float]:
    """Score of each element name, from about ``sample`` labelled pages picked by a hash of
    ``key``.  A name found ``x`` times as often outside main texts scores ``-log(1 + x)``."""
    labelled = pages.select(F.col(html).alias("html"), F.xxhash64(F.col(key).cast("string")).alias("pick")).where(
        F.lower("html").rlike("<(article|main)\\b"))
    share = min(1.0, sample / max(1, labelled.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for page in batch.column(0):
                inside = 0
                for kind, name in parts_of(page.as_py())[0][1]:
                    if kind != "text" and name in MARKED:
                        inside += 1 if kind == "open" else -1
                    elif kind == "open":
                        found[name, inside > 0] += 1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found]), pa.array([x for _, x in found]),
                                              pa.array(list(found.values()), pa.int64())], names=["name", "inside", "n"])

    counted = (labelled.where(F.pmod("pick", F.lit(1_000_000)) < share * 1_000_000).select("html")
               .mapInArrow(count, "name string, inside boolean, n long")
               .groupBy("name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")))
    return {r["name"]: -math.log(1 + (r["n"] - r["inside"]) / (r["inside"] + 1)) for r in counted.collect()}


def extract(html: str | None, scores: dict[str, float]) -> str:
    """The main text: one line per block, white space runs as one space."""
    best, text = 0.0, []
    for share, tokens in parts_of(html or ""):
        total, blocks = best_region(tokens, scores)
        if total * share > best:
            best, text = total * share, blocks
    lines = (" ".join(unescape(block).split()) for block in text)
    return "\n".join(line for line in lines if line)


def best_region(tokens: list[tuple[str, str]], scores: dict[str, float]) -> tuple[float, list[str]]:
    """The highest total of a contiguous region, and its blocks of text."""
    # The region with the best total so far, as positions in ``texts``.
    best = total = 0.0
    region, begin = (0, 0), 0
    texts: list[tuple[int, str]] = []  # block number and text
    block = 0
    for kind, value in tokens:
        if kind == "text":
            total += len(value.split())
            texts.append((block, value))
        else:
            if value == "br":
                texts.append((block, " "))
            elif value not in INLINE:
                block += 1
            if kind == "open":
                total += scores.get(value, 0.0)
        if total <= 0:
            total, begin = 0.0, len(texts)
        elif total > best:
            best, region = total, (begin, len(texts))
    first, last = region
    blocks: dict[int, list[str]] = {}
    if first < last:  # whole blocks, even where links weigh down their first or last words
        for number, text in texts:
            if texts[first][0] <= number <= texts[last - 1][0]:
                blocks.setdefault(number, []).append(text)
    return best, ["".join(parts) for parts in blocks.values()]


def extract_main_text(pages: DataFrame, scores: dict[str, float], html: str = "html", key: str = "page_id",
                      url: str = "url") -> DataFrame:
    """Per page: ``key``, ``url``, ``text`` and ``n_chars``, the code points of the text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py(), scores) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["key", "url", "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    return (pages.select(key, url, html).mapInArrow(read, f"key {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"key": key, "url": url}))
