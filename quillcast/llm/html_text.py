"""Extract the main text of web pages by their text-to-tag ratio.

The standard library's parser streams a page's events.  Text between block tags makes one line
with its number of characters per tag.  The ratios are smoothed with a Gaussian, lines above one
standard deviation of the page form the content clusters.  The content region are all articles if they hold most
of the clustered text, or else the smallest container around all clusters.  Menus, forms, notices and the like are left out
before, so what is left of the region is returned whole.

Elements such as ``nav`` tell this by their tag.  A ``form`` only suggests it, as it may stand around a whole page, and so does a
class, id or role, as names like ``has-sidebar`` or ``category-social`` also stand on articles: an outermost ``article`` or ``main``
is never left out for its name, and another container only if its clusters hold less text than
the page has without it, or if it lies outside the page's one article.  Readers' comments are left
out however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package

SMOOTHING = 1.0

# Elements whose text is never part of an article.
ASIDE = {"nav", "footer", "aside", "script", "style", "noscript", "template", "head", "title", "button",
         "select", "textarea", "svg", "iframe", "object", "dialog", "menu", "canvas", "video", "audio"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "table", "tbody", "tr", "td", "header", "ul", "ol", "dl", "form"}
BLOCKS = CONTAINERS | ASIDE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "figure",
                               "figcaption", "th", "hr", "address", "thead", "tfoot", "caption", "details", "summary"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id and role that suggest such parts where plain elements are used.
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|banner|promo|cookies?|consent|notice|alert|popup|modal|overlay|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|masthead|toolbar|comments?|disqus|replies|"
    r"related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|pagination|pager|contentinfo|"
    r"complementary|skip)(?:$|[\s_-])", re.I)

# Names of the comments themselves, unlike ``comments-open`` on an article.
_COMMENTS_NAME = re.compile(r"(?:^|\s)(?:comments?|replies|disqus)(?:[_-](?:area|body|container|content|list|section|thread|wrapper))?(?:$|\s)", re.I)


class Line(NamedTuple):
    """A block of text with the tags since the last one and the number of its innermost container."""
    text: str
    tags: int
    container: int
    #: The innermost container around it that looks like an aside, or 0.
    part: int
    #: The aside in which the article around it began, or 0.
    doubt: int


class _Open(NamedTuple):
    tag: str
    number: int
    dropped: int
    part: int
    inside: bool
    doubt: int


class _Lines(HTMLParser):
    """Collects the lines of a page and the tree of its containers, numbered in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [_Open("html", 0, 0, 0, False, 0)]
        self.tags_open: Counter[str] = Counter()
        self.parents, self.main, self.asides, self.closed = [0], set(), set(), set()
        self.text: list[str] = []
        self.tags = 1

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            own = self.open[-1]
            self.lines.append(Line(text, self.tags, own.number, own.part, own.doubt))
            self.tags = 1
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.flush()
        if tag in VOID:
            return
        given = dict(attrs)
        main = tag in ("article", "main") or given.get("role") == "main" or given.get("itemprop") == "articleBody"
        name = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        around, _, dropped, part, inside, doubt = self.open[-1]
        named = bool(_ASIDE_NAME.search(name)) and tag not in ("html", "body") and not (main and not (inside or dropped or part))
        aside = tag in ASIDE or tag == "header" and not inside or named and bool(_COMMENTS_NAME.search(name))
        named = named or tag == "form"
        if tag in CONTAINERS or tag in ASIDE or named:
            self.flush()
            number = len(self.parents)
            self.parents.append(self.open[-1].number)
            if main and not named and not doubt and (dropped or part) and around in ("div", "section", "header", "p"):
                doubt, dropped = dropped or part, 0  # the aside may never be closed, so that the page's article seems to stand in it
            if aside and not dropped:
                self.asides.add(number)
                dropped = number
            if main and not dropped:
                self.main.add(number)
            self.open.append(_Open(tag, number, dropped, number if named else part, inside or main and not dropped, doubt))
            self.tags_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        if self.tags_open[tag]:
            self.flush()
            while self.open[-1].tag != tag:
                self.tags_open[self.open.pop().tag] -= 1
            self.closed.add(self.open.pop().number)
            self.tags_open[tag] -= 1

    def kept_lines(self) -> list[Line]:
        """The lines without articles in asides that were closed."""
        return _without(self.lines, lambda line: line.doubt in self.asides and line.doubt in self.closed, lambda line: (
            line._replace(part=0) if line.doubt == line.part and line.doubt not in self.closed else line))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` up to its first ``>``, as browsers do; the standard parser fails on unknown ones."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """The ratios after a Gaussian of ``sigma`` lines, weights rescaled at the ends."""
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    keep = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[keep] / np.convolve(np.ones(len(ratios)), weights)[keep]


def clusters(lines: list[Line]) -> np.ndarray:
    """Indices of the lines whose smoothed text-to-tag ratio stands out."""
    ratios = smoothed(np.array([len(line.text) / line.tags for line in lines]))
    return np.flatnonzero(ratios >= min(ratios.std(), ratios.max()))


def _without(lines: list[Line], gone: Callable[[Line], bool], change: Callable[[Line], Line] = lambda line: line) -> list[Line]:
    """Leave out lines; their tags count for the next one that stays."""
    left, skipped = [], 0
    for line in lines:
        if gone(line):
            skipped += line.tags - 1
        else:
            left.append(change(line)._replace(tags=line.tags + skipped))
            skipped = 0
    return left


def outermost(parents: list[int], chosen: set[int]) -> list[int]:
    """For each container the outermost one of ``chosen`` around it, itself included, or 0."""
    out = [0] * len(parents)
    for n, parent in enumerate(parents):
        out[n] = out[parent] or (n if n in chosen else 0)
    return out


def without_asides(lines: list[Line], article: list[int]) -> list[Line]:
    """Leave out the parts that look like asides, but for those that hold more clustered text than the rest.

    ``article`` has the article around each container.  If just one has text of its own, parts outside it are left out in any case.
    """
    if not any(line.part for line in lines):
        return lines
    articles = {article[line.container] for line in lines if not line.part and article[line.container]}
    mass = {0: 0}
    for i in clusters(lines):
        line = lines[i]
        if not line.part or len(articles) != 1 or article[line.container] in articles:
            mass[line.part] = mass.get(line.part, 0) + len(line.text)
    kept, held = {0}, mass.pop(0)
    for part in sorted(mass, key=lambda n: (-mass[n], n)):
        if mass[part] <= held:
            break
        kept.add(part)
        held += mass[part]
    return _without(lines, lambda line: line.part not in kept)


def main_text(html: str | None) -> str:
    """The blocks of a page's content region, in page order, parted by an empty line."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    article = outermost(parser.parents, parser.main)
    lines = without_asides(parser.kept_lines(), article)
    if not lines:
        return ""
    mass = [0] * len(parser.parents)
    for i in clusters(lines):
        mass[lines[i].container] += len(lines[i].text)
    in_articles = sum(m for m, n in zip(mass, article, strict=True) if n)
    for n in range(len(mass) - 1, 0, -1):
        mass[parser.parents[n]] += mass[n]
    if 2 * in_articles <= mass[0]:  # the smallest container around all clusters
        article = outermost(parser.parents, {max(n for n, m in enumerate(mass) if m == mass[0])})
        if not any(article):
            return "\n\n".join(line.text for line in lines)
    return "\n\n".join(line.text for line in lines if article[line.container])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(0).to_pylist()]
        yield pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "main_text"])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` of ``pages`` by ``main_text``; every row and other column stays.

    Null, empty and tag-only pages give an empty text, and a page without tags gives all of
    its text.  A column already named ``main_text`` is replaced.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_col, "main_text")]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return pages.select(html_col, *others).mapInArrow(_extract, f"{schema}{', ' * bool(others)}main_text string")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
