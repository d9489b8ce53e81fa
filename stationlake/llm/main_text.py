"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block with text becomes a line. Elements beside
the article (menus, forms, adverts, scripts, comments ...) are left out, and
those that frame a page part its lines into runs, as do ``article`` and
``main``. Text lengths are summed over a sliding window of lines; the main text
lies between the lines where the sum first surges and where it last dives.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from stationlake.llm.batches import with_computed

# Lines in a window.
WINDOW = 3
# Text in a window from which on it counts as part of an article, in characters.
SURGE = 80
# How many times that a window has to hold on the other side of the ``article`` tags than the longest run.
OTHER_SIDE = 4

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*>""", re.I | re.S
)
# Elements inside a line of text; all others begin a new one.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_RAW = frozenset("script style noscript template textarea title svg iframe object select".split())
_ASIDE = frozenset("head nav aside footer form menu dialog button audio video canvas".split())
_ARTICLE = frozenset("article main".split())
# Elements that hold the text of an article, also short lines of it, and those that end at once.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption summary".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A line of links or of this kind does not belong to the text before or after it.
_IMPRINT = re.compile(r"©|\(c\)|copyright\b", re.I)
# Elements that frame a page; others may interrupt an article.
_FRAME = frozenset("head header nav footer menu".split())
# First words of a class or id that mark what surrounds an article, and those that do so only as the whole name.
_MARKED = re.compile(
    r"""(?:^|\s)(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent
    |notice|newsletter|subscribe|popup|modal|overlay|sidebar|comments?|disqus|replies|respond|share|sharing|social
    |related|recommended|breadcrumbs?|pagination|pager|navbar|navigation|nav|menu|login|signup|widget|masthead)
    (?:$|[\s_-])|(?:^|\s)(?:(?:site|page|main|global|top)[_-])?(?:header|footer)(?:$|\s)""",
    re.I | re.X,
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands beside the article, by its name, class or id."""
    if name in _ASIDE or name in _RAW or name == "header" and not in_article:
        return True
    if not attributes or name in _INLINE or name in ("html", "body", "article", "main"):
        return False
    return any(_MARKED.search(a or b or c) for a, b, c in _NAMED.findall(attributes))


class _Tag(NamedTuple):
    """A tag, with what stands before it on the page."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str
    articles: int  # opened before
    size: int  # characters of text before


class _Line(NamedTuple):
    text: str
    run: tuple[bool, int]  # whether in an article, and the number of that article or of the frames before
    element: str
    linked: bool


def _tags_of(html: str) -> tuple[list[_Tag], dict[int, int]]:
    """All tags, ending with an empty one at the page's end, and for each that is closed the place of its closing tag."""
    tags, ends, opened, unclosed = [], {}, {}, set()
    at = articles = size = 0
    while tag := _TAG.search(html, at):
        closing, name, attributes = bool(tag[1]), (tag[2] or "").lower(), tag[3] or ""
        size += len(html[at : tag.start()].strip())
        tags.append(_Tag(tag.start(), tag.end(), closing, name, attributes, articles, size))
        at = tag.end()
        if closing:
            if opened.get(name):
                ends[opened[name].pop()] = len(tags) - 1
            continue
        articles += name in _ARTICLE
        if name in _RAW and name not in unclosed:
            if end := re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at):
                at = end.start()
            else:
                unclosed.add(name)
        if name and name not in _VOID and not attributes.endswith("/"):
            opened.setdefault(name, []).append(len(tags) - 1)
    size += len(html[at:].strip())
    return [*tags, _Tag(len(html), len(html), False, "", "", articles, size)], ends


def _holds_article(first: _Tag, last: _Tag, page: _Tag, in_article: bool) -> bool:
    """Whether a part of the page holds its only ``article``, or most of the text of a page without one elsewhere."""
    within = last.articles - first.articles
    if in_article or page.articles > within:
        return False
    return within == 1 or 2 * (last.size - first.size) > page.size


def lines_of(html: str) -> list[_Line]:
    """The page's blocks with text as lines, without what stands beside the article."""
    lines, parts = [], []
    articles = opened = frames = place = at = linked = 0
    element, in_link = "", False
    tags, ends = _tags_of(html)
    page = tags[-1]
    while place < len(tags):
        tag = tags[place]
        if part := html[at : tag.start]:
            parts.append(part)
            linked += in_link and len(part.strip())
        at = tag.end
        name = tag.name
        if name == "a":
            in_link = not tag.closing
        if name and name not in _INLINE or tag is page:
            if text := " ".join(unescape("".join(parts)).split()):
                run = (True, opened) if articles else (False, frames)
                lines.append(_Line(text, run, element, 2 * linked > len(text)))
            parts.clear()
            linked = 0
            if name not in _VOID:
                element = "" if tag.closing else name
        if name in _ARTICLE:
            opened += not tag.closing and not articles
            articles = max(0, articles - 1) if tag.closing else articles + 1
        elif name and not tag.closing and place in ends and _beside(name, tag.attributes, articles > 0):
            last = tags[ends[place]]
            if name in _RAW or name == "head" or not _holds_article(tag, last, page, articles > 0):
                place, at = ends[place], last.end
                frames += name in _FRAME
        place += 1
    return lines


def _between_surge_and_dive(lines: list[_Line], surge: int) -> range:
    """The places of a run's lines from where the window's sum surges to where it dives.

    A window surges late and dives early by its short lines. So the text is
    followed on from its first and last long line, over lines in elements for
    text or in one like theirs, up to links or an imprint.
    """
    sizes = [len(line.text) for line in lines]
    full = [i for i in range(len(lines)) if sum(sizes[i : i + WINDOW]) >= surge]
    window = lambda i: range(i, min(i + WINDOW, len(lines)))
    longest = lambda i: max(window(i), key=sizes.__getitem__)
    first, last = min(map(longest, full)), max(map(longest, full))
    kinds = _TEXT | {lines[first].element, lines[last].element}
    belongs = lambda line: line.element in kinds and not line.linked and not _IMPRINT.match(line.text)
    while first and belongs(lines[first - 1]):
        first -= 1
    while last + 1 < len(lines) and belongs(lines[last + 1]):
        last += 1
    return range(first, last + 1)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one blank; empty if the page has none.

    A run belongs to it if one of its windows holds SURGE characters, or as
    many as the fullest one of the longest run. ``article`` tags only weigh:
    runs on the other side of them than the longest need OTHER_SIDE times that.
    Short runs between two that belong to it do so too, if on the longest one's side.
    An ``article`` counts from its first line to its last, other runs from surge to dive.
    """
    lines = lines_of(html or "")
    if not lines:
        return ""
    places: dict[tuple[bool, int], list[int]] = {}
    for place, line in enumerate(lines):
        places.setdefault(line.run, []).append(place)
    sizes = {run: [len(lines[i].text) for i in at] for run, at in places.items()}
    fullest = {run: max(sum(of[i : i + WINDOW]) for i in range(len(of))) for run, of in sizes.items()}
    longest = max(sizes, key=lambda run: sum(sizes[run]))
    surge = min(SURGE, fullest[longest])
    surging = {run for run in fullest if fullest[run] >= surge * (1 if run[0] == longest[0] else OTHER_SIDE)}
    kept = set()
    for run in surging:
        at = places[run]
        kept.update(at if run[0] else (at[i] for i in _between_surge_and_dive([lines[i] for i in at], surge)))
    between = range(min(kept), max(kept))
    kept.update(i for i in between if lines[i].run not in surging and lines[i].run[0] == longest[0])
    return " ".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its code points.

    The whole page is read. NULL, empty and textless pages give an empty text;
    columns of these names are replaced.
    """

    def compute(values):
        texts = [main_text(value) for value in values]
        return [texts, [len(value) for value in texts]]

    results = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return with_computed(pages, [html], results, lambda: compute)
