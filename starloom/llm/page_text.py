"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block with text leaves one line, however deep
it is nested.  Menus, headers, footers and reader comments leave empty lines;
adverts, forms and the like, which also stand amid a text, leave nothing.  Text
lengths are summed over a window that slides down the lines.  Where the sum
rises out of the empty stretches the text surges, where it falls back it dives,
and the lines in between are the main text.  Short stretches between two long
ones belong to it, and so do a headline above the first if it has none and a short
paragraph of prose behind the last.

Furniture is known by its element or by its class, id or role.  A name that
only mentions furniture ("has-sidebar") means nothing, and no element around
the main article is furniture, whatever its name.

A surge must reach a least length, or be the highest of a page with little
text, and link text adds nothing to it, which keeps lists of links out.  Where
a page marks an article, the marked text is a stretch of its own and weighs
more, links included; a stretch outside counts if it is long beside the marked
text.  So a short article is kept, a notice below a long one is not, and a
story outside all marks is.

Odd input: a NULL or empty page has an empty text.  Unclosed elements end with
the page.  Repeated rows get equal results.  An empty table gives an empty
result.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_slices
from starloom.sources.tables import table_path

WINDOW_LINES = 3
LEAST_SURGE = 80
# How many times more than other text a marked article weighs.
MARK_WEIGHT = 4

_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|head)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
# A quoted value may hold ">"; one that runs into another tag was never closed.
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>|<[!?/][^>]*>")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_FURNITURE = frozenset("nav footer aside form button select textarea iframe object menu dialog".split())
_MARKED = frozenset(("article", "main"))
_UNNAMED = frozenset(("body", "html", "br", "hr", "input"))
_ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_NAME = re.compile(r"(?<![a-z])(ads?|advert\w*|sponsor\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|"
                   r"popup|modal|newsletter|subscribe|share|social|comments?|respond|related|promo)(?![a-z])", re.I)
# A name that says what a page has, or how it is set, names no furniture: "has-sidebar", "comments-open".
_STATE = re.compile(r"(?:^|[-_])(?:has|have|with|without|no|is|not|open|opened|closed|on|off|enabled|disabled|active|left|right)(?:$|[-_])", re.I)
_SENTENCE = re.compile(r"\w\W+\w.*[.!?…][\"'”’»)]*$")
_LEGAL = re.compile(r"©|\(c\)|copyright|rights reserved", re.I)
# Furniture that stands between a text and the rest of the page, by element or by name.
_BETWEEN = ("nav", "menu", "header", "footer", "breadcrumb", "sidebar", "comment", "respond")


def _closes(page: str, name: str, at: int) -> bool:
    return re.compile(rf"</{name}\s*>", re.I).search(page, at) is not None


def furniture_name(attributes: str) -> tuple[str, bool]:
    """The kind of furniture an element's class, id or role names, and whether a whole name says so; ``""`` if none does."""
    partly = ""
    for values in _ATTRIBUTE.findall(attributes):
        for name in "".join(values).split():
            found = _NAME.search(name)
            if found and found.group() == name:
                return name.lower(), True
            if found and not _STATE.search(name):
                partly = partly or found.group().lower()
    return partly, False


def furniture(page: str, tags: list[re.Match]) -> dict[int, str]:
    """Tags that open page furniture, by place in ``tags``, with the kind named or ``""`` if the element itself is of that kind.

    An element that never ends is none.  Nor is one around the main article;
    and a name with further parts counts only on an element with less than half of the page's text.
    """
    written = [0]
    at = 0
    for tag in tags:
        written.append(written[-1] + len("".join(page[at:tag.start()].split())))
        at = tag.end()
    total = written[-1] + len("".join(page[at:].split()))
    named: dict[int, tuple[str, bool]] = {}
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        name = (tag.group(2) or "").lower()
        if not name or name in _INLINE or name in _UNNAMED:
            continue
        if tag.group(1):
            if opened.get(name):
                ends[opened[name].pop()] = i
            continue
        opened.setdefault(name, []).append(i)
        if found := furniture_name(tag.group(3)):
            named[i] = found
    size = lambda i: written[ends[i] + 1] - written[i + 1] if i in ends else total - written[i + 1]
    kept = lambda i: not named[i][0] or not named[i][1] and size(i) * 2 > total
    articles = [i for i in named if tags[i].group(2).lower() in _MARKED and kept(i)]
    main = max(articles, key=size, default=-1)
    out = {}
    for i, (kind, _) in named.items():
        name = tags[i].group(2).lower()
        around = i <= main and (i not in ends or ends[i] > main)
        if i in ends or name in _MARKED:
            if kind and not kept(i) and not around:
                out[i] = kind
            elif name in _FURNITURE and not around:
                out[i] = ""
    return out


def page_lines(page: str, gap: int = WINDOW_LINES) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Lines of a page, their text lengths, the lengths without links, whether they are in a marked article, and the headlines.

    Text of page furniture is left out; ``gap`` empty lines stand for a menu and the like, and at the ends of an article.
    """
    page = _HIDDEN.sub(" ", page)
    lines, links, marks, headlines = [], [], [], []
    parts: list[str] = []
    linked = at = inside = depth = 0
    skipped, in_link, in_headline = "", False, False

    def add(text: str) -> None:
        nonlocal linked
        if text and not skipped:
            parts.append(text)
            linked += len(text) * in_link

    def add_line(line: str, linked: int) -> None:
        lines.append(line)
        links.append(linked)
        marks.append(inside > 0)

    def leave_gap() -> None:
        for _ in range(gap):
            add_line("", 0)

    def close_line() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            if marks and marks[-1] != (inside > 0):
                leave_gap()
            if in_headline:
                headlines.append(len(lines))
            add_line(line, linked)
        parts.clear()
        linked = 0

    tags = list(_TAG.finditer(page))
    left_out = furniture(page, tags)
    for number, tag in enumerate(tags):
        add(page[at:tag.start()])
        at = tag.end()
        closing, name = tag.group(1), (tag.group(2) or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_line()
            in_headline = name == "h1" and not closing
        if skipped:
            depth += (name == skipped) * (-1 if closing else 1)
            if depth == 0:
                skipped = ""
        elif name == "a":
            in_link = not closing
        elif number in left_out or name == "header" and not closing and not inside and _closes(page, name, at):
            skipped, depth = name, 1
            if not inside and (name.startswith(_BETWEEN) or left_out.get(number, "").startswith(_BETWEEN)):
                leave_gap()
        elif name in _MARKED:
            inside = max(0, inside + (-1 if closing else 1))
    add(page[at:])
    close_line()
    sizes = np.array([len(line) for line in lines], np.int64)
    return lines, sizes, np.maximum(sizes - np.array(links, np.int64), 0), np.array(marks, bool), headlines


def main_text(page: str, window: int = WINDOW_LINES, least_surge: int = LEAST_SURGE) -> str:
    """Lines between surge and dive, one per block."""
    lines, sizes, unlinked, marks, headlines = page_lines(page, window)
    weights = np.where(marks, sizes * MARK_WEIGHT, unlinked)
    padded = np.concatenate([np.zeros(window - 1, np.int64), weights, np.zeros(window - 1, np.int64)])
    sums = np.convolve(padded, np.ones(window, np.int64), "valid")
    # Stretches of windows with text; each starts at a surge and ends at a dive.
    filled = np.concatenate([[0], sums > 0, [0]])
    change = np.diff(filled.astype(np.int8))
    stretches = list(zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1) - window + 1))
    least = min(least_surge, sums.max())
    marked = sizes[marks].sum()
    main = [i for i, (start, end) in enumerate(stretches) if sums[start:end + window - 1].max() >= least
            and (marks[start] or weights[start:end].sum() * MARK_WEIGHT >= marked)]
    if not main:
        return ""
    # Between two main stretches, text outside the marks of a page that has some is no part of the article.
    chosen = set(main)
    kept = [stretch for i, stretch in enumerate(stretches)
            if i in chosen or main[0] < i < main[-1] and marks[stretch[0]] == marks.any()]
    if not marks.any():
        # What closes a text behind a menu or an advert is prose: links and legal lines are not.
        for start, end in stretches[main[-1] + 1:main[-1] + 2]:
            if all(_SENTENCE.search(lines[i]) and not _LEGAL.search(lines[i]) and unlinked[i] for i in range(start, end) if lines[i]):
                kept.append((start, end))
    if main[0] and not any(at >= kept[0][0] for at in headlines):
        start, end = stretches[main[0] - 1]
        kept = [(at, end) for at in headlines if start <= at < end][-1:] + kept
    return "\n".join(line for start, end in kept for line in lines[start:end] if line)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages' other columns and their ``text``."""
    others = [c for c in pages.columns if c not in (html_column, "text")]

    def run(batches):
        for piece in text_slices(batches, html_column):
            texts = [main_text(page.as_py() or "") for page in piece.column(html_column)]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in others), pa.array(texts, pa.string())],
                                             [*others, "text"])

    kept = pages.select(*others)
    return pages.select(*others, html_column).mapInArrow(run, kept.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
