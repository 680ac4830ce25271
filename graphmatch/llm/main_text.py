"""The main text of web pages, by scoring the tree of elements.

Elements that never hold the article (menus, footers, adverts, forms, comments
and the like, by tag, role or class name) are left out.  Forms and elements that only have a name like
``sidebar`` or ``widget`` stay where the page has next to no prose without them, and
adverts, notices and comments only where it has none.  Every remaining block
of text passes points for its length and commas to its ancestors, fewer the
farther away they are, and an element's points are discounted by its share of
linked text.  The best element is kept, with those of its siblings that hold
paragraphs or headings and are not mostly links, but without its lists of links.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import map_rows

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>|<[!?][^>]*+>""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article.
DROPPED = set("aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea video".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of elements that seldom hold the article, but may be wrapped around it.
WRAPPER_NAMES = set(
    """banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation pager pagination search sidebar social
    toolbar topbar widget""".split()
)
#: Words in class names and ids of adverts, notices, comments and the like.
DROPPED_NAMES = set(
    """ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr login modal
    newsletter notice overlay popup promo promotion related replies respond share sharing signup sponsor sponsored
    subscribe""".split()
)
#: Wrappers come back where the prose without them is less than this share of theirs.
NEXT_TO_NOTHING = 0.25
#: An open element of the first kind ends when one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: An element that has ended this way is not looked for outside of these.
SCOPES = {"table", "ul", "ol", "dl", "td", "th", "body", "html"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote", "li", "td", "th", "dd", "dt", "figcaption"}


class Element:
    """An open or closed element, with what its subtree adds up to."""

    __slots__ = ("tag", "parent", "block", "dropped", "mark", "titled", "points", "size", "linked", "prose")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, mark: str = ""):
        self.tag, self.parent, self.dropped, self.mark = tag, parent, dropped, mark
        self.block = parent.block if parent and tag in INLINE else self  # what a line of text here belongs to
        self.titled = tag in ("h1", "main")
        self.points, self.size, self.linked, self.prose = 0.0, 0, 0, 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


def _judge(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element is dropped, and otherwise the word that marks it as one that seldom holds the article."""
    if tag in DROPPED or tag == "header" and not in_article:
        return True, ""
    mark = "form" if tag == "form" else ""
    if not attributes or tag in ("html", "body", "main"):
        return False, mark
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            for words in map(_NAME_PART.findall, value.split()):
                words = [w.lower() for w in words]
                if words and words[0] not in ("has", "no", "with", "without"):
                    mark = next((w for w in words if w in DROPPED_NAMES), mark or next((w for w in words if w in WRAPPER_NAMES), ""))
        elif name == "role":
            mark = mark or (value.lower() if value.lower() in DROPPED_ROLES else "")
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return True, ""
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            return True, ""
    return bool(mark) and tag in INLINE, mark


def read_blocks(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page in order, and its blocks of text with the element each lies in."""
    root = Element("html", None, False)
    elements, blocks, stack = [root], [], [root]
    text: list[str] = []
    opened: Counter[str] = Counter()
    linked = at = 0
    last = html.rfind(">")

    def flush() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            place = stack[-1].block
            place.size += len(block)
            place.linked += min(linked, len(block))
            if place.tag in PARAGRAPHS or len(block) >= 25:
                place.prose += max(len(block) - linked, 0)
            blocks.append((place, block))
        text.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].dropped:
            text.append(unescape(raw))
            linked += len(text[-1].strip()) if opened["a"] else 0

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        if any(e.tag not in INLINE for e in stack[depth:]):
            flush()
        del stack[depth:]

    while at <= last and (found := _MARKUP.search(html, at)):  # no tag ends after the last bracket
        add(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            ends = {"p"} | {open_tag for open_tag, by in ENDED_BY.items() if tag in by}
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ends) else ():
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag in SCOPES:
                    break
            flush()
        elif tag == "br":
            text.append("\n")
        if tag not in VOID:
            dropped, mark = _judge(tag, found["attributes"], opened["article"] + opened["main"] > 0)
            element = Element(tag, stack[-1], stack[-1].dropped or dropped, mark)
            elements.append(element)
            stack.append(element)
            opened[tag] += 1
    add(html[at:])
    flush()
    return elements, blocks


def drop_marked(elements: list[Element]) -> None:
    """Drop the marked elements, with all they contain, unless they are wrapped around the page's prose.

    Elements with the same word are judged together, as a page may put each
    paragraph in a wrapper of its own, and from the outside in: inside of a wrapper that stays,
    marked elements are judged by the prose beside them there.
    """
    for element in reversed(elements):  # children come after their parents
        if element.parent:
            element.parent.prose += element.prose
            element.parent.titled |= element.titled
    within = {elements[0]: elements[0]}  # nearest marked element at or above each one
    inside: dict[Element, dict[str, list[Element]]] = defaultdict(lambda: defaultdict(list))
    for element in elements[1:]:
        above = within[element.parent]
        within[element] = element if element.mark else above
        if element.mark and not element.dropped:
            inside[above][element.mark].append(element)
    places = [elements[0]]
    while places:
        place = places.pop()
        groups = sorted(inside[place].values(), key=lambda group: -sum(e.prose for e in group))
        left = place.prose - sum(e.prose for group in groups for e in group)
        # A comment or notice never holds the page's title.
        firm = lambda group: group[0].mark in DROPPED_NAMES and not any(e.titled for e in group)
        for group in sorted(groups, key=firm):
            prose = sum(e.prose for e in group)
            if prose and (left == 0 if firm(group) else left < NEXT_TO_NOTHING * prose):
                left += prose
                places += group
            else:
                for element in group:
                    element.dropped = True
    for element in elements:
        if element.parent:
            element.dropped |= element.parent.dropped
        if element.dropped:
            element.size = element.linked = 0


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by a space; empty without any."""
    elements, blocks = read_blocks(html or "")
    drop_marked(elements)
    blocks = [(place, block) for place, block in blocks if not place.dropped]
    if not blocks:
        return ""
    for place, block in blocks:
        points = 1 + sum(map(block.count, ",،、，")) + min(len(block) // 100, 3) if len(block) >= 25 else len(block) / 100
        element, level = place.parent if place.tag in PARAGRAPHS and place.parent else place, 1
        while element and level < 6:
            element.points += points / level
            element, level = element.parent, level + 1
    for element in reversed(elements):  # children come after their parents
        if element.parent:
            element.parent.size += element.size
            element.parent.linked += element.linked
    best = max(elements, key=lambda e: e.score)
    around = best
    while around and around.tag != "article":
        around = around.parent
    kept = {around or best}  # an article element is kept whole
    if not around and best.parent:
        for e in elements:
            if e.parent is best.parent and e.size and (e.tag in HEADINGS or e.prose and 2 * e.linked < e.size):
                kept.add(e)
    inside = set()
    for e in elements:
        if e in kept or e.parent in inside and not (e.tag in ("ul", "ol") and 2 * e.linked > e.size):
            inside.add(e)
    return " ".join(block for place, block in blocks if place in inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``; no text is an empty string.

    Null and empty pages have no text, repeated rows are extracted each, and an empty table gives no rows.
    """

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            return pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

        return apply

    wanted = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_rows(wanted, make, "page_id bigint, url string, text string")
