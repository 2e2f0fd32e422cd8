"""Main text of web pages by scoring the element tree.

Paragraphs earn points for their length and commas and pass them to the elements
around them, less the further out; an element's points are discounted by the
share of its text that sits in links. If the best element lies in an article or
in the page's main element, all of that is kept; elsewhere the best element is
kept together with the siblings around it that are not mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    # a value in quotes may hold any character; a quote that nothing closes before the next attribute or tag stands for itself
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|[\"'])*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe noembed noframes xmp template svg math".split())
#: Elements that never hold main text.
DROPPED = RAW | set(
    "head nav header footer aside form button select option label fieldset menu dialog object audio video canvas".split()
)
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr"
    " td th pre blockquote figure figcaption address details summary hr center hgroup search".split()
)
#: Tags that end an open paragraph, and the elements that end open ones of their own group.
ENDS_PARAGRAPH = BLOCKS | {"header", "footer", "nav", "aside", "form", "fieldset", "menu"}
SAME_GROUP = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
GROUP_ENDS = {"ul", "ol", "dl", "table", "select", "menu"}
#: Words in class, id or role that mark page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation"
    " breadcrumb breadcrumbs sidebar side footer masthead comment comments disqus reply replies respond cookie cookies"
    " copyright teaser teasers consent notice notices gdpr popup modal overlay newsletter subscribe signup login share sharing social related"
    " recommended widget toolbar pagination pager search complementary contentinfo form alert dialog".split()
)
#: Words that mark the main text. An element with a name of these and another of the ones above is judged by its text.
CONTENT = set("article content main post entry story body text".split())
#: These mark furniture too, but not within a name of the main text: a post's header holds its title.
HEADING = set("header".split())
#: Elements of single texts. One word that marks furniture says little about them if the name has others.
TEXTS = set("p pre blockquote li dt dd td th h1 h2 h3 h4 h5 h6 figcaption caption span a b i em strong".split())
#: What follows these in a name tells what is around or inside the element, not what it is.
LAYOUT = set("with without has no".split())
DECLARED = ("article", "main")
#: Blocks whose points go to the element around them.
SINGLE = set("p pre blockquote li h1 h2 h3 h4 h5 h6".split())
#: From this share of text in links on, an element is a list of links.
LINKED = 0.3
#: An element with names of both kinds is main text from this share of the best score on.
BEST_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "depth", "items", "own", "passed", "n_text", "n_link", "dropped", "named", "doubtful")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, named: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.named, self.doubtful = tag, parent, dropped, named, doubtful
        self.depth = parent.depth + 1 if parent else 0
        self.items: list[Element | str] = []
        self.own = self.passed = 0.0  # points of its own texts, and of those further in
        self.n_text = self.n_link = 0


def _own_words(name: str) -> set[str]:
    words = [w.lower() for w in NAME_WORD.findall(name)]
    return set(words[: next((i for i, w in enumerate(words) if w in LAYOUT), len(words))])


def _marks_furniture(words: set[str], tag: str) -> bool:
    marks = words & FURNITURE or (words & HEADING and not words & CONTENT)
    return bool(marks) and (tag not in TEXTS or all(w in FURNITURE or w in HEADING or w.isdigit() for w in words))


def _judge_names(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether the element is page furniture, whether its names mark main text, and whether they mark both.

    A name with both kinds of words, as ``article-comments``, marks furniture.
    """
    if not attributes or tag in ("html", "body"):
        return False, False, False
    names: list[set[str]] = []
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True, False, False
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True, False, False
            continue
        names += map(_own_words, value.split())
    named = any(n & CONTENT for n in names)
    furniture = any(_marks_furniture(n, tag) for n in names) and not (named and tag in DECLARED)
    both = furniture and any(n & CONTENT and not _marks_furniture(n, tag) for n in names)
    return furniture and not both, named, both


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are settled as browsers do for ordinary pages."""
    root = here = Element("html", None)
    open_: Counter[str] = Counter()  # spares going up the tree for what is not there
    at = 0

    def close(node: Element) -> Element:
        """Close ``node`` and all that is open in it; returns what is around it."""
        last = here
        while last is not node.parent:
            open_[last.tag] -= 1
            last = last.parent
        return last

    while m := TOKEN.search(page, at):
        if m.start() > at:
            here.items.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            node = here if open_[tag] else root
            while node is not root and node.tag != tag:
                if tag not in BLOCKS and tag not in DROPPED and node.tag in BLOCKS:
                    node = root  # an inline end tag does not close blocks
                    break
                node = node.parent
            if node is not root:
                here = close(node)
            continue
        if tag in ENDS_PARAGRAPH and open_["p"]:
            node = here
            while node is not root and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == "p":
                here = close(node)
        group = SAME_GROUP.get(tag, set())
        if any(open_[t] for t in group):
            node = here
            while node is not root and node.tag not in GROUP_ENDS and node.tag not in group:
                node = node.parent
            if node.tag in group:
                here = close(node)
                if tag == "tr" and node.tag != "tr" and here.tag == "tr":
                    here = close(here)
        if tag in VOID:
            here.items.append(Element(tag, here))
            continue
        furniture, named, both = _judge_names(tag, m[3])
        node = Element(tag, here, tag in DROPPED or furniture, named, both)
        here.items.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not m[3].endswith("/") or tag in BLOCKS:
            here = node
            open_[tag] += 1
    if at < len(page):
        here.items.append(page[at:])
    return root


def _blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """``(element, text, length in links)`` of each run of text between block boundaries, in page order."""
    owner, parts, linked = top, [], 0
    stack: list = [(top, iter(top.items), False, top)]  # the last entry is the innermost block
    while stack:
        node, items, in_link, block = stack[-1]
        item = next(items, None)
        if isinstance(item, str):
            parts.append(item)
            linked += len(item) if in_link else 0
            continue
        ends = item is None and node.tag in BLOCKS or item is not None and item.tag in ENDS_PARAGRAPH
        if ends:
            if text := SPACE.sub(" ", html.unescape("".join(parts))).strip(" "):
                yield owner, text, linked
            parts, linked = [], 0
            owner = item if item is not None and item.tag in BLOCKS and not item.dropped else owner
        if item is None:
            stack.pop()
            if ends and stack:
                owner = stack[-1][3]
        elif item.tag == "br":
            parts.append(" ")
        elif not item.dropped:
            stack.append((item, iter(item.items), in_link or item.tag == "a", item if item.tag in BLOCKS else block))


def main_text(page: str | None) -> str:
    """The main text of ``page``: its blocks in order, one a line; empty if there is none."""
    root = parse(page or "")
    found = list(_blocks(root))
    if not found:
        return ""
    nodes: set[Element] = set()
    for owner, text, linked in found:
        node = owner if owner.tag not in SINGLE else owner.parent or owner
        node.own += 1 + text.count(",") + min(len(text) / 100, 3)
        owner.n_text += len(text)
        owner.n_link += min(linked, len(text))
        node = owner
        while node is not None and node not in nodes:
            nodes.add(node)
            node = node.parent
    inward = sorted(nodes, key=lambda n: n.depth)
    scores: dict[Element, float] = {}
    for node in reversed(inward):
        bonus = 25 if node.tag in DECLARED else 10 if node.named else 0
        scores[node] = (node.own + node.passed + bonus) * (1 - node.n_link / node.n_text)
        if around := node.parent:
            around.passed += node.own / 2 + node.passed / 1.5
            around.n_text += node.n_text
            around.n_link += node.n_link
    best = max(scores, key=scores.get)
    top, node, around = best, best, set()
    while node is not None:
        around.add(node)
        top, node = node if node.tag in DECLARED else top, node.parent
    kept = {top}
    for sibling in top.parent.items if top.parent else []:
        if isinstance(sibling, Element) and sibling in scores and (sibling.tag == top.tag or top.tag not in DECLARED):
            if sibling.n_link < LINKED * sibling.n_text:
                kept.add(sibling)

    def is_aside(node: Element) -> bool:
        if not node.doubtful or node in around:
            return False
        return scores[node] < BEST_SHARE * scores[best] or node.n_link >= LINKED * node.n_text

    inside: dict[Element | None, bool] = {None: False}
    for node in inward:
        inside[node] = (node in kept or inside[node.parent]) and not is_aside(node)

    def beside(owner: Element, text: str, linked: int) -> bool:
        """Whether the text stands next to the best element without an element of its own."""
        return owner is top.parent and top.tag not in DECLARED and linked < LINKED * len(text)

    return "\n".join(text for owner, text, linked in found if inside[owner] or beside(owner, text, linked))


@F.pandas_udf(StringType())
def _main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None).astype(object)


def extract_main_text(page: Column) -> Column:
    """Main text of a page's HTML.

    NULL, empty and text-free pages give an empty string. Each row is handled on
    its own, so repeated rows and other columns play no part.
    """
    return _main_text(page)
