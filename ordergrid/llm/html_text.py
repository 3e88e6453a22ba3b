"""Main text of web pages: a minimum cut parts content blocks from the rest of the page."""

from __future__ import annotations

import html
import re
from collections import Counter, deque

from pyspark.sql import DataFrame

from ordergrid.llm.columns import add_columns

#: A comment, tag or declaration; one that never closes runs to the end of the page, so each character is read once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
#: Elements nested deeper count as neighbours.
DEEPEST = 200
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content isn't shown text.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title"}
#: Elements that leave an open head open; any other one, or text, ends it.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
OUTSIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
CONTENT = {"article", "main"}
LISTS = {"ul", "ol", "li", "dl", "dt", "dd"}
OUTSIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|form|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])", re.I)
#: Page builders call every part of a page so.
WIDGET = re.compile(r"(?:^|(?<=[\s_-]))widget(?=$|[\s_-])", re.I)
#: Class names that tell of a page's layout or an article's topics, not of the element's own part.
STATE_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|is|no|with|without|category|tag)-\S*", re.I)
MAIN_ROLE = re.compile(r"role\s*=\s*[\"']?main\b", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?=$|[\s_-])", re.I)


class Block:
    """A run of text without a block border, with what is known of its surroundings."""

    __slots__ = ("text", "linked", "parent", "tag", "around", "marks", "articles", "outside", "content")

    def __init__(self, text: str, linked: int, path: list[tuple[str, int, bool, bool]]):
        self.text, self.linked = text, linked
        holders = [p for p in path if p[0] not in INLINE]
        self.tag = holders[-1][0] if holders else ""
        self.parent = holders[-2][1] if len(holders) > 1 else 0
        self.around = next((p[1] for p in reversed(holders[:-1]) if p[0] not in LISTS), 0)
        self.marks = [p[1] for p in path if p[2]]
        self.articles = [p[1] for p in path if p[0] == "article"]
        self.outside = bool(self.marks)
        self.content = any(p[3] for p in path)


def ignore_wrappers(blocks: list[Block], around_main: set[int], around_article: dict[int, list[int]], forms: set[int], widgets: set[int]) -> None:
    """Takes back the marks of elements that wrap the page's content instead of standing beside it.

    These are elements around a main element, those around the longest article unless more
    unmarked text stands outside them, and forms that hold nearly the whole page. Without a
    main or article element, they are also the widgets that hold more than all unmarked text.
    """
    for block in blocks:
        block.marks = [m for m in block.marks if m not in around_main]
    sizes: Counter[int] = Counter()
    words = [len(block.text.split()) for block in blocks]
    for block, n in zip(blocks, words, strict=True):
        for number in {*block.marks, *block.articles[:1]}:
            sizes[number] += n
    wrappers = {f for f in forms if sizes[f] > 0.9 * sum(words)}
    plain = sum(n for block, n in zip(blocks, words, strict=True) if wrappers.issuperset(block.marks))
    if not around_article and not around_main:
        wrappers.update(w for w in widgets if sizes[w] > plain)
    elif not around_main:
        longest = max(around_article, key=lambda a: sizes[a])
        wrappers.update(m for m in around_article[longest] if sizes[m] > plain)
    for block in blocks:
        block.outside = any(m not in wrappers for m in block.marks)


def lists_in_text(blocks: list[Block]) -> None:
    """Links of a list that stands between two paragraphs are text, as those of a page's title are."""
    start = None
    for i, block in enumerate(blocks):
        if block.tag == "h1":
            block.linked = 0
        if block.tag == "p" and not block.outside and block.linked < len(block.text) / 2:
            if start is not None and blocks[start].around == block.around and all(b.around == block.around for b in blocks[start + 1 : i]):
                for b in blocks[start + 1 : i]:
                    b.linked = 0
            start = i
        elif block.tag not in ("li", "dt", "dd"):
            start = None


def page_blocks(page: str) -> list[Block]:
    """Shown text of a page in order, cut at every block element; unclosed elements end with their parent."""
    blocks: list[Block] = []
    path: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    linked, hidden, number, at = 0, 0, 0, 0
    around_main: set[int] = set()
    around_article: dict[int, list[int]] = {}
    forms: set[int] = set()
    widgets: set[int] = set()

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, path))
        parts.clear()
        linked = 0

    def end_head(body: bool = False) -> None:
        """Ends a head without end tag; a body also ends what is still open in the head."""
        nonlocal hidden
        for i, p in enumerate(path):
            if p[0] == "head" and (body or i == len(path) - 1):
                hidden -= sum(q[0] in HIDDEN for q in path[i:])
                del path[i:]
                break

    def add(text: str) -> None:
        nonlocal linked
        if hidden and path[-1][0] == "head" and text.strip():
            end_head()
        if text and not hidden:
            text = html.unescape(text)
            parts.append(text)
            if any(p[0] == "a" for p in path):
                linked += len(text)

    while match := TOKEN.search(page, at):
        add(page[at : match.start()])
        at, name = match.end(), (match[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            finish()
        elif name == "br":
            add(" ")
        if hidden and (name == "body" or (name not in IN_HEAD and not match[1])):
            end_head(name == "body")
        if match[1]:
            places = [i for i, p in enumerate(path) if p[0] == name]
            if places and not (name in INLINE and any(p[0] not in INLINE for p in path[places[-1] :])):
                hidden -= sum(p[0] in HIDDEN for p in path[places[-1] :])
                del path[places[-1] :]
        elif name not in VOID and not (name == "head" and any(p[0] != "html" for p in path)):
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == name:
                        del path[i:]
                        break
                    if path[i][0] not in INLINE and path[i][0] != "p":
                        break
            if len(path) >= DEEPEST:
                hidden -= path.pop()[0] in HIDDEN
            number += 1
            names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(match[3])) if match[3] else ""
            own = STATE_NAMES.sub("", names) if name not in ("html", "body") else ""
            outside = name in OUTSIDE or bool(OUTSIDE_NAMES.search(own))
            if outside and name not in OUTSIDE and not OUTSIDE_NAMES.search(WIDGET.sub("", own)):
                widgets.add(number)
            path.append((name, number, outside, name in CONTENT or bool(names and CONTENT_NAMES.search(names))))
            hidden += name in HIDDEN
            if name == "form":
                forms.add(number)
            if not hidden and (name == "main" or (names and MAIN_ROLE.search(match[3]))):
                around_main.update(p[1] for p in path)
            elif not hidden and name == "article" and not any(p[0] == "article" for p in path[:-1]):
                around_article[number] = [p[1] for p in path if p[2]]
    add(page[at:])
    finish()
    ignore_wrappers(blocks, around_main, around_article, forms, widgets)
    lists_in_text(blocks)
    return blocks


def costs(block: Block) -> tuple[float, float]:
    """Cost of calling a block boilerplate, and of calling it content."""
    words = len(block.text.split())
    content = 1.0 + min(words, 40) / 10 + 4 * block.content + (block.tag in ("p", "h1", "h2", "h3", "pre", "blockquote"))
    boilerplate = 1.0 + 12 * block.outside + 4 * block.linked / len(block.text) * (not block.content)
    return content, boilerplate


def minimum_cut(terminals: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of capacities is cut, by shortest augmenting paths."""
    n = len(terminals)
    graph: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, (source, sink) in enumerate(terminals):
        through = min(source, sink)  # flows straight across
        graph[n][i], graph[i][n] = source - through, 0.0
        graph[i][n + 1], graph[n + 1][i] = sink - through, 0.0
    for a, b, capacity in edges:
        graph[a][b] = graph[a].get(b, 0.0) + capacity
        graph[b][a] = graph[b].get(a, 0.0) + capacity
    while True:
        came, queue = {n: n}, deque([n])
        while queue and n + 1 not in came:
            a = queue.popleft()
            for b, left in graph[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if n + 1 not in came:
            return [i in came for i in range(n)]
        path, b = [], n + 1
        while b != n:
            path.append((came[b], b))
            b = came[b]
        flow = min(graph[a][b] for a, b in path)
        for a, b in path:
            graph[a][b] -= flow
            graph[b][a] += flow


def main_text(page: str, next_to: float = 0.5, same_parent: float = 0.5) -> str:
    """The content blocks of a page, parted by blank lines.

    Blocks that follow each other are tied by ``next_to``, and more strongly if
    they have the same parent. No block ties across the border of a menu,
    advert or the like. Runs that only agree are cut as one node, so long pages stay quick.
    """
    blocks = page_blocks(page)
    nodes: list[list[float]] = []
    of, edges, last = [], [], None
    for block in blocks:
        content, boilerplate = costs(block)
        kind = (block.outside, block.content, block.parent, content > boilerplate)
        if kind == last:
            nodes[-1][0] += content
            nodes[-1][1] += boilerplate
        else:
            if last and last[0] == kind[0]:
                edges.append((len(nodes) - 1, len(nodes), next_to + same_parent * (last[2] == kind[2])))
            nodes.append([content, boilerplate])
        of.append(len(nodes) - 1)
        last = kind
    keep = minimum_cut([tuple(x) for x in nodes], edges)
    return "\n\n".join(b.text for b, i in zip(blocks, of, strict=True) if keep[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; empty for null, empty and content-free pages.

    Repeated rows are read on their own, an empty table stays empty, and an input column ``text`` is replaced.
    """
    return add_columns(pages, "html", {"text": "string"}, lambda found: [[main_text(p.decode()) for p in found]])
