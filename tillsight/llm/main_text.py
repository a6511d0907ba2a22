"""The main text of web pages, by composite text density.

Every block of a page has a density: characters outside links per tag. A block
whose children have the largest sum of densities holds the article. From there the
path to the body is followed: the outermost block on it that is denser than the body
itself belongs to the article too, so a title or part beside the densest block is kept.
Blocks that are page furniture by their element, role or name carry no text, nor do
lists and tables of links beside an article element. Those in the article are kept.
A name counts by any word in it outside the article element (``cookie-notice``), but
only as a whole inside it (``ad``, not ``ad-hoc``); names of headings never count.

Defined results: a missing or empty page, or one without such text, gives "".
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.texts import Texts, per_text

#: Elements that never hold the article.
FURNITURE = frozenset("head title nav footer aside form script style noscript template iframe svg annotation annotation-xml button select textarea object dialog menu".split())
#: Their content is not markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
#: Words in class, id or role that mark furniture.
NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal overlay newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside related recommended share sharing social comment comments "
    "respond reply replies disqus login search pagination pager toolbar widget complementary contentinfo".split()
)
#: Elements inside a line of text; they count as tags but are no blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of these kinds.
ENDS = {x: {"p"} for x in "address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul".split()}
ENDS |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Ends are not looked for beyond these.
WALLS = frozenset("table ul ol dl article section div main body td th blockquote".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)


class Block:
    __slots__ = ("name", "parent", "parts", "chars", "link_chars", "tags", "furniture", "in_article", "nested")

    def __init__(self, name: str, parent: Block | None, furniture: bool = False):
        self.name, self.parent, self.furniture = name, parent, furniture
        self.parts: list[str | Block] = []
        self.chars = self.link_chars = 0
        self.tags = self.nested = 1
        self.in_article = name in ("article", "main") or bool(parent and parent.in_article)

    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags


def _is_furniture(name: str, attributes: str, block: Block) -> bool:
    if name in FURNITURE:
        return True
    if name == "header":  # a page's header; an article's own holds its title
        return not block.in_article
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for m in NAMED.finditer(attributes):
        kind, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        # Ids of headings, and of the sections they open, are made from the article's own words.
        if kind != "role" and name in HEADINGS or kind == "id" and block.in_article and name != "div":
            continue
        if not NAMES.isdisjoint(value.split() if block.in_article else re.split(r"[^a-z]+", value)):
            return True
    return bool(HIDDEN.search(attributes))


def parse(page: str) -> Block:
    """The blocks of a page, with text, tags and link characters counted up to the root."""
    root = block = Block("#root", None)
    links, at, end = 0, 0, len(page)
    blocks = [root]

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            block.parts.append(text)
            size = len("".join(text.split()))
            block.chars += size
            block.link_chars += size if links else 0

    while at < end:
        m = TOKEN.search(page, at)
        if not m:
            add(page[at:])
            break
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            if name == "a":
                links = max(0, links - 1)
            if name in INLINE:  # only furniture is a block here
                open_ = block
                while open_.name in INLINE and open_.name != name:
                    open_ = open_.parent
                if open_.name == name:
                    open_.nested -= 1
                    block = block if open_.nested else open_.parent
            else:
                open_ = block
                while open_.parent and open_.name != name:
                    open_ = open_.parent
                if open_.parent:
                    block, links = open_.parent, 0
            continue
        if name == "br":
            block.parts.append("\n")
        if name in VOID:
            block.tags += 1
            continue
        if name in INLINE:
            block.tags += 1
            links += name == "a"
            if block.name == name:
                block.nested += 1
            elif _is_furniture(name, m[3], block):
                inner = Block(name, block, True)
                block.parts.append(inner)
                block = inner
            continue
        open_ = block
        while name in ENDS and open_.parent and open_.name not in WALLS - ENDS[name]:
            if open_.name in ENDS[name]:
                block, links = open_.parent, 0
            open_ = open_.parent
        new = Block(name, block, _is_furniture(name, m[3], block))
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        block.parts.append(new)
        blocks.append(new)
        block = new
    for b in reversed(blocks[1:]):
        if not b.furniture:
            b.parent.chars += b.chars
            b.parent.link_chars += b.link_chars
            b.parent.tags += b.tags
    return root


def main_text(page: str) -> str:
    root = parse(page)
    best, most, waiting, body = root, 0.0, [root], root
    while waiting:
        b = waiting.pop()
        inner = [x for x in b.parts if isinstance(x, Block) and not x.furniture]
        total = sum(x.density() for x in inner) if inner else b.density()
        own = sum(len(x) for x in b.parts if isinstance(x, str))
        total = max(total, b.density()) if own else total
        if total > most:
            best, most = b, total
        body = b if b.name == "body" else body
        waiting += reversed(inner)
    threshold, chosen, b = body.density(), best, best
    while b.parent and b is not body:
        if b.density() >= threshold:
            chosen = b
        b = b.parent
    return " ".join(_lines(chosen))


def _beside_article(top: Block) -> set[Block]:
    """Blocks of links in ``top`` that lie outside its article elements; none if it has no such element or is in one."""
    b: Block | None = top
    while b:
        if b.name == "article":
            return set()
        b = b.parent
    links, holders, waiting = set(), set(), [top]
    while waiting:
        b = waiting.pop()
        inner = [x for x in b.parts if isinstance(x, Block) and not x.furniture]
        holder = b if any(x.name == "article" and x.chars > 0 for x in inner) else None
        while holder and holder not in holders:
            holders.add(holder)
            holder = holder.parent
        waiting += [x for x in inner if x.name != "article"]
        links |= {x for x in inner if x.name in ("ul", "ol", "dl", "div", "table") and x.tags > 3 and x.link_chars > 0.9 * x.chars}
    return links - holders if holders else set()


def _lines(top: Block) -> list[str]:
    out: list[str] = []
    line: list[str] = []
    beside = _beside_article(top)
    waiting: list[str | Block | None] = [top]
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            line.append(x)
            continue
        if x is not None and x.name in INLINE:
            continue
        if line:
            out += "".join(line).split()
            line = []
        if x is not None and not x.furniture and x not in beside:
            waiting += [None, *reversed(x.parts)]
    return out + "".join(line).split()


def extract(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """One row per page: ``columns``, then its main text."""

    def work(texts: Texts) -> dict:
        return {"text": pa.array([main_text(texts.bytes(i).decode("utf-8", "replace")) for i in range(len(texts))], pa.string())}

    return per_text(pages, list(columns), "text string", lambda: work, text=html)
