"""Main text of web pages, found by scoring the tree of their elements.

Every paragraph passes points for its length and its commas on to the elements
around it, and an element loses points for the share of its text that is links.
The element with the most points holds the article, or a part of it: the article
or main element around it is taken whole.  On pages without one, the elements next
to it are kept too unless they are mostly links, or frame the page and score low.
Navigation, adverts, notices, forms, comments
and the like are left out wherever they stand.  What an element is called, or
that it is a form, doesn't set it apart if it is wrapped around the article.
Nor does an id that an article's section has from its own heading, as papers and
pages made from Markdown have.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold text of the article.
APART = frozenset(
    "aside dialog footer head label menu nav option search title".split())
# Those that may stand inside a sentence; formulas are text, but not their sources.
SILENT = frozenset(
    "annotation annotation-xml audio button canvas iframe noscript object script select style svg template textarea "
    "video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that mark an element as apart from the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notification outbrain pager pagination paywall popup promo promotion related "
    "recommended replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription taboola toolbar widget".split())
# Those of them that mark what readers write, which may be longer than the article.
REPLIES = frozenset("comment comments discussion disqus replies reply respond".split())
FORM = frozenset(("form",))
# Elements that a new one of the same kind closes, and where the search for it ends.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body details dialog div footer form header html main nav section table ul ol dl td th".split())
TEXTUAL = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td".split())
ROOTS = frozenset(("html", "body", "main"))
FRAMES = frozenset(("", "html", "body", "form"))  # what lies in them may be any part of a page

SIBLING_SHARE = 0.2  # of the best element's points, for an element next to it
ARTICLE_SHARE = 0.25  # of the page's text, from which on an article element is what the page is about
SHORT = 40  # characters; a page with less text besides its replies has none
LINK_LIST = 0.7  # share of links in a list's text from which on it is a menu


class _Node:
    __slots__ = ("tag", "parent", "apart", "marks", "named", "title", "points", "chars", "links", "anchors", "jumps", "prose")

    def __init__(self, tag: str, parent: _Node | None, apart: bool, marks: frozenset[str] = frozenset(), named: bool = False):
        self.tag, self.parent, self.apart = tag, parent, apart
        self.marks = marks  # that set it apart, unless it is wrapped around the article
        self.named = named  # whether they come from its id alone
        self.title: frozenset[str] = frozenset()  # words of its first heading
        self.prose = 0  # characters below that are neither links nor apart for sure
        self.points = 5.0 if tag in ("article", "main") else 0.0
        self.chars = self.links = self.anchors = self.jumps = 0  # of everything below; jumps are links within the page


class _Page(HTMLParser):
    """Reads a page into elements and the blocks of text in them, however badly its tags match."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = _Node("", None, False)
        self.nodes = [self.node]
        self.open: dict[str, int] = {}  # how many elements of each tag are open
        self.inline = 0  # open links
        self.silent: list[str] = []  # open elements without text of the article
        self.silent_in: _Node | None = None  # the element that the first of them lies in
        self.core: _Node | None = None  # what the page is about, if known
        self.parts: list[str] = []
        self.part_links = 0
        self.blocks: list[tuple[_Node, str, int]] = []  # with how many characters are links

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in SILENT:
            self.silent_in = self.silent_in or self.node
            self.silent.append(tag)
            return
        if tag == "a":
            self.inline += 1
            self.node.anchors += 1
            self.node.jumps += (dict(attrs).get("href") or "").startswith("#")
            return
        if tag not in BLOCKS and (self.silent or tag not in APART) or tag == "label" and not self.open.get("form"):
            return
        self.end_block()
        if tag == "hr":
            return
        closes = CLOSED_BY_NEXT.get(tag, ())
        if self.open.get("p") and tag in BLOCKS:
            self.close_nearest({"p"})
        if closes and any(self.open.get(t) for t in closes):
            self.close_nearest(closes)
        apart = self.node.apart or bool(self.silent) or self.is_apart(tag, attrs)
        self.node = _Node(tag, self.node, apart, *self.marks_of(tag, attrs))
        self.nodes.append(self.node)
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.inline = max(0, self.inline - 1)
        elif tag in self.silent:
            del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag):]
            self.silent_in = self.silent_in if self.silent else None
        elif self.open.get(tag):
            self.end_block()
            while self.node.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        self.parts.append(data)
        if self.inline:
            self.part_links += len(data)

    def close_nearest(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless another container begins in between."""
        node = self.node
        while node.parent is not None and node.tag not in tags:
            if node.tag in SCOPES:
                return
            node = node.parent
        while node.parent is not None and self.node is not node.parent:
            self.leave()

    def leave(self) -> None:
        if self.node is self.silent_in:  # its end also ends what was left open in it
            self.silent, self.silent_in = [], None
        self.open[self.node.tag] -= 1
        self.node = self.node.parent

    def is_apart(self, tag: str, attrs: list) -> bool:
        if tag in APART:
            return True
        if tag in ROOTS:
            return False
        if tag == "header" and not (self.open.get("article") or self.open.get("main")):
            return True
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
        return False

    @staticmethod
    def marks_of(tag: str, attrs: list) -> tuple[frozenset[str], bool]:
        """The words that mark an element as apart, its tag for a form, and whether they come from its id alone."""
        if tag in ROOTS:
            return frozenset(), False
        found: dict[str, set[str]] = {"id": set(), "class": set(), "role": set()}
        for name, value in attrs:
            if name in found and value and not (name == "id" and tag in TEXTUAL):
                for word in value.lower().split():
                    # "with-sidebar" and "comments-open" say what stands beside the element, not what it is.
                    parts = re.split(r"[^a-z]+", word)
                    if parts[0] not in ("has", "no", "with") and parts[-1] not in ("closed", "open"):
                        found[name] |= MARKS.intersection(parts)
        other = found["class"] | found["role"] | (FORM if tag == "form" else set())
        return frozenset(found["id"] | other), not other

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        links, self.parts, self.part_links = self.part_links, [], 0
        if text:
            self.node.chars += len(text)
            links = min(links, len(text))
            self.node.links += links
            if self.node.tag in HEADINGS and self.node.parent and not self.node.parent.title:
                self.node.parent.title = frozenset(re.split(r"[^a-z]+", text.lower()))
            self.blocks.append((self.node, text, links))

    def set_marked_apart(self) -> None:
        """Set marked elements apart, except those that hold the article or most of its text."""
        replies: dict[int, bool] = {}
        for node in self.nodes:
            replies[id(node)] = not REPLIES.isdisjoint(node.marks) or node.parent is not None and replies[id(node.parent)]
        own = [(node, len(text) - links) for node, text, links in self.blocks if not node.apart]
        besides = [(node, n) for node, n in own if not replies[id(node)]]
        if sum(n for _, n in besides) >= SHORT:
            own = besides
        for node, n in own:
            node.prose += n
        for node in reversed(self.nodes):
            if node.parent is not None:
                node.parent.prose += node.prose
        page = self.nodes[0]
        mains = [node for node in self.nodes if node.tag == "main" and node.prose]
        articles = [node for node in self.nodes if node.tag == "article" and not node.marks
                    and node.prose >= ARTICLE_SHARE * page.prose]
        core = max(mains or articles or [page], key=lambda node: node.prose)
        self.core = core
        asks = set()  # elements around forms and replies
        for node in reversed(self.nodes):
            if node.parent is not None and (id(node) in asks or not (REPLIES | FORM).isdisjoint(node.marks)):
                asks.add(id(node.parent))
        around = set()
        node = core
        while node is not None:
            around.add(id(node))
            node = node.parent
        inside: dict[int, bool] = {}
        for node in self.nodes:
            inside[id(node)] = node is core or node.parent is not None and inside[id(node.parent)]
            wraps = id(node) in around or inside[id(node)] and 2 * node.prose > core.prose
            topic = (inside[id(node)] and core.tag in ("article", "main") and node.named and node.marks <= node.title
                     and not node.marks & REPLIES - {"discussion"} and id(node) not in asks)
            node.apart = node.apart or bool(node.marks) and not wraps and not topic

    @staticmethod
    def article_around(node: _Node) -> _Node:
        """The outermost article around an element, else the main element around it, else the element."""
        found, above = node, node
        while above is not None:
            if above.tag == "article" or above.tag == "main" and found.tag != "article":
                found = above
            above = above.parent
        return found

    def main_text(self) -> str:
        self.end_block()
        self.set_marked_apart()
        for node in reversed(self.nodes):  # children come after their parents
            if node.parent is not None:
                node.parent.chars += node.chars
                node.parent.links += node.links
                node.parent.anchors += node.anchors
                node.parent.jumps += node.jumps
        article: dict[int, bool] = {}
        for node in self.nodes:
            article[id(node)] = (node is self.core and node.tag in ("article", "main")
                                 or node.parent is not None and article[id(node.parent)])
            menu = node.tag in ("ul", "ol", "dl", "table") and node.anchors > 2 and node.links > LINK_LIST * node.chars
            # In an article, a list of links to elsewhere is part of it, such as its references.
            menu = menu and (not article[id(node)] or 2 * node.jumps > node.anchors)
            node.apart = node.apart or menu or node.parent is not None and node.parent.apart
        kept = [(node, text) for node, text, _ in self.blocks if not node.apart]
        for node, text in kept:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            around = node.parent if node.tag in TEXTUAL and node.parent else node
            around.points += points
            if around.parent:
                around.parent.points += points / 2
        for node in self.nodes:
            node.points *= 1 - node.links / node.chars if node.chars else 0
        best = max((node for node in self.nodes if not node.apart), key=lambda node: node.points)
        whole = self.article_around(best)
        chosen = {id(whole)}
        if whole.parent:
            # Parts of one text may be short; what stands next to a whole article, or in the page's frame, is judged by points.
            parts = whole.tag not in ("article", "main") and whole.parent.tag not in FRAMES
            chosen |= {id(node) for node in self.nodes if node.parent is whole.parent
                       and (node.points >= SIBLING_SHARE * best.points
                            or (parts or node.tag in TEXTUAL or node.tag == whole.tag == "section")
                            and 4 * node.links < node.chars)}
        inside: dict[int, bool] = {}
        for node in self.nodes:
            inside[id(node)] = id(node) in chosen or node.parent is not None and inside[id(node.parent)]
        return "\n".join(text for node, text in kept if inside[id(node)])


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, a line each; empty for a page without text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return page.main_text()


@F.arrow_udf(StringType())
def article_text(html: pa.Array) -> pa.Array:
    """:func:`main_text` of a column of whole pages."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_articles(pages: DataFrame, html: Column | str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page has an empty text."""
    return (pages.select("page_id", "url", article_text(html).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
