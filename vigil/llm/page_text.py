"""The main text of web pages, read through a wrapper inferred from all pages of a host.

A page is a stream of opening tags and texts. The streams of a host are aligned one after another
into a regular expression without unions: a tag that some page lacks makes its group optional, a
tag that comes again under the same parent makes it repeated, and a text becomes a slot, fixed if
it never changes. Partial wrappers merge in any order, so each task first aligns its own pages
and a host of any size passes on one wrapper per task.

The text is what stands in the slots that are not fixed, with the headings above it, of the page's
article if it has one, less menus, adverts, forms and other surroundings known by their tags and
class names.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import whole_groups
from vigil.sinks.stored import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASSED = re.compile(r"""\b(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The id of these tags is a link target made from their text, not a name of what they hold.
TEXT_TAGS = HEADINGS | frozenset("p li dt dd pre blockquote td th".split())
ARTICLE = frozenset(("article", "main"))
SURROUNDING_TAGS = frozenset("nav footer aside form button dialog menu".split())
SURROUNDING_NAMES = frozenset("ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                              "contentinfo cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice pagination popup promo "
                              "recommended related replies search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Names on these tags tell of the page's layout, not of what they hold.
UNNAMED_TAGS = frozenset(("html", "body", *ARTICLE))
#: These name the page's head outside the article, but the article's own title block inside it.
HEAD_NAMES = frozenset(("header", "masthead"))
#: A text is fixed if at least this many pages with different main texts hold it unchanged.
FIXED_PAGES = 3
#: Neighbouring blocks made of links are a menu if they hold at least this many.
MENU_LINKS = 3


def names_surroundings(attributes: str, names: frozenset[str], named: re.Pattern[str] = NAMED) -> bool:
    """Whether a class, id or role is one of ``names`` or made of them only, as ``cookie-banner`` is; ``has-sidebar`` is not."""
    return any(names.issuperset(WORD.findall(token)) for m in named.finditer(attributes)
               for token in m[1].strip("\"'").lower().split() if WORD.search(token))


class Block:
    """A run of text up to the next block tag, with the wrapper group it stands in."""

    __slots__ = ("path", "article", "outside", "heading", "parts", "linked", "links")

    def __init__(self, path: int, article: bool, outside: bool, heading: bool):
        self.path, self.article, self.outside, self.heading = path, article, outside, heading
        self.parts: list[str] = []
        self.linked = self.links = 0


def read_page(page: str) -> tuple[list[tuple[int, int, str]], list[Block]]:
    """The opening tags as (group, parent group, tag) and the text blocks of a page."""
    tags: list[tuple[int, int, str]] = []
    blocks: list[Block] = []
    # name, group, in an article, outside the main text by a tag, or by a name, in a link
    stack: list[tuple[str, int, bool, bool, bool, bool]] = [("", 0, False, False, False, False)]
    found_article = False
    open_names: dict[str, int] = {}
    block: Block | None = None
    at = 0

    def pop() -> None:
        open_names[stack.pop()[0]] -= 1

    def add(text: str) -> None:
        nonlocal block
        _, group, article, by_tag, by_name, link = stack[-1]
        outside = by_tag or by_name
        if block is None or block.outside != outside:
            if text.isspace():
                return
            block = Block(group, article, outside, any(map(open_names.get, HEADINGS)))
            blocks.append(block)
        block.parts.append(text)
        if link and not text.isspace():
            block.linked += len(text)
            block.links += 1

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block = None
        if token[2]:
            if open_names.get(name):
                while stack[-1][0] != name:
                    pop()
                pop()
            continue
        if name == "br" and block is not None:
            block.parts.append(" ")
        if name in ENDS_PARAGRAPH and open_names.get("p"):
            while stack[-1][0] != "p":
                pop()
            pop()
        article_now = stack[-1][2] or name in ARTICLE
        if name == "article" and not found_article:
            # What holds the article is no surrounding, whatever it is called.
            found_article = True
            stack = [(*entry[:4], False, entry[5]) for entry in stack]
        elif name == "main" and not stack[-1][2]:
            stack = [(*entry[:4], False, entry[5]) for entry in stack]
        _, parent, _, by_tag, by_name, link = stack[-1]
        names = {w for m in NAMED.finditer(token[4]) for w in WORD.findall(m[1].lower())} if token[4] else frozenset()
        by_tag = by_tag or name in SURROUNDING_TAGS or not article_now and name == "header"
        if names and not by_name and name not in UNNAMED_TAGS:
            by_name = names_surroundings(token[4], SURROUNDING_NAMES if article_now else SURROUNDING_NAMES | HEAD_NAMES,
                                         CLASSED if name in TEXT_TAGS else NAMED)
        group = parent if name in INLINE else (parent * 1_000_003 + crc32(" ".join([name, *sorted(names)]).encode())) & (1 << 62) - 1
        if name not in INLINE:
            tags.append((group, parent, name))
        if name not in VOID:
            stack.append((name, group, article_now, by_tag, by_name, link or name == "a"))
            open_names[name] = open_names.get(name, 0) + 1
    if at < len(page):
        add(page[at:])
    return tags, blocks


def _text(block: Block) -> str:
    return SPACE.sub(" ", html.unescape("".join(block.parts))).strip()


def _main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article, or, without one, all that are neither surroundings nor part of a menu."""
    inside = [b for b in blocks if not b.outside]
    article = [b for b in inside if b.article]
    if article:
        return article
    kept: list[Block] = []
    for linked, run in groupby(inside, lambda b: 2 * b.linked >= sum(map(len, b.parts))):
        run = list(run)
        if not linked or sum(b.links for b in run) < MENU_LINKS:
            kept += run
    return kept


class Wrapper:
    """Groups of a host's pages in order of first sight: parent, tag, pages that hold it, repeated,
    for its text slot the checksum of a fixed text, -1 if it changes, 0 without text, and checksums of
    up to FIXED_PAGES different main texts around it, so that copies of a page count as one."""

    def __init__(self, pages: int = 0, groups: dict[int, list] | None = None):
        self.pages, self.groups = pages, groups or {}

    @classmethod
    def of_page(cls, page: str) -> Wrapper:
        tags, blocks = read_page(page)
        groups: dict[int, list] = {}
        for group, parent, name in tags:
            if group in groups:
                groups[group][3] = True
            else:
                groups[group] = [parent, name, 1, False, 0, []]
        whole = crc32("\n".join(map(_text, _main_blocks(blocks))).encode("utf-8", "surrogatepass"))
        for block in blocks:
            if block.path in groups:
                slot = groups[block.path]
                mark = crc32(_text(block).encode("utf-8", "surrogatepass")) or 1
                slot[4] = mark if slot[4] in (0, mark) else -1
                slot[5] = [whole]
        return cls(1, groups)

    def align(self, other: Wrapper) -> None:
        """Take in another wrapper; what only one of them has becomes optional through its page count."""
        self.pages += other.pages
        for group, (parent, name, pages, repeated, text, around) in other.groups.items():
            own = self.groups.get(group)
            if own is None:
                self.groups[group] = [parent, name, pages, repeated, text, around]
            else:
                own[2] += pages
                own[3] = own[3] or repeated
                own[4] = text if own[4] == 0 else own[4] if text in (0, own[4]) else -1
                own[5] = sorted({*own[5], *around})[:FIXED_PAGES] if own[4] > 0 else []

    def expression(self) -> str:
        """The wrapper as a regular expression: ``?`` optional, ``+`` repeated, ``*`` both, ``#`` a text slot."""
        below: dict[int, list[int]] = {}
        for group, (parent, *_) in self.groups.items():
            below.setdefault(parent, []).append(group)
        out: list[str] = []
        todo: list[int | str] = [*reversed(below.get(0, []))]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            parent, name, pages, repeated, text, _ = self.groups[item]
            optional = pages < (self.groups[parent][2] if parent in self.groups else self.pages)
            sign = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[optional, repeated]
            out.append(f"(<{name}>" + ("#" if text else ""))
            todo.append(f"){sign}")
            todo += reversed(below.get(item, []))
        return "".join(out)

    def fixed_slots(self) -> dict[int, int]:
        """Group and checksum of texts that pages with different main texts share, if other texts of the host do change."""
        if not any(g[4] == -1 for g in self.groups.values()):
            return {}
        return {group: text for group, (*_, text, around) in self.groups.items() if text > 0 and len(around) >= FIXED_PAGES}


def main_text(page: str | None, fixed: dict[int, int]) -> str:
    """The blocks of the main text, joined by empty lines."""
    if not page:
        return ""
    _, blocks = read_page(page)
    chosen: list[str] = []
    follows = False
    for block in reversed(_main_blocks(blocks)):
        text = _text(block)
        changes = block.path not in fixed or fixed[block.path] != (crc32(text.encode("utf-8", "surrogatepass")) or 1)
        # A heading that all pages share, such as "Background", belongs to the text below it.
        if text and (changes or block.heading and follows):
            chosen.append(text)
        follows = changes or block.heading and follows
    return "\n\n".join(reversed(chosen))


def host(url: str | Column) -> Column:
    """Lower-case host of an address, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, pages, expression, fixed`` for every host; ``fixed`` is JSON of its unchanging text slots.

    Pages without an address form one host, the empty one; null pages count for nothing.
    """
    def own(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}

        def rows() -> pd.DataFrame:
            out = pd.DataFrame([(h, json.dumps([w.pages, [[k, *v] for k, v in w.groups.items()]])) for h, w in found.items()], columns=["host", "wrapper"])
            found.clear()
            return out

        for frame in frames:
            for name, page in zip(frame["host"], frame["html"], strict=True):
                found.setdefault(name, Wrapper()).align(Wrapper.of_page(page))
            if len(found) > 5000:
                yield rows()
        yield rows()

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["host"]):
            out = []
            for name, group in frame.groupby("host", sort=False):
                whole = Wrapper()
                for text in group["wrapper"]:
                    count, groups = json.loads(text)
                    whole.align(Wrapper(count, {k: v for k, *v in groups}))
                out.append((name, whole.pages, whole.expression(), json.dumps([*whole.fixed_slots().items()])))
            yield pd.DataFrame(out, columns=["host", "pages", "expression", "fixed"])

    rows = pages.select(host(url_col).alias("host"), F.col(html_col).alias("html")).where("html IS NOT NULL")
    return (rows.mapInPandas(own, "host string, wrapper string").repartition("host").sortWithinPartitions("host")
            .mapInPandas(merged, "host string, pages long, expression string, fixed string"))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, which replaces a column of that name.

    Character references are decoded and white space within a block is one space. A null or empty
    page, or one without main text, gives the empty text.
    """
    @F.pandas_udf("string")
    def extract(texts: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, dict(json.loads(f)) if f else {}) for t, f in zip(texts, fixed, strict=True)], dtype=object)

    # Hosts without fixed texts need no wrapper to be read.
    known = stored(wrappers(pages, url_col, html_col), "wrappers").where("fixed <> '[]'").select(F.col("host").alias("__host"), F.col("fixed").alias("__fixed"))
    joined = pages.join(known, host(url_col) == F.col("__host"), "left")
    return joined.withColumn(text_col, extract(html_col, "__fixed")).drop("__host", "__fixed")
