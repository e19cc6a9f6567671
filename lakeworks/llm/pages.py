"""Main text of web pages by deducing the template of each site.

Pages of one host come from few templates. The tokens of a page are its containers
(the chain of block tags with their classes around each) and its lines of text.
Tokens with the same occurrence vector over a host's pages form an equivalence class.

First, a line that shares its class with containers comes with the layout: it stands on
exactly the pages that have these, each time as often. Such menus and footers are
template text and don't count any more, whatever their tags are called. Then classes
of containers that span enough of the pages nest into the host's template, and what
lies between them are slots. The innermost slot that still holds nearly all of the
remaining text is the article, and its blocks are extracted.

A vector is compared by a hash that adds up over pages in any order, so a host
with a third of all pages is counted in every task and never gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.urls import host_and_path
from lakeworks.llm.words import pieces
from lakeworks.session import scratch_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Tags that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Block tags that hold other blocks.
CONTAINERS = frozenset("article aside blockquote body center details dialog div fieldset footer form header html main nav ol section table td th tr ul".split())
#: Containers without article text, by tag and by words of class, id or role.
SIDE_TAGS = frozenset("aside dialog footer form header nav".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these words, those for what readers wrote, which may well be longer than the article.
REPLIES = frozenset("comment comments disqus".split())
#: Side tags that also wrap whole pages; like a word, they count only if the text agrees.
WRAPPERS = frozenset("form header".split())
#: Share of a page's text that an article has at least, if no tag or class names it.
WHOLE = 0.85
#: Tags and classes that name an article.
_ARTICLE = re.compile(r"(article|main)(\.|$)|(?!html\.|body\.)[a-z]+\.(.* )?(article|entry|post|story)( |$)", re.S)
#: Share of a host's pages that a template class covers, and how many pages it takes to tell.
SHARE, LEAST_PAGES = 0.3, 3


def blocks(page: str | None) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """The containers of a page, each with the number of the one around it and its
    tag and class, and its text blocks in order, each with the number of its
    container. Side containers (menus and the like) have no blocks. Containers
    that are never closed last to the end.

    Layout names such as has-sidebar mark wrappers of the article too. So an
    article or main element ends the mark of the names around it, and a name
    does not count if most text outside links and comments has it as its
    closest mark.
    """
    containers = [(0, "")]
    unclosed: Counter[str] = Counter()
    # name, number, and the closest container that is marked as a side: 0 for none, -1 for one that is a side for sure
    stack = [("", 0, 0)]
    found: list[tuple[int, int, str]] = []
    around = {0: 0}  # the next mark around each marked container
    replies: set[int] = set()  # marked containers of comments
    prose: Counter[int] = Counter()  # characters outside links by closest mark
    linked = False
    text: list[str] = []

    def flush() -> None:
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line and stack[-1][2] >= 0:
                found.append((stack[-1][1], stack[-1][2], line))
            text.clear()

    for token in _TOKEN.finditer(page or ""):
        raw, closing, name, more, plain = token.groups()
        if plain:
            text.append(plain)
            if not linked:
                prose[stack[-1][2]] += len(plain.strip())
        elif name and (name := name.lower()) in INLINE:
            if name == "br":
                text.append(" ")
            elif name == "a":
                linked = not closing
        elif name or raw and raw.lower() in ("title",):
            flush()
            if name not in CONTAINERS:
                continue
            if closing:
                while unclosed[name]:
                    last = stack.pop()[0]
                    unclosed[last] -= 1
                    if last == name:
                        break
            elif not more.endswith("/"):
                marks = [(k.lower(), v.strip("\"'")) for k, v in _MARKS.findall(more)]
                named = SIDE_WORDS.intersection(w for _, v in marks for w in re.split(r"[^a-z]+", v.lower()))
                mark = stack[-1][2]
                if mark >= 0 and name in SIDE_TAGS - WRAPPERS:
                    mark = -1
                elif mark >= 0 and name in ("article", "main"):
                    mark = mark if named else 0
                elif mark >= 0 and (named or name in WRAPPERS) and name not in ("html", "body"):
                    around[len(containers)] = mark
                    mark = len(containers)
                    if named & REPLIES:
                        replies.add(mark)
                label = name + "".join("." + " ".join(v.split()) for k, v in marks if k == "class")
                containers.append((stack[-1][1], label))
                stack.append((name, len(containers) - 1, mark))
                unclosed[name] += 1
    flush()
    for mark in (-1, *(replies if prose[0] else ())):
        del prose[mark]
    free = {0}
    most = max(prose, key=prose.__getitem__, default=0)
    if prose[most] * 2 > prose.total():
        while most:
            free.add(most)
            most = around[most]
    return containers, [(at, line) for at, mark, line in found if mark in free]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class Page:
    """A page's containers and text blocks. A container's path is the hash of its own
    tag and class and of all those around it."""

    def __init__(self, page: str | None) -> None:
        self.containers, self.lines = blocks(page)
        self.path, self.depth, self.named, self.below, self.tagged = [0], [0], [False], [False], [False]
        for around, label in self.containers[1:]:
            self.path.append(_signed(xxhash.xxh64_intdigest(label.encode(), seed=self.path[around] & 0xFFFFFFFFFFFFFFFF)))
            self.depth.append(self.depth[around] + 1)
            self.named.append(bool(_ARTICLE.match(label)))
            self.below.append(self.below[around] or self.named[around])
            self.tagged.append(self.tagged[around] or label.partition(".")[0] in ("article", "main"))

    def loose(self, at: int) -> bool:
        """Whether a block lies outside of what its tags and classes call an article."""
        return not (self.named[at] or self.below[at])

    def mark(self, at: int, line: str) -> int:
        return _signed(xxhash.xxh64_intdigest(line.encode(), seed=self.path[at] & 0xFFFFFFFFFFFFFFFF))

    def without(self, fixed: list[int] | None) -> list[tuple[int, str]]:
        """The blocks that are no template text; all of them if nothing else is there."""
        fixed = frozenset(fixed or ())
        return [(at, line) for at, line in self.lines if not (fixed and self.loose(at) and self.mark(at, line) in fixed)] or self.lines


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Containers and loose lines of text with their number of uses."""
    for batch in pieces(batches, "html"):
        rows = []
        for i, html_text in enumerate(batch.column("html").to_pylist()):
            page = Page(html_text)
            rows += [(i, path, False, n) for path, n in Counter(page.path).items()]
            rows += [(i, mark, True, n) for mark, n in Counter(page.mark(at, line) for at, line in page.lines if page.loose(at)).items()]
        at, token, text, uses = zip(*rows, strict=True) if rows else ((),) * 4
        at = pa.array(at, pa.int64())
        yield pa.record_batch([batch.column("host").take(at), batch.column("page").take(at), pa.array(token, pa.int64()), pa.array(text, pa.bool_()),
                               pa.array(uses, pa.int64())], ["host", "page", "token", "text", "uses"])


def template_text(pages: DataFrame) -> DataFrame:
    """(host, fixed): hashes of the lines that belong to each host's template.

    ``pages`` has host, page (a number that copies share) and html. A class is valid
    if it has a container and is on at least three pages and a third of the host's,
    so a host's list is at most a few times as long as one of its pages."""
    found = pages.select("host", "page", "html").mapInArrow(_tokens, "host string, page long, token long, text boolean, uses long").distinct()
    tokens = found.groupBy("host", "token", "text").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "uses")).alias("vector"))
    tokens = tokens.where(F.col("pages") >= LEAST_PAGES)
    whole = tokens.where("token = 0 and not text").select(F.col("host").alias("of"), F.col("pages").alias("all_pages"))
    spread = tokens.join(whole, F.col("host").eqNullSafe(F.col("of"))).where(F.col("pages") >= SHARE * F.col("all_pages"))
    classes = spread.groupBy("host", "vector").agg(F.bool_or(~F.col("text")).alias("laid_out"), F.collect_list(F.when(F.col("text"), F.col("token"))).alias("lines"))
    return classes.where("laid_out").groupBy("host").agg(F.flatten(F.collect_list("lines")).alias("fixed")).where(F.size("fixed") > 0)


def _containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        rows = []
        for i, (html_text, fixed) in enumerate(zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist(), strict=True)):
            page = Page(html_text)
            chars = [0] * len(page.path)
            for at, line in page.without(fixed):
                chars[at] += len(line)
            for at in range(len(chars) - 1, 0, -1):  # containers come after those around them
                chars[page.containers[at][0]] += chars[at]
            seen: dict[int, list[int]] = {}
            for at, path in enumerate(page.path):
                entry = seen.setdefault(path, [at, 0, 0])
                entry[1] += 1
                entry[2] += chars[at]
            rows += [(i, path, page.depth[at], page.named[at], page.below[at], n, own, chars[0]) for path, (at, n, own) in seen.items()]
        at, path, depth, named, below, uses, own, whole = zip(*rows, strict=True) if rows else ((),) * 8
        at = pa.array(at, pa.int64())
        columns = [batch.column("host").take(at), pa.array(path, pa.int64()), pa.array(depth, pa.int32()), pa.array(named, pa.bool_()), pa.array(below, pa.bool_()),
                   *(pa.array(c, pa.int64()) for c in (uses, own, whole))]
        yield pa.record_batch(columns, ["host", "path", "depth", "named", "below", "uses", "chars", "whole"])


def deduce_slots(pages: DataFrame) -> DataFrame:
    """(host, slot) for every host of ``pages`` (host, html, fixed): the path of
    the container that holds the articles.

    It is the deepest container with over half of the host's text and nearly all
    text of the pages it is on, which are at least a third of the host's, once a
    page. What an article consists of is never a slot, however much of its text it has.
    """
    rows = pages.select("host", "html", "fixed").mapInArrow(
        _containers, "host string, path long, depth int, named boolean, below boolean, uses long, chars long, whole long")
    tokens = rows.groupBy("host", "path", "depth", "named", "below").agg(
        F.count("*").alias("pages"), F.sum("uses").alias("uses"), F.sum("chars").alias("chars"), F.sum("whole").alias("whole"))
    whole = tokens.where("path = 0").select(F.col("host").alias("of"), F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    template = tokens.where("uses = pages and not below").join(whole, F.col("host").eqNullSafe(F.col("of"))).where(F.col("pages") >= SHARE * F.col("all_pages"))
    article = (F.col("chars") * 2 >= F.col("all_chars")) & ((F.col("chars") >= WHOLE * F.col("whole")) | F.col("named"))
    return template.where(article).groupBy("host").agg(F.max_by("path", F.struct("depth", "chars", "path")).alias("slot"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        texts = []
        for html_text, slot, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "slot", "fixed")), strict=True):
            page = Page(html_text)
            found, inside = page.without(fixed), []
            for (around, _), path in zip(page.containers, page.path, strict=True):
                inside.append(path == (slot or 0) or bool(inside) and inside[around])
            # a page of another kind than most of its host: its own article, else all but the sides
            kept = [line for at, line in found if inside[at]] or [line for at, line in found if page.tagged[at]]
            texts.append("\n".join(kept or [line for _, line in found]))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page (page_id, url, html).

    Blocks of the article in page order, one on a line, white space within a
    block turned into single spaces, character references decoded. A null or
    empty page has the empty text. Pages without a host in their url count as
    one host. Copies of a page count once when the template is deduced, and a page
    with nothing but template text keeps it. Other columns are ignored.
    """
    host, _ = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("page"))

    def with_found(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
        # written first, so that the join knows its size and sends it to every task if it is small
        path = scratch_dir(rows.sparkSession, name)
        found.write.parquet(path)
        return rows.join(rows.sparkSession.read.parquet(path), "host", "left")

    pages = with_found(pages, template_text(pages), "template-text")
    pages = with_found(pages, deduce_slots(pages), "slots")
    return pages.select("page_id", "url", "html", "slot", "fixed").mapInArrow(_extract, pages.select("page_id", "url", F.lit("").alias("text")).schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
