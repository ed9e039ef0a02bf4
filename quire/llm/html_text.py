"""Main text of web pages by the template that is deduced from the pages of a host.

A page is read as tokens: the openings of its regions, named by the elements
around them, and the blocks of text in each region. Tokens with one occurrence
vector, found equally often on each page of the host, form a class. Those that
keep their order in it make up the template, text nested in the class of its
region. What the template leaves open are slots; menus, notices and the
like among them are known by their elements, names, links, or by texts that
come back from page to page while the article changes. The other slots hold
the article.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import with_derived
from quire.session import ship_package, work_path
from quire.sources.tables import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold regions of a page.
REGIONS = frozenset("html body main article section div header footer nav aside form ul ol dl table td blockquote "
                    "figure details dialog menu".split())
#: Regions that lay out a page; the others are part of a text.
LAYOUT = frozenset("html body main article section div".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin and end a block of text.
BLOCKS = REGIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th thead tbody caption pre hr address figcaption "
                             "summary fieldset legend option center".split())
#: Regions that never belong to the article.
ASIDE_ELEMENTS = frozenset("head nav aside footer form button menu dialog".split())
#: Words in classes, ids and roles of such regions.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notification|alert|popup|modal|"
    r"comments?|disqus|replies|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|"
    r"complementary|share|sharing|social|related|recommended|newsletter|subscribe|login|signup|search|toolbar|"
    r"masthead|site-header|page-header|topbar)(?:$|[^a-z])", re.I)


class Region(NamedTuple):
    """A kind of region on a page: all that have the same names around them."""

    mark: int
    parent: int
    depth: int
    tag: str
    #: Whether it is or lies in an ``article`` or ``main`` element.
    article: bool


class Block(NamedTuple):
    """A block of text, the number of its region, and how many characters are links and how many are not."""

    region: int
    text: str
    linked: int
    plain: int


def fingerprint(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class PageReader:
    """The regions and blocks of a page outside menus, notices, forms and the like.

    A region comes after the one around it. ``openings`` has the number of each
    region opened, with the number of blocks before it. References are decoded
    and white space in a block becomes one space. A missing end tag ends with
    the region around it. Linked headings do not count as links.
    """

    def __init__(self, html: str) -> None:
        self.regions = [Region(fingerprint(""), -1, 0, "", False)]
        self.blocks: list[Block] = []
        self.openings = [(0, 0)]
        self._numbers: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        self._sizes = [0, 0]
        self._read(html)

    def _end_block(self, region: int) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(region, text, *self._sizes))
        self._parts, self._sizes = [], [0, 0]

    def _open(self, parent: int, tag: str, names: str) -> int:
        """The number of a region by its names, in which digits do not count."""
        name = re.sub(r"\d+", "0", f"{tag}.{names}" if names else tag)
        number = self._numbers.setdefault((parent, name), len(self.regions))
        if number == len(self.regions):
            around = self.regions[parent]
            self.regions.append(Region(fingerprint(f"{around.mark}/{name}"), parent, around.depth + 1, tag,
                                       around.article or tag in ("article", "main")))
        self.openings.append((number, len(self.blocks)))
        return number

    def _read(self, html: str) -> None:
        # Elements around the present place with their regions; aside ones have none.
        stack: list[tuple[str, int | None]] = [("", 0)]
        unclosed: Counter[str] = Counter()
        heading, link, at = False, None, 0

        def add(raw: str) -> None:
            if raw and stack[-1][1] is not None:
                self._parts.append(unescape(raw))
                self._sizes[link is None or heading] += len(raw.strip())

        for mark in MARKUP.finditer(html):
            add(html[at:mark.start()])
            at = mark.end()
            tag = (mark[3] or "").lower()
            if tag in BLOCKS or tag in ASIDE_ELEMENTS:
                self._end_block(stack[-1][1] or 0)
                heading = tag in HEADINGS and not mark[2]
            elif tag == "br":
                add(" ")
            elif tag == "a":
                link = None if mark[2] else len(stack)
            if tag not in REGIONS and tag not in ASIDE_ELEMENTS:
                continue
            if mark[2]:
                while unclosed[tag]:
                    ended = stack.pop()[0]
                    unclosed[ended] -= 1
                    if ended == tag:
                        break
                if link is not None and len(stack) < link:
                    link = None
            elif not mark[4].endswith("/"):
                region = stack[-1][1]
                names = " ".join(a or b or c for a, b, c in NAMES.findall(mark[4]))
                # A page's header is aside, an article's own is not.
                if (region is None or tag in ASIDE_ELEMENTS or ASIDE_WORDS.search(names)
                        or tag == "header" and not self.regions[region].article):
                    stack.append((tag, None))
                else:
                    stack.append((tag, self._open(region, tag, names)))
                unclosed[tag] += 1
        add(html[at:])
        self._end_block(stack[-1][1] or 0)

    def block_mark(self, block: Block) -> int:
        """A fingerprint of a block's text and region."""
        return fingerprint(f"{self.regions[block.region].mark}\n{block.text}")

    def link_lists(self, blocks: list[Block]) -> set[int]:
        """Regions that are mostly links and lie outside the layout region with most of the other text."""
        linked, plain = [0] * len(self.regions), [0] * len(self.regions)
        for block in blocks:
            linked[block.region] += block.linked
            plain[block.region] += block.plain
        lists = {number for number, region in enumerate(self.regions)
                 if linked[number] > plain[number] and not region.article}
        if not lists:
            return lists
        inside = list(plain)
        for number in range(len(self.regions) - 1, 0, -1):
            inside[self.regions[number].parent] += inside[number]
        core = max((number for number, region in enumerate(self.regions)
                    if 2 * inside[number] > inside[0] and region.tag in LAYOUT),
                   key=lambda number: self.regions[number].depth, default=0)
        in_core = [False] * len(self.regions)
        for number, region in enumerate(self.regions):
            in_core[number] = number == core or number > 0 and in_core[region.parent]
        return {number for number in lists if not in_core[number]}


def page_tokens(html: str) -> list[tuple[int, int, int, int, int, int, bool]]:
    """Each token of a page once: region, block (0 for the region's opening), page, times, place, characters, article.

    ``page`` is a fingerprint of all text, ``place`` says where the token comes first.
    """
    page = PageReader(html)
    marks = [page.block_mark(block) for block in page.blocks]
    whole = fingerprint(repr(marks))
    found: dict[tuple[int, int], list[int]] = {}
    # Openings stand between blocks: those get odd places, openings the even ones before them.
    for number, before in page.openings:
        found.setdefault((number, 0), [0, 2 * before, 0])[0] += 1
    for place, (block, mark) in enumerate(zip(page.blocks, marks, strict=True)):
        found.setdefault((block.region, mark), [0, 2 * place + 1, len(block.text)])[0] += 1
    return [(page.regions[number].mark, mark, whole, *counts, page.regions[number].article)
            for (number, mark), counts in found.items()]


def page_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page without the regions and blocks marked in ``template`` and without lists of links."""
    page = PageReader(html)
    blocks = page.blocks
    if template:
        blocks = [block for block in blocks if page.regions[block.region].mark not in template
                  and page.block_mark(block) not in template]
    lists = page.link_lists(blocks)
    return "\n".join(block.text for block in blocks if block.region not in lists)


def host_of(url: Column) -> Column:
    """The host in a URL in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def token_vectors(pages: DataFrame) -> DataFrame:
    """The tokens of each host with their occurrence vectors, from ``host`` and ``html``.

    A vector says how often a token occurs on each page. It is kept as two sums
    of hashes, which are equal for equal vectors in any order of pages and can
    be added up before the shuffle.
    """
    ship_package(pages.sparkSession)
    fields = ["host", "region", "block", "page", "times", "place", "chars", "article"]
    kinds = [pa.string(), *[pa.int64()] * 6, pa.bool_()]

    def read(batches):
        for batch in batches:
            hosts, htmls = batch.column(0).to_pylist(), batch.column(1)
            for first in range(0, len(hosts), 100):
                rows = [(host, *token) for host, html in zip(hosts[first:first + 100], htmls[first:first + 100], strict=True)
                        for token in page_tokens(html.as_py() or "")]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=fields)

    tokens = pages.select("host", "html").mapInArrow(
        read, "host string, region long, block long, page long, times long, place long, chars long, article boolean")
    return (tokens.withColumn("seen", F.xxhash64("page", "times"))
            .groupBy("host", "region", "block", "article").agg(
                F.count("*").alias("pages"), F.max("chars").alias("chars"),
                F.sum(F.col("seen").bitwiseAND(0xFFFFFFFF)).alias("vector_low"),
                F.sum(F.shiftrightunsigned("seen", 32)).alias("vector_high"),
                F.min("page").alias("first_page"), F.max("page").alias("last_page"),
                F.min_by("place", "page").alias("first_place"), F.max_by("place", "page").alias("last_place")))


def valid_classes(tokens: DataFrame, support: int) -> DataFrame:
    """The tokens of classes on at least ``support`` pages, not all alike, that keep their place in the class.

    All tokens of a class stand on one page, so a class is never larger than a
    page. Their order is compared on two different pages; tokens that have
    another rank on the second one are left out.
    """
    token = F.struct("first_place", "last_place", "region", "block", "pages", "chars", "article")
    classes = (tokens.where((F.col("pages") >= support) & (F.col("first_page") != F.col("last_page")))
               .groupBy("host", "vector_low", "vector_high").agg(F.array_sort(F.collect_list(token)).alias("tokens"))
               .withColumn("places", F.array_sort(F.col("tokens")["last_place"])))
    return (classes.select("host", "vector_low", "vector_high", F.inline(F.arrays_zip("tokens", "places")))
            .where("tokens.last_place = places").select("host", "vector_low", "vector_high", "tokens.*"))


def host_templates(pages: DataFrame, support: int = 3) -> DataFrame:
    """``host`` and ``template``: the marks of regions and blocks that belong to the template of a host.

    ``pages`` has ``host`` and ``html``. The main slot of a host is the region
    with the most text that changes, one in an article element first. Another
    region is part of the template if its texts come back at least ``support``
    times as often as those of the main slot. Inside an article element only
    the blocks on most of a region's pages are, and elsewhere also single blocks
    in the class of their region. Where all pages have the same article, no
    text of theirs is taken for a template.
    """
    tokens = materialize(token_vectors(pages), work_path(pages.sparkSession, "page-tokens"))
    classes = valid_classes(tokens, support)
    regions = tokens.where("block = 0").select(
        "host", "region", F.col("pages").alias("region_pages"), F.col("vector_low").alias("region_low"),
        F.col("vector_high").alias("region_high"))
    nested = classes.where("block != 0").join(regions, ["host", "region"]).select(
        "host", "region", "block", "chars", "article", (2 * F.col("pages") > F.col("region_pages")).alias("usual"),
        F.expr("vector_low = region_low AND vector_high = region_high").alias("constant"))
    fixed = nested.where("constant").groupBy("host", "region").agg(F.sum("chars").alias("fixed"))
    slots = (tokens.where("block != 0").groupBy("host", "region", "article").agg(
                 F.count("*").alias("texts"), F.sum("pages").alias("uses"), F.sum("chars").alias("chars"))
             .join(fixed, ["host", "region"], "left")
             .withColumn("changing", F.col("chars") - F.coalesce("fixed", F.lit(0))))
    main = slots.groupBy("host").agg(F.max(F.struct("article", "changing", "texts", "uses", "region")).alias("main"))
    judged = (slots.join(main, "host").where("region != main.region AND main.changing > 0")
              .withColumn("repeats", F.col("texts") * support * F.col("main.uses") <= F.col("main.texts") * F.col("uses")))
    whole = judged.where("repeats AND NOT article").select("host", F.col("region").alias("mark"))
    single = (nested.join(judged.select("host", "region", "repeats"), ["host", "region"])
              .where("CASE WHEN article THEN repeats AND usual ELSE constant AND NOT repeats END")
              .select("host", F.col("block").alias("mark")))
    return whole.unionByName(single).groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_text(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    ``pages`` has ``url`` and ``html``. Text of the host's template, regions
    marked as menus, notices, adverts, forms or comments, and lists of links
    beside the article are left out. A null or empty page has an empty text;
    pages without a URL form one host. Repeated rows each get their text, and
    an empty table gives an empty one. Reading takes time in proportion to a
    page's length. A column of ``pages`` named ``text_col`` is replaced, all
    others are kept.
    """
    longest = max(map(len, pages.columns))
    host, template = (name.ljust(longest + 1, "_") for name in ("host", "template"))
    hosted = pages.withColumn(host, host_of(F.col("url")))
    templates = materialize(host_templates(hosted.select(F.col(host).alias("host"), "html")),
                            work_path(pages.sparkSession, "templates")).toDF(host, template)

    def start():
        def derive(batch):
            rows = zip(batch.column("html"), batch.column(template).to_pylist(), strict=True)
            return [pa.array([page_text(html.as_py() or "", frozenset(marks or ())) for html, marks in rows],
                             pa.string())]

        return derive

    return (with_derived(hosted.join(templates, host, "left"), [T.StructField(text_col, T.StringType())], start)
            .drop(host, template))
