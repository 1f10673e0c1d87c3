"""Main text of web pages.

Every page is compared with a neighbour, to tell what belongs to the page from what belongs
to the site: pages are paired by URL path within the host, and their lines are aligned by
longest common subsequence. An element marked as an article is text of the page unless all
its lines are shared and the page has more text of its own. On pages without such elements,
shared lines go.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.tables import read_table, stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_KIND = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that aren't part of an article's text.
_ASIDE = frozenset("nav footer aside form button select head iframe dialog menu".split())
#: Words of class, id and role that mark such elements.
_ASIDE_KINDS = frozenset(
    "ad ads advert advertisement sponsored banner promo sidebar menu nav navigation navbar breadcrumb"
    " breadcrumbs footer comment comments respond cookie cookies consent notice newsletter subscribe"
    " share social related popup modal contentinfo complementary".split()
)
#: Words that only say where or what kind of part an element is, as in "site-footer".
_PLACES = frozenset(
    "site page main top bottom left right header inner outer box bar list item items section container"
    " wrapper wrap block slot unit area panel widget form button buttons links link text".split()
)
#: Elements that end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _names_aside(kinds: str) -> bool:
    """Whether a class, id or role names a part that is no text of the article: "ad-slot"
    does, "share-price" is about something else."""
    for name in kinds.split():
        words = set(re.split(r"[_-]+", name)) - {""}
        if words & _ASIDE_KINDS and words <= _ASIDE_KINDS | _PLACES:
            return True
    return False


def page_blocks(page: str) -> tuple[list[str], list[int]]:
    """The page's blocks of text, without the elements that are never text of an article, and
    for each block the number of the article element that holds it, 0 for none."""
    blocks: list[str] = []
    articles: list[int] = []
    words: list[str] = []
    open_: list[tuple[str, bool, int]] = []  # name, left out, number of the article
    left_out, inside, count = False, 0, 0

    def close_block() -> None:
        block = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if block:
            blocks.append(block)
            articles.append(inside)

    at = 0
    for found in _MARKUP.finditer(page):
        if not left_out:
            words.append(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            words.append(" ")
        if name not in _BLOCKS and name not in _ASIDE and not name == "span":
            continue
        if name in _BLOCKS and not left_out:
            close_block()
        if found["end"]:
            if any(name == other for other, *_ in open_):
                while open_.pop()[0] != name:
                    pass
        elif name not in _EMPTY and name != "p":
            kinds = " ".join("".join(x) for x in _KIND.findall(found["attributes"] or "")).lower()
            out = (
                name in _ASIDE
                or (name == "header" and not inside)
                or (name not in ("body", "html", "main", "article") and _names_aside(kinds))
            )
            if name in ("article", "main") and not inside:
                count += 1
                inside = count
            open_.append((name, left_out or out, inside))
        left_out = open_[-1][1] if open_ else False
        inside = open_[-1][2] if open_ else 0
    if not left_out:
        words.append(page[at:])
        close_block()
    return blocks, articles


def shared_lines(lines: list, other: list) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``.

    Equal starts and ends are matched first; only the rest is compared. There a row of the
    table of lengths is one number, whose bit is 0 where the length grows, so that pages of
    many thousand lines need a few megabytes.
    """
    first, last, last_other = 0, len(lines), len(other)
    while first < min(last, last_other) and lines[first] == other[first]:
        first += 1
    while last > first and last_other > first and lines[last - 1] == other[last_other - 1]:
        last, last_other = last - 1, last_other - 1
    found = {*range(first), *range(last, len(lines))}
    known = set(lines[first:last])
    places: dict = {}
    width = 0
    for line in other[first:last_other]:
        if line in known:
            places[line] = places.get(line, 0) | 1 << width
            width += 1
    own = [i for i in range(first, last) if lines[i] in places]
    everywhere = (1 << width) - 1
    rows = [everywhere]
    for i in own:
        met = rows[-1] & places[lines[i]]
        rows.append((rows[-1] + met | rows[-1] - met) & everywhere)
    i, j = len(own), width
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(own[i])
    return found


def marked_places(articles: list[int]) -> list[int]:
    """The blocks inside article elements, or all blocks of a page without such elements."""
    return [i for i, article in enumerate(articles) if article] or list(range(len(articles)))


def own_places(sizes: list[int], articles: list[int], shared: set[int]) -> list[int]:
    """The blocks that are the page's main text, given those ``shared`` with a neighbour."""
    own = [i for i in range(len(sizes)) if i not in shared]
    if not any(articles):
        # a page that is all shared is a copy of its neighbour, not a frame
        return own or marked_places(articles)
    telling = {articles[i] for i in own} - {0}
    repeated = [i for i, article in enumerate(articles) if article and article not in telling]
    if telling:
        own = [i for i, article in enumerate(articles) if article in telling]
    more = sum(sizes[i] for i in own) > sum(sizes[i] for i in repeated)
    return own if more else marked_places(articles)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(page.as_py() or "") for page in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["page_id"],
                batch["url"],
                pa.array([blocks for blocks, _ in pages], pa.list_(pa.string())),
                pa.array([articles for _, articles in pages], pa.list_(pa.int32())),
            ],
            names=["page_id", "url", "blocks", "articles"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, places) of the pages that keep other blocks than the marked ones."""
    for batch in batches:
        rows, places = [], []
        columns = (batch[name].to_pylist() for name in ("row", "sizes", "articles", "lines", "neighbour"))
        for row, sizes, articles, lines, other in zip(*columns, strict=True):
            own = own_places(sizes, articles, shared_lines(lines, other or []))
            if own != marked_places(articles):
                rows.append(row)
                places.append(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(places, pa.list_(pa.int32()))], names=["row", "places"]
        )


def _neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` (row, page_id, url, sizes, articles, lines) with ``neighbour``: the lines of
    the page before it on its host in order of path, or of the one after it for a host's
    first page.

    A host may hold most pages, so they are sorted by ranges; the last page before each
    range and the first one after it close the gaps.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"^[a-z]+://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^?#]*)", 1)
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(host.alias("host"), path.alias("path"), "url", "page_id", F.xxhash64("lines").alias("hash"))
    page = F.struct(host.alias("host"), "lines")
    ranges = stored(
        pages.select("row", "sizes", "articles", key.alias("key"), page.alias("page"))
        .repartitionByRange(parts, "key")
        .withColumn("slice", F.spark_partition_id()),
        "page-order",
    )
    # one row for each slice
    order = Window.orderBy("slice")
    edges = (
        ranges.groupBy("slice")
        .agg(F.min_by("page", "key").alias("first"), F.max_by("page", "key").alias("last"))
        .select("slice", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    )
    within = Window.partitionBy("slice").orderBy("key")
    placed = (
        ranges.withColumn("previous", F.lag("page").over(within))
        .withColumn("next", F.lead("page").over(within))
        .join(edges, "slice")
        .withColumn("previous", F.coalesce("previous", "before"))
        .withColumn("next", F.coalesce("next", "after"))
    )
    neighbour = F.when(F.col("previous.host") == F.col("page.host"), F.col("previous.lines")).when(
        F.col("next.host") == F.col("page.host"), F.col("next.lines")
    )
    return placed.select("row", "sizes", "articles", "page.lines", neighbour.alias("neighbour"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Blocks are joined by a line feed, white space inside a block is one space, and
    character references are decoded. Null and empty pages and pages without text give
    an empty text. Pages without a URL count as one host. Repeated rows and null ids
    are kept, other columns are ignored, and an empty table gives an empty result.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    keys = f"page_id {id_type}, url string"
    parsed = pages.select("page_id", "url", "html").mapInArrow(_parse, f"{keys}, blocks array<string>, articles array<int>")
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    # lines are compared by their hashes, so the texts stay where they are
    lines = parsed.filter(F.size("blocks") > 0).select(
        "row",
        "page_id",
        "url",
        "articles",
        F.transform("blocks", F.length).alias("sizes"),
        F.transform("blocks", lambda block: F.xxhash64(block)).alias("lines"),
    )
    # stored, so that Spark knows its size when it plans the join with the texts
    decided = stored(_neighbours(lines).mapInArrow(_compare, "row long, places array<int>"), "page-places")
    in_article = F.filter("blocks", lambda _, i: F.get("articles", i) > 0)
    marked = F.when(F.exists("articles", lambda article: article > 0), in_article).otherwise(F.col("blocks"))
    own = F.transform("places", lambda i: F.get("blocks", i))
    text = F.array_join(F.coalesce(own, marked), "\n")
    texts = parsed.join(decided, "row", "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, tables_dir, "pages"))
