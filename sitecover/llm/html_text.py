"""Extract the main text of web pages.

Every page is compared with the different page of the nearest URL on the same host: text lines
are aligned by longest common subsequence, and shared lines are what the site repeats.  The
others are the page's own.  Copies of a page on its host share one comparison.

Markup then corrects what a comparison can't tell.  Menus, footers, adverts, forms and the like
go even if they differ on every page.  Where a page has ``article`` or ``main`` elements, its
text is those with lines of its own, whole: an article may quote another.  If none has any, the
page is a copy with other surroundings, and all of them are its text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from hashlib import blake2b
from html import unescape
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sitecover.session import materialize

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements whose end tag may be left out, and the start tags that end them; any block ends a paragraph.
ROW_ENDS = frozenset("tr thead tbody tfoot".split())
IMPLIED = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
           "td": {"td", "th"} | ROW_ENDS, "th": {"td", "th"} | ROW_ENDS, "tr": ROW_ENDS,
           "thead": ROW_ENDS - {"tr"}, "tbody": ROW_ENDS - {"tr"}, "tfoot": ROW_ENDS - {"tr"}}
MAIN = frozenset(("article", "main"))
BOILERPLATE = frozenset("head nav footer aside form dialog menu".split())
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Words in class, id or role that name parts around the article.  A name such as "has-sidebar" tells
# the layout of what stands beside that part, and a search result is an article.
AROUND = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!without-)"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|"
    r"widget|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"recommended|comments?|comment-\w+|respond|disqus|complementary|contentinfo|search(?!-?results?)|login)"
    r"(?![a-z])", re.I)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """Text lines of a page without boilerplate elements, and the number of the main element around each, or 0."""
    open_, lines, places, buffer = [], [], [], []  # open_: (element, is boilerplate, is main)
    skipping = inside = mains = at = 0
    folded = html.lower()

    def end_line() -> None:
        if buffer:
            line = " ".join(unescape("".join(buffer)).split())
            if line:
                lines.append(line)
                places.append(mains if inside else 0)
            buffer.clear()

    def close(depth: int) -> None:
        nonlocal skipping, inside
        for _, boilerplate, main in open_[depth:]:
            skipping -= boilerplate
            inside -= main
        del open_[depth:]

    for tag in TAG.finditer(html):
        if not skipping and at < tag.start():
            buffer.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            continue
        end_line()
        if tag["end"]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    close(depth)
                    break
            continue
        if name in VOID:
            continue
        while open_ and open_[-1][0] in IMPLIED and (open_[-1][0] == "p" or name in IMPLIED[open_[-1][0]]):
            close(len(open_) - 1)
        marks = " ".join(m.strip("\"'") for m in MARK.findall(tag["attributes"])) if tag["attributes"] else ""
        around = (name in BOILERPLATE or name == "header" and not inside
                  or bool(marks) and name not in ("html", "body") and AROUND.search(marks) is not None)
        if around and name not in IMPLIED and folded.find("</" + name, at) < 0:
            continue  # never closed: it can't be told what it holds
        main = not around and (name in MAIN or marks == "main")
        if main and skipping and not inside:  # a menu that was never closed doesn't hold the article
            close(next(i for i, own in enumerate(open_) if own[1]))
        if name not in IMPLIED or around:
            open_.append((name, around, main))
            skipping += around
            mains += main and not inside
            inside += main
    if not skipping:
        buffer.append(html[at:])
    end_line()
    return lines, places


def main_text(lines: list[str], places: list[int], shared: Collection[int]) -> str:
    """The text of a page whose lines at ``shared`` also stand on another page of its site."""
    shared = set(shared)
    own = {place for i, place in enumerate(places) if i not in shared}
    mains = set(places) - {0}
    if mains:
        chosen = mains & own or mains
        return " ".join(line for line, place in zip(lines, places) if place in chosen)
    return " ".join(line for i, line in enumerate(lines) if i not in shared)


def shared_lines(a: Sequence, b: Sequence) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    tails: list[int] = []  # least end in b of a common subsequence of each length
    nodes: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(tails, j)
            node = (i, nodes[k - 1] if k else None)
            tails[k:k + 1], nodes[k:k + 1] = [j], [node]
    found, node = set(), nodes[-1] if nodes else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


@F.pandas_udf(IntegerType())
def _common_prefix(a: pd.Series, b: pd.Series) -> pd.Series:
    """Characters that two paths share from the start; -1 if there is no second one."""
    return pd.Series([-1 if y is None else len(commonprefix((x, y))) for x, y in zip(a, b)], dtype="int32")


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A code per line instead of its text, so that comparing pages doesn't move them."""
    for batch in batches:
        codes = [[int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                  for line in page_lines(html.as_py())[0]] for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("host", "path", "page")), pa.array(codes, pa.list_(pa.int64()))],
            names=["host", "path", "page", "codes"])


def _nearest_pages(pages: DataFrame) -> DataFrame:
    """``host``, ``digest``, ``row`` and the row of the nearest ``other`` page on the host.

    Pages with equal lines on a host count once, at their first path.  Neighbours are found by
    position in the order of all hosts and paths, so neither a large host nor the end of a
    partition matters.  Pages that are alone on their host are left out.
    """
    distinct = (pages.where("host is not null").groupBy("host", "digest")
                .agg(F.min(F.struct("path", "row")).alias("first")).select("host", "digest", "first.*"))
    order = ("host", "path", "digest")
    placed, _ = materialize(distinct.repartitionByRange(*order).sortWithinPartitions(*order)
                            .withColumn("id", F.monotonically_increasing_id()), "page-order")
    placed = placed.withColumn("part", F.shiftright("id", 33))  # the id holds partition and place in it
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select(  # a row per partition
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    placed = placed.join(F.broadcast(parts), "part").withColumn(
        "at", F.col("begin") + F.col("id") - F.shiftleft("part", 33)).drop("part", "begin", "id")

    def beside(step: int, name: str) -> DataFrame:
        return placed.select((F.col("at") + step).alias("at"), "host", F.col("path").alias(f"{name}_path"),
                             F.col("row").alias(f"{name}_row"))

    nearer = _common_prefix("path", "before_path") >= _common_prefix("path", "after_path")
    return (placed.join(beside(1, "before"), ["at", "host"], "left").join(beside(-1, "after"), ["at", "host"], "left")
            .select("host", "digest", "row",
                    F.when(nearer, F.col("before_row")).otherwise(F.col("after_row")).alias("other"))
            .where("other is not null"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [sorted(shared_lines(own, other)) for own, other in
                  zip(batch.column("codes").to_pylist(), batch.column("other_codes").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("digest"), pa.array(shared, pa.list_(pa.int32()))],
            names=["host", "digest", "shared"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(*page_lines(html.as_py() or ""), shared.as_py() or ())
                 for html, shared in zip(batch.column("html"), batch.column("shared"))]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def repeated_lines(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` and the positions of its lines ``shared`` with the nearest different page on the host.

    ``pages`` has ``host``, ``path``, ``html`` and ``page``, a digest of it.  Pages that share nothing have no row.
    """
    outlines, _ = materialize(
        pages.where("host is not null and html is not null").select("host", "path", "page", "html")
        .mapInArrow(_outline, "host string, path string, page string, codes array<long>").where("size(codes) > 0")
        .select("*", F.sha2(F.array_join(F.col("codes").cast("array<string>"), " "), 256).alias("digest"),
                F.monotonically_increasing_id().alias("row")), "page-outlines")
    compared = (_nearest_pages(outlines).join(outlines.select("row", "codes"), "row")
                .join(outlines.select(F.col("row").alias("other"), F.col("codes").alias("other_codes")), "other")
                .select("host", "digest", "codes", "other_codes")
                .mapInArrow(_compare, "host string, digest string, shared array<int>").where("size(shared) > 0"))
    return (outlines.select("host", "page", "digest").distinct().join(compared, ["host", "digest"])
            .select("host", "page", "shared"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, one row per input row.

    Character references are decoded, white space in a block is one space, and blocks are
    joined in page order by one space.  A null or empty page has the text ''.  Pages
    without a URL are not compared with others.  Pages are read twice, as writing their lines
    for the second time would take as much disk as the pages.
    """
    address = r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]+)([^?#]*)"
    host = F.lower(F.regexp_extract("url", address, 1))
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .select("*", F.when(host != "", host).alias("host"),
                    F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"),
                    F.sha2("html", 256).alias("page")))
    shared, _ = materialize(repeated_lines(rows), "repeated-lines")
    return (rows.join(shared, ["host", "page"], "left").select("page_id", "url", "html", "shared")
            .mapInArrow(_extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of ``pages`` and its length in characters."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
