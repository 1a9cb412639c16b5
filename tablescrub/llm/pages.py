"""The main text of web pages, by what the pages of a host have in common.

Pages of one host are filled into one template. Each is reduced to an outline
of its blocks and aligned with an outline of another page of its host by simple
tree matching (Yang, 1991): the largest number of nodes that can be paired
without crossing. Blocks that have the same text in nearly all pages belong to
the template; those that vary are the slots, and hold the content. Menus,
adverts and comments vary too; those are told by their markup.

Whole pages are never shuffled. Outlines are a tenth of their size, and a
host's template is a few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.page_trees import BLOCKS, Element, is_menu, mark_asides, parse
from tablescrub.scratch import Scratch

MIN_PAGES = 10  # of a host, to tell template from content
TEMPLATE_SHARE = 0.8  # of those pages hold a block of the template
_BROADCAST_BYTES = 32 << 20  # templates above this are joined by a shuffle

_TEXT = "#"  # the tag of a block of text within an outline


def _outline(html: str) -> Iterator[tuple[int, str, str]]:
    """``(depth, tag, text)`` of what may be main text, in page order. Text is
    given as blocks, whose white space is one space each."""
    page = parse(html)
    landmarks = mark_asides(page)
    # Pages that say where their article is are taken at their word.
    wanted = "main" if "main" in landmarks else "article" if landmarks else ""

    def walk(element: Element, depth: int, inside: bool, held: list[str]) -> Iterator[tuple[int, str, str]]:
        def text() -> Iterator[tuple[int, str, str]]:
            words = "".join(held).split()
            held.clear()
            if words and inside:
                yield depth, _TEXT, " ".join(words)

        for kid in element.kids:
            if isinstance(kid, str):
                held.append(kid)
            elif kid.tag not in BLOCKS:
                if kid.tag == "br":
                    held.append(" ")
                elif not kid.aside:
                    yield from walk(kid, depth, inside, held)
            else:
                yield from text()
                if not kid.aside and (wanted or not is_menu(kid)):
                    yield depth, kid.tag, ""
                    yield from walk(kid, depth + 1, inside or kid.landmark == wanted, held)
        if element.tag in BLOCKS:
            yield from text()

    return walk(page, 0, not wanted, [])


def _marks(html: str) -> tuple[list[int], list[str], list[int], list[str]]:
    """Depths, tags, marks and texts of an outline. A mark stands for a block's
    text and the tags above it."""
    depths, tags, marks, texts, path = [], [], [], [], []
    for depth, tag, text in _outline(html):
        path[depth:] = [tag]
        depths.append(depth)
        tags.append(tag)
        texts.append(text)
        marks.append(xxhash.xxh3_64_intdigest("/".join(path) + "\0" + text) - (1 << 63) if tag == _TEXT else 0)
    return depths, tags, marks, texts


class _Tree:
    """An outline as a tree, for matching."""

    __slots__ = ("tag", "mark", "kids", "weight", "whole")

    def __init__(self, tag: str, mark: int) -> None:
        self.tag, self.mark, self.kids = tag, mark, []

    @classmethod
    def of(cls, depths: list[int], tags: list[str], marks: list[int]) -> _Tree:
        path = [cls("", 0)]
        nodes = path[:]
        for depth, tag, mark in zip(depths, tags, marks):
            del path[depth + 1 :]
            node = cls(tag, mark)
            path[-1].kids.append(node)
            path.append(node)
            nodes.append(node)
        for node in reversed(nodes):
            node.weight = 1 + (node.mark != 0) + sum(k.weight for k in node.kids)
            node.whole = hash((node.tag, node.mark, *[k.whole for k in node.kids]))
        return path[0]


def same_blocks(a: _Tree, b: _Tree) -> list[int]:
    """Marks of the blocks that the best match of two trees pairs with an equal
    text. Pairs count one, and equal texts one more."""
    scores: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: _Tree, b: _Tree) -> int:
        if a.tag != b.tag:
            return 0
        if a.whole == b.whole:
            return a.weight
        own = 1 + (a.mark == b.mark != 0)
        if not a.kids or not b.kids:
            return own
        key = id(a), id(b)
        if key not in scores:
            table = [[0] * (len(b.kids) + 1)]
            for x in a.kids:
                above, row = table[-1], [0]
                for j, y in enumerate(b.kids):
                    row.append(max(above[j + 1], row[j], above[j] + match(x, y)))
                table.append(row)
            scores[key] = own + table[-1][-1], table
        return scores[key][0]

    def pairs(a: _Tree, b: _Tree) -> Iterator[int]:
        if a.mark == b.mark != 0:
            yield a.mark
        if a.whole == b.whole:
            for x, y in zip(a.kids, b.kids):
                yield from pairs(x, y)
        elif match(a, b) and a.kids and b.kids:
            table, i, j = scores[id(a), id(b)][1], len(a.kids), len(b.kids)
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield from pairs(a.kids[i], b.kids[j])

    return list(pairs(a, b))


def _outlines(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_marks(h)[:3] for h in html.fillna("")], columns=["depths", "tags", "marks"])


def _shared(page: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
    found, trees = [], {}
    for p, o in zip(page.itertuples(index=False), other.itertuples(index=False)):
        marks, key = p.marks.tolist(), tuple(o.marks.tolist())
        if set(marks) & set(key) - {0}:
            if key not in trees:
                trees = {key: _Tree.of(o.depths, o.tags, key)} if len(trees) > 1000 else trees | {key: _Tree.of(o.depths, o.tags, key)}
            found.append(same_blocks(trees[key], _Tree.of(p.depths, p.tags, marks)))
        else:
            found.append([])
    return pd.Series(found)


def _main_text(html: pd.Series, template: pd.Series) -> pd.Series:
    out = []
    for page, known in zip(html.fillna(""), template):
        _, _, marks, texts = _marks(page)
        blocks = [(m, t) for m, t in zip(marks, texts) if m]
        constant = set() if known is None else set(known)
        own = [t for m, t in blocks if m not in constant]
        # Where most of the text is the same, pages are copies, not fillings of a template.
        if 2 * sum(map(len, own)) < sum(len(t) for _, t in blocks):
            own = [t for _, t in blocks]
        out.append("\n".join(own))
    return pd.Series(out, dtype=object)


def _host(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.when(host != "", host)


def host_templates(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, template)``: marks of the blocks that at least
    ``TEMPLATE_SHARE`` of a host's pages have in common, for hosts with
    ``MIN_PAGES`` pages or more that aren't copies of one page."""
    page = F.pandas_udf(_outlines, "depths array<int>, tags array<string>, marks array<long>")(html_col).alias("page")
    outlines = Scratch(df.sparkSession).keep(df.select(_host(F.col(url_col)).alias("host"), page).where(F.col("host").isNotNull()))
    digest, blocks = F.xxhash64("page.marks"), F.size("page.marks")
    # A rather short page shows the template with little content between, and is quick to match.
    hosts = outlines.groupBy("host").agg(F.percentile_approx(blocks, 0.25).alias("short"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES)
    shortest = F.min(F.struct(blocks.alias("blocks"), digest.alias("digest"), F.col("page").alias("other"))).alias("least")
    others = outlines.join(hosts, "host").where(blocks >= F.col("short")).groupBy("host").agg(shortest)
    compared = outlines.join(others, "host").where(digest != F.col("least.digest"))
    shared = F.array_distinct(F.pandas_udf(_shared, "array<long>")("page", "least.other"))
    # A count of pages rides along as a mark of its own.
    marks = compared.select("host", F.explode(F.array_append(shared, F.lit(0).cast("long"))).alias("mark"))
    counts = marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n"))
    pages = counts.where((F.col("mark") == 0) & (F.col("n") >= MIN_PAGES - 1)).select("host", F.col("n").alias("pages"))
    common = counts.where(F.col("mark") != 0).join(pages, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)``: the main text of every page, one
    block a line.

    Left out are the host's template, and menus, headers, footers, sidebars,
    notices, adverts, forms and comments as named by their markup. A null or
    empty page has an empty text; a page without a readable address is judged
    by its markup alone. Repeated rows stay.
    """
    templates = Scratch(df.sparkSession).keep(host_templates(df, url_col, html_col))
    size = templates.agg(F.sum(8 * F.size("template") + F.octet_length("host"))).first()[0] or 0
    known = templates.withColumnRenamed("host", "__host").withColumnRenamed("template", "__template")
    rows = df.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("__html"))
    joined = rows.join(F.broadcast(known) if size <= _BROADCAST_BYTES else known, _host(F.col(url_col)) == F.col("__host"), "left")
    text = F.pandas_udf(_main_text, "string")("__html", "__template").alias("text")
    return joined.select(id_col, url_col, text).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
