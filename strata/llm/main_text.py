"""Main text of web pages by container paths that a host's pages agree on.

Pages of one host share a layout.  Each page scores its containers by how
much running text they hold outside links and boilerplate, and votes for the
generalised path of the best one: tags and classes from the root, with digits
made alike.  Votes are added up per host.  The winning path is widened to the
outermost container that adds more than links, such as a heading or a lead,
and every page of the host is extracted from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import raw_texts, slices
from strata.session import cut
from strata.sources.tables import read_table

#: Elements without an end tag, and elements whose text flows on in their block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text, and those that are main text only in an article inside them.
NO_TEXT = frozenset("script style noscript template head iframe svg canvas object button select textarea".split())
BESIDE = frozenset("nav aside footer dialog menu".split())
#: Names of boilerplate, alone or joined with words that say nothing else.  Others, such as "has-sidebar", are layout.
_NAME = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|nav\w*|menu|"
         r"breadcrumbs?|side-?bar|footer|masthead|comments?|replies|disqus|related|share|social|widget|complementary|contentinfo|"
         r"search|(?:site|page)-header)")
_PLAIN = (r"(?:site|page|top|bottom|left|right|primary|secondary|main|global|box|bar|area|list|links?|items?|buttons?|icons?|form|"
          r"block|inner|section|container|holder|message|text|title|body|posts?|articles?|media|[0-9]+)")
BOILERPLATE = re.compile(rf"(?:^|\s)(?:{_PLAIN}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_PLAIN}))*(?:$|\s)", re.I)
#: What text inside boilerplate counts for when pages vote.
PENALTY = 0.1
CONTAINERS = frozenset("body main article section div td".split())
#: Elements that a new one of these closes if it is still open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(10_000)
def _is_boilerplate(names: str) -> bool:
    return bool(BOILERPLATE.search(names))


class Container(NamedTuple):
    """An element around text.  Its path marks boilerplate by an exclamation
    mark; ``border`` is the length of the path up to the last mark, and
    ``marks`` counts those since the last article."""
    parent: int = -1
    path: str = ""
    tag: str = ""
    border: int = 0
    marks: int = 0

    @property
    def is_border(self) -> bool:
        """Whether containers further out leave this one's text out."""
        return self.border == len(self.path)


class Page(HTMLParser):
    """Text blocks of a page with the container around each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # tag, skipped (1: up to an article, 2: wholly), container
        self.containers = [Container()]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.text: list[str] = []
        self.linked, self.in_link = 0, 0
        cut_off = html.rfind("<")
        if cut_off > html.rfind(">") and re.match("<[a-zA-Z/!?]", html[cut_off:]):  # a page that ends inside a tag
            html = html[:cut_off]
        self.feed(html)
        self.close()
        self._end_block()

    def _here(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (0, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self._here()[1], text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            closed = CLOSES.get(tag, {"p"})
            while self.open and (self.open[-1][0] in closed or self.open[-1][0] in INLINE and any(
                    t in closed for t, *_ in self._block_ancestors())):
                self._pop()
        skipped, parent = self._here()
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "aria-hidden") or k == "hidden"}
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        names = " ".join(named.get(k, "") for k in ("class", "id", "role"))
        around = self.containers[parent]
        boilerplate = tag not in ("html", "body") and bool(names.strip()) and _is_boilerplate(names)
        # Comments can be articles too, so one named as boilerplate inside boilerplate is no new start.
        starts = tag in ("article", "main") and skipped < 2 and not (boilerplate and (skipped or around.marks))
        marked = starts and skipped == 1
        if hidden or tag in NO_TEXT:
            skipped = 2
        elif starts:
            skipped = 0
        elif (tag in BESIDE or tag == "header" and not ("article" in around.path or "main" in around.path)
              or boilerplate and tag in INLINE):
            skipped = max(skipped, 1)
        else:
            marked = boilerplate or tag == "form"
        if tag in CONTAINERS or marked:
            kind = re.sub(r"\d+", "0", ".".join([tag, *sorted(named.get("class", "").lower().split())])).replace("/", "|")
            path = f"{around.path}/{'!' * marked}{kind}"
            self.containers.append(Container(parent, path, tag, len(path) if marked else around.border,
                                             0 if starts else around.marks + marked))
            parent = len(self.containers) - 1
        self.in_link += tag == "a"
        self.open.append((tag, skipped, parent))

    def _block_ancestors(self) -> list[tuple[str, int, int]]:
        """The innermost block element and the inline ones inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] not in INLINE:
                return self.open[i:]
        return []

    def _pop(self) -> None:
        self.in_link -= self.open.pop()[0] == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if any(t == tag for t, *_ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._here()[0]:
            self.text.append(data)
            if self.in_link > 0:
                self.linked += len(data)

    def scores(self) -> dict[str, float]:
        """Running text below each container path.  An outer container gets less,
        so that the tightest one around the text wins; articles get more, and
        containers inside boilerplate little.  Text that stands in boilerplate
        itself doesn't count."""
        own: dict[int, int] = {}
        for at, text, linked in self.blocks:
            own[at] = own.get(at, 0) + max(len(text) - 2 * linked, 0)
        out: dict[str, float] = {}
        for at, weight in own.items():
            box = self.containers[at]
            if box.is_border and box.marks:
                continue
            while box.parent >= 0:
                worth = (2.0 if box.tag in ("article", "main") else 1.0) * PENALTY ** box.marks
                out[box.path] = out.get(box.path, 0.0) + weight * worth
                if box.is_border:
                    break
                weight, box = weight * 0.8, self.containers[box.parent]
        return out


    def around(self, path: str) -> list[dict[str, str | int]]:
        """Containers around ``path``, from the inside out, up to an article or
        boilerplate: the characters that each adds to the one inside it, and those in links."""
        def held(path: str) -> tuple[int, int]:
            inside = [(len(text), linked) for at, text, linked in self.blocks if self.containers[at].border <= len(path)
                      and f"{self.containers[at].path}/".startswith(f"{path}/")]
            return sum(n for n, _ in inside), sum(n for _, n in inside)

        out = []
        box = next(c for c in self.containers if c.path == path)
        if box.tag in ("article", "main"):
            return out
        chars, links = held(path)
        while box.tag not in ("article", "main") and not box.is_border and box.parent > 0:
            box = self.containers[box.parent]
            more, linked = held(box.path)
            if more > chars:
                out.append({"path": box.path, "more": more - chars, "linked": linked - links})
                chars, links = more, linked
        return out


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``(page, host, vote, around, blocks)``: the other columns of each page, its
    host, the path of its best container, what containers around that one add,
    and its text blocks with their paths."""
    wider = pa.list_(pa.struct([("path", pa.string()), ("more", pa.int64()), ("linked", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html")):
            votes, around, ends, paths, borders, texts = [], [], [0], [], [], []
            for raw in raw_texts(batch.column("html")):
                page = Page(raw.decode("utf-8", "replace"))
                scores = page.scores()
                votes.append(max(scores, key=lambda p: (scores[p], p), default=None))
                around.append(page.around(votes[-1]) if votes[-1] else [])
                paths += [page.containers[at].path for at, _, _ in page.blocks]
                borders += [page.containers[at].border for at, _, _ in page.blocks]
                texts += [text for _, text, _ in page.blocks]
                ends.append(len(texts))
            blocks = pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(borders, pa.int32()),
                                                 pa.array(texts, pa.string())], ["path", "border", "text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), batch.column("host"), pa.array(votes, pa.string()), pa.array(around, wider),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), blocks)], ["page", "host", "vote", "around", "blocks"])

    page = F.struct(*(c for c in pages.columns if c not in ("html", "text")))
    raw = pages.select(page.alias("page"), _host(F.col("url")).alias("host"), "html")
    none = F.lit(None)
    schema = raw.select("page", "host", none.cast("string").alias("vote"),
                        none.cast("array<struct<path:string,more:long,linked:long>>").alias("around"),
                        none.cast("array<struct<path:string,border:int,text:string>>").alias("blocks")).schema
    return raw.mapInArrow(run, schema)


def host_paths(parsed: DataFrame) -> DataFrame:
    """``(host, path)``: the container path with most votes of each host's pages,
    widened to the outermost one that adds more there than mostly links."""
    votes = parsed.filter("vote is not null").groupBy("host", F.col("vote").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("host").agg(F.max(F.struct("n", "path")).alias("best")).select("host", F.col("best.path").alias("vote"))
    added = (parsed.select("host", "vote", F.explode("around").alias("a")).groupBy("host", "vote", F.col("a.path").alias("wide"))
                   .agg(F.sum("a.more").alias("more"), F.sum("a.linked").alias("linked")).filter("2 * linked <= more"))
    widest = added.groupBy("host", "vote").agg(F.min(F.struct(F.length("wide").alias("n"), "wide")).alias("w"))
    return best.join(widest, ["host", "vote"], "left").select("host", F.coalesce("w.wide", "vote").alias("path"))


def _below(path: str) -> Column:
    """Blocks in the containers on ``path`` but not in boilerplate inside them,
    in page order."""
    inside = F.concat(F.col(path), F.lit("/"))
    return F.filter("blocks", lambda b: F.concat(b["path"], F.lit("/")).startswith(inside) & (b["border"] <= F.length(path)))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text with one line a block, instead of ``html``.

    Each page is parsed once.  Its text comes from the containers on its host's
    path, or from its own best container if it has none there.  Character
    references are decoded and white space inside a block becomes one
    space.  Null and empty pages, and pages whose text stands in boilerplate
    itself, have an empty text.  Pages without a host in their URL vote together.  A column named
    ``text`` is replaced.
    """
    parsed = cut(parse_pages(pages))
    widest = F.get(F.reverse(F.filter("around", lambda a: 2 * a["linked"] <= a["more"])), F.lit(0))["path"]
    placed = parsed.join(cut(host_paths(parsed)), "host", "left").withColumn("vote", F.coalesce(widest, "vote"))
    shown = (F.when(F.size(_below("path")) > 0, _below("path"))
              .when(F.col("vote").isNotNull(), _below("vote")).otherwise(F.filter("blocks", lambda b: b["border"] == 0)))
    return placed.select("page.*", F.array_join(shown["text"], "\n").alias("text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_texts(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
