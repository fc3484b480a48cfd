"""The main text of web pages, by a graphical model on the element tree.

Every block element and every block of text is a node that is content or not.
Its tag, the words of its class and id, its length and its links speak for one or the other, and
a child tends to be what its parent is.  Sum-product message passing, once up
and once down the tree, gives each block its probability given the whole page,
so a one-word paragraph inside an article stays and a long comment thread below
it goes.  The potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import text_slices
from shoplens.sources.tables import read_table

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
UNREAD = frozenset("script style noscript template title textarea select button svg iframe canvas object video audio".split())
#: Start tags that end an open paragraph, and list or table parts that end their like.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_LIKE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a tag, class, id or role that tell what an element is for.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright discussion disqus footer form gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = frozenset("article articlebody body content copy entry main post story text".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_EMPTY_COMMENT = re.compile(r"<!---?>")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Page:
    """Block elements and text blocks of a page in order; parents come before children."""

    def __init__(self, source: str):
        self.parents, self.features, self.texts, self.marks = [-1], [("tag:root",)], [None], [None]
        self._parts: list[str] = []
        self._linked = 0
        self._stack: list[tuple[str, int]] = [("", 0)]
        self._read(source)
        self._flush()

    def _add(self, features: tuple[str, ...], text: str | None, mark: bool | None) -> int:
        self.parents.append(self._stack[-1][1])
        self.features.append(features)
        self.texts.append(text)
        self.marks.append(self.marks[self.parents[-1]] if mark is None else mark)
        return len(self.parents) - 1

    def _flush(self) -> None:
        """End the current block of text."""
        raw = "".join(self._parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            n = text.count(" ") + 1
            length = "few" if n < 5 else "some" if n < 15 else "many"
            links = "linked" if 2 * self._linked > len(raw) else "plain"
            self._add((f"text:{length}:{links}",), text, None)
        self._parts, self._linked = [], 0

    def _close(self, names: tuple[str, ...], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these names, and what is open inside it."""
        for k in range(len(self._stack) - 1, 0, -1):
            if self._stack[k][0] in names:
                del self._stack[k:]
                return
            if self._stack[k][0] in until:
                return

    def _read(self, source: str) -> None:
        at, size, link = 0, len(source), 0
        while at < size:
            tag_at = source.find("<", at)
            piece = source[at : tag_at if tag_at >= 0 else size]
            if piece:
                self._parts.append(piece)
                self._linked += len(piece) * link
            if tag_at < 0:
                break
            if source.startswith("<!--", tag_at):
                empty = _EMPTY_COMMENT.match(source, tag_at)
                end = source.find("-->", tag_at + 4)
                at = empty.end() if empty else end + 3 if end >= 0 else size
                continue
            tag = _TAG.match(source, tag_at)
            if not tag:
                if source[tag_at + 1 : tag_at + 2] in ("!", "?", "/") or source[tag_at + 1 : tag_at + 2].isalpha():
                    end = source.find(">", tag_at)  # markup that is cut off or broken
                    at = end + 1 if end >= 0 else size
                else:
                    self._parts.append("<")
                    at = tag_at + 1
                continue
            at, name = tag.end(), tag.group(2).lower()
            if tag.group(1):
                if name == "a":
                    link = 0
                if name not in INLINE:
                    self._flush()
                    self._close((name,))
                continue
            if name == "svg" and tag.group(3).endswith("/"):  # only foreign elements can close themselves
                continue
            if name in UNREAD:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                at = end.end() if end else size
                continue
            if name in INLINE:
                link = 1 if name == "a" else link
                if name == "br":
                    self._parts.append(" ")
                continue
            self._flush()
            link = 0
            if name in ENDS_PARAGRAPH:
                self._close(("p",), frozenset(("table", "td")))
            if name in ENDS_LIKE:
                self._close(ENDS_LIKE[name], frozenset(("ul", "ol", "table", "dl", "select")))
            attributes = tag.group(3)
            words = {w.lower() for names in _NAMES.findall(attributes) for w in _WORD.findall("".join(names))} if "=" in attributes else set()
            words.add(name)
            cue = "side" if words & SIDE_WORDS else "main" if words & MAIN_WORDS else "none"
            mark = True if "data-keep" in attributes else False if "data-drop" in attributes else None
            node = self._add((f"tag:{name}", f"cue:{cue}"), None, mark)
            if name not in VOID:
                self._stack.append((name, node))


#: Added to every count, so that nothing unseen is impossible.
SMOOTHING = 0.1


class Potentials:
    """Log potentials of features and of parent and child, from counts on labelled pages."""

    def __init__(self, counts: dict[tuple[str, bool], int]):
        names = {name for name, _ in counts}
        self.features: dict[str, float] = {}
        for group in {name.split(":")[0] for name in names} - {"under"}:
            own = [name for name in names if name.startswith(group + ":")]
            totals = {mark: sum(counts.get((name, mark), 0) + SMOOTHING for name in own) for mark in (False, True)}
            for name in own:
                self.features[name] = math.log((counts.get((name, True), 0) + SMOOTHING) / totals[True]) - math.log((counts.get((name, False), 0) + SMOOTHING) / totals[False])
        self.same = {}
        for parent in (False, True):
            yes, no = (counts.get((f"under:{parent}", mark), 0) + SMOOTHING for mark in (True, False))
            self.same[parent] = yes / (yes + no)

    def content(self, page: Page) -> list[float]:
        """The probability of each node to be content, by messages up and then down the tree."""
        size, parents = len(page.parents), page.parents
        under_side, under_main = self.same[False], self.same[True]
        weight = [math.exp(max(-20.0, min(20.0, sum(map(self.features.get, own, (0.0,) * len(own)))))) for own in page.features]
        up = [(1.0, 1.0)] * size  # to the parent being (side, main)
        for i in range(size - 1, 0, -1):
            w = weight[i]
            side, main = 1 - under_side + under_side * w, 1 - under_main + under_main * w
            up[i] = side, main
            weight[parents[i]] = min(max(weight[parents[i]] * main / side, 1e-30), 1e30)
        # weight[i] now holds the odds from i and all below it; add what comes from above.
        chance = [0.0] * size
        for i in range(1, size):
            parent = chance[parents[i]]
            side, main = up[i]
            # the parent without this child's own message
            without = parent * side / (parent * side + (1 - parent) * main) if parent else 0.0
            prior = without * under_main + (1 - without) * under_side
            chance[i] = prior * weight[i] / (prior * weight[i] + 1 - prior)
        return chance


_LONG = "The council met on Tuesday to discuss the plan, and most of the members agreed that the bridge should be repaired before winter."
_SHORT = "Sign up for our letter and save ten per cent."
_LINKS = "<ul>" + "<li><a href=x>World</a></li>" * 5 + "</ul>"
_TEXT = f"<h1>A bridge for the town</h1><p>{_LONG}</p><p>It rained.</p><p>Nobody was surprised by the decision this time.</p><h2>What comes next</h2><p>{_LONG} {_LONG}</p><ul><li>First point</li><li>{_LONG}</li></ul>"
_THREAD = f"<h3>Comments</h3><div class=comment><p>{_LONG}</p></div><div class=comment><p>Great news!</p><p>{_SHORT}</p></div>"
#: Pages of common layouts, written for training: ``data-keep`` marks main text, ``data-drop`` what is not.
LABELLED_PAGES = (
    f"<nav>{_LINKS}</nav><div class=ad data-drop>{_SHORT}</div><article data-keep>{_TEXT}</article><footer>&copy; Example. {_LONG}</footer>",
    f"<header><h1>The Daily</h1>{_LINKS}</header><main><article data-keep><header><h1>Title</h1></header>{_TEXT}<section class=comments data-drop>{_THREAD}</section></article>"
    f"<aside><h3>Most read</h3>{_LINKS}<p>{_LONG}</p></aside></main><footer><p>All rights reserved.</p><p>{_SHORT}</p></footer>",
    f"<div id=header><p>The Daily</p>{_LINKS}</div><div id=wrap><div class=sidebar>{_LINKS}<p>{_LONG}</p></div><div class='post-content' data-keep>{_TEXT}</div>"
    f"<div id=comments>{_THREAD}</div></div><div id=footer><p>Contact us.</p>{_SHORT}</div>",
    f"<div class=cookie-notice><p>{_LONG}</p>{_SHORT}</div><div class=menu>{_LINKS}</div><div class=entry data-keep>{_TEXT}<div class=ad data-drop><p>{_LONG}</p></div><p>{_LONG}</p>"
    f"<blockquote><p>{_LONG}</p></blockquote></div><form><p>Your e-mail address</p><p>{_LONG}</p></form>",
    f"<nav class=breadcrumb>{_LINKS}</nav><main data-keep>{_TEXT}<table><tr><td>Year</td><td>Cost</td></tr></table><aside data-drop><p>{_LONG}</p></aside></main>"
    f"<div class=related><h3>Related</h3>{_LINKS}</div><footer>{_LINKS}{_SHORT}</footer>",
    f"<header>{_LINKS}</header><div><div data-keep>{_TEXT}{_TEXT}<form data-drop><p>Subscribe</p></form><figure><figcaption>The old bridge</figcaption></figure></div></div>"
    f"<section class=newsletter><p>{_SHORT}</p></section><footer><p>{_LONG}</p></footer>",
)


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, bool]] = Counter()
        for source in batch.column("html").to_pylist():
            page = Page(source or "")
            for i in range(1, len(page.parents)):
                mark = bool(page.marks[i])
                counts.update((name, mark) for name in page.features[i])
                counts[f"under:{bool(page.marks[page.parents[i]])}", mark] += 1
        names, marks = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(marks, pa.bool_()), pa.array(counts.values(), pa.int64())], names=["feature", "mark", "n"])


def train(labelled: DataFrame) -> Potentials:
    """Potentials from pages (``html``) with ``data-keep`` and ``data-drop`` marks; there are as many as features."""
    sums = labelled.select("html").mapInArrow(_count_marks, "feature string, mark boolean, n long").groupBy("feature", "mark").agg(F.sum("n").alias("n"))
    return Potentials({(r["feature"], r["mark"]): r["n"] for r in sums.collect()})


def main_text(pages: DataFrame, potentials: Potentials) -> DataFrame:
    """``page_id, url, text`` per row of ``pages`` (``page_id, url, html``; other columns are ignored).

    ``text`` holds the blocks of main text, one per line; null, empty and
    text-free pages have an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = []
            for source in part.column("html").to_pylist():
                page = Page(source or "")
                chance = potentials.content(page)
                texts.append("\n".join(text for text, p in zip(page.texts, chance, strict=True) if text and p > 0.5))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    labelled = spark.createDataFrame([(page,) for page in LABELLED_PAGES], "html string")
    return main_text(read_table(spark, tables_dir, "pages"), train(labelled)).withColumn("n_chars", F.length("text").cast("long"))
