"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is cut into its leaf blocks in page order.  Each block is described by the
elements around it, their class words and the shape of its text; neighbouring blocks
tend to share a label.  The field's weights are fitted on labelled pages, and the Viterbi
path through a page tells which blocks are the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.labelled_pages import labelled_page
from sensorloom.sources.tables import read_table

#: Labelled pages that the weights are fitted on, and passes over them.
TRAINING_PAGES, TRAINING_STEPS = 1000, 150

#: Elements that never hold text or other elements.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that stand in the run of a text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q"
                   " rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements whose text is never shown.
HIDDEN = frozenset("script style template head title svg math iframe object".split())

#: Elements that may stand in the head of a page; any other, and any text, ends it.
OF_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

#: Elements and roles that say what a part of a page is for.
SECTIONS = frozenset("article main nav aside header footer form section dialog noscript table".split())

_MARKS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, the features of its place, and the part of it that is links."""

    text: str
    place: tuple[str, ...]
    linked: float
    main: bool


class _Blocks(HTMLParser):
    """Collects the blocks of a page; unclosed and misplaced tags are put up with."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.place(), min(1.0, self.linked / len(text)),
                                     any(main for _, _, main in self.open)))
        self.pieces, self.linked = [], 0

    def place(self) -> tuple[str, ...]:
        around = [x for x in self.open if x[0] not in INLINE or x[1]]
        found = {f"in {tag}" for tag, _, _ in around} | {f"marked {m}" for _, marks, _ in around for m in marks}
        found.add(f"parent {around[-1][0] if around else ''}")
        for tag, marks, _ in reversed(around):
            if tag in SECTIONS or marks:
                found |= {f"nearest {tag}"} if tag in SECTIONS else set()
                found |= {f"nearest marked {m}" for m in marks}
                break
        return tuple(sorted(found))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in OF_HEAD and self.in_head():
            self.leave("head", until=("template",))
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.leave("p")  # a block ends an open paragraph
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                self.leave(tag, until=("ul", "ol", "table", "dl", "select"))
        if tag not in VOID:
            named = dict(attrs)
            marks = " ".join(named.get(k) or "" for k in ("class", "id", "role", "itemprop")).lower()
            self.open.append((tag, tuple(sorted(set(_MARKS.findall(marks)))), "data-main" in named))

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # HTML lets only drawings and formulas close themselves; other hidden tags stay open.
        if tag in ("svg", "math") or tag not in VOID and tag not in HIDDEN:
            self.handle_endtag(tag)

    def leave(self, tag: str, until: tuple[str, ...] = ("div", "article", "section", "td", "table", "body")) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag, until=() if tag not in INLINE else ("p", "div", "td", "li", "article"))

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.leave("head")
        if not any(tag in HIDDEN for tag, _, _ in self.open):
            self.pieces.append(data)
            if any(tag == "a" for tag, _, _ in self.open):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in page order, white space within each made single."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def shape(block: Block) -> tuple[str, ...]:
    """Features of a block's text."""
    words = block.text.count(" ") + 1
    return (f"words {min(3, words.bit_length() // 2)}", f"links {round(2 * block.linked)}",
            f"sentence {block.text[-1] in '.!?:'}", f"copyright {'©' in block.text}")


@dataclass
class Field:
    """A chain over two labels, boilerplate 0 and main text 1."""

    weights: dict[str, float]
    moves: np.ndarray

    def main_text(self, html: str | None, seen: dict[tuple[str, ...], float]) -> str:
        """The blocks on the best path that are main text, two line breaks between them."""
        blocks = page_blocks(html)
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        low, high, back = 0.0, 0.0, []
        for block in blocks:
            if block.place not in seen:
                seen[block.place] = sum(self.weights.get(f, 0.0) for f in block.place)
            own = seen[block.place] + sum(self.weights.get(f, 0.0) for f in shape(block)) + self.weights[""]
            back.append((high + to0 > low + stay0, high + stay1 >= low + to1))
            low, high = max(low + stay0, high + to0), max(low + to1, high + stay1) + own
        label, kept = high > low, []
        for block, came in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(block.text)
            label = came[label]
        return "\n\n".join(reversed(kept))


def fit_field(pages: Iterable[str], steps: int = TRAINING_STEPS) -> Field:
    """Fit the weights to pages whose main text is marked, by gradient ascent on the likelihood."""
    chains = [blocks for page in pages if (blocks := page_blocks(page))]
    features = {"": 0}
    rows = [[[features.setdefault(f, len(features)) for f in ("", *b.place, *shape(b))] for b in c] for c in chains]
    longest, n = max(map(len, chains)), len(chains)
    at = [(i, t, f) for i, chain in enumerate(rows) for t, row in enumerate(chain) for f in row]
    page, step, feature = np.array(at).T
    there = np.arange(longest) < np.array([len(c) for c in chains])[:, None]
    truth = np.zeros((n, longest), int)
    for i, chain in enumerate(chains):
        truth[i, :len(chain)] = [b.main for b in chain]
    pairs = there[:, 1:]
    seen_moves = np.array([[np.sum(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    values = np.zeros(len(features) + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, steps + 1):
        own = np.zeros((n, longest, 2))
        np.add.at(own[:, :, 1], (page, step), values[feature])
        moves = values[-4:].reshape(2, 2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            came = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1])
            ahead[:, t] = np.where(there[:, t, None], came + own[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            follows = own[:, t + 1] + behind[:, t + 1]
            goes = np.logaddexp(moves[:, 0] + follows[:, 0, None], moves[:, 1] + follows[:, 1, None])
            behind[:, t] = np.where(there[:, t + 1, None], goes, 0.0)
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None])
        both = np.exp(ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - whole[:, None, None, None])
        slope = np.zeros_like(values)
        np.add.at(slope, feature, (truth - likely)[page, step])
        slope[-4:] = (seen_moves - (both * pairs[:, :, None, None]).sum((0, 1))).ravel()
        slope = slope / n - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return Field(dict(zip(features, values.tolist())), values[-4:].reshape(2, 2))


def extract_pages(pages: DataFrame, field: Field, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """The main text of every page and its length in code points.

    Null and empty pages, and those without main text, get an empty text.  Every row
    gets its own result; columns other than the three named are not read.
    """
    def extracted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, ...], float] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"],
                                    "text": [field.main_text(html, seen) for html in part["html"]]})

    kind = dict(pages.dtypes)[id_col]
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInPandas(extracted, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    field = fit_field(labelled_page(seed) for seed in range(TRAINING_PAGES))
    return extract_pages(read_table(spark, base_dir, "pages"), field)
