"""The main text of web pages by gradient-boosted trees over document elements.

The trees judge each element by subtree density, attribute words, depth and
its siblings. Pages carry no labels, so the learning pages are laid out here:
text blocks of the corpus go into articles, menus, notices, sidebars, forms
and reader comments of many common page designs, where each element's part is
known. Hierarchical decoding then finds the most likely parts of all elements
together; an element departs from its parent's part only on good evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.llm.corpus import table, text_slices
from marketlake.llm.html_tree import PageTree

# Pages whose text goes into learning pages, and learning pages made of it.
# Pages longer than LONG characters are taken after all others, the shortest first.
SAMPLE_PAGES, LONG, LAYOUTS = 150, 100_000, 500
TREES, DEPTH, RATE, BINS = 40, 4, 0.25, 32
CHANGE = 2.0  # log odds that it takes to leave the parent's part

# Opening tags of common page designs.
ARTICLES = [
    "<article>", "<main>", '<div class="content">', '<div id="main-text">', '<div class="post-body">', "<div>", '<article class="post">',
    '<section class="entry-content">', '<div class="story">', '<div role="main">', '<td class="text">', '<div class="page-content">',
]
PARTS = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="breadcrumbs">', "<div>"],
    "links": ["<aside>", '<div class="related">', '<div class="sidebar">', '<section class="widget">', '<div id="side">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead-head">', '<div class="topbar banner">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="foot">', '<div class="legal">'],
    "notice": ['<div class="ad">', '<div class="cookie-notice">', '<div class="promo">', '<aside class="sponsored">', '<div id="consent">', '<div class="advert">'],
    "form": ["<form>", '<form class="newsletter">', '<div class="subscribe">', '<form id="search">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="discussion">', '<ol class="comment-list">', '<div class="replies">'],
}


def close(tag: str) -> str:
    return f"</{tag[1:-1].split()[0]}>"


def layout(blocks: list[str], pick: Random) -> str:
    """One learning page; elements of the article carry the attribute word ``itemprop=wanted``."""

    def words(most: int) -> str:
        text = pick.choice(blocks).split()
        start = pick.randrange(len(text))
        return escape(" ".join(text[start : start + pick.randint(1, most)]))

    def side(kind: str) -> str:
        tag = pick.choice(PARTS[kind])
        if kind in ("menu", "links"):
            inner = "".join(f'<li><a href="/x">{words(6)}</a></li>' for _ in range(pick.randint(2, 9)))
            inner = inner if tag.startswith("<ul") else f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "".join(f'<div class="{pick.choice(["comment", "reply", "item"])}"><p>{words(60)}</p></div>' for _ in range(pick.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{words(5)}</label><input name=q><p>{words(12)}</p>"
        else:
            inner = pick.choice(["<p>{}</p>", "{}", "<span>{}</span>"]).format(words(25))
        return tag + inner + close(tag)

    def body() -> str:
        out = [f"<h1>{words(10)}</h1>"] if pick.random() < 0.8 else []
        for _ in range(pick.choice([1, 2, 3, 5, 8, 14])):
            form = pick.choices(["<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"], [12, 1, 1, 1, 1, 1])[0]
            out.append(form.format(words(8) if "h2" in form else words(pick.choice([3, 30, 120]))))
            if pick.random() < 0.06:
                out.append(side(pick.choice(["notice", "links", "form"])))
        return "".join(out)

    tag = pick.choice(ARTICLES)
    wanted = tag[:-1] + " itemprop=wanted>" + body() + close(tag)
    before = [side(k) for k in ("header", "menu", "notice", "links") if pick.random() < 0.5]
    after = [side(k) for k in ("comments", "links", "form", "notice", "footer") if pick.random() < 0.5]
    page = "".join([*before, wanted, *after])
    return f'<html><body>{pick.choice(["{}", "<div>{}</div>", "<div class=wrapper>{}</div>"]).format(page)}</body></html>'


class BoostedTrees:
    """Binary classification by gradient boosting on binned features."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray):
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) for x in inputs.T]
        binned = np.column_stack([np.searchsorted(c, x, "left") for c, x in zip(self.cuts, inputs.T, strict=True)])
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        odds = np.zeros(len(labels))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            tree, leaf = self._grow(binned, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            odds += tree[2][leaf]

    @staticmethod
    def _grow(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[tuple, np.ndarray]:
        size = 2 ** (DEPTH + 1) - 1
        feature, cut, value = np.zeros(size, int), np.full(size, BINS), np.zeros(size)
        node = np.zeros(len(binned), int)
        for at in range(size):
            rows = np.flatnonzero(node == at)
            if not len(rows):
                continue
            g, h = slope[rows].sum(), bend[rows].sum()
            value[at] = RATE * g / (h + 1)
            if at >= size // 2:
                continue
            best = 1e-3
            for f in range(binned.shape[1]):
                left_g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, f], bend[rows], BINS))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1)
                gain[(left_h < 1) | (h - left_h < 1)] = 0
                if gain.max() > best:
                    best, feature[at], cut[at] = gain.max(), f, int(gain.argmax())
            if cut[at] < BINS:
                node[rows] = 2 * at + 1 + (binned[rows, feature[at]] > cut[at])
        return (feature, cut, value), node

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        binned = np.column_stack([np.searchsorted(c, x, "left") for c, x in zip(self.cuts, inputs.T, strict=True)])
        out, rows = np.zeros(len(inputs)), np.arange(len(inputs))
        for feature, cut, value in self.trees:
            node = np.zeros(len(inputs), int)
            for _ in range(DEPTH):
                splits = cut[node] < BINS
                node = np.where(splits, 2 * node + 1 + (binned[rows, feature[node]] > cut[node]), node)
            out += value[node]
        return out


def decode(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The jointly most likely part of each element: True for main text."""
    gain = np.column_stack([-odds / 2, odds / 2])
    for node in range(len(parents) - 1, 0, -1):
        other, main = gain[node]
        gain[parents[node]] += max(other, main - CHANGE), max(main, other - CHANGE)
    chosen = np.zeros(len(parents), bool)
    chosen[0] = gain[0, 1] > gain[0, 0]
    for node in range(1, len(parents)):
        lead = gain[node, 1] - gain[node, 0]
        chosen[node] = lead > (-CHANGE if chosen[parents[node]] else CHANGE)
    return chosen


def learn_layouts(pages: DataFrame) -> BoostedTrees:
    """Fit on learning pages made of a bounded sample's text."""
    keyed = pages.where("html is not null").withColumns({
        "key": F.xxhash64("url", "page_id", "html"), "size": F.greatest(F.char_length("html"), F.lit(LONG))})
    # Only keys are sorted; then the chosen pages are read whole.
    chosen = [row.key for row in keyed.select("size", "key").orderBy("size", "key").limit(SAMPLE_PAGES).collect()]
    sample = keyed.where(F.col("key").isin(chosen)).dropDuplicates(["key"]).orderBy("size", "key").select("html").collect()
    blocks = [text for row in sample for _, text, _ in PageTree(row.html).blocks if len(text) > 30]
    blocks = blocks or ["A page without text of its own, in a few plain words."]
    pick, inputs, labels = Random(11), [], []
    for _ in range(LAYOUTS):
        tree = PageTree(layout(blocks, pick))
        wanted = np.zeros(len(tree.tags), int)
        for node in range(1, len(wanted)):
            name, up = tree.names[node], tree.parents[node]
            side = any(tag[1:].startswith(tree.tags[node]) and (name and name in tag) for kind in PARTS.values() for tag in kind)
            side = side or tree.tags[node] in ("aside", "form", "nav")
            wanted[node] = "wanted" in name or (wanted[up] and not side)
            tree.names[node] = name.replace("wanted", "").strip()
        holds_both = np.zeros(len(wanted), bool)
        for node in range(len(wanted) - 1, 0, -1):
            holds_both[tree.parents[node]] |= wanted[node] and not wanted[tree.parents[node]] or holds_both[node] and not wanted[node]
        inputs.append(tree.features()[~holds_both])
        labels.append(wanted[~holds_both])
    return BoostedTrees(np.concatenate(inputs), np.concatenate(labels))


def extract(trees: list[PageTree], model: BoostedTrees) -> list[str]:
    """Main text of parsed pages: its blocks in page order, joined by two line feeds."""
    odds = model.log_odds(np.concatenate([t.features() for t in trees])).clip(-6, 6)
    out, start = [], 0
    for tree in trees:
        own = odds[start : start + len(tree.tags)]
        start += len(tree.tags)
        has_text = {node for node, _, _ in tree.blocks}
        parts = np.array([i in has_text for i in range(len(own))])
        main = decode(tree.parents, np.where(parts, own, own / 2))
        out.append("\n\n".join(text for node, text, _ in tree.blocks if main[node]))
    return out


def add_main_text(pages: DataFrame, model: BoostedTrees, html_column: str = "html") -> DataFrame:
    """Add `text`, the main text of each page; an empty string where there is none.

    Null html counts as empty. Character references are decoded, white space
    inside a block becomes one space. An existing `text` column is replaced.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, html_column):
            texts = extract([PageTree(html or "") for html in part.column(html_column).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    out = add_main_text(pages, learn_layouts(pages))
    return out.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
