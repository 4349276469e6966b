"""A light document tree of a web page, with features for each element."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# None of these may leave out its end tag. What a head or an option hides lies in one of them: text right inside a
# head belongs to the body, and options are hidden by their list.
HIDDEN = set("script style noscript noframes template title svg iframe object select datalist textarea button".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# An open element of the value's kinds ends where the key's element starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MAIN_WORDS = re.compile(r"article|content|entry|main|post|story|text|body|prose|read", re.IGNORECASE)
SIDE_WORDS = re.compile(
    r"\bads?\b|advert|banner|breadcrumb|comment|consent|cookie|discuss|foot|form|head|legal|login|menu|meta|modal|nav|"
    r"newsletter|notice|popup|promo|related|repl(?:y|ies)|search|share|side|social|sponsor|subscri|tags|toolbar|widget",
    re.IGNORECASE,
)
SIDE_TAGS = set("nav header footer aside form dialog menu fieldset".split())
MAIN_TAGS = {"article", "main"}
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li td dd figcaption".split())


class PageTree(HTMLParser):
    """Elements in page order with their parents, and the text blocks between block tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [-1], [""]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self.open, self.hidden = [0], 0
        self.links, self.linked, self.parts = 0, 0, []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
            self.parts.append(" ")
            return
        if self.hidden:
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_block()
        if tag in VOID or tag in ("html", "head", "body"):
            return
        if self.tags[self.open[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            self.open.pop()  # paragraphs hold no blocks
        if tag in ENDS and self.tags[self.open[-1]] in ENDS[tag]:
            self.open.pop()
        given = dict(attrs)
        self.open.append(len(self.tags))
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.names.append(" ".join(given.get(k) or "" for k in ("class", "id", "role", "itemprop")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
            return
        if self.hidden:
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def features(self) -> np.ndarray:
        """One row per element."""
        count = len(self.tags)
        parent = np.array(self.parents)
        text, linked, blocks, stops = (np.zeros(count) for _ in range(4))
        for node, words, in_links in self.blocks:
            text[node] += len(words)
            linked[node] += in_links
            blocks[node] += 1
            stops[node] += words.count(".") + words.count(",")
        controls = np.array([t in ("form", "fieldset", "input") for t in self.tags], float)
        prose = np.array([t in ("p", "pre", "blockquote") for t in self.tags], float)
        inside = np.ones(count)
        sums = np.column_stack([text, linked, blocks, stops, controls, prose, inside])
        own = sums.copy()
        for node in range(count - 1, 0, -1):
            sums[parent[node]] += sums[node]
        text, linked, blocks, stops, controls, prose, inside = sums.T
        side = np.array([3 * (t in SIDE_TAGS) + 2 * bool(SIDE_WORDS.search(n)) for t, n in zip(self.tags, self.names, strict=True)], float)
        main = np.array([3 * (t in MAIN_TAGS) + 2 * bool(MAIN_WORDS.search(n)) for t, n in zip(self.tags, self.names, strict=True)], float)
        depth, above_side, above_main = np.zeros(count), side.copy(), main.copy()
        siblings, text_beside = np.bincount(parent[1:], minlength=count), np.zeros(count)
        for node in range(1, count):
            up = parent[node]
            depth[node] = depth[up] + 1
            above_side[node] = max(side[node], above_side[up])
            above_main[node] = max(main[node], above_main[up])
            text_beside[node] = text[node] / max(text[up], 1)
        before = np.cumsum(own[:, 0]) - own[:, 0]
        total = max(text[0], 1)
        kind = np.array([t in TEXT_TAGS for t in self.tags], float) + np.array([t[0] == "h" and len(t) == 2 for t in self.tags])
        return np.column_stack([
            np.log1p(text), linked / np.maximum(text, 1), np.log1p(text / np.maximum(blocks, 1)), stops / np.maximum(text, 1) * 100,
            controls, np.log1p(prose), np.log1p(text / inside), side, main, above_side, above_main, depth,
            siblings[np.maximum(parent, 0)], text_beside, before / total, text / total, kind,
        ])
