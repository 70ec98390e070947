"""Main text of web pages by a recurrent labeller of their text blocks.

A page becomes the sequence of its blocks: runs of text between block-level
tags. Each block is described by hashed tags of its path and hashed words, and
a bidirectional LSTM reads the whole sequence before it labels any block, so a
block is judged by its surroundings too. It learns from pages whose own markup
says where the article is; part of those hints is hidden while it learns, so
that it also reads pages without them. Where no page has such markup, it learns
that text outside menus and the like, with few links, is the article.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 400  # pages the labeller learns from
STRETCH = 256  # blocks it learns from each of them
PATH, WORDS, HIDDEN = 96, 32, 16
WIDTH = PATH + WORDS + 4
TOGETHER = 64  # pages labelled at once
CELLS = 32_768  # blocks labelled at once, padding included, unless one page has more

INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TEXT = frozenset("script style template noscript svg iframe object".split())
#: Tags, classes and ids that name what is not the article.
AROUND = frozenset("""head title nav header footer aside form button select menu sidebar ad ads advert advertisement banner sponsored promo
    cookie cookies consent notice popup modal newsletter subscribe share social related recommended breadcrumb breadcrumbs comment comments
    reply replies login search copyright""".split())
ARTICLE = frozenset("article main".split())


Block = tuple[frozenset[str], str, int]


class Blocks(HTMLParser):
    """Text blocks of a page, each with the names (tags, classes, ids) above it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []  # open tags with all names down to them
        self.spots: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.walls: list[int] = []  # where block-level tags are open
        self.hidden = 0  # open tags whose text is not shown
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end()

    def _end(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else frozenset(), text, self.linked))
        self.parts, self.linked = [], 0

    def _close_to(self, size: int) -> None:
        while len(self.open) > size:
            tag, _ = self.open.pop()
            self.spots[tag].pop()
            self.hidden -= tag in HIDDEN_TEXT
            if tag not in INLINE:
                self.walls.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end()
            if tag in ("p", "li", "tr", "td", "dd", "dt", "option") and self.open and self.open[-1][0] == tag:
                self._close_to(len(self.open) - 1)  # these end where the next one begins
        if tag not in VOID:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            above = self.open[-1][1] if self.open else frozenset()
            names = {tag, *named.lower().replace("-", " ").replace("_", " ").split()}
            self.spots[tag].append(len(self.open))
            self.hidden += tag in HIDDEN_TEXT
            if tag not in INLINE:
                self.walls.append(len(self.open))
            self.open.append((tag, above if names <= above else above | names))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end()
        # An inline end tag closes no block around it.
        if self.spots[tag] and (tag not in INLINE or not self.walls or self.walls[-1] < self.spots[tag][-1]):
            self._close_to(self.spots[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.spots["a"]:
                self.linked += len(data)


@lru_cache(1 << 17)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % size


def features(blocks: list[Block], hide: bool = False) -> np.ndarray:
    """One row per block; ``hide`` leaves out the names that mark an article."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (names, text, linked) in zip(out, blocks, strict=True):
        around = False
        for name in names:
            if not (hide and name in ARTICLE):
                row[_slot(name, PATH)] = 1
            around |= name in AROUND
        words = text.lower().split()
        row[PATH : PATH + WORDS] = np.bincount([_slot(word, WORDS) for word in words], minlength=WORDS) / len(words)
        row[-4:] = around, np.log1p(len(text)) / 8, min(linked / len(text), 1), 1
    return out


def teacher(blocks: list[Block], named: bool = True) -> np.ndarray | None:
    """Labels from markup: inside an article and not in something around it; None if the page names no article.

    Without ``named`` every block with few links that is not in something around an article counts.
    """
    beside = np.array([bool(AROUND & names) for names, _, _ in blocks], bool)
    inside = np.array([bool(ARTICLE & names) if named else 2 * linked < len(text) for names, text, linked in blocks], bool)
    return inside & ~beside if inside.any() or not named else None


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Time x page x feature, and which cells are real."""
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        real[: len(page), k] = True
    return x, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{d}{k}": w for d in "fb" for k, w in (("x", make(WIDTH, 4 * HIDDEN)), ("h", make(HIDDEN, 4 * HIDDEN)))}
        self.weights["out"] = make(2 * HIDDEN + 1, 1)

    def _read(self, x: np.ndarray, real: np.ndarray, way: str, learning: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; padding leaves the state as it is. Only learning needs the steps."""
        order = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        inputs = x @ self.weights[way + "x"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in order:
            z = inputs[t] + h @ self.weights[way + "h"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, on = np.tanh(z[:, 3 * HIDDEN :]), real[t][:, None]
            fresh = np.where(on, f * c + i * g, c)
            wave = np.tanh(fresh)
            if learning:
                steps.append((t, h, c, i, f, o, g, wave, on))
            h, c = np.where(on, o * wave, h), fresh
            states[t] = h
        return states, steps

    def _forward(self, x: np.ndarray, real: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, dict]:
        forth, back = (self._read(x, real, way, learning) for way in "fb")
        both = np.concatenate([forth[0], back[0], np.ones((*x.shape[:2], 1), np.float32)], 2)
        return _sigmoid(both @ self.weights["out"])[:, :, 0], both, {"f": forth[1], "b": back[1]}

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the probability of each block to belong to the main text."""
        likely, _, _ = self._forward(*_pad(pages))
        return [likely[: len(page), k] for k, page in enumerate(pages)]

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 60, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of all blocks."""
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))  # pages of like length share a batch
        for _ in range(passes):
            for at in range(0, len(order), TOGETHER):
                part = order[at : at + TOGETHER]
                x, real = _pad([pages[k] for k in part])
                truth = np.zeros(real.shape, np.float32)
                for k, page in enumerate(part):
                    truth[: len(labels[page]), k] = labels[page]
                slopes = self._slopes(x, real, truth)
                step += 1
                for k, slope in slopes.items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope**2 - second[k])
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        likely, both, steps = self._forward(x, real, learning=True)
        error = (np.where(real, likely - truth, 0) / real.sum())[:, :, None].astype(np.float32)
        slopes = {"out": np.einsum("tpk,tpo->ko", both, error)}
        states = error @ self.weights["out"].T
        for n, way in enumerate("fb"):
            wx, wh = self.weights[way + "x"], self.weights[way + "h"]
            into_x, into_h = np.zeros_like(wx), np.zeros_like(wh)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, wave, on in reversed(steps[way]):
                dh = dh + states[t, :, n * HIDDEN : (n + 1) * HIDDEN]
                live, inner = dh * on, dc
                inner = inner + live * o * (1 - wave**2)
                cell = inner * on
                dz = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), live * wave * o * (1 - o), cell * i * (1 - g**2)], 1)
                into_x += x[t].T @ dz
                into_h += h.T @ dz
                dh = np.where(on, dz @ wh.T, dh)
                dc = np.where(on, inner * f, inner)
            slopes[way + "x"], slopes[way + "h"] = into_x, into_h
        return slopes


def _lessons(pages: DataFrame, html: str, sample: int, named: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of a stretch of blocks from each page of a sample, drawn by a hash of the page."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page, draw in zip(batch[html], batch["_draw"], strict=True):
                blocks = Blocks(page).blocks
                labels = teacher(blocks, named) if blocks else None
                if labels is not None:
                    start = draw % max(len(blocks) - STRETCH + 1, 1)
                    part = slice(start, start + STRETCH)
                    # Every third page is read without the names that mark its article.
                    yield pd.DataFrame({"x": [features(blocks[part], draw % 3 == 2).tobytes()], "y": [labels[part].tobytes()]})

    draw = F.xxhash64(html)
    used = pages.filter(F.lower(html).rlike("<(article|main)[ >]") if named else F.length(html) > 0)
    drawn = used.select(html, F.pmod(draw, F.lit(1 << 31)).alias("_draw")).orderBy(draw).limit(sample)
    rows = drawn.mapInPandas(run, "x binary, y binary").collect()
    return [(np.frombuffer(row["x"], np.float32).reshape(-1, WIDTH), np.frombuffer(row["y"], bool)) for row in rows]


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> Labeller:
    """A labeller fitted on at most ``sample`` pages of any length, up to STRETCH blocks of each.

    Pages that name their article teach it; if there are none, any pages do.
    An empty table leaves it untrained.
    """
    labeller = Labeller()
    if found := _lessons(pages, html, sample, named=True) or _lessons(pages, html, sample, named=False):
        labeller.learn(*map(list, zip(*found, strict=True)))
    return labeller


def _portions(found: list[list[Block]]) -> Iterator[list[int]]:
    """Pages with blocks, those of like length together, in portions of at most TOGETHER pages and CELLS blocks."""
    part: list[int] = []
    for k in sorted((k for k, blocks in enumerate(found) if blocks), key=lambda k: len(found[k])):
        if part and (len(part) == TOGETHER or (len(part) + 1) * len(found[k]) > CELLS):
            yield part
            part = []
        part.append(k)
    if part:
        yield part


def extract(pages: DataFrame, labeller: Labeller, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The kept columns and ``text``, the main text of every page.

    White space inside a block becomes one space, and blocks are joined by one
    space in page order. NULL, empty and textless pages have an empty text;
    repeated pages stay; an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            source = batch.pop("_html")
            for at in range(0, len(batch), 512):
                found = [Blocks(page).blocks for page in source.iloc[at : at + 512]]
                texts = [""] * len(found)
                for part in _portions(found):
                    for k, likely in zip(part, labeller.label([features(found[k]) for k in part]), strict=True):
                        texts[k] = " ".join([text for (_, text, _), p in zip(found[k], likely, strict=True) if p > 0.5])
                yield batch.iloc[at : at + 512].assign(text=texts)

    rows = pages.select(*keep, F.coalesce(F.col(html), F.lit("")).alias("_html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_html")
    return rows.mapInPandas(run, schema + ", text string")
