"""Main text of web pages, found by a recurrent block labeller.

A page is a sequence of text blocks. Each block enters as the mean of learned
vectors for the names on its tag path, the mean of learned vectors for its hashed
words, and a few numbers. A bidirectional LSTM reads the sequence, so every
block is judged in the light of the whole page.

Training labels come from pages that mark their article by element. As other
pages name their parts differently, training pages also appear in other layouts:
the article and the rest get other containers, and further parts such as
comments, notices and forms are put around the article and between its blocks.
"""

from __future__ import annotations

import io
import pkgutil
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import append_columns
from skyledger.llm.html_blocks import Block, blocks

# Pages used for training, and blocks of a training page read at once.
MAX_PAGES = 300
MAX_STEPS = 48
PATH_BUCKETS, WORD_BUCKETS = 2048, 4096
PATH_SIZE, WORD_SIZE, NUMBERS = 16, 6, 4
HIDDEN = 16
EPOCHS, BATCH, RATE = 6, 32, 0.02
# Blocks of all pages that are labelled in one matrix.
PADDED_BLOCKS = 40_000
CACHE_SIZE = 400_000

# Containers that sites give to the article, and to everything around it.
ARTICLE_PATHS = [
    "article", "main", "main article", "div .content", "div .post .content", "div .article .body", "section .entry .content",
    "div .main", "div .story", "div .text", "div .page .content", "main div .container", "table tr td .content", "div",
]
OTHER_PATHS = {
    "nav": ["nav ul li", "div .menu ul li", "div .navbar", "ul .navigation li", "header nav", "div .breadcrumbs"],
    "ad": ["div .ad", "div .ads .banner", "aside .sponsored", "div .promo", "div .advert", "div .advertisement"],
    "footer": ["footer", "div .footer", "footer div .copyright", "div .legal"],
    "header": ["header", "div .header", "div .masthead", "header div .logo"],
    "side": ["aside", "div .sidebar", "div .widget", "aside .related ul li", "div .related .posts", "div .share .social"],
    "notice": ["div .cookie .notice", "div .cookie .banner", "div .newsletter .signup", "div .alert", "div .popup .modal", "div .notice"],
    "form": ["form", "form div", "form .search fieldset", "div .login form"],
    "comments": ["div .comments", "section .comments article", "ol .comment .list li", "div .comment .body", "div .disqus .thread", "ul .replies li"],
}
BEFORE, AFTER = ["header", "nav", "notice", "form", "ad"], ["comments", "side", "form", "notice", "ad", "footer"]
INSIDE = ["form", "side", "ad", "notice", "comments"]
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets


def marked_article(page: list[Block]) -> list[int] | None:
    """1 for blocks inside the page's ``article`` element and 0 for others; None if it marks none."""
    labels = [int("article" in b.path and not {"nav", "aside", "footer", "form"} & set(b.path)) for b in page]
    return labels if 0 < sum(labels) < len(labels) else None


def relaid(page: list[Block], labels: list[int], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The page's texts in another layout, with further parts around and inside the article."""
    pick = lambda options: tuple(options[rng.integers(len(options))].split())
    body, article = ("html", "body"), pick(ARTICLE_PATHS)
    main = [b for b, y in zip(page, labels) if y]
    rest = [b.text for b, y in zip(page, labels) if not y] or ["-"]

    def part(kind: str, within: tuple[str, ...] = ()) -> list[Block]:
        path = body + within + pick(OTHER_PATHS[kind])
        # These can read like prose, so they often take their words from the article.
        prose = kind in ("comments", "notice", "side", "ad", "form") and rng.random() < 0.7
        source = [b.text for b in main] if prose else rest
        inner = ("p",) if prose and rng.random() < 0.6 else ()
        linked = float(kind in ("nav", "side", "footer") and not prose)
        return [Block(source[rng.integers(len(source))], path + inner, linked) for _ in range(rng.integers(1, 7))]

    def around(kinds: list[str]) -> list[Block]:
        return [b for kind in kinds if rng.random() < 0.5 for b in part(kind)]

    tail = lambda b: tuple(n for n in b.path[-1:] if n in HEADINGS or n in ("p", "li", "td", "pre", "blockquote"))
    own = [Block(b.text, body + article + tail(b), b.links) for b in main]
    before, after = around(BEFORE), around(AFTER)
    labelled = [(b, 1) for b in own]
    for kind in INSIDE:
        if rng.random() < 0.25:
            at = rng.integers(1, len(labelled) + 1)
            labelled[at:at] = [(b, 0) for b in part(kind, article)]
    labelled = [(b, 0) for b in before] + labelled + [(b, 0) for b in after]
    return [b for b, _ in labelled], [y for _, y in labelled]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks; ``weights`` holds its arrays by name."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.words: dict[str, int] = {}

    @classmethod
    def untrained(cls, seed: int = 7) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + NUMBERS
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        weights = {"path": draw(PATH_BUCKETS, PATH_SIZE, scale=0.3), "word": draw(WORD_BUCKETS, WORD_SIZE, scale=0.1)}
        for way in ("forward", "backward"):
            weights[way] = draw(size + HIDDEN + 1, 4 * HIDDEN, scale=0.2)
        weights["out"] = draw(2 * HIDDEN + 1, scale=0.2)
        return cls(weights)

    def _inputs(self, page: list[Block]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Buckets of path names and of words for each block, and its numbers."""
        paths = [np.array([_bucket(n, PATH_BUCKETS) for n in b.path] or [0]) for b in page]
        words = []
        for b in page:
            own = b.text.lower().split()
            for w in set(own).difference(self.words):
                if len(self.words) >= CACHE_SIZE:
                    self.words.clear()
                self.words[w] = _bucket(w, WORD_BUCKETS)
            words.append(np.array([self.words[w] if w in self.words else _bucket(w, WORD_BUCKETS) for w in own]))
        last = [b.path[-1] if b.path else "" for b in page]
        numbers = [[np.log1p(len(b.text)) / 5, b.links, float(t in HEADINGS), float(t == "p")] for b, t in zip(page, last)]
        return paths, words, np.array(numbers, np.float32).reshape(-1, NUMBERS)

    def _embed(self, inputs) -> np.ndarray:
        paths, words, numbers = inputs
        mean = lambda table, ids: np.add.reduceat(table[np.concatenate(ids)], np.cumsum([0, *map(len, ids[:-1])]), 0) / np.array([[len(i)] for i in ids])
        return np.concatenate([mean(self.weights["path"], paths), mean(self.weights["word"], words), numbers], 1, dtype=np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (steps, pages, HIDDEN) of one direction, and what the gradient needs."""
        w, steps = self.weights[way], range(len(x))
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        one, states, trace = np.ones((x.shape[1], 1), np.float32), np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in steps if way == "forward" else reversed(steps):
            joined = np.concatenate([x[t], h, one], 1)
            gates = joined @ w
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, before, m = np.tanh(gates[:, 3 * HIDDEN :]), c, mask[t][:, None]
            c = m * (f * c + i * g) + (1 - m) * c
            squashed = np.tanh(c)
            h = m * o * squashed + (1 - m) * h
            states[t] = h
            trace.append((t, joined, i, f, o, g, before, squashed, m))
        return states, trace

    def _back(self, grads: np.ndarray, trace: list, way: str) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's weights and inputs from those of its hidden states."""
        w, size = self.weights[way], PATH_SIZE + WORD_SIZE + NUMBERS
        dw, dx = np.zeros_like(w), np.zeros((*grads.shape[:2], size), np.float32)
        dh = dc = np.zeros(grads.shape[1:], np.float32)
        for t, joined, i, f, o, g, before, squashed, m in reversed(trace):
            dh = dh + grads[t]
            inner = m * dh * o * (1 - squashed**2) + dc
            live = m * inner
            dgates = np.concatenate([live * g * i * (1 - i), live * before * f * (1 - f), m * dh * squashed * o * (1 - o), live * i * (1 - g**2)], 1)
            dw += joined.T @ dgates
            djoined = dgates @ w.T
            dx[t] = djoined[:, :size]
            dh = djoined[:, size:-1] + (1 - m) * dh
            dc = live * f + (1 - m) * inner
        return dw, dx

    def _pad(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), np.float32)
        for k, p in enumerate(pages):
            x[: len(p), k], mask[: len(p), k] = p, 1
        return x, mask

    def train(self, pages: list[tuple[list[Block], list[int]]], seed: int = 7) -> BlockLabeller:
        """Fit to labelled pages by gradient descent with per-weight step sizes (Adam)."""
        rng = np.random.default_rng(seed)
        cut = [(p[k : k + MAX_STEPS], y[k : k + MAX_STEPS]) for p, y in pages for k in range(0, len(p), MAX_STEPS)]
        data = [(self._inputs(p), np.array(y, np.float32)) for p, y in cut]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = sorted(rng.permutation(len(data)), key=lambda k: len(data[k][1]) // 8)
            batches = [order[k : k + BATCH] for k in range(0, len(order), BATCH)]
            for b in rng.permutation(len(batches)):
                own = [data[k] for k in batches[b]]
                step += 1
                for name, grad in self._gradients(own).items():
                    first, second = moments[name]
                    first += 0.1 * (grad - first)
                    second += 0.01 * (grad**2 - second)
                    scale = RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name] -= scale * first / (np.sqrt(second) + 1e-6)
        return self

    def _gradients(self, batch: list) -> dict[str, np.ndarray]:
        x, mask = self._pad([self._embed(inputs) for inputs, _ in batch])
        y, _ = self._pad([labels[:, None] for _, labels in batch])
        ways = {way: self._read(x, mask, way) for way in ("forward", "backward")}
        states = np.concatenate([ways["forward"][0], ways["backward"][0], np.ones((*x.shape[:2], 1), np.float32)], 2)
        wrong = (_sigmoid(states @ self.weights["out"]) - y[:, :, 0]) * mask / mask.sum()
        grads = {"out": np.tensordot(wrong, states, 2)}
        back = wrong[:, :, None] * self.weights["out"]
        dx = 0
        for k, way in enumerate(("forward", "backward")):
            grads[way], inputs = self._back(back[:, :, k * HIDDEN : (k + 1) * HIDDEN], ways[way][1], way)
            dx = dx + inputs
        for name, part, low, high in (("path", 0, 0, PATH_SIZE), ("word", 1, PATH_SIZE, PATH_SIZE + WORD_SIZE)):
            grads[name] = np.zeros_like(self.weights[name])
            ids = [i for inputs, _ in batch for i in inputs[part]]
            rows = np.concatenate([dx[: len(labels), k, low:high] for k, (_, labels) in enumerate(batch)])
            lengths = np.array([len(i) for i in ids])
            np.add.at(grads[name], np.concatenate(ids), np.repeat(rows / lengths[:, None], lengths, 0))
        return grads

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, the chance of each block to belong to the main text."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        while order:
            # The longest page sets the padded length; as many pages join it as fit.
            fits = max(1, PADDED_BLOCKS // len(pages[order[-1]]))
            group, order = order[-fits:], order[:-fits]
            x, mask = self._pad([self._embed(self._inputs(pages[k])) for k in group])
            states = [self._read(x, mask, way)[0] for way in ("forward", "backward")]
            chances = _sigmoid(np.concatenate([*states, np.ones((*x.shape[:2], 1), np.float32)], 2) @ self.weights["out"])
            for at, k in enumerate(group):
                out[k] = chances[: len(pages[k]), at]
        return out


def stored_labeller() -> BlockLabeller:
    """The labeller that comes with the package, fitted by ``train_labeller`` on 300 other pages."""
    with np.load(io.BytesIO(pkgutil.get_data(__package__, "block_labeller.npz"))) as weights:
        return BlockLabeller({name: weights[name].astype(np.float32) for name in weights.files})


def train_labeller(pages: DataFrame, html: str = "html", max_pages: int = MAX_PAGES, seed: int = 7) -> BlockLabeller:
    """A labeller fitted on at most ``max_pages`` pages that mark their article, in their own and in other layouts.

    If none does, or there are no pages, it is the stored labeller.
    """
    sample = pages.where(F.contains(F.lower(html), F.lit("<article"))).select(html).limit(max_pages).collect()
    rng, examples = np.random.default_rng(seed), []
    for row in sample:
        page = blocks(row[0])
        labels = marked_article(page)
        if labels:
            examples += [(page, labels), *(relaid(page, labels, rng) for _ in range(3))]
    if not examples:
        return stored_labeller()
    return BlockLabeller.untrained(seed).train(examples, seed)


_LOADED: dict[int, BlockLabeller] = {}


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks of the main text, joined by one space; empty if there are none.

    A null page has an empty text. A column named ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller.weights)
    key = hash(labeller.weights["out"].tobytes())

    def compute(sources: pa.Array) -> list:
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = BlockLabeller(shared.value)
        texts: list[str] = []
        for start in range(0, len(sources), 256):
            parsed = [blocks(s.as_py()) for s in sources.slice(start, 256)]
            for page, chances in zip(parsed, _LOADED[key].label(parsed)):
                texts.append(" ".join(b.text for b, c in zip(page, chances) if c >= 0.5))
        return [texts]

    return append_columns(pages, html, "text string", compute)
