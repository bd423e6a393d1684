"""Main text of web pages by a recurrent block labeller.

A small bidirectional LSTM reads a page's blocks in order and says of each whether
it belongs to the article. A block is shown by hashed vectors of the tags and class
names around it and of its words, so what came before and what follows can decide
where the tags alone do not. The labeller is trained on pages laid out here from
text of a bounded sample of the corpus, in the ways web pages commonly are, where
the part that every block plays is known. Menus, notices, articles and so on are
filled with words that the sampled pages have in such parts. Many of the pages have
no tags or names that tell the article from the rest, so that its place, shape and
wording have to.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import Block, page_blocks
from tillroll.sources.tables import read_table

SAMPLE_PAGES = 200
TRAINING_PAGES = 1200
PATH_SIZE, WORD_SIZE, HIDDEN = 64, 16, 24
INPUTS = PATH_SIZE + WORD_SIZE + 4
# Words of one part that the sample needs before training pages are filled with them.
OWN_WORDS = 30
PAGES_AT_ONCE = 256

# Opening tags of the article and of what else pages hold.
ARTICLES = ["<article>", "<main>", '<div class="content">', '<div class="post-content">', "<main><article>",
            '<div id="main-content">', '<div class="article-body">', '<section class="story">',
            '<div class="entry">', '<article class="post">', '<div role="main">', '<div class="text">']
FURNITURE = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="nav">', '<nav class="breadcrumbs">',
             '<div role="navigation">', '<div class="pagination">', '<ul class="tags">', '<div class="toolbar">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead">', '<div role="banner">', '<div class="top-bar">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer">', '<div role="contentinfo">',
               '<div class="copyright">'],
    "side": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">',
             '<section class="related">', '<div class="recommended">', '<aside class="promo">'],
    "notice": ['<div class="cookie-notice">', '<div class="notice">', '<div id="consent">', '<div class="banner">',
               '<div class="alert">', '<div class="cookie-banner">', '<div class="popup">', '<div role="alert">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
               '<div class="sponsored">', '<div id="ad-1">', '<aside class="ad">'],
    "form": ["<form>", '<form class="search">', '<form class="newsletter">', '<div class="subscribe">',
             '<div class="share">', '<form id="login">'],
    "comments": ['<div class="comments">', '<section id="comments">', '<ol class="comment-list">',
                 '<div class="comment">', '<section class="comments">', '<div id="disqus">', '<div class="replies">'],
}
# Tags of sampled pages that tell what their blocks are.
TELLING = {"article": "article", "main": "article", "nav": "menu", "header": "header", "footer": "footer",
           "aside": "side", "form": "form", ".ad": "advert", ".cookie": "notice", ".comments": "comments"}
_BEFORE = ["notice", "header", "menu", "advert", "side", "form"]
_WITHIN = ["advert", "form", "side", "comments"]
_AFTER = ["comments", "side", "advert", "form", "notice", "menu", "footer"]


def _closing(opening: str) -> str:
    return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))


def _untold(rng: random.Random) -> str:
    """An opening tag that says nothing about its part."""
    name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 7)))
    return rng.choice(["<div>", "<div>", "<section>", f'<div class="{name}">', f'<div id="{name}">', "<table><tr><td>",
                       "<div><div>"])


def laid_out_page(rng: random.Random, words: Sequence[str], own: Mapping[str, Sequence[str]] | None = None,
                  untold: float = 0.0) -> tuple[str, list[int]]:
    """A page with the corpus' words and, for each of its blocks, whether it is main text.

    ``own`` holds words by part, for those that have their own. On a share of ``untold``
    pages, nothing but its content names the article.
    """
    own = own or {}
    parts, labels = ["<html><head><title>", escape(" ".join(rng.choices(words, k=6))), "</title></head><body>"], [0]
    plain, filling = rng.random() < untold, words

    def add(opening: str, closing: str, most: int, label: int, least: int = 1) -> None:
        text = " ".join(rng.choices(own.get("article", words) if label else filling, k=rng.randint(least, most)))
        parts.append(f"{opening}{escape(text)}{closing}")
        labels.append(label)

    def furniture(kind: str) -> None:
        nonlocal filling
        filling = own.get(kind, words)
        opening = _untold(rng) if plain and kind not in ("comments", "side") and rng.random() < 0.3 \
            else rng.choice(FURNITURE[kind])
        parts.append(opening)
        if kind in ("menu", "header", "side", "footer") and rng.random() < 0.5:
            for _ in range(rng.randint(2, 7)):
                add('<li><a href="/">', "</a></li>", 2, 0)
        elif kind == "form":
            add("<label>", "</label><input><button>ok</button>", 5, 0)
            labels.append(0)
        elif rng.random() < 0.5:
            add("", "", 25, 0)
        else:
            for _ in range(rng.randint(1, 4)):
                add(*rng.choice([("<p>", "</p>"), ("<div>", "</div>"), ("<h3>", "</h3>"), ("<li>", "</li>")]),
                    60 if kind == "comments" else 20, 0)
        parts.append(_closing(opening))

    for kind in rng.sample(_BEFORE, rng.randint(0, 4)):
        furniture(kind)
    opening = _untold(rng) if plain else rng.choice(ARTICLES) if rng.random() < 0.6 else "<article>"
    parts.append(opening)
    for at in range(rng.randint(1, 14)):
        kind = rng.random()
        if at == 0 and kind < 0.7:
            add("<h1>", "</h1>", 12, 1)
        elif kind < 0.08:
            add("<h2>", "</h2>", 8, 1)
        elif kind < 0.14:
            for _ in range(rng.randint(2, 4)):
                add("<ul><li>", "</li></ul>", 12, 1)
        elif kind < 0.18:
            add("<blockquote>", "</blockquote>", 25, 1)
        elif kind < 0.21:
            add("<table><tr><td>", "</td></tr></table>", 6, 1)
        else:
            add(*rng.choice([("<p>", "</p>"), ("<p>", "</p>"), ("<p><b>", "<br>"), ("<div>", "</div>")]), 90, 1,
                5 if plain else 1)
        if at and rng.random() < 0.06:
            furniture(rng.choice(_WITHIN))
    parts.append(_closing(opening))
    for kind in rng.sample(_AFTER, rng.randint(0, 4)):
        furniture(kind)
    if rng.random() < 0.5:
        furniture("footer")
    return "".join(parts), labels


# Fixed vectors of plus and minus ones, shared by all tokens with the same checksum.
_TAGS = np.random.default_rng(8).choice(np.array([-0.5, 0.5], np.float32), (1 << 12, PATH_SIZE))
_WORDS = np.random.default_rng(9).choice(np.array([-0.25, 0.25], np.float32), (1 << 12, WORD_SIZE))


def _place(token: str) -> int:
    return zlib.crc32(token.encode()) & 0xFFF


_word_place = lru_cache(maxsize=1 << 16)(_place)


@lru_cache(maxsize=1 << 14)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    return _TAGS[[_place(token) for token in sorted(set(path) - {"html", "body"})]].sum(0)


def block_inputs(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block: its path, its words, and its length and links."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    places, starts = [], []
    for row, block in zip(out, blocks):
        row[:PATH_SIZE] = _path_vector(block.path)
        starts.append(len(places))
        places += map(_word_place, block.text.split())
        row[-4:] = len(block.text), block.linked, len(block.path) / 8, 1
    summed = np.add.reduceat(_WORDS[places], starts)
    # All of one length, however often a block repeats a word.
    out[:, PATH_SIZE:-4] = summed / np.maximum(np.linalg.norm(summed, axis=1, keepdims=True), 0.25)
    out[:, -4] = np.log1p(out[:, -4]) / 4
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one probability per block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.15, (INPUTS + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.weights:
            w[INPUTS - 1, HIDDEN:2 * HIDDEN] = 1  # remember at first
        self.out = rng.normal(0, 0.15, 2 * HIDDEN + INPUTS).astype(np.float32)

    def _run(self, w: np.ndarray, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States over time (page, block, hidden); padding leaves them as they are."""
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        from_input = x @ w[:INPUTS]
        for t in range(x.shape[1]):
            gates = from_input[:, t] + h @ w[INPUTS:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            on = real[:, t, None]
            new_c = f * c + i * g
            new_h = o * np.tanh(new_c)
            steps.append((h, c, i, f, o, g, new_c, on))
            h, c = on * new_h + (1 - on) * h, on * new_c + (1 - on) * c
            states[:, t] = h
        return states, steps

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, ahead_steps = self._run(self.weights[0], x, real)
        back, back_steps = self._run(self.weights[1], x[:, ::-1], real[:, ::-1])
        seen = np.concatenate([ahead, back[:, ::-1], x], 2)
        return _sigmoid(seen @ self.out), (seen, ahead_steps, back_steps)

    def _slopes(self, w: np.ndarray, x: np.ndarray, steps: list, given: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights, given that of its states."""
        slope = np.zeros_like(w)
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, c, i, f, o, g, new_c, on = steps[t]
            dh = dh + given[:, t]
            squashed = np.tanh(new_c)
            d_new_h = on * dh
            d_new_c = on * dc + d_new_h * o * (1 - squashed ** 2)
            gates = np.concatenate([d_new_c * g * i * (1 - i), d_new_c * c * f * (1 - f),
                                    d_new_h * squashed * o * (1 - o), d_new_c * i * (1 - g ** 2)], 1)
            slope[:INPUTS] += x[:, t].T @ gates
            slope[INPUTS:] += h.T @ gates
            dh, dc = (1 - on) * dh + gates @ w[INPUTS:].T, (1 - on) * dc + d_new_c * f
        return slope

    def fit(self, pages: list[tuple[np.ndarray, list[int]]], epochs: int = 12, seed: int = 6) -> None:
        """Adam steps on the mean log loss of all blocks, 32 pages at a time."""
        rng = random.Random(seed)
        values = [*self.weights, self.out]
        mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for epoch in range(epochs):
            order = sorted(range(len(pages)), key=lambda k: len(pages[k][1]) + 6 * rng.random())
            batches = [order[at:at + 32] for at in range(0, len(order), 32)]
            rng.shuffle(batches)
            for batch in batches:
                x, real = padded([pages[k][0] for k in batch])
                y = np.zeros(real.shape, np.float32)
                for row, k in enumerate(batch):
                    y[row, :len(pages[k][1])] = pages[k][1]
                p, (seen, ahead, back) = self.forward(x, real)
                error = (p - y) * real / real.sum()
                given = error[..., None] * self.out
                slopes = [self._slopes(self.weights[0], x, ahead, given[..., :HIDDEN]),
                          self._slopes(self.weights[1], x[:, ::-1], back, given[:, ::-1, HIDDEN:2 * HIDDEN]),
                          np.einsum("pb,pbh->h", error, seen)]
                step += 1
                rate = 0.01 * (1 - epoch / epochs) + 0.001
                for v, m, s, slope in zip(values, mean, square, slopes):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope ** 2 - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of several lengths as one array, and where it holds blocks."""
    longest = max(len(p) for p in pages)
    x, real = np.zeros((len(pages), longest, INPUTS), np.float32), np.zeros((len(pages), longest), np.float32)
    for row, page in enumerate(pages):
        x[row, :len(page)], real[row, :len(page)] = page, 1
    return x, real


def _words_by_part(pages: Sequence[str]) -> tuple[list[str], dict[str, list[str]]]:
    """All words of the sampled pages, and those of parts that their tags name."""
    words, own = set(), defaultdict(list)
    for page in pages:
        for block in page_blocks(page):
            found = block.text.split()
            words.update(found)
            # The innermost telling tag counts.
            part = next((TELLING[token] for token in reversed(block.path) if token in TELLING), None)
            if part:
                own[part] += found
    return sorted(words) or ["word"], {part: found for part, found in own.items() if len(found) >= OWN_WORDS}


def train_labeller(sample: Sequence[str], pages: int = TRAINING_PAGES, seed: int = 7) -> BlockLabeller:
    """Train on ``pages`` pages laid out from the words of the ``sample`` pages."""
    rng = random.Random(seed)
    words, own = _words_by_part(sample)
    made = []
    for _ in range(pages):
        page, labels = laid_out_page(rng, words, own if rng.random() < 0.4 else None, untold=0.35)
        blocks = list(page_blocks(page))
        if len(blocks) == len(labels):
            made.append((block_inputs(blocks), labels))
    labeller = BlockLabeller()
    labeller.fit(made)
    return labeller


def main_texts(pages: Sequence[str | None], labeller: BlockLabeller) -> list[str]:
    """The blocks of each page that the labeller takes for main text, one a line."""
    blocks = [list(page_blocks(page)) for page in pages]
    texts = [""] * len(pages)
    order = sorted((k for k, found in enumerate(blocks) if found), key=lambda k: len(blocks[k]))
    at = 0
    while at < len(order):
        # Pages of like length together; long ones in smaller groups.
        group = order[at:at + max(1, min(PAGES_AT_ONCE, 20_000 // len(blocks[order[at]])))]
        group = [k for k in group if len(blocks[k]) <= 2 * len(blocks[group[0]]) + 8]
        scores, _ = labeller.forward(*padded([block_inputs(blocks[k]) for k in group]))
        for k, row in zip(group, scores):
            texts[k] = "\n".join(b.text for b, p in zip(blocks[k], row) if p >= 0.5)
        at += len(group)
    return texts


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The main text of whole pages; empty for null ones."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            found: list[str] = []
            for at in range(0, len(pages), 512):
                found += main_texts(pages[at:at + 512].to_pylist(), labeller)
            yield pa.array(found, pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(html)


def page_texts(spark: SparkSession, data_dir: str, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Every page's main text and its length in characters.

    One row per row of ``pages``. Words for the training pages come from at most
    ``sample_pages`` pages, chosen by a hash of their ids.
    """
    pages = read_table(spark, data_dir, "pages")
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = (pages.where("html is not null").join(F.broadcast(chosen), "page_id")
              .dropDuplicates(["page_id"]).select("html").collect())
    labeller = train_labeller([row.html for row in sorted(sample, key=lambda row: row.html)])
    return pages.select("page_id", "url", main_text(F.col("html"), labeller).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
