"""Main text of web pages: a recurrent network labels every block of a page with the whole page in view.

A page is read as its sequence of text blocks. Each block is a vector of its tag path (hashed names, classes and
ids of the elements around it), its hashed words and a few lengths. A bidirectional LSTM reads the sequence in both
directions and decides for each block whether it belongs to the article.

No page comes with labels, so training pages are made from real ones: blocks inside the article element stand for
main text and all others for the rest, and both are moved into many other layouts, where the names of the elements,
the order of the parts and notices, forms or comments between them vary.
"""

from __future__ import annotations

import html
import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.words import words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SIZE, WORD_SIZE = 96, 16
SIZE = PATH_SIZE + WORD_SIZE + 3
HIDDEN = 16

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_TEXT = frozenset("head script style template title noscript textarea select option button svg iframe object".split())
_CLOSED_BY_NEXT = {"p": ["p"], "li": ["li"], "tr": ["tr"], "td": ["td", "th"], "th": ["td", "th"], "dt": ["dt", "dd"],
                   "dd": ["dt", "dd"]}

# Layouts of training pages: names of elements around the main text, and around everything else.
_MAIN = ["article", "main", "main article", "div content", "div main content", "div post", "div entry content",
         "section article body", "div story", "div article", "article post", "div page body", "div text", "section main"]
_REST = ["nav", "nav menu ul li", "ul menu li", "div menu", "header", "div header", "div navbar", "footer", "div footer",
         "aside", "div sidebar", "aside sidebar", "div ad", "div advert", "div ads banner", "div cookie notice",
         "div notice", "div consent", "div popup", "form", "form newsletter", "div subscribe", "form search",
         "section comments", "div comments", "div comment", "ul comments li", "ol comment list li", "div related",
         "div share social", "div breadcrumb", "div widget", "div promo", "div disclaimer", "div login form"]
_INSIDE = ["p", "p", "p", "h1", "h2", "blockquote", "ul li", "ol li", "div", "table tr td", "section p", "figure figcaption"]


# Comments, elements whose content is not markup, declarations, and tags (an unclosed quote ends with its tag).
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:"[^"<]*+"|'[^'<]*+'|[^>"'])*+|[^>]*+)>""", re.S | re.I)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)


def _names(tag: str, attributes: str) -> str:
    """An element's tag and the words of its classes, id and role."""
    named = re.sub("([a-z])([A-Z])", r"\1 \2", " ".join("".join(m) for m in _NAMED.findall(attributes)))
    return " ".join([tag, *re.findall("[a-z]+", named.lower())])


def text_blocks(page: str | None) -> list[tuple[str, str, int]]:
    """A page's text blocks in order: the distinct names of all elements around each, its text with single spaces, and
    its linked characters."""
    page = page or ""
    blocks: list[tuple[str, str, int]] = []
    around: list[tuple[str, str]] = []
    parts: list[str] = []
    hidden = linked = at = 0
    in_link = False

    def close(place: int) -> int:
        n = sum(tag in _NEVER_TEXT for tag, _ in around[place:])
        del around[place:]
        return n

    def end_block() -> None:
        text = html.unescape("".join(parts))
        if text := " ".join(text.split()):
            blocks.append((" ".join(dict.fromkeys(names for _, names in around)), text, linked))
        parts.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at and not hidden:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if (tag := m[3]) is None:
            continue
        tag, ends = tag.lower(), bool(m[2])
        if tag == "a":
            in_link = not ends
        if tag in _INLINE:
            continue
        if parts:
            end_block()
        linked = 0
        if ends:
            for place in range(len(around) - 1, -1, -1):
                if around[place][0] == tag:
                    hidden -= close(place)
                    break
        elif tag not in _VOID:
            if tag == "body" and hidden:
                hidden -= close(0)
            if around and around[-1][0] in _CLOSED_BY_NEXT.get(tag, ()):
                hidden -= close(len(around) - 1)
            around.append((tag, _names(tag, m[4]) if m[4] else tag))
            hidden += tag in _NEVER_TEXT
    if not hidden:
        parts.append(page[at:])
        linked += in_link * (len(page) - at)
    end_block()
    return blocks


def _path_vector(names: str, known: dict[str, np.ndarray]) -> np.ndarray:
    vector = known.get(names)
    if vector is None:
        vector = np.zeros(PATH_SIZE, np.float32)
        for name in set(names.split()) - {"html", "body"}:
            h = zlib.crc32(name.encode())
            vector[h % PATH_SIZE] += 1 if h >> 16 & 1 else -1
            vector[(h >> 8) % PATH_SIZE] += 1 if h >> 17 & 1 else -1
        if len(known) < 10_000:
            known[names] = vector
    return vector


def _vectors(blocks: list[tuple[str, str, int]], known: dict[str, np.ndarray]) -> np.ndarray:
    out = np.zeros((len(blocks), SIZE), np.float32)
    for row, (names, _, _) in zip(out, blocks):
        row[:PATH_SIZE] = _path_vector(names, known)
    for part in words(pa.array([text for _, text, _ in blocks], pa.large_string())):
        n = np.diff(part.first)
        at = np.repeat(np.arange(len(n)), n) * WORD_SIZE + (part.hashes() % np.uint64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(at, minlength=len(n) * WORD_SIZE).reshape(-1, WORD_SIZE)
        out[part.texts, PATH_SIZE:-3] = counts / np.maximum(n, 1)[:, None]
        out[part.texts, -3] = np.log1p(n) / 5
    out[:, -2] = [min(linked / len(text), 1) for _, text, linked in blocks]
    out[:, -1] = [text[-1] in ".!?" for _, text, _ in blocks]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of both directions (input, recurrent, start) and of the decision."""

    weights: list[np.ndarray]

    def run(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Log-odds of main text for padded sequences ``x`` (place, page, vector); padding is not read."""
        states, kept = [], []
        for way in (0, 1):
            w, u, b = self.weights[3 * way:3 * way + 3]
            inputs = x @ w + b
            h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
            out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
            for t in (range(len(x)) if way == 0 else range(len(x) - 1, -1, -1)):
                z = inputs[t] + h @ u
                gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
                i, f, o = np.split(gates, 3, axis=1)
                before, on = (h, c), real[t][:, None]
                cell = f * c + i * new
                c = np.where(on, cell, c)
                h = np.where(on, o * np.tanh(cell), h)
                out[t] = h
                if keep:
                    kept.append((way, t, before, i, f, o, new, np.tanh(cell), on))
            states.append(out)
        both = np.concatenate(states, axis=2)
        return both @ self.weights[6] + self.weights[7], [both, kept]

    def slopes(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, by going back through both directions."""
        logit, (both, kept) = self.run(x, real, keep=True)
        error = ((_sigmoid(logit) - y) * real / real.sum()).astype(np.float32)
        out = [np.zeros_like(w) for w in self.weights]
        out[6], out[7] = np.einsum("tb,tbh->h", error, both), error.sum().reshape(1)
        dh = dc = None
        for way, t, (h, c), i, f, o, new, squashed, on in reversed(kept):
            if dh is None or t == (len(x) - 1 if way == 0 else 0):
                dh = dc = np.zeros_like(h)
            dh = dh + error[t][:, None] * self.weights[6][way * HIDDEN:(way + 1) * HIDDEN]
            cell = np.where(on, dc + dh * o * (1 - squashed ** 2), 0)
            dz = np.concatenate([cell * new * i * (1 - i), cell * c * f * (1 - f),
                                 np.where(on, dh * squashed * o * (1 - o), 0), cell * i * (1 - new ** 2)], axis=1)
            out[3 * way] += x[t].T @ dz
            out[3 * way + 1] += h.T @ dz
            out[3 * way + 2] += dz.sum(0)
            dh, dc = np.where(on, 0, dh) + dz @ self.weights[3 * way + 1].T, np.where(on, cell * f, dc)
        return out

    def is_main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors, which blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length run together, a bounded number of blocks at a time.
            chosen = order[-max(1, min(256, 20_000 // len(pages[order[-1]]))):]
            del order[-len(chosen):]
            logit, _ = self.run(*_pad([pages[i] for i in chosen]))
            for column, i in enumerate(chosen):
                out[i] = logit[:len(pages[i]), column] > 0
        return out


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, True
    return x, real


def _made_page(main: list[tuple[str, str, int]], rest: list[tuple[str, str, int]], original: bool,
               rng: np.random.Generator) -> tuple[list[tuple[str, str, int]], list[int]]:
    """A training page: the parts of a real one, as they were or in another layout."""
    pick = lambda options: options[rng.integers(len(options))]
    around = pick(["", "div wrapper", "div container", "div page", "table tr td"])
    own = pick(_MAIN)
    parts: list[tuple[str, str, int, int]] = []
    longest = rng.integers(1, 30)
    for names, text, linked in main[:longest]:
        parts.append((names if original else f"{around} {own} {pick(_INSIDE)}", text, linked, 1))
        if not original and rng.random() < 0.08:
            other = pick(rest)
            parts.append((f"{around} {own} {pick(_REST)} {pick(['', 'p', 'div'])}", other[1], other[2], 0))
    before, after = [], []
    for _ in range(rng.integers(0, 6)):
        where, names = (before, after)[rng.integers(2)], pick(_REST)
        # Comments and notices may be as long as the article's own blocks.
        for _ in range(rng.integers(1, 5)):
            other = pick(main) if rng.random() < 0.5 and main else pick(rest)
            where.append((f"{around} {names} {pick(['', 'p', 'div', 'ul li', 'span'])}", other[1],
                          len(other[1]) if "menu" in names or "nav" in names else other[2], 0))
    if original:
        before = [(*b, 0) for b in rest[:len(rest) // 2]] + before * (rng.random() < 0.3)
        after = after * (rng.random() < 0.3) + [(*b, 0) for b in rest[len(rest) // 2:]]
    page = before + parts + after
    return [p[:3] for p in page], [p[3] for p in page]


def train_labeller(pages: list[str | None], steps: int = 300, batch: int = 48, rate: float = 0.01) -> BlockLabeller:
    """Train on layouts made from the pages that have an article element and something besides it."""
    rng = np.random.default_rng(11)
    scale = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    model = BlockLabeller([w for _ in range(2) for w in (scale(SIZE, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN),
                                                         np.zeros(4 * HIDDEN, np.float32))]
                          + [scale(2 * HIDDEN), np.zeros(1, np.float32)])
    sources = []
    for blocks in map(text_blocks, pages):
        inside = ["article" in names.split() for names, _, _ in blocks]
        if any(inside) and not all(inside):
            sources.append(([b for b, i in zip(blocks, inside) if i], [b for b, i in zip(blocks, inside) if not i]))
    known: dict[str, np.ndarray] = {}
    if not sources:
        # Without a page to learn from, sentences made of one word each still teach the names.
        sources = [([("article p", "text " * n + ".", 0)], [("nav", "text", 4), ("footer", "text " * n, 0)]) for n in (5, 40)]
    mean, square = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        made = [_made_page(*sources[rng.integers(len(sources))], rng.random() < 0.3, rng) for _ in range(batch)]
        x, real = _pad([_vectors(blocks, known) for blocks, _ in made])
        y = np.zeros(real.shape, np.float32)
        for i, (_, own) in enumerate(made):
            y[:len(own), i] = own
        for w, g, m, s in zip(model.weights, model.slopes(x, real, y), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return model


def fit_labeller(pages: DataFrame, html_col: str = "html", sample_pages: int = 300) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages, chosen evenly by a hash of their content."""
    sample = (pages.where(F.col(html_col).isNotNull()).select(F.xxhash64(html_col).alias("h"), F.col(html_col).alias("html"))
              .orderBy("h").limit(sample_pages).collect())
    return train_labeller([r["html"] for r in sample])


def main_text(model: BlockLabeller, html_col: str = "html") -> Column:
    """A page's main text: the blocks labelled so, in page order, joined by single spaces. Empty for a null page."""
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, np.ndarray] = {}
        for column in columns:
            texts: list[str] = []
            for at in range(0, len(column), 256):
                blocks = [text_blocks(page.as_py()) for page in column[at:at + 256]]
                chosen = model.is_main([_vectors(b, known) if b else np.zeros((0, SIZE), np.float32) for b in blocks])
                texts += [" ".join(b[1] for b, keep in zip(own, main) if keep) for own, main in zip(blocks, chosen)]
            yield pa.array(texts, pa.string())

    extract.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string")(F.col(html_col))
