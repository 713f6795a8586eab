"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is read as a sequence of leaf blocks: the text between two block-level tags. Each block has
features of its ancestors (their tags, and the words in their class, id and role) and of its text.
The model weighs these and how labels follow each other, and the most likely labelling of the whole
page, found by the Viterbi algorithm, tells which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from playpulse.llm.labelled_pages import MARK

#: What follows a tag's name. A quote opens a value only after an equals sign; elsewhere it is a stray one.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_PIECE = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/]){_REST}(?<=/)>"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>]).*?(?:</(?P=raw)(?:[\s/][^>]*)?>|\Z)"""
    rf"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<rest>{_REST})>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr br img input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A tag that ends an open paragraph or list item before it.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


@dataclass
class Block:
    text: str
    context: tuple[str, ...]  # features of the ancestors
    linked: float  # share of the text in links


class _Contexts:
    """Features of elements by their parent's, remembered because pages repeat them."""

    def __init__(self) -> None:
        self.known: dict[tuple, tuple[str, ...]] = {}

    def inside(self, parent: tuple[str, ...], tag: str, rest: str) -> tuple[str, ...]:
        key = (parent, tag, rest)
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            names = {w.lower() for m in _NAMED.findall(rest) for w in _NAME.findall(" ".join(m))}
            held = "in:" if "tag:article" in parent or "tag:main" in parent else ""
            self.known[key] = tuple(sorted({*parent, f"{held}tag:{tag}", f"tag:{tag}", *(f"name:{n}" for n in names)}))
        return self.known[key]


_CONTEXTS = _Contexts()


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space folded."""
    found: list[Block] = []
    if not isinstance(html, str):
        return found
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, context = stack[-1]
            found.append(Block(text, (*context, f"leaf:{tag}"), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _PIECE.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        else:
            # Custom elements, which have a hyphen in their name, may stand inside a paragraph.
            for closed in () if "-" in tag else ("p", *_CLOSES.get(tag, ())):
                if stack[-1][0] == closed:
                    stack.pop()
            if tag not in _VOID:
                stack.append((tag, _CONTEXTS.inside(stack[-1][1], tag, m["rest"])))
    parts.append(html[at:])
    flush()
    return found


def _text_features(text: str, linked: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        f"words:{min(7, words.bit_length())}", f"linked:{round(linked * 4)}", "stop" if text[-1] in ".!?:;\"'" else "no stop",
        "©" if "©" in text else "no ©",
    )


@dataclass
class TextModel:
    """Weights of features for main text, and of each label after each other."""

    weights: dict[str, float]
    follows: np.ndarray  # [before, after]; 1 is main text
    known: dict[tuple[str, ...], float] = field(default_factory=dict, repr=False)

    def weigh(self, features: tuple[str, ...]) -> float:
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[features] = sum(self.weights.get(f, 0.0) for f in features)
        return self.known[features]

    def label(self, blocks: Sequence[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (oo, ox), (xo, xx) = self.follows.tolist()
        other, main, back = 0.0, 0.0, []
        for n, b in enumerate(blocks):
            own = self.weigh(b.context) + self.weigh(_text_features(b.text, b.linked))
            if n:
                back.append((xo + main > oo + other, xx + main > ox + other))
                other, main = max(oo + other, xo + main), max(ox + other, xx + main)
            main += own
        labels = [main > other] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: Sequence[str], rounds: int = 180) -> TextModel:
    """Fit the model to pages in which every block of main text begins with MARK.

    The likelihood of the labels is maximised with forward and backward sums over all pages at
    once and a penalty on large weights.
    """
    names: dict[str, int] = {}
    rows, page, place, labels = [], [], [], []
    for p, html in enumerate(pages):
        for n, b in enumerate(blocks_of(html)):
            text = b.text.replace(MARK, "")
            features = {*b.context, *_text_features(text or " ", b.linked)}
            rows.append([names.setdefault(f, len(names)) for f in features])
            page.append(p), place.append(n), labels.append(int(MARK in b.text))
    page, place, labels = np.array(page), np.array(place), np.array(labels)
    columns, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    shape = (len(pages), int(place.max()) + 1)
    there = np.zeros(shape, bool)
    there[page, place] = True
    pairs = np.flatnonzero(place > 0)
    seen = np.bincount(2 * labels[pairs - 1] + labels[pairs], minlength=4).reshape(2, 2)
    theta = np.zeros(len(names) + 4)
    speed, scale = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        own = np.zeros((*shape, 2))
        own[page, place, 1] = np.bincount(row, theta[columns], len(rows))
        follows = theta[-4:].reshape(2, 2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, shape[1]):
            ahead[:, t] += np.logaddexp(*(ahead[:, t - 1, b, None] + follows[b] for b in (0, 1)))
        for t in range(shape[1] - 2, -1, -1):
            after = np.logaddexp(*(follows[:, b] + (own[:, t + 1, b] + behind[:, t + 1, b])[:, None] for b in (0, 1)))
            behind[:, t] = np.where(there[:, t + 1, None], after, 0)
        total = np.logaddexp(*np.moveaxis(ahead + behind, 2, 0))[page, place]
        main = np.exp(ahead[page, place, 1] + behind[page, place, 1] - total)
        before, now = (page[pairs], place[pairs] - 1), (page[pairs], place[pairs])
        both = ahead[before][:, :, None] + follows + (own[now] + behind[now])[:, None, :] - total[pairs][:, None, None]
        gradient = np.append(np.bincount(columns, (main - labels)[row], len(names)), (np.exp(both).sum(axis=0) - seen).ravel()) + 0.5 * theta
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        theta -= 0.1 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-3)
    return TextModel({f: float(theta[i]) for f, i in names.items()}, theta[-4:].reshape(2, 2))


def main_text(html: str | None, model: TextModel) -> str:
    """The main text of one page, one line per block; empty for a null page or one without any."""
    blocks = blocks_of(html)
    return "\n".join(b.text for b, main in zip(blocks, model.label(blocks)) if main)


def extract(pages: DataFrame, model: TextModel) -> DataFrame:
    """page_id, url, text (the main text) and n_chars (its length in characters) of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, shared.value) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")
