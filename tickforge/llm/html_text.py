"""Main-text extraction from web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks. Features of a block are the tags and the
class, id and role words around it, and the shape of its text. The field scores
whole sequences of labels, so a short line amid an article follows its
neighbours. It is trained on labelled pages and decoded with Viterbi.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.html_blocks import Block, leaf_blocks
from tickforge.llm.labelled_pages import labelled_pages
from tickforge.sources.tables import read_table

TRAINING_PAGES = 600
STEPS, RATE, DECAY = 250, 0.1, 1e-3


def features(blocks: list[Block]) -> list[list[str]]:
    """The active features of each block."""
    found = []
    for block in blocks:
        text, words = block.text, block.text.count(" ") + 1
        own = block.tags[-1] if block.tags else ""
        found.append([
            "any", f"own {own}", *{f"in {t}" for t in block.tags}, *{f"mark {m}" for m in block.marks},
            f"words {min(7, int(math.log2(words)))}", f"linked {math.ceil(block.linked * 3)}",
            f"ends {text[-1] in '.!?:;\"'}", f"stops {min(3, text.count('. '))}", f"sign {text[0] in '©®™'}",
        ])
    return found


class PageField:
    """Weights (feature -> score of being main text) and label transitions of the field."""

    def __init__(self, weights: dict[str, float], transitions: np.ndarray):
        self.weights, self.transitions = weights, transitions

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks: True for main text."""
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.transitions.tolist()
        weight, other, main, back = self.weights.get, 0.0, 0.0, []
        for k, active in enumerate(features(blocks)):
            score = sum(weight(f, 0.0) for f in active)
            if k:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        label = main > other
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """The main blocks of a page in order, one per line; empty if there are none."""
        blocks = leaf_blocks(html)
        return "\n".join(b.text for b, keep in zip(blocks, self.decode(blocks)) if keep)


def train(pages: list[tuple[str, set[str]]]) -> PageField:
    """Maximise the likelihood of the labels of (html, main texts) pages."""
    read = [(leaf_blocks(html), main) for html, main in pages]
    read = [(blocks, main) for blocks, main in read if blocks]
    active = [features(blocks) for blocks, _ in read]
    names = sorted({f for page in active for block in page for f in block})
    column = {f: k for k, f in enumerate(names)}
    longest = max(map(len, active))
    x = np.zeros((len(read), longest, len(names)), np.float32)
    y, there = np.zeros(x.shape[:2], int), np.zeros(x.shape[:2])
    for n, ((blocks, main), page) in enumerate(zip(read, active)):
        there[n, :len(page)] = 1
        y[n, :len(page)] = [b.text in main for b in blocks]
        for t, block in enumerate(page):
            x[n, t, [column[f] for f in block]] = 1
    flat = x.reshape(-1, len(names))
    gold = np.zeros((2, 2))
    np.add.at(gold, (y[:, :-1], y[:, 1:]), there[:, 1:])
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(STEPS):
        score = np.stack([np.zeros(y.shape), (flat @ weights.astype(np.float32)).reshape(y.shape)], axis=-1)
        ahead, behind = np.zeros(score.shape), np.zeros(score.shape)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None] > 0, step, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None] > 0, step, behind[:, t + 1])
        main = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        pair = ahead[:, :-1, :, None] + moves + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * there[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = [flat.T @ ((y - main) * there).ravel() / len(read) - DECAY * weights, (gold - expected) / len(read) - DECAY * moves]
        for value, pace, slope in zip((weights, moves), speed, slopes):
            pace += slope**2
            value += RATE * 4 * slope / (np.sqrt(pace) + 1e-8)
    return PageField(dict(zip(names, weights.tolist())), moves)


def main_text(field: PageField, html: str | Column = "html") -> Column:
    """The main text of a page column; null and textless pages give an empty string."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([field.main_text(p) for p in pages], dtype=object)

    return extracted(html)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars)."""
    field = train(labelled_pages(TRAINING_PAGES))
    pages = read_table(spark, base, "pages").select("page_id", "url", main_text(field).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
