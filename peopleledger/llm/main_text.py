"""Extract the main text of web pages with boosted trees over their elements.

The trees score every block element. Decoding then picks the best-scoring set
in which an element is kept only together with all elements around it, so no
choice contradicts one above or below.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks
from peopleledger.llm.page_tree import ARTICLES, CONTENT_NAMES, FRAME_NAMES, FRAMES, Page, features, parse

FIT_PAGES = 400  # pages the trees are fitted on, at most about so many
TREES, DEPTH = 12, 4


@dataclass
class Trees:
    """Boosted regression trees as arrays; a leaf is its own child."""

    feature: np.ndarray  # trees by nodes
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, model) -> Trees:
        """Read the rules that a fitted model prints."""
        trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString))
            nodes: list[list[float]] = []

            def read() -> int:
                at, (feature, threshold, value) = len(nodes), next(lines)
                nodes.append([0, 0.0, at, at, weight * float(value or 0)])
                if feature:
                    nodes[at][:4] = int(feature), float(threshold), read(), read()
                return at

            read()
            trees.append(nodes)
        table = np.zeros((5, len(trees), max(map(len, trees))))
        for i, nodes in enumerate(trees):
            table[:, i, : len(nodes)] = np.array(nodes).T
        return cls(table[0].astype(int), table[1], table[2].astype(int), table[3].astype(int), table[4])

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, threshold, below, above, value in zip(self.feature, self.threshold, self.below, self.above, self.value):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], below[at], above[at])
            total += value[at]
        return total


def _labels(page: Page, marked: bool = True) -> np.ndarray | None:
    """1 for elements of the part marked as article and for those around it; None without such a part.

    Unless pages are `marked`, all that lies outside menus, asides and other frames counts as the article.
    """
    kept = np.zeros(len(page.nodes))
    for i, node in enumerate(page.nodes):
        inside = node.parent >= 0 and kept[node.parent] == 1
        frame = node.tag in FRAMES or not node.names.isdisjoint(FRAME_NAMES)
        kept[i] = not frame and (inside or node.tag in ARTICLES or not marked)
    if not kept.any():
        return None
    for i in range(len(page.nodes) - 1, 0, -1):
        if kept[i]:
            kept[page.nodes[i].parent] = 1
    return kept


def _disguised(html: str, pick: random.Random) -> tuple[str, str]:
    """The page with its marked parts under other tags, and with some of its paragraphs again as comments or asides.

    Returns the page to learn from and the same page with plain marks, which
    has the same elements in the same order.
    """
    frames, contents = sorted(FRAME_NAMES), sorted(CONTENT_NAMES)
    paragraphs = re.findall(r"<p>[^<]*", html)
    paragraphs = pick.sample(paragraphs, min(len(paragraphs), pick.randint(1, 6)))
    extra = "".join(f"{p}</p>" for p in paragraphs) or "<p>.</p>"
    insert = f'<aside class="{pick.choice(frames)}">{extra}</aside>'
    inside = pick.random() < 0.3
    plain = html.replace("</article>", f"{insert}</article>" if inside else f"</article>{insert}", 1)
    learned = plain
    for tag in ("article", "main", "nav", "aside", "footer", "header"):
        if pick.random() < 0.6:
            name = pick.choice(contents if tag in ARTICLES else [tag, *frames])
            learned = re.sub(f"<{tag}[^>]*>", f'<div class="{name}">', learned).replace(f"</{tag}>", "</div>")
    return learned, plain


def fit_main_text(df: DataFrame, html_col: str = "html", pages: int = FIT_PAGES) -> Trees | None:
    """Fit the trees on pages that mark their article, an even sample of about `pages` by hash.

    Every page is also learned with its marks replaced by the class names that
    other sites use. If no page marks its article, the trees learn from pages
    that mark menus, asides or other frames. None if no page does that either.
    """
    texts = df.select(F.col(html_col).alias("text")).where(F.length("text") > 0)
    known = texts.where(F.col("text").contains("<article") | F.col("text").contains("<main"))
    count = known.count()
    marked = count > 0
    if not marked:
        known, count = texts, texts.count()
    share = min(1.0, pages / max(1, count))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))

    def rows(batches):
        for batch in batches:
            for block in text_blocks(batch):
                for text in block.column("text").to_pylist():
                    for learned, plain in ((text, text), *(_disguised(text, random.Random(f"{k}{text}")) for k in range(3))):
                        labels, page = _labels(parse(plain), marked), parse(learned)
                        if labels is not None and len(labels) == len(page.nodes):
                            found = features(page)
                            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), pa.array(labels)], names=["features", "label"])

    examples = sample.mapInArrow(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    if examples.select("label").distinct().count() < 2:
        return None
    return Trees.of(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(examples.repartition(4)))


def _kept(page: Page, scores: np.ndarray) -> np.ndarray:
    """The best-scoring set of elements that holds the parent of each of its members."""
    best = scores.copy()
    for i in range(len(best) - 1, 0, -1):
        best[page.nodes[i].parent] += max(0.0, best[i])
    kept = best > 0
    for i in range(1, len(best)):
        kept[i] &= kept[page.nodes[i].parent]
    return kept


def extract_main_text(df: DataFrame, trees: Trees | None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every row's whole page.

    Returns `id_col` and `text`: blocks in page order, two line feeds apart,
    with single spaces inside. A null or empty page has an empty text; without
    fitted trees all visible text is kept.
    """

    def extract(batches):
        for batch in batches:
            for block in text_blocks(batch):
                pages = [parse(html or "") for html in block.column("text").to_pylist()]
                found = [features(page) for page in pages]
                scores = trees.score(np.concatenate(found)) if trees else np.ones(sum(map(len, found)))
                texts, at = [], 0
                for page in pages:
                    kept = _kept(page, scores[at : at + len(page.nodes)])
                    at += len(page.nodes)
                    texts.append("\n\n".join(text for node, text, _ in page.blocks if kept[node]))
                yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(texts, pa.string())], names=[id_col, "text"])

    rows = df.select(F.col(id_col).alias("key"), F.col(html_col).alias("text"))
    return rows.mapInArrow(extract, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, text string")
