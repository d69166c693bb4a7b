"""Main text of web pages, by gradient-boosted trees over the nodes of each page.

The trees tell how likely a node's subtree is to hold main text. A page is then decoded as a whole: among all
choices in which a chosen node's parent is chosen too, the one with the greatest sum of scores wins, so a paragraph
inside a rejected menu can't be main text, and an article isn't lost for one doubtful wrapper.

Nobody has labelled the pages. The trees learn from a bounded sample of them in two ways: from pages that mark
their article by an element, and from the sample's paragraphs laid out anew in the usual page designs, in
which the place of the main text is known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.page_nodes import MARK, Node, features, parse
from reelrank.llm.tables import pages

#: Pages that the trees learn from, and designs that their paragraphs are laid out in.
SAMPLE_PAGES = 60
DESIGNS = 300
TREES, DEPTH = 12, 4


@dataclass
class Trees:
    """Boosted trees as arrays: per tree and node, the feature, the threshold, the child to the left and the value of a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 for subtrees that hold main text."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, left, value in zip(self.feature, self.threshold, self.left, self.value, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                # A leaf is its own left child, and its threshold is beyond all values.
                at = left[at] + (rows[every, feature[at]] > threshold[at])
            total += value[at]
        return total


def _flat(tree, weight: float) -> tuple[list[int], list[float], list[int], list[float]]:
    nodes, out = [tree._call_java("rootNode")], ([], [], [], [])
    for node in nodes:
        if node.getClass().getSimpleName() == "LeafNode":
            row = (0, np.inf, len(out[0]), weight * node.prediction())
        else:
            row = (node.split().featureIndex(), node.split().threshold(), len(nodes), 0.0)
            nodes += [node.leftChild(), node.rightChild()]
        for column, value in zip(out, row, strict=True):
            column.append(value)
    return out


def _labels(nodes: list[Node]) -> np.ndarray | None:
    """Whether each subtree holds main text, by the marks of designed pages or else by `article` and `main`; None if there are neither."""
    inside = np.zeros(len(nodes), bool)
    marked = any(node.mark for node in nodes)
    for k, node in enumerate(nodes[1:], 1):
        if marked:
            inside[k] = node.mark == "1" or (not node.mark and inside[node.parent])
        else:
            inside[k] = node.tag in ("article", "main") or (inside[node.parent] and node.tag not in ("nav", "aside", "footer", "form", "header"))
    if not inside.any():
        return None
    holds = inside.copy()
    for k in range(len(nodes) - 1, 0, -1):
        holds[nodes[k].parent] |= holds[k]
    return holds


def designed_page(prose: list[str], random: np.random.Generator) -> str:
    """A page with some of the paragraphs `prose` as its main text, others in comments, and pieces of them everywhere else."""

    def pick(*options: str) -> str:
        return options[int(random.integers(len(options)))]

    def words(most: int) -> str:
        found = pick(*prose).split()
        start = int(random.integers(0, len(found)))
        return " ".join(found[start : start + int(random.integers(1, most + 1))])

    def links(low: int, high: int) -> str:
        return "".join(f'<li><a href="#">{words(4)}</a></li>' for _ in range(random.integers(low, high)))

    def named(*names: str) -> str:
        return f' {pick("class", "class", "id")}="{pick("", "site-", "page-", "block ")}{pick(*names)}"'

    def paragraphs(low: int, high: int) -> str:
        return "".join(f"<p>{pick(*prose)}</p>" for _ in range(random.integers(low, high)))

    other = {
        "menu": lambda: pick(f"<nav {{}}><ul>{links(3, 9)}</ul></nav>", f"<div{named('menu', 'nav', 'navbar', 'breadcrumbs')} {{}}><ul>{links(3, 9)}</ul></div>", f"<ul {{}}>{links(4, 9)}</ul>"),
        "top": lambda: pick(f"<header {{}}><h1>{words(4)}</h1><p>{words(8)}</p></header>", f"<div{named('header', 'banner', 'topbar')} {{}}><h2>{words(5)}</h2>{words(9)}</div>"),
        "advert": lambda: f"<{(tag := pick('div', 'aside', 'section'))}{named('ad', 'advert', 'promo', 'sponsored', 'banner')} {{}}>{pick(words(20), f'<p>{words(40)}</p>', pick(*prose))}</{tag}>",
        "notice": lambda: f"<div{named('cookie-notice', 'consent', 'notice', 'newsletter', 'popup', 'gdpr', 'alert')} {{}}><p>{words(40)}</p><button>{words(2)}</button></div>",
        "form": lambda: f"<form {{}}><label>{words(3)}</label><input name=q><button>{words(2)}</button><p>{words(12)}</p></form>",
        "side": lambda: pick(f"<aside {{}}><h3>{words(4)}</h3>{pick(f'<ul>{links(2, 7)}</ul>', paragraphs(1, 4))}</aside>", f"<div{named('sidebar', 'related', 'widget', 'trending', 'recommended')} {{}}><h3>{words(4)}</h3>{pick(f'<ul>{links(2, 7)}</ul>', paragraphs(1, 4))}</div>"),
        "comments": lambda: f"<{(tag := pick('div', 'section'))}{named('comments', 'comment-list', 'replies', 'discussion', 'responses')} {{}}><h3>{words(3)}</h3>"
        + "".join(pick(f"<div><b>{words(2)}</b><p>{words(60)}</p></div>", f"<p>{pick(*prose)}</p>", f"<li>{words(60)}</li>") for _ in range(random.integers(1, 7)))
        + f"</{tag}>",
        "foot": lambda: pick(f"<footer {{}}>{words(12)}</footer>", f"<footer {{}}><p>{words(12)}</p><ul>{links(1, 6)}</ul></footer>", f"<div{named('footer', 'copyright', 'legal')} {{}}><p>{words(15)}</p></div>"),
    }

    def some(names: str, most: int) -> list[str]:
        chosen = random.permutation(names.split())[: random.integers(0, most + 1)]
        return [other[name]().format(f"{MARK}0") for name in chosen]

    body = [f"<{(tag := pick('h1', 'h1', 'h2'))}>{words(12)}</{tag}>"] * int(random.integers(0, 2))
    for _ in range(random.integers(1, 14)):
        body.append(pick(*[f"<p>{pick(*prose)}</p>"] * 6, f"<p>{words(6)}</p>", f"<h2>{words(6)}</h2>", f"<blockquote>{words(30)}</blockquote>", f"<ul><li>{words(20)}</li><li>{words(20)}</li></ul>", pick(*prose) + "<br><br>"))
    for inner in some("advert side form menu notice", 2):
        body.insert(int(random.integers(0, len(body) + 1)), inner)
    opening = pick("article", "article", "main", "div", "div", "section", "td")
    name = pick("", named("content", "article-body", "post", "entry-content", "story", "main"))
    main = f"<{opening}{name} {MARK}1>{''.join(body)}</{opening}>"
    main = f"<table><tr>{main}</tr></table>" if opening == "td" else main
    inside = "".join([main, *some("comments side form advert", 3)])
    wrapper = pick("", "div", "main", "section")
    inside = f"<{wrapper}{pick('', named('wrap', 'container', 'layout'))}>{inside}</{wrapper}>" if wrapper else inside
    return f"<html><body>{''.join(some('menu top notice advert form', 4))}{inside}{''.join(some('side comments foot notice menu', 4))}</body></html>"


def sampled(web: DataFrame) -> list[str]:
    """The SAMPLE_PAGES different pages with the smallest hashes."""
    filled = web.select("html").where("length(html) > 0").withColumn("hash", F.pmod(F.xxhash64("html"), F.lit(1 << 30)))
    # Hashes below this bound keep a few times the pages wanted, so that tasks don't each send as many. Equal pages share a hash.
    bound = (1 << 30) * (4 * SAMPLE_PAGES / max(1, filled.agg(F.approx_count_distinct("html")).first()[0]))
    return [row.html for row in filled.where(F.col("hash") < bound).distinct().orderBy("hash", "html").limit(SAMPLE_PAGES).collect()]


def fit(web: DataFrame) -> Trees | None:
    """Fit the trees on a sample of the pages; None if those have no text."""
    spark = web.sparkSession
    found = [parse(html) for html in sampled(web)]
    prose = sorted({text for _, blocks in found for _, text in blocks if len(text) > 60}) or sorted({text for _, blocks in found for _, text in blocks})
    if not prose:
        return None
    random = np.random.default_rng(11)
    learned = [nodes for nodes, _ in found] + [parse(designed_page(prose, random), marked=True)[0] for _ in range(DESIGNS)]
    data = [(float(label), Vectors.dense(row)) for nodes in learned if (labels := _labels(nodes)) is not None for label, row in zip(labels, features(nodes), strict=True)]
    table = spark.createDataFrame(data, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(table)
    table.unpersist()
    flat = [_flat(tree, weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    size = max(len(tree[0]) for tree in flat)
    padded = [np.array([list(tree[k]) + [0] * (size - len(tree[k])) for tree in flat]) for k in range(4)]
    return Trees(*padded)


def chosen(nodes: list[Node], scores: np.ndarray) -> np.ndarray:
    """The nodes of the best choice in which no node is without its parent."""
    gain = scores.copy()
    for k in range(len(nodes) - 1, 0, -1):
        if gain[k] > 0:
            gain[nodes[k].parent] += gain[k]
    keep = gain > 0
    for k, node in enumerate(nodes[1:], 1):
        keep[k] &= keep[node.parent]
    return keep


def extracted(html: Column, trees: Trees | None) -> Column:
    """The main text of whole pages, one line for each block; empty for pages without any and for null."""

    @F.arrow_udf(T.StringType())
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column) if trees else 0, 100):
            parsed = [parse(page or "") for page in column.slice(at, 100).to_pylist()]
            scores = trees.score(np.concatenate([features(nodes) for nodes, _ in parsed]))
            for nodes, blocks in parsed:
                keep = chosen(nodes, scores[: len(nodes)])
                scores = scores[len(nodes) :]
                out.append("\n".join([text for node, text in blocks if keep[node]]))
        return pa.array(out or [""] * len(column), pa.string())

    return extract(html)


def main_texts(web: DataFrame) -> DataFrame:
    """For each page: `page_id`, `url`, `text` and `n_chars`, the text's length.

    A null page has an empty text. Every row gives a row, repeated ones and those without an id too.
    """
    return web.select("page_id", "url", extracted(F.col("html"), fit(web)).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages of a data folder."""
    return main_texts(pages(spark, data_dir))
