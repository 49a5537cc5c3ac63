"""Main text of web pages: boosted trees judge the blocks of a page, and a decoding over its tree
makes the choices agree.

The trees learn from pages whose article is known as a document, or else from those that mark it
themselves. They see each training page with its marks, without the article's, and without any, so that
pages that mark nothing are judged by density, links, depth and neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.llm.boosting import BoostedTrees, fit
from peakline.llm.dom import Block, block_text, read_blocks
from peakline.llm.hosts import document_shown

#: Pages that the trees are fitted on, and the most characters that such a page may have.
TRAINING_PAGES, TRAINING_CHARS = 400, 50_000

MAIN_TAGS = frozenset({"article", "main"})
#: Elements and attribute words of what surrounds an article.
AROUND_TAGS = frozenset({"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "iframe"})
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split()
)
#: Last words of names that say what surrounds an article only by the words before them, as in ``share-buttons``.
CONTAINERS = frozenset(
    "area articles bar block bottom box button buttons container content entry group holder inner item items left link"
    " links list node outer overlay panel posts right row section slot stories text thread title top unit wrap wrapper"
    " zone".split()
)
MAIN, AROUND = 0, 1  # the features that hold the marks


@lru_cache(maxsize=100_000)
def surrounds(name: str) -> bool:
    """Whether an attribute names a surrounding part: ``share`` and ``share-buttons`` do, ``share-price`` doesn't."""
    *before, last = name.split("-")
    return last in AROUND_WORDS or (last in CONTAINERS and not AROUND_WORDS.isdisjoint(before))


def features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: marks, subtree density, links, depth, and place among its siblings."""
    n = len(blocks)
    x = np.zeros((n, 12))
    chars, links, inside = np.zeros(n), np.zeros(n), np.ones(n)
    own = np.array([sum(len(p) for p in b.parts if isinstance(p, str)) for b in blocks], float)
    for i in range(n - 1, -1, -1):
        chars[i] += own[i]
        links[i] += blocks[i].link_chars
        if i:
            up = blocks[i].parent
            chars[up] += chars[i]
            links[up] += links[i]
            inside[up] += inside[i]
    for i, b in enumerate(blocks):
        up = max(b.parent, 0)
        x[i, MAIN] = b.tag in MAIN_TAGS or x[up, MAIN]
        x[i, AROUND] = b.tag in AROUND_TAGS or any(map(surrounds, b.names)) or x[up, AROUND]
        children = [p for p in b.parts if isinstance(p, int)]
        for place, child in enumerate(children):
            x[child, 9], x[child, 10] = len(children), place / len(children)
    up = np.maximum([b.parent for b in blocks], 0)
    x[:, 2] = chars / inside
    x[:, 3] = links / np.maximum(chars, 1)
    x[:, 4] = [b.depth for b in blocks]
    x[:, 5] = np.log1p(chars)
    x[:, 6] = np.log1p(own)
    x[:, 7] = chars / np.maximum(chars[up], 1)
    x[:, 8] = links[up] / np.maximum(chars[up], 1)
    x[:, 11] = [b.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") for b in blocks]
    return x


def filled(blocks: list[Block]) -> np.ndarray:
    """Which blocks have text of their own; the others only hold blocks, so nothing speaks for or against them."""
    return np.array([any(isinstance(p, str) and not p.isspace() for p in b.parts) for b in blocks])


def in_document(blocks: list[Block], document: str) -> np.ndarray | None:
    """Which blocks a page has from the document it shows; null if it holds less than half of the document.

    A block is from it if it is one of its lines, or a part of it of 20 characters or more.
    """
    lines, whole = {" ".join(line.split()) for line in document.split("\n")}, " ".join(document.split())
    texts = [block_text([p if isinstance(p, str) else " " for p in b.parts]) for b in blocks]
    found = np.array([bool(t) and (t in lines or (len(t) >= 20 and t in whole)) for t in texts])
    held = sum(len(t) for t in {t for t, known in zip(texts, found, strict=True) if known})
    return found if whole and 2 * held >= len(whole) else None


def train(pages: list[tuple[str, str | None]]) -> BoostedTrees:
    """Trees fitted on pages given with the document that they show, or else on the article that they mark."""
    tables, labels = [], []
    for html, document in pages or [("<article><p>text</p></article><nav>menu</nav>", None)]:
        blocks = read_blocks(html)
        x, use = features(blocks), filled(blocks)
        label = in_document(blocks, document) if document else None
        if label is None:
            if not x[:, MAIN].any():
                continue
            label = (x[:, MAIN] > 0) & (x[:, AROUND] == 0)
        tables.append(x[use])
        labels.append(label[use])
    if not tables:
        return train([])
    x, label = np.concatenate(tables), np.concatenate(labels)
    hidden, bare = x.copy(), x.copy()
    hidden[:, MAIN] = 0
    bare[:, [MAIN, AROUND]] = 0
    # Blocks around an article are rare within it, so some of its own serve as such.
    strange = x[label][::3].copy()
    strange[:, AROUND] = 1
    return fit(
        np.concatenate([x, hidden, bare, strange]),
        np.concatenate([label, label, label, np.zeros(len(strange))]).astype(float),
    )


def decode(blocks: list[Block], odds: np.ndarray) -> np.ndarray:
    """The best choice of blocks in which no block is taken up again below one that was left out.

    A block is before the main text, in it, or cut out of it. Below a block before it may come blocks
    before or in it; below one in it, blocks in it or cut out; below a cut one only cut ones.
    """
    n = len(blocks)
    best = np.stack([-odds, odds, -odds], axis=1)
    for i in range(n - 1, 0, -1):
        before, inside, cut = best[i]
        up = blocks[i].parent
        best[up, 0] += max(before, inside)
        best[up, 1] += max(inside, cut)
        best[up, 2] += cut
    state = np.zeros(n, np.int64)
    state[0] = best[0, 1] > best[0, 0]
    for i in range(1, n):
        above = state[blocks[i].parent]
        state[i] = 2 if above == 2 else above + (best[i, above + 1] > best[i, above])
    return state == 1


def chosen_text(blocks: list[Block], chosen: np.ndarray) -> str:
    """Text of the chosen blocks in page order; a child block parts the text around it."""
    out: list[str] = []
    stack = [iter(blocks[0].parts)]
    owner, run = [0], []
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            if chosen[owner[-1]]:
                run.append(part)
            continue
        if run:
            out.append(block_text(run))
            run = []
        if part is None:
            stack.pop()
            owner.pop()
        else:
            stack.append(iter(blocks[part].parts))
            owner.append(part)
    return " ".join(x for x in out if x)


def _extract(model: BoostedTrees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                pages = [read_blocks(html or "") for html in rows.column("html").to_pylist()]
                odds = model.log_odds(np.concatenate([features(p) for p in pages]))
                odds *= np.concatenate([filled(p) for p in pages])
                texts, done = [], 0
                for blocks in pages:
                    own = odds[done : done + len(blocks)]
                    done += len(blocks)
                    texts.append(chosen_text(blocks, decode(blocks, own)))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("page_id"),
                        rows.column("url"),
                        pa.array(texts, pa.string()),
                        pa.array([len(t) for t in texts], pa.int64()),
                    ],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return run


def training_pages(rows: DataFrame, documents: DataFrame | None) -> list[tuple[str, str | None]]:
    """At most ``TRAINING_PAGES`` pages (html, document shown or null), picked by hash among the usable ones."""
    number = document_shown(F.col("url").cast("string")) if documents is not None else F.lit(None).cast("long")
    usable = rows.select("html", number.alias("doc_id")).filter(
        (F.length("html") <= TRAINING_CHARS) & (F.col("doc_id").isNotNull() | F.col("html").rlike("(?i)<(article|main)\\b"))
    )
    # About twice the pages needed pass, so that the tasks together send few to the driver.
    one_in = max(1, usable.count() // (2 * TRAINING_PAGES))
    picked = usable.filter(F.pmod(F.xxhash64("html"), F.lit(one_in)) == 0)
    sample = picked.orderBy(F.xxhash64("html", F.lit(1)), "html", "doc_id").limit(TRAINING_PAGES).collect()
    shown = {r.doc_id for r in sample} - {None}
    if not shown:
        return [(r.html, None) for r in sample]
    known = documents.filter(F.col("doc_id").isin(sorted(shown)) & (F.length("text") <= TRAINING_CHARS))
    texts = dict(known.groupBy("doc_id").agg(F.min("text")).collect())
    return [(r.html, texts.get(r.doc_id)) for r in sample]


def main_texts(
    pages: DataFrame,
    documents: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """(page_id, url, text, n_chars): the article of each page.

    The trees are fitted on at most ``TRAINING_PAGES`` pages of up to ``TRAINING_CHARS`` characters; they
    judge every page. ``documents`` (doc_id, text) are known articles of pages whose urls end in their
    ids; without them, the trees learn from pages that mark their article. A null or empty page has
    an empty text. Repeated rows each get a row; an empty table gives no rows.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").cast("string").alias("html")
    )
    model = train(training_pages(rows, documents))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(
        _extract(model), f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )
