"""Main text of made-up pages, held-out accuracy, and the rules of decoding."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from peakline.llm.boosting import fit
from peakline.llm.dom import read_blocks
from peakline.llm.main_text import decode, in_document, main_texts


def made_up_page(rng: random.Random, mark: bool = True) -> tuple[str, str]:
    """An invented page and its article's text."""
    words = lambda n: " ".join(rng.choice("lorem ipsum dolor sit amet tempor magna".split()) for _ in range(n))
    title, parts = words(5), [words(rng.randint(20, 90)) for _ in range(rng.randint(2, 9))]
    links = "".join(f'<li><a href="/{i}">{words(1)}</a></li>' for i in range(6))
    noise = rng.choice(['<div class="comments"><p>%s</p></div>', "<aside>%s</aside>", '<form id=f>%s<input></form>', "%.0s"])
    article = f"<h1>{title}</h1>" + "".join(f"<p><b>{p[:9]}</b>{p[9:]} &amp; x<br>" for p in parts) + noise % words(12)
    body = f"<article>{article}</article>" if mark else f"<div>{article}</div>"
    html = (
        f"<!DOCTYPE html><html><head><title>{words(4)}</title><script>if (a<b) '</p>'</script></head><body>"
        f'<nav><ul>{links}</ul></nav><!-- <p>no</p> --><div class="ad">{words(9)}</div>{body}<footer>&copy; {words(8)}</footer>'
    )
    return html, " ".join([title, *(f"{p} & x" for p in parts)])


def test_marked_and_unmarked_articles(spark):
    rng = random.Random(5)
    pages = [made_up_page(rng, mark=i % 10 > 0) for i in range(300)]
    rows = [(i, f"u{i}", html, "clash") for i, (html, _) in enumerate(pages)]
    rows += [(900, None, None, None), (901, "", "", ""), (902, "u", "<", ""), (902, "u", "<", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in main_texts(table).collect()}
    right = [got[i].text == text for i, (_, text) in enumerate(pages)]
    assert all(ok for i, ok in enumerate(right) if i % 10)
    assert np.mean(right[::10]) >= 0.8
    assert (got[900].text, got[900].n_chars, got[901].text) == ("", 0, "")
    assert main_texts(table.limit(0)).count() == 0


def test_names_that_only_hold_a_listed_word_stay(spark):
    body = '<article><p>Text.</p><p class="share-price">Up.</p><div class="share-buttons">Tell</div><p id=advert>Buy</p></article>'
    table = spark.createDataFrame([(1, "u", body)], "page_id long, url string, html string")
    assert main_texts(table).first().text == "Text. Up."


def test_known_documents_teach_pages_without_any_marks(spark):
    rng = random.Random(8)
    rows, documents, want = [], [], {}
    for i in range(500):
        html, text = made_up_page(rng)
        while "comments" in html or "<aside" in html or "<form" in html:  # nothing but its name tells these apart
            html, text = made_up_page(rng)
        if i >= 400:  # held out: no document, no article mark, no attributes
            html = re.sub("<(/?)article>", r"<\1div>", html).replace(' class="ad"', "")
            want[i] = text
        else:
            documents.append((i, text))
        rows.append((i, f"http://a.org/en/{i}.html", html))
    documents += [(1, "Another text."), (None, "x"), (2, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    known = spark.createDataFrame(documents, "doc_id long, text string")
    share = lambda table: np.mean([r.text == want[r.page_id] for r in table.filter("page_id >= 400").collect()])
    taught, untaught = share(main_texts(pages, known)), share(main_texts(pages.filter("page_id >= 400")))
    assert taught >= 0.9 > untaught


def test_a_page_that_shows_something_else_has_no_labels():
    blocks = read_blocks("<nav><p>Menu</p></nav><p>A line of the article that is long.</p><p>No</p>")
    assert in_document(blocks, "A line of the  article that is long.\nNo").tolist() == [False, False, False, True, True]
    assert in_document(blocks, "Menu\nAnd then a quite different and much longer text.") is None
    assert in_document(blocks, " ") is None


def test_broken_pages_are_read_in_one_go():
    # A page of a megabyte takes hours if each broken tag is searched to the end.
    started = time.monotonic()
    for piece in ("<p ", "<div>", "</b", "<p title='", '<a href="', "<!x", "<!-- ", "<div></span><i></em>", "<script "):
        assert read_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 30


def test_nothing_is_taken_up_again_below_a_left_out_block():
    blocks = read_blocks("<div>a<div>b<div>c<div>d</div></div></div></div>")
    odds = np.array([-5.0, 3.0, -4.0, 1.0, 1.0])
    assert decode(blocks, odds).tolist() == [False, True, False, False, False]


def test_trees_learn_a_rule_and_keep_it_on_new_rows():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    odds = fit(x[:2000], y[:2000]).log_odds(x[2000:])
    assert np.mean((odds > 0) == y[2000:]) > 0.97
