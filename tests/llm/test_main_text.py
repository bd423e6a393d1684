"""Blocks of web pages, and the labeller's accuracy on pages it has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import main_text as m
from tillroll.llm.blocks import page_blocks


def texts(page):
    return [block.text for block in page_blocks(page)]


def test_blocks():
    page = ("<!DOCTYPE html><title>T</title><script>var a='</p><p>no'</script><STYLE>p{}</style><!-- <p>no</p> -->"
            "<div class='x'>a &lt;b&gt;\n\t c<p><b>d<br>e<p>f &copy &eacute;&#8364; <i>g</i>h</div>1 < 2")
    assert texts(page) == ["T", "a <b> c", "d e", "f © é€ gh", "1 < 2"]
    assert [b.path for b in page_blocks("<ul><li>a<li>b</ul><p id='k-l'>c")] == [("ul", "li"), ("ul", "li"), ("p", ".k", ".l")]


def test_icons_and_cards_do_not_hide_text():
    page = ("<p>a<svg-icon name='x'></svg-icon><p>b<template-card>c</template-card><p>d<svg width='1' title='>'/>e"
            "<svg/>f<svg viewBox='0'><path d='M0'/><text>no</text></svg>g<SCRIPT src='x'/>no</script>h")
    assert texts(page) == ["a", "b", "c", "defgh"]


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!--", "<script>x", "&am", "</p></p>", "<a href='>x"])
def test_broken_pages(page):
    assert all(texts(page))


@pytest.fixture(scope="module")
def labeller():
    return m.train_labeller(["some words to lay out pages with, and a few more"], pages=700)


def test_gradient():
    """One direction's slopes agree with small changes of its weights."""
    rng = np.random.default_rng(1)
    own = m.BlockLabeller()
    x, real = m.padded([rng.normal(size=(n, m.INPUTS)).astype(np.float32) for n in (3, 5)])
    given = rng.normal(size=(2, 5, m.HIDDEN)).astype(np.float32)
    _, steps = own._run(own.weights[0], x, real)
    slope = own._slopes(own.weights[0], x, steps, given)
    for at in [(0, 0), (5, 30), (m.INPUTS + 2, 50), (m.INPUTS + 3, 80)]:
        ends = []
        for change in (0.01, -0.01):
            w = own.weights[0].copy()
            w[at] += change
            ends.append(float((own._run(w, x, real)[0] * given * 1.0).sum()))
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(slope[at], rel=0.05, abs=0.02)


def test_accuracy_on_new_pages(labeller):
    rng = random.Random(123)
    right = total = 0
    for _ in range(150):
        page, labels = m.laid_out_page(rng, ["other", "words", "entirely"])
        found = list(page_blocks(page))
        if len(found) == len(labels):
            scores, _ = labeller.forward(*m.padded([m.block_inputs(found)]))
            right += int(((scores[0] >= 0.5) == np.array(labels)).sum())
            total += len(labels)
    assert right / total > 0.98


def test_pages_in_spark(spark, labeller):
    # A made-up page.
    page = ("<html><head><title>News</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<article><h1>Head &amp; line</h1><p>First  part.</p><p>Second\npart.</p></article>"
            "<footer>All rights reserved</footer></body></html>")
    rows = [(1, page), (1, page), (2, None), (3, ""), (4, "<article>" + f"<p>{'long text ' * 500}</p>" * 200 + "</article>")]
    got = spark.createDataFrame(rows, "page_id int, html string").select(
        "page_id", m.main_text(F.col("html"), labeller).alias("text")).collect()
    found = {r.page_id: r.text for r in got}
    assert len(got) == 5 and found[1] == "Head & line\nFirst part.\nSecond part."
    assert found[2] == found[3] == "" and found[4] == "\n".join(["long text " * 499 + "long text"] * 200)


LINES = ["Bridge agreed", "The council met on Tuesday to discuss the new bridge, and most members were for it.",
         "Work is due to begin in spring. Residents were told that the old crossing stays open until then."]


@pytest.mark.parametrize("opening,closing", [
    ("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>"), ('<div class="xq7">', "</div>"), ("<section>", "</section>")])
def test_articles_without_telling_tags(labeller, opening, closing):
    # Made-up pages.
    article = f"{opening}<h1>{LINES[0]}</h1><p>{LINES[1]}</p><p>{LINES[2]}</p><p>{LINES[1]}</p>{closing}"
    before = ["", "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>",
              "<div class='cookie-notice'>We use cookies.</div>"]
    after = ["", "<div class='comments'><h3>Comments</h3><p>I like this bridge.</p></div>", "<footer>All rights reserved</footer>"]
    pages = [f"<title>Bridge</title><body>{a}{article}{b}" for a in before for b in after]
    assert m.main_texts(pages, labeller) == ["\n".join([*LINES, LINES[1]])] * len(pages)


def test_all_words_of_a_block_count():
    one, other = ("<p>" + "word " * 50 + middle + " word" * 50 for middle in ("left", "right"))
    assert (m.block_inputs(list(page_blocks(one))) != m.block_inputs(list(page_blocks(other)))).any()


def test_training_on_words_that_look_like_tags():
    assert m.train_labeller(["&lt;p&gt; &lt;/div&gt; &amp;amp; &lt;!--"], pages=40)
