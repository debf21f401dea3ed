"""Page text on small pages, and the classifiers' accuracy on made-up labels and held-out documents."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import quality_classifier, toxicity
from starloom.llm.page_text import extract_text, main_text

LONG = "Plain prose that goes on for a while and then some more, so that the block is long enough to count."
LINKS = "<ul>" + "<li><a href=x>Elsewhere</a></li>" * 5 + "</ul>"


@pytest.mark.parametrize("page, expected", [
    (None, ""),
    ("", ""),
    ("<nav>Menu</nav><article><h1>Title</h1><p>A &amp; B<br>next</p><p>Short.</p></article><footer>x</footer>",
     "Title\nA & B\nnext\nShort."),
    (f"<div class='menu'><a href=x>Home</a></div><div><p>{LONG}</p><p>End.</p></div><div id=comments><p>{LONG}</p></div>",
     f"{LONG}\nEnd."),
    (f"<script>var a = '<p>no</p>'</script><style>p{{}}</style><!-- <p>no</p> --><p title='a > b'>{LONG}  <b>bold</b></p>",
     f"{LONG} bold"),
    ("<article><p>Text</p><div class=\"ad\">Buy</div><section class=comments><p>me too</p></section><p>More", "Text\nMore"),
    ("<ul>" + "<li><a href=x>A link to some other place</a></li>" * 20 + "</ul>", ""),
    # Short blocks apart from the long one by nested elements, an advert or a table of contents.
    (f"<div><div><h1>Title</h1></div></div><div><div><p>{LONG}</p></div></div><div><div><div><p>End.</p></div></div></div>",
     f"Title\n{LONG}\nEnd."),
    (f"<div><p>{LONG}</p><div class=ad><p>Buy</p><p>this</p><p>now</p></div><p>End.</p></div>", f"{LONG}\nEnd."),
    (f"<p>Our site</p><h1>Title</h1><nav><a href=x>Part</a></nav><p>{LONG}</p>" + LINKS + "<p>All rights reserved</p>",
     f"Title\n{LONG}"),
    (f"<p>{LONG}</p>{LINKS}<p>Short.</p>{LINKS}<p>{LONG}</p>", f"{LONG}\nShort.\n{LONG}"),
    # An article mark is a weight: comments do not set it, and a story outside it still counts.
    (f"<div><p>{LONG}</p><p>End.</p></div><article class='comment-body'><p>Me too</p></article>", f"{LONG}\nEnd."),
    ("<div>" + f"<p>{LONG}</p>" * 6 + "</div><article><p>Another story, in short.</p></article>",
     "\n".join([LONG] * 6 + ["Another story, in short."])),
    ("<p>Our slogan</p><article><p>A short note.</p><nav><a href=x>Part</a></nav><p>End.</p></article>", "A short note.\nEnd."),
    ("<article>" + f"<p>{LONG}</p>" * 6 + f"</article><p>{LONG}</p>", "\n".join([LONG] * 6)),
    ("<div class=menu>Home</div><div><h1>Title</h1></div><div><p>A short note.</p></div>", "Title\nA short note."),
    # Wrappers whose names only mention furniture, or that hold the article whatever their name.
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class=sidebar>Other</div></div>", LONG),
    (f"<div id=content class='with-sidebar'><p>{LONG}</p></div>", LONG),
    (f"<article class='post comments-open'><p>{LONG}</p><div class='comments-list'><p>me too</p></div></article>", LONG),
    (f"<main class='page no-sidebar'><p>{LONG}</p></main>", LONG),
    (f"<div class='menu-page'><p>{LONG}</p></div>", LONG),
    (f"<div class='sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='main-menu'><p>Home</p></div><p>{LONG}</p><div class='site-footer'><p>Our firm is great.</p></div>", LONG),
    # A short closing paragraph behind a menu belongs to the text, a legal line does not.
    (f"<p>{LONG}</p><nav><a href=x>Part</a></nav><p>That is all.</p>", f"{LONG}\nThat is all."),
    (f"<p>{LONG}</p>{LINKS}<p>That is all.</p>{LINKS}<p>Copyright by us.</p>", f"{LONG}\nThat is all."),
])
def test_main_text(page, expected):
    assert main_text(page or "") == expected


def test_unclosed_tags_take_linear_time():
    assert main_text("<a \"" * 100_000) is not None


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<main><p>Hi</p></main>", "old"), (2, None, None, None)],
                                  "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, "u", "Hi"), (2, None, "")]


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up documents: toxic ones hold two of some words, poor ones repeat a word over and over."""
    rng = np.random.default_rng(9)
    pool = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        own = list(rng.choice(pool, 60))
        toxic, poor = i % 4 == 0, i % 3 == 0
        if toxic:
            own[5], own[30] = rng.choice(["zonk", "zonkish", "zonker"], 2)
        if poor:
            own[10:50] = [own[10]] * 40
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic), int(not poor)))
    rows += [(600, None), (601, ""), (602, "word " * 100_000)]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, toxic int, good int"))


@pytest.mark.parametrize("module, column", [(toxicity, "toxic"), (quality_classifier, "good")])
def test_classifiers_learn_and_score_every_document(scored, module, column):
    documents, labels = scored
    model = module.fit(documents, labels.where("doc_id < 400").selectExpr("doc_id", f"{column} as label"))
    scores = {r.doc_id: r.score for r in module.score_documents(documents, model).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    truth = {r.doc_id: r[column] for r in labels.where("doc_id >= 400").collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t in truth.items()]) > 0.97


@pytest.mark.parametrize("module", [toxicity, quality_classifier])
def test_without_both_classes_scores_are_the_labels_share(scored, module):
    documents, labels = scored
    model = module.fit(documents, labels.where("toxic = 0").selectExpr("doc_id", "toxic as label"))
    assert all(r.score < 1e-6 for r in module.score_documents(documents, model).collect())
    assert module.score_documents(documents.where("false"), model).isEmpty()


def test_toxicity_learns_pairs_that_neither_word_gives_away(spark):
    """Made-up documents, toxic if they hold both of two words or neither."""
    rng = np.random.default_rng(21)
    pool = ["".join(rng.choice(list("abcdefgh"), 3)) for _ in range(200)]
    rows, labels = [], []
    for i in range(1600):
        first, second = rng.integers(0, 2, 2)
        rows.append((i, " ".join([*rng.choice(pool, 12), *["zonk"] * first, *["blip"] * second])))
        labels.append((i, int(first == second)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame(labels[:1200], "doc_id long, label int"))
    texts = pa.array([text for _, text in rows[1200:]])
    truth = np.array([label for _, label in labels[1200:]])
    accuracy = lambda m: np.mean((m.score(texts) >= 0.5) == truth)
    assert accuracy(model) > 0.95
    # Weights of single words get three in four of these right at best.
    assert accuracy(replace(model, vectors=np.zeros_like(model.vectors))) < 0.85


def test_logits_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = toxicity.FactorizationMachine(np.arange(30), 0.3, rng.normal(size=30), rng.normal(size=(30, 4)))
    documents = [rng.choice(30, size, replace=False) for size in (0, 1, 2, 9, 30)]
    owners = np.repeat(np.arange(5), [len(d) for d in documents])
    expected = [0.3 + sum(model.weights[i] for i in d) + sum(model.vectors[i] @ model.vectors[j] for i, j in combinations(d, 2))
                for d in documents]
    assert model.logits(owners, np.concatenate(documents).astype(int), 5) == pytest.approx(expected)
