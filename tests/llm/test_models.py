"""Trained models: held-out accuracy on rows made up by the tests, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.llm import html_text, language, quality
from tickforge.llm.html_blocks import leaf_blocks
from tickforge.llm.labelled_pages import labelled_pages

SYLLABLES = {"xx": "ka lo mi ter un sha vor".split(), "yy": "ñe bru ço pli zé arg oth".split()}


def _prose(rng, lang="xx", words=120):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) + rng.choice(["", "", ".", ","]) for _ in range(words))


def _junk(rng):
    return rng.choice([lambda: _prose(rng).upper().replace(" ", "!! "), lambda: _prose(rng).replace(" ", "%%% "), lambda: _prose(rng).replace(" ", " | ")])()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(k, _junk(rng) if k % 3 == 0 else _prose(rng), int(k % 3 > 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(None, 1), (1, None)], "doc_id long, quality int")
    return docs, labels


def test_quality_of_held_out_documents_and_odd_ones(spark, labelled):
    docs, labels = labelled
    network = quality.train(docs, labels)
    scored = docs.join(labels, "doc_id").where("quality is not null").where(quality.fold("doc_id", 4) == 2).select("quality", quality.quality_score(network).alias("score")).collect()
    assert np.mean([(r.score >= quality.ACCEPT) == r.quality for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x",), (_prose(random.Random(2), words=30_000),)], "text string")
    scores = [r[0] for r in odd.select(quality.quality_score(network)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert quality.keep_good(docs.limit(0), network).columns == docs.columns
    assert 0 <= quality.train(docs.limit(0), labels.limit(0)).scores(["text"])[0] <= 1


def test_chunks_cover_every_byte():
    for size in (0, 1, 511, 512, 513, 960, 961, 5000):
        chunks = quality.chunk_matrix("a" * size)
        assert len(chunks) == max(1, -(-(size - 512) // 448) + 1) and (chunks[-1] == ord("a")).sum() == size - (len(chunks) - 1) * 448


def test_language_of_held_out_and_odd_documents(spark):
    rng = random.Random(4)
    rows = [(k, _prose(rng, lang), lang) for k in range(120) for lang in ("xx", "yy")] + [(None, None, "xx"), (1, "text", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"size": F.lit("other"), "n": F.lit(0)}))
    fresh = [(_prose(rng, lang), lang) for _ in range(50) for lang in ("xx", "yy")] + [(None, "und"), ("", "und"), ("12 !? 3", "und")]
    found = spark.createDataFrame(fresh, "text string, lang string").select("lang", language.identify(model).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found]) > 0.97 and all(0 <= r.f.score <= 1 for r in found)
    assert [r.f.lang for r in found[-3:]] == ["und"] * 3
    far = spark.createDataFrame([("漢字",)], "text string").select(language.identify(model, reject_below=0.5).alias("f")).first()
    assert far.f.lang == "und"
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert spark.createDataFrame([("text",)], "text string").select(language.identify(empty).alias("f")).first().f.lang == "und"


def test_main_text_of_unseen_pages():
    field = html_text.train(labelled_pages(300))
    wrong = total = 0
    for html, main in labelled_pages(100, seed=5):
        blocks = leaf_blocks(html)
        total += len(blocks)
        wrong += sum((b.text in main) != keep for b, keep in zip(blocks, field.decode(blocks)))
    assert wrong / total < 0.02


def test_blocks_of_broken_html():
    read = lambda html: [b.text for b in leaf_blocks(html)]
    assert read(None) == read("") == read("<script>var t = '<p>no</p>';</script><!-- no -->") == []
    assert read("<p>a &amp; b&nbsp; c<br>d<p>e<ul><li>f<li>g") == ["a & b c d", "e", "f", "g"]
    assert read("plain <b>bold</b> text") == ["plain bold text"]
    assert read("<p>cut <a hre") == ["cut"]
    assert len(read("<div>" * 500 + "deep" + "<p>x</p>" * 2000)) == 2001


def test_a_head_ends_where_the_page_begins():
    read = lambda html: [b.text for b in leaf_blocks(html)]
    for start in ("<head><title>T</title>", "<html><head><meta charset=utf-8><title>T</title><script>x</script>", "<head><title>T</title></head><body>"):
        assert read(f"{start}<p>One <b>two</b><p>Three") == ["One two", "Three"]
        assert read(f"{start}Bare text<div>more</div>") == ["Bare text", "more"]
    assert read("<head><title>T</title><style>p {}</style> <link rel=x></head>") == []
