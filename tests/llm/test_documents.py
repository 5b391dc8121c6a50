"""Sharding, mixing, preference rows, page text and edit fingerprints."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.edit_embedding import fingerprints, likeness, near_copies
from quarry.llm.mixing import mix_documents, rake, with_topics
from quarry.llm.pages import extract_pages, main_text
from quarry.llm.preferences import preference_rows
from quarry.llm.sharding import kd_tree_shards


def test_shards_are_equal_and_slots_gapless(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('é', int(id % 37))").alias("text"),
        F.expr("if(id % 3 = 0, null, id % 5)").alias("shard"), F.expr("string(id % 7)").alias("source"))
    docs = docs.union(spark.sql("select null, null, null, null")).repartition(5)
    rows = kd_tree_shards(docs, ["source", "shard"], shards=4).collect()
    assert len(rows) == 2001
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 3 * 75
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert kd_tree_shards(docs.limit(0), ["source"], shards=4).count() == 0


def test_raking_meets_all_shares():
    tokens = np.array([900.0, 300.0, 500.0, 300.0])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    kept = rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.6, 0.4])], 1000)
    assert np.bincount(codes[0], kept) == pytest.approx([500, 500], rel=1e-3)
    assert np.bincount(codes[1], kept) == pytest.approx([600, 400], rel=1e-3)
    assert (kept <= tokens).all()


def test_sampled_tokens_follow_the_targets(spark):
    docs = spark.range(6000).select("id", F.expr("if(id % 3 = 0, 'small', 'large')").alias("source"),
                                    F.lit("five words are in here").alias("text"), F.lit(1).alias("cell"))
    mixed = mix_documents(docs, {"source": {"small": 0.5, "large": 0.5}}, 0.5)
    kept = dict(map(tuple, mixed.where("chosen").groupBy("row.source").agg(F.sum("n_tokens")).collect()))
    assert kept["small"] / sum(kept.values()) == pytest.approx(0.5, abs=0.04)
    assert mixed.count() == 6000


def test_topics_follow_the_words_of_a_text(spark):
    # Texts of one length and form, about two subjects that are made up for the test.
    boats = F.expr("array_join(transform(sequence(1, 30), i -> concat('boat', hash(id, i) & 15)), ' ')")
    bread = F.expr("array_join(transform(sequence(1, 30), i -> concat('loaf', hash(id, i) & 15)), ' ')")
    docs = spark.range(200).select("id", F.when(F.col("id") % 2 == 0, boats).otherwise(bread).alias("text"))
    rows = with_topics(docs.union(spark.sql("select -1, null union all select -2, ' '")), topics=2).collect()
    even, odd = ({r.topic for r in rows if r.id >= 0 and r.id % 2 == side} for side in (0, 1))
    assert len(rows) == 202 and len(even) == len(odd) == 1 and even != odd
    assert {(r.topic, r.n_words) for r in rows if r.id < 0} == {(None, 0)}
    assert {r.n_words for r in rows if r.id >= 0} == {30}
    assert with_topics(docs.limit(0)).count() == 0


def test_preference_rows(spark):
    # Conversations are made up for the test.
    schema = "conv_id long, turn long, role string, text string, prompt int"
    good = [(1, 0, "user", "Hi <|end|>", 0), (1, 1, "assistant", "Hello!", 0), (1, 1, "assistant", "Hello!", 0), (2, 0, None, None, 0)]
    bad = [(1, 0, "user", "Hi <|end|>", 0), (1, 1, "assistant", "Go away", 0)]
    rows = {r.conv_id: r for r in preference_rows(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert rows[1].prompt == "<|user|>\nHi < |end|><|end|>\n" and rows[1].shared_turns == 1
    assert [tuple(p) for p in rows[1].chosen] == [("<|assistant|>\n", False), ("Hello!<|end|>\n", True)]
    assert [tuple(p) for p in rows[1].rejected] == [("<|assistant|>\n", False), ("Go away<|end|>\n", True)]
    assert rows[2].shared_turns == 0 and rows[2].rejected == []


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site and you must accept.</div>
<article><header><h1>Big &amp; small</h1></header><p>This is the first part of the story,<br>and it is told by all.
<p>Short one.<form><input>Your name</form><ul class="related-links"><li><a href=x>More</a></ul>
<p>This is the end of it, as it was told to us by the people who were there.</p>
<section id="comments"><p>I have read this and it is the best of all.</p></section></article>
<footer>&copy; Site</footer>"""


def test_main_text(spark):
    assert main_text(PAGE).split("\n") == [
        "Big & small", "This is the first part of the story, and it is told by all.", "Short one.",
        "This is the end of it, as it was told to us by the people who were there."]
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "<p", "x")], "page_id long, html string, text string")
    texts = {r["row"]["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert texts[1] == main_text(PAGE) and texts[2] == ""


def test_text_within_an_article_stays():
    page = """<body><nav><a href=/>Home</a></nav><article><p class="market-share">Shares rose.</p>
<p class="alert">Mind the gap.</p><p><a href=x>The whole paragraph is a link to the source of the story</a></p>
<div class="share-buttons">Tweet</div><p class="ad">Buy now!</p><div class="market-share">Half of it.</div></article>"""
    assert main_text(page).split("\n") == ["Shares rose.", "Mind the gap.", "The whole paragraph is a link to the source of the story", "Half of it."]


def test_page_in_an_unlisted_language():
    story = "Вчера вечером жители города собрались на площади, чтобы обсудить планы строительства новой школы и парка."
    page = f"<body><ul><li><a href=/>Главная страница</a></li></ul><div><h1>Новости</h1><p>{story}</p><p>{story[:60]}</p></div><footer>©</footer>"
    assert main_text(page).split("\n")[-2:] == [story, story[:60]]


def test_likeness_of_short_texts(spark):
    draw = np.random.default_rng(4)
    texts = [("".join(draw.choice(list("etaoinshrdlu "), n)), "".join(draw.choice(list("etaoinshrdlu "), n))) for n in (10, 50, 100, 300) for _ in range(10)]
    marks = [(*fingerprints([a, b]), a == b) for a, b in [*texts, ("", ""), ("a", "a"), ("", "a")]]
    found = spark.createDataFrame(marks, "a string, b string, same boolean").select("same", likeness(F.col("a"), F.col("b")).alias("like")).collect()
    assert all(r.like == 1 if r.same else r.like < 0.3 for r in found)


def test_edit_fingerprints(spark):
    draw = np.random.default_rng(3)
    one, other = ("".join(draw.choice(list("etaoin shrdlu"), 3000)) for _ in range(2))
    edited = one[:700] + "some more" + one[700:2000] + one[2020:]
    marks = fingerprints([one, edited, other, "", one])

    def same(a, b):
        return sum(a[i:i + 2] == b[i:i + 2] for i in range(0, len(a), 2)) / (len(a) / 2)

    assert marks[0] == marks[4] and same(marks[0], marks[1]) > 0.6 and same(marks[0], marks[2]) < 0.1
    docs = spark.createDataFrame([(1, one), (2, edited), (3, other), (4, None), (None, one)], "doc_id long, text string")
    assert [(r.doc_id, r.copy_of) for r in near_copies(docs).collect()] == [(2, 1)]
