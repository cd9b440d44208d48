"""Scores of long texts, and fits that long texts take part in."""

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm.common import held_out, labelled_sample
from aerolake.llm.line_quality import judge_quality, train_line_model
from aerolake.llm.toxicity import any_toxic, score_toxicity, train_toxicity
from tests.conftest import data_dir


def test_length_does_not_make_a_text_toxic(spark):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(documents, labels)
    held = documents.join(labels, "doc_id").where(held_out(F.col("doc_id")) & F.col("text").isNotNull()).select("text", "toxic")
    texts = [(r.text, r.toxic) for r in held.orderBy("doc_id").collect()]
    clean = [t for t, toxic in texts if toxic == 0]
    # A clear insult, made up for the test from the words that the model holds against a text.
    worst = sorted((w for w in model.weights if not w.endswith("-")), key=model.weights.get)[-8:]
    rows = []
    for size in (100_000, 1_000_000):
        for k in range(4):
            text, at = "", k * 150
            while len(text) < size:
                text, at = text + "\n" + clean[at % len(clean)], at + 1
            rows += [(size, False, text), (size, True, f"{text[:size // 2]}. You {' '.join(worst)}! {text[size // 2:]}")]
    got = score_toxicity(spark.createDataFrame(rows, "size int, insulted boolean, text string").repartition(4), model).collect()
    assert all((r.toxicity.score >= 0.5) == r.insulted for r in got), [(r.size, r.insulted, r.toxicity.score) for r in got]
    assert all(worst[0] in r.text[r.toxicity.worst_start:r.toxicity.worst_end] for r in got if r.insulted)


def test_chances_below_the_floor_do_not_add_up():
    logits = lambda *chances: np.log(np.array(chances) / (1 - np.array(chances)))
    assert abs(any_toxic(logits(*[0.05] * 900)) - 0.05) < 1e-12 and any_toxic(logits(*[0.2] * 100, *[0.001] * 10**5)) < 0.5
    assert abs(any_toxic(logits(0.5, 0.5, 0.01)) - 0.75) < 1e-12


def test_samples_are_bounded_by_size_and_keep_long_texts(spark):
    documents = spark.createDataFrame([(i, "x" * (900_000 if i % 10 == 0 else 10)) for i in range(100)] + [(200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(200, 1), (None, 1), (5, None)], "doc_id long, quality int")
    drawn = [len(r.text) for r in labelled_sample(documents, labels, "quality", 1000, max_total=2_000_000).collect()]
    assert sum(drawn) <= 2_000_000 and drawn.count(900_000) == 2 and drawn.count(10) > 60
    assert labelled_sample(documents, labels, "quality", 7).count() == 7


def test_lines_after_the_fortieth_are_learnt_from(spark):
    """Only late lines tell good documents from bad ones here."""
    head = [f"the same plain words open line number {i} of every text here." for i in range(60)]
    bad = ["Home | Login | Menu >> 3 $$ ##"] * 80
    good = [f"but this text goes on to tell a story of its own in sentence {i}." for i in range(80)]
    rows = [(i, "\n".join(head + (good if i % 2 else bad))) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_line_model(documents, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"))
    shares = {r.doc_id % 2: r.quality.content_share for r in judge_quality(documents, model).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.8
