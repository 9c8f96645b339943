import random

from pyspark.sql import functions as F

from tickflow.llm.quality import fit_quality, held_out, score_texts


def test_learns_from_good_examples_and_unlabelled_text(spark):
    # Texts made up for the test: plain sentences, and shouted or symbol-ridden ones, which are never labelled bad.
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(pick.randint(1, 9)))
    bad = lambda: pick.choice([good().upper() + "!!", good().replace(" ", "$$$ "), (word() + " ") * 30])
    rows = [(i, good() if i % 4 else bad(), "x") for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, "x"), (5001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 if i % 4 else 0) for i in range(0, 1200, 3)] + [(9999, 1), (2, None)], "doc_id long, quality int")
    scored = score_texts(docs, fit_quality(docs, labels)).select("doc_id", "score", held_out().alias("held")).collect()
    assert len(scored) == 1202 and all(0 <= r.score <= 1 for r in scored)
    judged = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored if r.held and r.doc_id < 1200]
    assert sum(judged) / len(judged) > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_texts(docs, fit_quality(docs, labels)).collect()] == [0.5, 0.5]
    assert score_texts(docs.limit(0), fit_quality(docs.limit(0), labels)).where(F.col("score") > 0).count() == 0
