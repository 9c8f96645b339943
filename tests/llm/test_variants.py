import random
import re
from collections import Counter

from tickflow.llm.edits import edit_distance
from tickflow.llm.variants import UPPER, LOWER, count_words, group_variants, near_words, word_runs


def by_hand(counts):
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) <= 1 and edit_distance(v, w) == 1] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def found(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_equals_comparing_all_words(spark):
    # Words made up for the test: few letters, so that many are one edit apart, and chains of forms.
    pick = random.Random(5)
    words = {"".join(pick.choices("abÿ", k=pick.choice([5, 5, 6, 7, 8]))): pick.choice([3, 3, 6, 7, 12, 30, 99]) for _ in range(500)}
    words |= {"abcdefgh"[:i] + "x" * (i < 8) + "abcdefgh"[i + 1 :]: 3 for i in range(9)} | {"a" * 300: 3, "a" * 301: 6, "a" * 303: 9}
    words |= {"chain": 3, "chains": 6, "chainsa": 12, "chainsab": 24, "chainsabc": 48, "chainsabcd": 96}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert found(group_variants(table)) == by_hand(words)
    # Blocks of a few words give the same neighbours.
    near = {r.word: (r.n_near, r.best.form) for r in near_words(table, block_words=7, task_words=200).collect()}
    assert near == {r.word: (r.n_near, r.best.form) for r in near_words(table).collect()}


def test_words_of_documents(spark):
    rows = [(1, "Straße, straße STRAßE! Éa x2y × 漢字 naïve"), (2, None), (None, "naïve naïve"), (3, ""), (4, "word " * 40_000), (4, "word")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, word string, n long")
    runs = Counter((d, w.translate(str.maketrans(UPPER, LOWER))) for d, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter((r.doc_id, r.word) for r in word_runs(docs).collect()) == runs
    # The runs of the long text have four letters only.
    assert {(r.word, r.n) for r in count_words(word_runs(docs)).collect()} == {("straße", 3), ("naïve", 3)}
    assert group_variants(count_words(word_runs(docs.limit(0)))).count() == 0
