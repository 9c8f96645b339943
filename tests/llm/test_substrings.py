import random
import re

from tickflow.llm import substrings
from tickflow.llm.substrings import removed_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, size):
    """Compare every window with every earlier document."""
    words = {d: WORD.findall(t or "") for d, t in rows}
    runs = {d: [tuple(w[i : i + size]) for i in range(len(w) - size + 1)] for d, w in words.items()}
    first = {}
    for d in sorted(runs):
        for run in runs[d]:
            first.setdefault(run, d)
    out = {}
    for d, w in words.items():
        gone = {i + k for i, run in enumerate(runs[d]) if first[run] < d for k in range(size)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def made_up_rows():
    """Texts made up for the test: random words with shared passages, odd white space and repeats."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcé漢\xa0", k=pick.randint(1, 4)))
    shared = [" ".join(word() for _ in range(pick.randint(5, 40))) for _ in range(6)]
    rows = [(-5, None), (3, ""), (4, " \n\t"), (5, "one two"), (6, shared[0]), (7, shared[0])]
    for i in range(10, 150):
        parts = [pick.choice(shared) if pick.random() < 0.4 else " ".join(word() for _ in range(12)) for _ in range(pick.randint(0, 8))]
        rows.append((i * 7919 % 1009 + 100, pick.choice([" ", "\n", " \x0b "]).join(parts)))
    return rows + [(5000, "same again " * 30), (5001, "same again " * 3000)]


def test_equals_comparison_with_every_earlier_document(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, chunk string, kept int")
    for window, chunk_bytes, range_windows in ((13, 1 << 20, 2_000_000), (5, 4096, 700)):
        monkeypatch.setattr(substrings, "CHUNK_BYTES", chunk_bytes)
        monkeypatch.setattr(substrings, "RANGE_WINDOWS", range_windows)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in removed_words(docs, window).collect()}
        assert got == by_hand(rows, window)


def test_empty_table(spark):
    assert removed_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
