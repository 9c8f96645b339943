import random
import re

from tickflow.llm.linking import components
from tickflow.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, size):
    """Compare every pair and follow the links."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(lower))
        runs = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[doc_id] = runs
    root = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d], root[d] == d) for d in ids}


def made_up_rows():
    """Texts made up for the test: copies, chains of ever further edits, short and blank texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeéÄ漢", k=pick.randint(1, 5)))
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "three")]
    next_id = iter(pick.sample(range(800), 400))
    for _ in range(12):
        words = [word() for _ in range(pick.randint(20, 200))]
        for _ in range(pick.randint(1, 25)):
            rows.append((next(next_id), pick.choice([" ", "\t", "  "]).join(words)))
            if pick.random() < 0.7:
                words = list(words)
                for _ in range(pick.randint(1, 3)):
                    words[pick.randrange(len(words))] = word()
    base = [word() for _ in range(120)]
    for doc_id in pick.sample(range(1000, 2000), 80):  # loose copies of one text, many of them just too far from all others
        words = list(base)
        for _ in range(pick.randint(1, 9)):
            words[pick.randrange(len(words))] = word()
        rows.append((doc_id, " ".join(words)))
    return rows


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, component long, keys string")
    for size in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size).collect()}
        assert got == by_hand(rows, size)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(2, 2), (2, 2), (7, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    ids = random.Random(1).sample(range(1000), 200)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {(r.id, r.component) for r in components(edges).collect()} == {(i, min(ids)) for i in ids}
