import hashlib

from pyspark.sql import functions as F

from tickflow.llm.merkle import check_documents, fold, manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def by_hand(leaves, fanout):
    """Root of a list of digests and each one's (left, right) siblings from the bottom up."""
    proofs, nodes, spots = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for i, s in enumerate(spots):
            start = s - s % fanout
            proofs[i].append(("".join(nodes[start:s]), "".join(nodes[s + 1 : start + fanout])))
            spots[i] = s // fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    trees = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(source, []).append((doc_id, leaf))
    inner = [by_hand([x[1] for x in t], fanout) for t in trees.values()]
    root, outer = by_hand([x[0] for x in inner], fanout)
    return sorted(
        (str(s), str(d), leaf, sub, root, p + top)
        for (s, t), (sub, proofs), top in zip(trees.items(), inner, outer) for (d, leaf), p in zip(t, proofs)
    )


def test_equals_a_tree_built_by_hand(spark):
    sizes = {None: 4, "": 1, "a": 2, "b": 3, "hot": 700, "é": 28, "z": 82, "\U0001f600": 10}
    rows = [(s, i * 37 % 1009 - 5, h(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += [("b", None, h("no id")), ("a", 32, h("a", "1")), ("a", 32, h("again"))]
    for fanout, levels in ((3, 2), (3, 6), (2, 1)):
        table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(7)
        got = manifest(table.withColumn("tree", F.lit(1)).withColumn("block", F.lit("x")), fanout, levels)
        assert got.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
        assert {r.tree for r in got.select("tree").distinct().collect()} == {1}
        found = sorted((str(r.source), str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got.collect())
        assert found == expected(rows, fanout)


def test_damaged_documents_are_found(spark):
    rows = [(1, "one\ntwo", "en", "a", 7), (2, "", None, None, None), (3, None, "en", "a", 0), (3, None, "en", "a", 0), (4, "long\n" * 50_000, "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in check_documents(docs, F.translate("text", "\n", "")).collect()}
    assert got[1].leaf == h("1:1", "1:a", "2:en", "1:7", "7:one\ntwo")
    assert got[2].leaf == h("1:2", "-", "-", "-", "0:")
    assert {d: r.verified for d, r in got.items()} == {1: False, 2: True, 3: True, 4: False}
    assert check_documents(docs, F.col("text")).where("not verified").count() == 0
    alone = check_documents(docs.where("doc_id = 2"), F.col("text")).first()
    assert (alone.leaf, alone.proof_sha256) == (alone.root, h(""))
    assert check_documents(docs.limit(0), F.col("text")).count() == 0
