"""A Merkle manifest: one root digest for a set of documents, and for each document the proof that it belongs.

The documents of a source, in id order, are the leaves of the source's tree; the sources' roots, in name order,
are those of the tree above. A node is the digest of up to ``fanout`` consecutive nodes below it.

Leaves lie in aligned blocks. Each block hashes its own subtree, then the blocks meet in rounds as in a butterfly
network: a block gets the roots of its sibling subtrees from one block of each, and every block of a subtree hashes
the common ancestor for itself. After the last round each block holds the rest of its leaves' proofs, so nothing
has to be sent down again. A large source is many blocks, and no task holds more than a few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import frozen

FANOUT = 3
#: Levels of the tree that one block hashes by itself: ``fanout ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PROOF = "cast(array() as array<struct<left: string, right: string>>)"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each value with its length in UTF-8 bytes before it, ``-`` for null, so no two rows look alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: at each level it is hashed between its siblings."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _number_leaves(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's place in its tree and the tree's size, without gathering a tree: a sorted table, then running
    counts of its partitions."""
    order = ["tree", "place", "leaf"]
    ranked = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranked = frozen(ranked, "manifest-order").withColumn("part", F.shiftright("row", 33))
    runs = ranked.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("size"))
    return ranked.join(runs, ["tree", "part"]).withColumn("rank", F.col("row") - F.col("first") + F.col("before"))


def _parents(nodes: Column, fanout: int) -> Column:
    """The nodes one level up from an array of nodes."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, F.lit(fanout)), ""), 256))


def _siblings(nodes: Column, index: Column, fanout: int) -> Column:
    """What stands left and right of the node at ``index`` (from 0) among those with the same parent."""
    start = index - index % fanout
    return F.struct(
        F.array_join(F.slice(nodes, start + 1, index - start), "").alias("left"),
        F.array_join(F.slice(nodes, index + 2, start + fanout - 1 - index), "").alias("right"),
    )


def _hash_blocks(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per block: its leaves with the part of their proofs that lies inside it, and the block's root.

    A tree of one block is hashed until one node is left, the blocks of a larger one all up to the same level.
    """
    width = fanout**levels
    place = F.struct("rank", *[c for c in leaves.columns if c not in ("tree", "size", "rank", "row", "part", "first", "before")])
    blocks = leaves.groupBy("tree", "size", F.floor(F.col("rank") / width).alias("block")).agg(F.array_sort(F.collect_list(place)).alias("leaves"))
    blocks = blocks.withColumn("nodes0", F.col("leaves.leaf"))
    for k in range(levels):
        up = F.when(F.col("size") > fanout**k, _parents(F.col(f"nodes{k}"), fanout)).otherwise(F.col(f"nodes{k}"))
        blocks = blocks.withColumn(f"nodes{k + 1}", up)

    def proof(leaf: Column) -> Column:
        index = (leaf["rank"] % width).cast("int")
        steps = [F.when(F.col("size") > fanout**k, _siblings(F.col(f"nodes{k}"), F.floor(index / fanout**k).cast("int"), fanout)) for k in range(levels)]
        return F.filter(F.array(*steps), lambda step: step.isNotNull())

    proven = F.transform("leaves", lambda leaf: F.struct(leaf.alias("leaf"), proof(leaf).alias("proof")))
    return blocks.select("tree", "block", F.ceil(F.col("size") / width).alias("blocks"), proven.alias("leaves"), F.get(f"nodes{levels}", F.lit(0)).alias("root"))


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Swaps subtree roots among the blocks of each tree, round by round, until all hold the tree's root.

    Returns (tree, block, root, proof), the proof from the block's root upwards. In a round, subtrees of ``span`` blocks
    meet. A block sends its subtree's root to the block at its own place in each sibling subtree; a last subtree
    with fewer blocks serves several places each.
    """
    state = blocks.select("tree", "block", "blocks", "root", F.expr(_NO_PROOF).alias("proof"))
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        own = f"cast(floor(block / {span}) as bigint)"
        filled = f"least({span}, blocks - {own} * {span})"
        last = f"cast(ceil(blocks / {span}) as bigint) - 1"
        start, end = f"s * {span} + block % {span}", f"least((s + 1) * {span}, blocks) - 1"
        peers = f"""flatten(transform(sequence({own} - {own} % {fanout}, least({own} - {own} % {fanout} + {fanout - 1}, {last})),
                    s -> if({start} <= {end}, sequence({start}, {end}, {filled}), cast(array() as array<bigint>))))"""
        sent = state.select("tree", F.explode(F.expr(peers)).alias("peer"), F.expr(own).alias("subtree"), "root",
                            F.expr("struct(block, blocks, proof)").alias("state"))
        kept = F.first(F.when(F.col("peer") == F.col("state.block"), F.struct("subtree", "state", "root")), ignorenulls=True)
        met = sent.groupBy("tree", F.col("peer").alias("block")).agg(kept.alias("own"), F.array_sort(F.collect_list(F.struct("subtree", "root"))).alias("run"))
        roots, index = F.col("run.root"), (F.col("own.subtree") % fanout).cast("int")
        done = F.col("own.state.blocks") <= span
        state = met.select(
            "tree", "block", F.col("own.state.blocks").alias("blocks"),
            F.when(done, F.col("own.root")).otherwise(F.sha2(F.array_join(roots, ""), 256)).alias("root"),
            F.when(done, F.col("own.state.proof")).otherwise(F.concat("own.state.proof", F.array(_siblings(roots, index, fanout)))).alias("proof"),
        )
        span *= fanout
    return frozen(state.select("tree", "block", "root", "proof"), "manifest-proofs")


def manifest(rows: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all rows of (source, doc_id, leaf): adds ``subroot``, ``root`` and ``proof``, and keeps other columns.

    ``leaf`` is a row's digest as hex text. ``proof`` lists, from the leaf to the root, the digests left and right of the
    node on the way; :func:`fold` leads from the leaf to the root through it. Rows without a source form a tree of their own,
    which comes first, and rows without an id come first in their tree. Rows with equal ids are ordered by digest, and
    a repeated row is one more leaf. An empty table has no root and gives no rows.
    """
    # The sign before a name keeps the order of names and sets the missing one apart from the empty one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    others = [c for c in rows.columns if c != "leaf"]
    leaves = frozen(rows.select(tree.alias("tree"), F.col("doc_id").alias("place"), "leaf", F.struct(*others).alias("kept")), "manifest-leaves")
    blocks = frozen(_hash_blocks(_number_leaves(leaves), fanout, block_levels), "manifest-blocks")
    inner = _exchange(blocks, fanout)

    subroots = inner.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("leaf"))
    groups = frozen(_hash_blocks(_number_leaves(subroots), fanout, block_levels), "manifest-blocks")
    above = groups.withColumn("leaf", F.explode("leaves")).drop("leaves", "root").join(_exchange(groups, fanout), ["tree", "block"])
    above = above.select(F.col("leaf.leaf.place").alias("tree"), F.concat("leaf.proof", "proof").alias("above"), F.col("root").alias("top"))

    ends = inner.join(above, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("rest"))
    proven = blocks.drop("root").join(ends, ["tree", "block"]).withColumn("row", F.explode("leaves"))
    return proven.select("row.leaf.kept.*", "row.leaf.leaf", "subroot", "root", F.concat("row.proof", "rest").alias("proof"))


def check_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Proves each document and checks the text ``received`` in its place against the manifest.

    Returns doc_id, leaf, subroot, root, the digest of its proof, the root that the received text leads to and whether
    this is the manifest's. A null text counts as null, not as empty.
    """
    stated = [F.col(c) for c in FIELDS]
    rows = docs.select("source", "doc_id", row_digest(*stated).alias("leaf"), row_digest(*stated[:-1], received).alias("received"))
    proof = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    checked = manifest(rows).select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("received"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
