"""Connected groups of similar items, found without comparing every pair of a crowded group.

Items that share a key are candidates. Under each key, items outside the largest group found so far are compared
with one member of it, another one in each round, which joins nearly all of a large group of near copies in
linear work. When a round finds nothing more, whatever is still apart under a shared key is compared in full. So
no link between groups is lost, and only pairs whose ends are connected already are spared, or those that a bound
on each item's own figures rules out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import frozen


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (a, b), as (id, component).

    Each round points every neighbour of an id to the smallest id around it, first the larger neighbours, then
    the smaller ones, until nothing changes. Ids without an edge are not returned. Rounds grow with the
    logarithm of the longest chain; a much-linked id is only aggregated and joined, never gathered.
    """
    edges, before = frozen(edges.where("a <> b").select("a", "b").distinct(), "edges"), None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select("b", "low").where("b <> low").union(least)
        edges = frozen(small.toDF("a", "b").distinct(), "edges")
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state


def link(
    keyed: DataFrame,
    marks: DataFrame,
    distance: Callable[[Column, Column], Column],
    limit: float,
    confirm: Callable[[DataFrame], DataFrame],
    rounds: int = 6,
    profile: Callable[[DataFrame], DataFrame] | None = None,
    possible: Callable[[Column, Column], Column] = lambda a, b: F.lit(True),
    buckets: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Components of items that share a key, lie within ``limit`` by their marks and pass ``confirm``.

    ``keyed`` holds (key, id) and ``marks`` one (id, mark) per id. ``confirm`` takes distinct pairs (a, b) with
    a < b and returns those truly linked. After ``rounds`` rounds with single members, or once one finds nothing,
    the rest is compared in full. ``profile`` takes the ids that are left, as (id), and returns (id, profile) for
    those that may link with another of them; ``possible`` tells from two profiles whether their items may. Without
    ``profile``, marks are profiles.
    ``buckets`` takes a mark and gives an array of numbers, of which items that may link share one; it splits the keys of
    the full comparison.
    Returns (id, component) for linked ids only.
    """
    # Most shared keys have two ids, which the count brings along. Only the others are looked up again, in a list that
    # is stored first, so that Spark knows its size and sends it to the keys where it is small.
    used = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("id").alias("n")).where("low <> high")
    used = frozen(used, "used-keys")
    more = frozen(used.where("n > 2").select("key"), "crowded-keys")
    pairs = used.where("n = 2").select("key", F.explode(F.array("low", "high")).alias("id"))
    shared = frozen(pairs.union(keyed.select("key", "id").join(more, "key").distinct()), "shared-keys")

    def near(pairs: DataFrame) -> DataFrame:
        sides = [marks.select(F.col("id").alias(side), F.col("mark").alias(f"mark_{side}")) for side in "ab"]
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        return frozen(pairs.join(sides[0], "a").join(sides[1], "b").where(distance(F.col("mark_a"), F.col("mark_b")) <= limit).select("a", "b"), "pairs")

    groups, tested = None, None
    for turn in range(rounds):
        labelled = shared.withColumn("label", F.col("id"))
        if groups is not None:
            labelled = shared.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("label"))
        sizes = labelled.groupBy("key", "label").agg(F.count("id").alias("n"), F.min_by("id", F.xxhash64("id", "key", F.lit(turn))).alias("member"))
        home = sizes.groupBy("key").agg(F.max(F.struct("n", -F.col("label"), "label", "member")).alias("home"), F.count("label").alias("labels"))
        apart = frozen(labelled.join(home.where("labels > 1").select("key", "home.label", "home.member").toDF("key", "home", "member"), "key"), "apart")
        pairs = apart.where("label <> home").select(F.col("id").alias("x"), F.col("member").alias("y"))
        found = near(pairs)
        links = frozen(confirm(found if tested is None else found.join(tested, ["a", "b"], "left_anti")), "links")
        tested = found if tested is None else tested.union(found)
        if links.isEmpty():
            break
        groups = components(links if groups is None else links.union(groups.toDF("a", "b")))
    apart, on = apart.join(marks, "id"), ["key"]
    if profile is None:
        apart = apart.withColumn("profile", F.col("mark"))
    else:
        apart = frozen(apart.join(profile(apart.select("id").distinct()), "id"), "profiles")
    if buckets is not None:
        # A key that stands for a common phrase brings together many items that can't link.
        on.append("bucket")
        apart = apart.withColumn("bucket", F.explode(buckets(F.col("mark"))))
    # The marks come along, so that pairs they rule out are dropped where they are joined and only the others are shuffled.
    left, right = (apart.select(*on, *(F.col(c).alias(f"{c}_{s}") for c in ("id", "label", "home", "mark", "profile"))) for s in "xy")
    once = (F.col("label_y") == F.col("home_y")) | (F.col("id_x") < F.col("id_y"))
    rest = left.where("label_x <> home_x").join(right, on).where((F.col("label_x") != F.col("label_y")) & once & possible(F.col("profile_x"), F.col("profile_y")))
    rest = rest.where(distance(F.col("mark_x"), F.col("mark_y")) <= limit).select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b"))
    links = confirm(frozen(rest.distinct(), "pairs").join(tested, ["a", "b"], "left_anti"))
    return components(links if groups is None else links.union(groups.toDF("a", "b")))
