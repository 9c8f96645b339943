"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set is reduced to minima under random permutations. Bands of minima give candidates;
the low bits of all minima, packed into four integers, estimate a pair's similarity by counting bits, corrected
for bits that agree by chance; pairs that may reach the threshold are confirmed on their full sets. Documents
with equal sets are taken together first, so copies are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.linking import link
from tickflow.llm.text import encode, hash_words, mix, window_hashes
from tickflow.session import frozen, ship_package

MINIMA = 128
BAND = 5
#: How far an estimate may fall short of the threshold: six standard deviations at 0.8.
MARGIN = 0.25
#: Lists of documents go to all tasks up to this size, so that only the texts they name move; beyond it, both are shuffled.
BROADCAST_BYTES = 64 << 20

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SLICE = 4096


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, in ascending order; a shorter text is one run."""
    _, words = hash_words(_LOWER[np.frombuffer(encode(text), np.uint8)])
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each permutation."""
    low, found = (hashes >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), _SLICE):
        np.minimum(found, (low[at : at + _SLICE] * _FACTORS + _SHIFTS).min(axis=1), out=found)
    return found


def pack_low_bits(found: np.ndarray) -> list[int]:
    """Two low bits of each minimum, 32 minima to an integer."""
    pairs = (found.astype(np.uint64) & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(pairs, axis=1).view(np.int64).tolist()


def dissimilarity(a: Column, b: Column) -> Column:
    """One minus the similarity that two packed signatures suggest; a quarter of differing minima agree by chance."""
    differing = F.lit(0)
    for i in range(MINIMA // 32):
        x = a[i].bitwiseXOR(b[i])
        differing += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return differing / (MINIMA * 0.75)


def _sign(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, size)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                least = minima(found)
                bands = np.append(least[: MINIMA // BAND * BAND].reshape(-1, BAND).astype(np.uint64), np.arange(MINIMA // BAND, dtype=np.uint64)[:, None], 1)
                keys = window_hashes(bands.ravel(), BAND + 1)[:: BAND + 1].view(np.int64)
                whole = [int(x.view(np.int64)) for x in (found.sum(), np.bitwise_xor.reduce(mix(found)))]
                rows.append((doc_id, len(found), whole, pack_low_bits(least), keys.tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "whole", "mark", "keys"])

    return run


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents that ``ids`` (doc_id) names."""
    ids = frozen(ids.distinct(), "wanted-texts")
    return docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() * 16 <= BROADCAST_BYTES else ids, "doc_id", "left_semi")


def _confirm(docs: DataFrame, size: int, percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, keep = {}, []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if a not in seen:
                    seen = {a: shingles(text_a, size)}
                other = shingles(text_b, size)
                common = len(np.intersect1d(seen[a], other, assume_unique=True))
                keep.append(100 * common >= percent * (len(seen[a]) + len(other) - common))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = frozen(pairs.select("a", "b"), "candidates")
        texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        sides = [texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
        return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")

    return confirm


def _shared_shingles(docs: DataFrame, sizes: DataFrame, size: int, percent: int):
    """How many shingles each of some documents has, and how many of them stand in another one of these.

    Only shared shingles can be common to a pair, so a document with too few of them links with nothing. That holds
    for most loose copies of a much-copied text, each with changes of its own.
    """

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                found = shingles(text, size).view(np.int64)
                for at in range(0, len(found), 1 << 16):
                    yield pd.DataFrame({"shingle": found[at : at + (1 << 16)], "id": doc_id})

    def profile(ids: DataFrame) -> DataFrame:
        texts = _texts_of(docs, ids.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
        alone = texts.mapInPandas(explode, "shingle long, id long").groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
        known = ids.join(sizes, "id").join(alone.groupBy("id").agg(F.count("shingle").alias("own")), "id", "left")
        # An id with several texts has no single size: nothing is ruled out for it.
        shared = F.when(F.col("texts") > 1, F.col("most")).otherwise(F.col("most") - F.coalesce("own", F.lit(0)))
        return known.select("id", F.struct(F.col("least").alias("size"), shared.alias("shared")).alias("profile")).where(100 * F.col("profile.shared") >= percent * F.col("profile.size"))

    def possible(a: Column, b: Column) -> Column:
        return (100 + percent) * F.least(a["shared"], b["shared"]) >= percent * (a["size"] + b["size"])

    return {"profile": profile, "possible": possible}


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a similarity of ``percent`` or more.

    Returns per row of ``docs`` its ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable
    over links) and ``kept`` (whether that is its own). Words are told apart by white space, with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; null, empty and blank texts have none and are
    linked with nothing. Rows that share a doc_id count as one document in links. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    signed = frozen(docs.select("doc_id", "text").mapInPandas(_sign(size), "doc_id long, n_shingles long, whole array<long>, mark array<long>, keys array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"))
    classed = filled.join(classes, ["whole", "n_shingles"])
    copies = classed.where("doc_id <> first").select("doc_id", "first")
    single = frozen(classed.where("doc_id = first").select(F.col("doc_id").alias("id"), "n_shingles", "mark", "keys"), "single")
    sizes = single.groupBy("id").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.count("id").alias("texts"))
    groups = link(
        single.select(F.explode("keys").alias("key"), "id"),
        single.select("id", "mark").dropDuplicates(["id"]),
        dissimilarity,
        1 - percent / 100 + MARGIN,
        _confirm(docs, size, percent),
        **_shared_shingles(docs, sizes, size, percent),
    )
    member = copies.join(groups, F.col("first") == F.col("id"), "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    groups = member.union(groups).groupBy("doc_id").agg(F.min("component").alias("component"))
    joined = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)
