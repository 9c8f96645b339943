"""Removal of passages that an earlier document already holds, with a count-min sketch as a prefilter.

Windows of consecutive words are compared over the whole corpus. Shuffling every window would move several
times the corpus, so a first pass only counts: each chunk of documents sends a sparse partial sketch (the
sorted cells that its windows hit), the sketches are merged by range of cells, and each chunk gets one bit
per cell back: hit at least twice or not. Collisions can only raise a count, so no repeated window is lost.
The second pass sends 128-bit fingerprints of just the windows estimated repeated, groups them exactly and
answers, again with one bit each, whether a smaller doc_id holds the window. One wide row of cells is used:
as partial sketches are sent sparsely, a wide row costs less than several narrow ones and collides less.

Chunks and ranges both grow in number with the corpus, and a window that occurs in every document is sent
once per chunk, so no group grows with the frequency of a window.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text import encode, hash_words, inside_one_text, join_texts, window_hashes, word_spans
from tickflow.session import frozen, run_dir, ship_package

WINDOW = 13
#: Bytes of text in a chunk of documents, on average.
CHUNK_BYTES = 16 << 20
#: Windows whose cells one range holds, on average, and cells per window.
RANGE_WINDOWS = 2_000_000
CELLS_PER_WINDOW = 32
#: Spark's own limit on buckets of a table; beyond it chunks get larger instead of more.
MAX_CHUNKS = 100_000

_PACKED = "range_id long, chunk long, first binary, second binary, third binary"


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned values as gaps, in the smallest type that holds the largest gap."""
    gaps = np.diff(values, prepend=np.uint64(0))
    kind = np.min_scalar_type(int(gaps.max())) if len(gaps) else np.dtype("u1")
    return bytes([kind.itemsize]) + gaps.astype(kind).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"u{packed[0]}", offset=1), dtype=np.uint64)


def pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


class _Windows:
    """The windows of a chunk's documents, which are put in order of doc_id."""

    def __init__(self, docs: pd.DataFrame, size: int):
        docs = docs.sort_values("doc_id", kind="stable")
        self.ids, self.texts, self.size = docs["doc_id"].to_numpy(np.int64), docs["text"].tolist(), size
        self.data, offsets = join_texts(self.texts)
        starts, self.words = hash_words(self.data)
        self.first_words = np.searchsorted(starts, offsets)
        self.at = inside_one_text(self.first_words, size)
        self.hashes = window_hashes(self.words, size)[self.at]
        self.doc = np.repeat(np.arange(len(self.ids)), np.maximum(np.diff(self.first_words) - size + 1, 0))

    def cells(self, ranges: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct cells hit, each window's place among them, and how many windows hit each."""
        return np.unique(self.hashes % np.uint64(ranges * width), return_inverse=True, return_counts=True)

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct fingerprints of the chosen windows, each window's place among them, and the smallest doc_id of each."""
        _, other = hash_words(self.data, 1)
        second = window_hashes(other, self.size, 1)[self.at[chosen]]
        pairs = np.empty(len(second), [("a", np.uint64), ("b", np.uint64)])
        pairs["a"], pairs["b"] = self.hashes[chosen], second
        order = np.lexsort((pairs["b"], pairs["a"]))
        ordered = pairs[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        smallest = np.full(int(new.sum()), np.iinfo(np.int64).max)
        np.minimum.at(smallest, place, self.ids[self.doc[chosen]])
        return ordered[new], place, smallest


def _parts(values: np.ndarray, ranges: int, width: int) -> Iterator[tuple[int, slice]]:
    """The stretch of ascending cells that belongs to each range."""
    bounds = np.searchsorted(values, np.array([r * width for r in range(1, ranges)], np.uint64))
    bounds = [0, *bounds.tolist(), len(values)]
    return ((r, slice(a, b)) for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a)


def _key_parts(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    return _parts(keys["a"], ranges, (1 << 64) // ranges)


def _estimated_repeated(cells, counts, replies: pd.DataFrame, ranges: int, width: int) -> np.ndarray:
    answer = dict(zip(replies["range_id"], replies["first"]))
    repeated = counts > 1
    for r, part in _parts(cells, ranges, width):
        repeated[part] = unpack_bits(answer[r], part.stop - part.start)
    return repeated


def removed_words(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller doc_id.

    Returns per row of ``docs`` its ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space. Windows are judged on the input, not on what is left. Null and empty texts have no words;
    texts shorter than a window keep all; windows repeated only within one document stay; of rows that share a
    doc_id none counts as earlier. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(min(MAX_CHUNKS, total // CHUNK_BYTES + 1))
    ranges = int(total // (6 * RANGE_WINDOWS) + 1)
    width = RANGE_WINDOWS * CELLS_PER_WINDOW

    # Bucketed by chunk, the texts are shuffled once and read in place by each pass.
    table = f"passages_{uuid.uuid4().hex}"
    chunked = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(8 * chunks)).alias("chunk"))
    chunked.repartition(chunks, "chunk").write.bucketBy(chunks, "chunk").option("path", run_dir(spark, table)).saveAsTable(table)
    texts = spark.table(table)

    def sketch(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        cells, _, counts = _Windows(chunk, size).cells(ranges, width)
        rows = [(r, key[0], pack_sorted(cells[p] - np.uint64(r * width)), pack_bits(counts[p] > 1), b"") for r, p in _parts(cells, ranges, width)]
        return pd.DataFrame(rows, columns=["range_id", "chunk", "first", "second", "third"])

    def merge(sketches: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(width, np.uint8)
        for first, second in zip(sketches["first"], sketches["second"]):
            cells = unpack_sorted(first)
            counts[cells] = np.minimum(counts[cells] + 1 + unpack_bits(second, len(cells)), 2)
        bits = [pack_bits(counts[unpack_sorted(first)] > 1) for first in sketches["first"]]
        return pd.DataFrame({"range_id": sketches["range_id"], "chunk": sketches["chunk"], "first": bits, "second": b"", "third": b""})

    def fingerprints(key: tuple, chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        windows = _Windows(chunk, size)
        cells, place, counts = windows.cells(ranges, width)
        keys, _, smallest = windows.keys(np.flatnonzero(_estimated_repeated(cells, counts, replies, ranges, width)[place]))
        rows = [(r, key[0], keys["a"][p].tobytes(), keys["b"][p].tobytes(), smallest[p].tobytes()) for r, p in _key_parts(keys, ranges)]
        return pd.DataFrame(rows, columns=["range_id", "chunk", "first", "second", "third"])

    def group(sent: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.frombuffer(b"".join(sent[c]), np.uint64) for c in ("first", "second"))
        doc = np.frombuffer(b"".join(sent["third"]), np.int64)
        order = np.lexsort((doc, b, a))
        new = np.ones(len(a), bool)
        new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        earlier = np.empty(len(a), bool)
        earlier[order] = doc[order][new][np.cumsum(new) - 1] < doc[order]
        ends = np.cumsum([len(x) // 8 for x in sent["first"]])
        bits = [pack_bits(x) for x in np.split(earlier, ends[:-1])]
        return pd.DataFrame({"range_id": sent["range_id"], "chunk": sent["chunk"], "first": b"", "second": bits, "third": b""})

    def cut(key: tuple, chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        windows = _Windows(chunk, size)
        cells, place, counts = windows.cells(ranges, width)
        estimated, exact = (replies[replies["exact"] == e] for e in (False, True))
        chosen = np.flatnonzero(_estimated_repeated(cells, counts, estimated, ranges, width)[place])
        keys, place, smallest = windows.keys(chosen)
        elsewhere = np.zeros(len(keys), bool)
        answer = dict(zip(exact["range_id"], exact["second"]))
        for r, part in _key_parts(keys, ranges):
            elsewhere[part] = unpack_bits(answer[r], part.stop - part.start)
        repeated = elsewhere[place] | (smallest[place] < windows.ids[windows.doc[chosen]])
        edges = np.zeros(len(windows.words) + 1, np.int64)
        at = windows.at[chosen[repeated]]
        edges[at] += 1
        edges[at + size] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        rows = []
        for i, (doc_id, text) in enumerate(zip(windows.ids, windows.texts)):
            removed = gone[windows.first_words[i] : windows.first_words[i + 1]]
            data = encode(text)
            begin, end = word_spans(np.frombuffer(data, np.uint8))
            kept = b" ".join([data[a:b] for a, b in zip(begin[~removed].tolist(), end[~removed].tolist())])
            rows.append((doc_id, len(removed), int(removed.sum()), kept.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    by_chunk = texts.groupBy("chunk")
    estimated = frozen(by_chunk.applyInPandas(sketch, _PACKED).groupBy("range_id").applyInPandas(merge, _PACKED), "sketch")
    sent = by_chunk.cogroup(estimated.groupBy("chunk")).applyInPandas(fingerprints, _PACKED)
    exact = sent.groupBy("range_id").applyInPandas(group, _PACKED)
    replies = estimated.withColumn("exact", F.lit(False)).union(exact.withColumn("exact", F.lit(True)))
    return by_chunk.cogroup(replies.groupBy("chunk")).applyInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, words removed as repeats of earlier documents, and a digest of the words kept."""
    kept = removed_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
