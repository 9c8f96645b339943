"""Finding benchmark items in documents, with edits, by the pigeonhole principle.

An item may differ from the document in a number of characters that grows with its length, its error budget.
Cut into one piece more than that, at least one piece must stand in the document unchanged. One automaton finds
the pieces of all items in a single pass over a text; around each hit Myers' method gives the true distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.edits import least_distance, letter_masks
from tickflow.session import ship_package

#: Characters of an item for each edit allowed: a tenth may differ.
CHARS_PER_EDIT = 10
#: Shorter items must stand in the text unchanged, between word borders.
MIN_CHARS = 32
#: Bytes of items sent to the workers at a time; larger benchmarks are searched in several passes.
BLOCK_BYTES = 8 << 20

_MATCH = "doc_id long, item_id long, distance int"


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


class ItemSearch:
    """Benchmark items prepared for search."""

    def __init__(self, items: list[tuple[int, str | None]], chars_per_edit: int, min_chars: int):
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        ids: dict[str, list[int]] = defaultdict(list)
        for item_id, text in items:
            if text := normalise(text):
                ids[text].append(item_id)
        self.items, self.min_chars = [], min_chars
        for n, (text, same) in enumerate(ids.items()):
            budget = len(text) // chars_per_edit if len(text) >= min_chars else 0
            self.items.append((text, sorted(set(same)), budget, letter_masks(text)))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int]]:
        """(item_id, least distance) of each item within its budget."""
        if not self.items or not text:
            return
        text, starts = normalise(text), defaultdict(set)
        for end, places in self.pieces.iter(text):
            for n, offset in places:
                starts[n].add(end + 1 - offset)
        for n, found in starts.items():
            item, ids, budget, masks = self.items[n]
            best, size = budget + 1, len(item)
            if size < self.min_chars:
                best = 0 if any(not text[a - 1 : a].isalnum() and not text[a + size : a + size + 1].isalnum() for a in found) else 1
            elif item in text:
                best = 0
            else:
                stretches: list[list[int]] = []
                for start in sorted(found):
                    low, high = max(0, start - budget), start + size + budget
                    if stretches and low <= stretches[-1][1]:
                        stretches[-1][1] = high
                    else:
                        stretches.append([low, high])
                for low, high in stretches:
                    best = min(best, least_distance(masks, size, text[low:high], anywhere=True))
            if best <= budget:
                yield from ((item_id, best) for item_id in ids)


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, min_chars: int = MIN_CHARS) -> DataFrame:
    """Benchmark items that stand in documents, with at most one edit per ``chars_per_edit`` characters.

    Returns (doc_id, item_id, distance) for each match, the distance being the least over the document. Case and
    white space don't count. Items of fewer than ``min_chars`` characters must stand there unchanged, between word
    borders. Null and empty items match nothing, as do null and empty texts; items with equal texts match alike; repeated documents give repeated rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select("item_id", "text").where("text is not null")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1)

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            prepared = ItemSearch(sent.value, chars_per_edit, min_chars)
            for batch in batches:
                found = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"]) for match in prepared.find(text)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "distance"])

        return docs.select("doc_id", "text").mapInPandas(run, _MATCH)

    return reduce(DataFrame.union, map(search, range(blocks)))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_items(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
