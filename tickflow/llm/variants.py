"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Two words with one edit between them share their first half or their last half, so words are compared within the
groups of equal halves only, and each pair in one of them. A group is laid out as a padded matrix of code points and
compared with itself in dense tiles: where the common prefix and the common suffix together reach the longer length
minus one, a single edit is all that separates two words. Large groups are cut into blocks whose pairs go to
different tasks. Only each word's count and best neighbour leave a tile, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import frozen, ship_package

#: A word is a longest run of these letters.
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be this many times as frequent as its variant.
FORM_RATIO = 2
#: Words of one block of a large group, and cells compared at a time.
BLOCK_WORDS = 4096
TILE_CELLS = 1 << 19
#: Words that a task takes at a time.
TASK_WORDS = 50_000


def word_runs(docs: DataFrame) -> DataFrame:
    """Each run of letters of all texts, as (doc_id, word), with only A-Z lower-cased; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({RUN})"), 1)).alias("word"))
    return runs.withColumn("word", F.expr(f"if(word rlike '[A-Z]', translate(word, '{UPPER}', '{LOWER}'), word)"))


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words that are long and frequent enough."""
    return runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= min_count)


def _tiles(words: DataFrame, block_words: int) -> DataFrame:
    """Each word once per tile that compares it, as (word, n, side, half, key, x, y, part).

    ``half`` is half the length of a pair's shorter word, so a word stands under its own half and, where that differs,
    the half of a word one letter shorter. Tile (x, y) compares the blocks x and y of a group.
    """
    halves = words.withColumn("half", F.expr("explode(array_distinct(array(length(word) div 2, (length(word) - 1) div 2)))"))
    keyed = halves.withColumn("side", F.explode(F.array(F.lit("first"), F.lit("last"))))
    keyed = keyed.withColumn("key", F.expr("if(side = 'first', left(word, half), right(word, half))"))
    sizes = keyed.groupBy("side", "half", "key").agg(F.count("word").alias("size")).where("size > 1")
    keyed = keyed.join(sizes, ["side", "half", "key"]).withColumn("blocks", F.ceil(F.col("size") / block_words).cast("int"))
    keyed = keyed.withColumn("part", F.expr("cast(pmod(xxhash64(word), blocks) as int)"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return keyed.select("word", "n", "side", "half", "key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part")


def _matrix(words: list[bytes], width: int, right: bool, padding: int) -> np.ndarray:
    """Words as columns of a matrix of code points, so that a row holds one position of all of them."""
    pad = bytes([padding])
    text = b"".join(w.rjust(width, pad) if right else w.ljust(width, pad) for w in words)
    return np.ascontiguousarray(np.frombuffer(text, np.uint8).reshape(len(words), width).T)


def _common(a: np.ndarray, b: np.ndarray, positions) -> np.ndarray:
    """For each pair of columns, how many of the positions agree before the first that doesn't."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    length = np.zeros(same.shape, np.uint8 if a.shape[0] < 256 else np.int32)
    for p in positions:
        same &= a[p][:, None] == b[p][None, :]
        length += same
    return length


def single_edits(left: list[str], right: list[str], half: int, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words that differ by one inserted, deleted or replaced character.

    Of all such pairs, those whose shorter word has ``half`` as half its length, and that share (``first``) or don't share
    (``last``) their first half. All words hold code points under 256.
    """
    a, b = [w.encode("latin-1") for w in left], [w.encode("latin-1") for w in right]
    len_a, len_b = np.array([len(w) for w in a]), np.array([len(w) for w in b])
    width = int(max(len_a.max(), len_b.max()))
    heads = _matrix(a, width, False, 0), _matrix(b, width, False, 1)
    tails = _matrix(a, width, True, 0), _matrix(b, width, True, 1)
    step, found = max(TILE_CELLS // len(b), 1), []
    for start in range(0, len(a), step):
        rows = slice(start, start + step)
        longer = np.maximum(len_a[rows, None], len_b[None, :])
        shorter = np.minimum(len_a[rows, None], len_b[None, :])
        prefix = _common(heads[0][:, rows], heads[1], range(width))
        suffix = _common(tails[0][:, rows], tails[1], range(width - 1, -1, -1))
        near = (prefix.astype(np.int32) + suffix >= longer - 1) & (longer - shorter <= 1) & (shorter // 2 == half)
        # A word that agrees to its end is the same word.
        i, j = np.nonzero(near & (prefix < longer) & ((prefix >= half) == (side == "first")))
        found.append((i + start, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _compare(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each word of some tiles, its neighbours there: how many, and the best by frequency, then by code points."""
    tile = ["side", "half", "key", "x", "y"]
    pdf = pdf.sort_values(tile, kind="stable", ignore_index=True)
    words, n = pdf["word"].to_numpy(object), pdf["n"].to_numpy()
    rank = np.empty(len(pdf), np.int64)
    rank[pdf.assign(n=-pdf["n"]).sort_values(["n", "word"]).index] = np.arange(len(pdf))
    count, best = np.zeros(len(pdf), np.int64), np.full(len(pdf), len(pdf))
    changes = (pdf[tile] != pdf[tile].shift()).any(axis=1)
    ends = np.append(np.flatnonzero(changes), len(pdf))
    part, x, y = (pdf[c].to_numpy() for c in ("part", "x", "y"))
    half, side = pdf["half"].to_numpy(), pdf["side"].to_numpy(object)
    for start, end in zip(ends[:-1], ends[1:]):
        here = np.arange(start, end)
        a, b = (here, here) if x[start] == y[start] else (here[part[here] == x[start]], here[part[here] == y[start]])
        if not len(a) or not len(b) or end - start < 2:
            continue
        i, j = single_edits(words[a], words[b], int(half[start]), side[start])
        i, j = a[i], b[j]
        # A block compared with itself shows each pair from both ends already.
        for one, other in [(i, j)] if x[start] == y[start] else [(i, j), (j, i)]:
            np.add.at(count, one, 1)
            np.minimum.at(best, one, rank[other])
    by_rank, near = np.argsort(rank), np.flatnonzero(count)
    form = by_rank[best[near]]
    return pd.DataFrame({"word": words[near], "n_near": count[near], "form": words[form], "form_n": n[form]})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS, task_words: int = TASK_WORDS) -> DataFrame:
    """(word, n_near, best) for the words of (word, n) with neighbours; ``best`` is the neighbour's ``form`` and ``form_n``.

    Words are distinct and hold code points under 256 only, as :func:`word_runs` gives them.
    """
    ship_package(words.sparkSession)
    tiles = frozen(_tiles(words, block_words), "variant-tiles")
    tasks = tiles.count() // task_words + 1
    spread = tiles.withColumn("task", F.pmod(F.xxhash64("side", "half", "key", "x", "y"), F.lit(tasks)))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare(pdf)

    found = spread.groupBy("task").applyInPandas(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def _roots(links: DataFrame, most: int) -> DataFrame:
    """Follows (word, form) links to their ends, as (word, root).

    A form is at least ``FORM_RATIO`` times as frequent as its variant, so a chain is no longer than the logarithm of the
    greatest frequency, and each round doubles the distance covered.
    """
    steps, reached = max(most, 1).bit_length(), 1
    ends = frozen(links.select("word", F.col("form").alias("root")), "variant-roots")
    while reached < steps:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = frozen(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "variant-roots")
        reached *= 2
    return ends


def group_variants(words: DataFrame) -> DataFrame:
    """Each word of (word, n) with its ``form``, the ``root`` that its forms lead to, ``n``, ``n_near`` and ``form_n``.

    A word's form is its most frequent neighbour (of equally frequent ones, the first by code points), if that is at least
    ``FORM_RATIO`` times as frequent; without one, form and form_n are null and the word is its own root. An empty
    table gives no rows.
    """
    words = frozen(words.select("word", "n"), "variant-words")
    near = words.join(near_words(words), "word", "left").withColumn("is_form", F.col("best.form_n") >= FORM_RATIO * F.col("n"))
    near = frozen(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.expr("if(is_form, best, null)").alias("best")), "variant-forms")
    roots = _roots(near.where("best is not null").select("word", "best.form"), words.agg(F.max("n")).first()[0] or 0)
    joined = near.join(roots, "word", "left")
    return joined.select("word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.form_n").alias("form_n"))
