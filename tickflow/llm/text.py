"""Words and their fingerprints, computed with numpy over whole texts.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. None of these bytes occurs inside a multi-byte UTF-8 character, so words are found and
hashed on the encoded bytes. Texts are worked through in blocks cut at white space, so the tables of
powers stay small however long a text is.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(which: int, inverse: bool, size: int) -> np.ndarray:
    table = _powers.get((which, inverse))
    if table is None or len(table) < size:
        base = _BASES[which] if not inverse else pow(_BASES[which], -1, 1 << 64)
        steps = np.full(max(size, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[which, inverse] = np.multiply.accumulate(steps)
    return table


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _blocks(data: np.ndarray):
    """Slices of about BLOCK bytes, each ending at white space or at the end."""
    start = 0
    while start < len(data):
        end = start + BLOCK
        while end < len(data):
            found = np.flatnonzero(_SPACE[data[end : end + BLOCK]])
            if len(found):
                end += int(found[0]) + 1
                break
            end += BLOCK
        yield data[start:end], start
        start = end


def hash_words(data: np.ndarray, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(start offset, 64-bit hash) of each word of UTF-8 bytes; ``which`` picks one of two hash functions."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for block, offset in _blocks(data):
        begin, end = word_spans(block)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[which][block] * power_table(which, False, len(block))[: len(block)], out=sums[1:])
        shift = power_table(which, True, len(block) + 1)
        hashes.append(mix((sums[end] - sums[begin]) * shift[begin]))
        starts.append(begin + offset)
    return np.concatenate(starts), np.concatenate(hashes)


def join_texts(texts) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts, a line feed after each, and the offset at which each text starts."""
    parts = [encode(t) for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))


def window_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASES[1 - which])
        total += words[k : k + n]
    return mix(total)


def inside_one_text(starts: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words that begin a run of ``size`` words of one text; ``starts[i]`` is text i's first word."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    firsts = np.repeat(starts[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return firsts + np.arange(int(counts.sum()))
