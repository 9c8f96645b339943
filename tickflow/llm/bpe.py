"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Greedy byte-pair merging gives every prefix of a word exactly one encoding, so it is enough to know each
prefix's last token: it is the only token that ends there and is compatible with the last token of the
prefix before it. An automaton over the vocabulary lists the tokens that end at each position; a pair is
compatible when merging the two tokens' bytes would never join them across their border. Following the last
tokens backwards gives the ids, in time linear in the word's length.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tickflow.session import ship_package

#: Unicode white space, which the split pattern calls \s.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The public split pattern of byte-level vocabularies.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
#: Words kept with their ids in each Python worker; beyond it the store starts afresh.
WORD_STORE = 1_000_000

_PACK = [struct.Struct(f"<{n}I").pack for n in range(9)]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A byte-level vocabulary in the tokenizers library's JSON format."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"] if all(c in letters for c in t)}
        self.token_bytes = {spec["model"]["vocab"][t]: b for t, b in raw.items()}
        ids = {b: i for i, b in self.token_bytes.items()}
        self.rank: dict[tuple[int, int], int] = {}
        #: For each token the tokens on its left or right edge, each with the rank of the merge that ends it.
        self.left = {i: [(i, 1 << 62)] for i in self.token_bytes}
        self.right = {i: [(i, 1 << 62)] for i in self.token_bytes}
        whole = {i for i, b in self.token_bytes.items() if len(b) == 1}
        for n, pair in enumerate(spec["model"]["merges"]):
            a, b = (ids[raw[t]] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            made = ids[self.token_bytes[a] + self.token_bytes[b]]
            if made not in whole and a in whole and b in whole and self.compatible(a, b):
                whole.add(made)
                self.left[made] += [(t, min(end, n)) for t, end in self.left[a]]
                self.right[made] += [(t, min(end, n)) for t, end in self.right[b]]
            self.rank[a, b] = n
        self.ends = ahocorasick.Automaton()
        for i in whole:
            self.ends.add_word(self.token_bytes[i].decode("latin-1"), (i, len(self.token_bytes[i])))
        self.ends.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.split = regex.compile(SPLIT)
        self.cut = re.compile(rf" (?=[^{WHITE}])")
        self.uneven = re.compile(rf" (?:[{WHITE}]|\Z)")
        self.sizes = {i: len(b) for i, b in self.token_bytes.items()}
        self.words: dict[str, bytes] = {}
        self.joins: dict[int, bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and then ``b`` gives these two tokens again.

        Merges run by rank, so two edge tokens meet only if their merge comes before either is used up; of
        equal merges the leftmost runs first.
        """
        rank = self.rank
        for x, x_end in self.right[a]:
            for y, y_end in self.left[b]:
                n = rank.get((x, y))
                if n is not None and n < x_end and n <= y_end:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """The ids, as little-endian 32-bit integers, of one word of the split pattern."""
        data = word.encode("utf-8", "surrogatepass").decode("latin-1")
        joins = self.joins
        last = [-1] * len(data)
        for end, (token, size) in self.ends.iter(data):
            if last[end] >= 0:
                continue
            if size <= end:
                before = last[end - size]
                if before < 0:
                    continue
                pair = before << 32 | token
                if (fits := joins.get(pair)) is None:
                    if len(joins) >= WORD_STORE:
                        joins.clear()
                    fits = joins[pair] = self.compatible(before, token)
                if not fits:
                    continue
            last[end] = token
        ids, at, sizes = [], len(data) - 1, self.sizes
        while at >= 0:
            ids.append(last[at])
            at -= sizes[last[at]]
        ids.reverse()
        return np.array(ids, "<u4").tobytes() if len(ids) > 8 else _PACK[len(ids)](*ids)

    def _store(self, piece: str) -> bytes:
        """The ids of a stretch of text that starts and ends between words."""
        store = self.words
        found = []
        for word in self.split.findall(piece):
            if (ids := store.get(word)) is None:
                ids = self.encode_word(word)
                if len(word) <= 64:
                    if len(store) >= WORD_STORE:
                        store.clear()
                    store[word] = ids
            found.append(ids)
        return b"".join(found)

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """A space before a visible character always starts a word, so texts are cut there and the pieces' ids kept."""
        pieces = text.split(" ") if self.uneven.search(text) is None else self.cut.split(text)
        stored, store = self.words.get, self._store
        if pieces[0]:
            yield stored(pieces[0]) or store(pieces[0])
        for piece in pieces[1:]:
            piece = " " + piece
            yield stored(piece) or store(piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; no text gives none."""
        if not text:
            return b""
        parts = self.find_special.split(text) if self.find_special else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                out.extend(self._encode_plain(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, with U+FFFD for bytes that aren't UTF-8."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> ByteBPE:
    return ByteBPE(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """A vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Encode and decode each row's whole text.

    Returns ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` for every row of
    ``docs``; a null text counts as empty and gives empty values, equal rows give equal rows, and other columns
    are ignored. The vocabulary file, a few MB, goes to every worker once; texts are never shuffled.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _vocabulary(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = [bpe.encode(t) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the ids and of the text decoded from them."""
    from pyspark.sql import functions as F

    return encode_documents(docs, spec).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary that TOKENIZER_DIR holds."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_spec())
