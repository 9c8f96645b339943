"""A text quality classifier learnt from good examples and unlabelled text.

Web text comes with few trusted judgements, and bad text has endless forms, so only good examples are trusted.
The fit minimises the non-negative unbiased risk of positive-unlabelled learning: the share of good text among
the unlabelled (the class prior) says how much of the unlabelled loss the good examples account for, and what is
left, the loss on bad text, may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text import encode
from tickflow.session import frozen, ship_package

#: Rows of each kind that a fit uses at most; more rows don't make this small model better.
SAMPLE_ROWS = 4000
BLOCK = 1 << 20

#: Kinds of bytes: lower case, upper case, digit, space, line feed, other white space or control, byte of a
#: non-ASCII character, and one kind for each ASCII punctuation mark.
_KIND = np.full(256, 6, np.uint8)
for _code in range(128):
    _c = chr(_code)
    _KIND[_code] = 0 if _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else {" ": 3, "\n": 4}.get(_c, 5)
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_MARKS] = 7 + np.arange(len(_MARKS))
KINDS = 7 + len(_MARKS)
FEATURES = KINDS * KINDS + 4


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of pairs of neighbouring kinds, then the text's length and how far lines and words repeat."""
    data = np.frombuffer(b"\n" + encode(text) + b"\n", np.uint8)
    counts = np.zeros(KINDS * KINDS, np.int64)
    for at in range(0, len(data) - 1, BLOCK):
        kinds = _KIND[data[at : at + BLOCK + 1]].astype(np.int16)
        counts += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    lines, words = (text or "").split("\n"), (text or "").split()
    rest = [np.log1p(len(data)) / 10, sum(map(eq, words, words[1:])) / (len(words) or 1), len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)) / 10]
    return np.concatenate((np.sqrt(counts / counts.sum()), rest)).astype(np.float32)


@dataclass
class QualityModel:
    """A logistic regression over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        margin = ((rows - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.01, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk by Adam; when the estimated loss on bad text is negative, step back up.

    Without good examples or without unlabelled rows nothing can be learnt, and every score is the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    every = np.concatenate((good, unlabelled)) if len(good) + len(unlabelled) else np.zeros((1, FEATURES), np.float32)
    mean, scale = every.mean(0), every.std(0) + 0.01
    model = QualityModel(mean, scale, np.zeros(every.shape[1]), float(np.log(prior / (1 - prior))))
    if not len(good) or not len(unlabelled):
        return model
    used = np.count_nonzero(every != every[0], axis=0) >= 5
    p, u = (((x - mean) / scale)[:, used].astype(np.float32) for x in (good, unlabelled))
    w, moment, power = np.append(model.weights[used], model.bias).astype(np.float32), 0.0, 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = p @ w[:-1] + w[-1], u @ w[:-1] + w[-1]
        bad_loss = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        pull_u, pull_p = sigmoid(at_u) / len(u), prior * sigmoid(at_p) / len(p)
        slope = np.append(pull_u @ u - pull_p @ p, pull_u.sum() - pull_p.sum())
        if bad_loss < 0:
            slope = -slope
        else:
            miss = prior * sigmoid(-at_p) / len(p)
            slope -= np.append(miss @ p, miss.sum())
        slope[:-1] += decay * w[:-1]
        moment, power = 0.9 * moment + 0.1 * slope, 0.999 * power + 0.001 * slope**2
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    model.weights[used], model.bias = w[:-1], float(w[-1])
    return model


def _matrix(rows: DataFrame) -> np.ndarray:
    """The features of a bounded number of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [features(t).astype(np.float16).tobytes() for t in batch["text"]]})

    found = [np.frombuffer(r.features, np.float16) for r in rows.select("text").mapInPandas(run, "features binary").collect()]
    return np.array(found, np.float32).reshape(-1, FEATURES)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring: a third of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` good and as many unlabelled texts, picked by a hash of doc_id.

    ``labels`` (doc_id, quality) gives the good examples, and the share of good ones in it estimates the class
    prior; documents that are held out take no part. Labels without a document or a value are ignored.
    """
    ship_package(docs.sparkSession)
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    pick = lambda ids: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    good = pick(known.where("quality = 1").select("doc_id").distinct())
    other = pick(docs.where(~held_out()).select("doc_id"))
    texts = frozen(docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True)).union(other.distinct().withColumn("good", F.lit(False)))), "doc_id"), "quality-sample")
    return fit_positive_unlabelled(_matrix(texts.where("good")), _matrix(texts.where("not good")), 0.5 if prior is None else prior)


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 (replacing a column of that name) from each whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(np.array([features(t) for t in texts]).reshape(-1, FEATURES)), dtype="float64")

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether its label was held out from the fit."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_texts(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
