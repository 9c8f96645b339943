"""Licence notices in documents, found by a trained paragraph classifier and confirmed against known notices.

A sparse logistic regression over single words and word pairs tells for every paragraph whether it is a notice and
of which licence family. How sure it must be of a family is set on held-out sentences that belong to none. A family
counts only if the paragraph shares runs of words with one of its licence texts or calls its licence by name.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.licence_notices import DEEDS, GRANTS, MENTIONS, NAMED, NAMES, PEOPLE, PERMITS, STRANGE, TEXTS, THINGS, THOUGHTS, WAYS, WRITERS
from tickflow.session import frozen

FAMILIES = list(TEXTS)
UNKNOWN = "unknown"
#: Classes after the families: notices of other licences, and text that is no notice.
STRANGER, NONE = len(FAMILIES), len(FAMILIES) + 1
#: A paragraph ends at a line break, unless the line is long and stops within a sentence, as wrapped lines do.
PARAGRAPH_END = r"\n(?<![^\n]{40}[^\s.!?:;]\n)|\n(?=[ \t]*\n)"
#: Documents whose paragraphs the fit takes, at most, as examples without a notice; those with such words are left out.
SAMPLE_DOCUMENTS = 500
TOPIC = r"(?i)licen[sc]|copyright|permission|redistribut|public domain|\b[al]?gpl|released under"
#: Words and word pairs that count, at most: the most frequent of the examples.
TERMS = 20_000
#: Share of held-out texts that may pass for a notice, and of those without a family that may pass for one.
FALSE_SHARE = 0.01
#: Share of the runs of three words, of the shorter of both texts, that a paragraph has in common with a licence text.
MIN_OVERLAP = 0.5


def _words(rows: DataFrame) -> DataFrame:
    """Add the words of ``text``. Their case tells names such as MIT from other words; both spellings of licence are one."""
    rows = rows.withColumn("spelt", F.replace("text", F.lit("icence"), F.lit("icense")))
    return RegexTokenizer(inputCol="spelt", outputCol="words", gaps=False, toLowercase=False, pattern=r"\p{L}+|\p{N}+").transform(rows)


class LicenceModel(NamedTuple):
    """The words and word pairs that count, their classifier, and the odds that a notice and its family need."""

    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    notice: float
    sure: float


def _terms(rows: DataFrame) -> DataFrame:
    """Add the words and word pairs of ``text``, its start and end counted as words."""
    rows = _words(rows).withColumn("marked", F.concat(F.array(F.lit("^")), "words", F.array(F.lit("$"))))
    return NGram(n=2, inputCol="marked", outputCol="pairs").transform(rows).withColumn("terms", F.concat("words", "pairs"))


def _runs(words: Column) -> Column:
    """The distinct runs of three words in lower case; none for shorter texts."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(1), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.lower(F.array_join(F.slice(words, i, 3), " "))))


def _sentences() -> list[tuple[int, str, bool]]:
    """(class, text, held out) of the licence texts, whole and by stretches of eight words, and of all made-up sentences."""
    rows = []
    for label, family in enumerate(FAMILIES):
        for text in TEXTS[family]:
            words = text.split(" ")
            rows += [(label, text, False)] + [(label, " ".join(words[a : a + 8]), False) for a in range(0, len(words) - 7, 2)]
    named = [(label, name) for label, family in enumerate(FAMILIES) for name in NAMES[family]] + [(STRANGER, name) for name in STRANGE]
    rows += [(label, grant.format(name), i % 4 == 3) for i, grant in enumerate(GRANTS) for label, name in named]
    rows += [(NONE, mention.format(name), i % 4 == 3) for i, mention in enumerate(MENTIONS) for _, name in named]
    for label_, who, how in ((None, THINGS, WAYS), (NONE, WRITERS, THOUGHTS)):
        for i, (a, b) in enumerate(product(who, how)):
            rows += [(label if label_ is None else label_, f"{a} {b.format(name)}", i % 4 == 3) for label, name in named[i % 3 :: 3]]
    rows += [(NONE, f"{who} {deed} {what}.", i % 4 == 3) for i, (who, deed, what) in enumerate(product(PEOPLE, DEEDS, PERMITS))]
    return rows


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text) of all paragraphs that aren't blank, numbered from 0."""
    found = docs.select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END, -1)).alias("paragraph", "text"))
    return found.where(F.col("text").rlike(r"\S"))


def fit_licences(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LicenceModel:
    """Train the classifier and set what it needs to name a notice and its family.

    It learns from licence texts, from sentences that grant or only mention a licence, and from paragraphs of a
    bounded sample of documents. Held-out text that is no notice, and held-out
    sentences without a family, set how sure it must be of either.
    """
    spark = docs.sparkSession
    made = spark.createDataFrame(_sentences(), "label int, text string, held boolean")
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    found = paragraphs(docs.join(F.broadcast(ids), "doc_id", "left_semi")).where(~F.col("text").rlike(TOPIC))
    rows = made.union(found.select(F.lit(NONE), "text", F.pmod(F.xxhash64("text"), F.lit(4)) == 3))
    rows = frozen(_terms(rows).select("label", "held", "terms"), "licence-examples").coalesce(4)
    terms = CountVectorizer(inputCol="terms", outputCol="features", minDF=2, vocabSize=TERMS, binary=True).fit(rows.where("not held"))
    rows = terms.transform(rows)
    model = LogisticRegression(maxIter=40, regParam=0.0005, elasticNetParam=0.5, family="multinomial").fit(rows.where("not held"))
    model.setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(rows.where(F.col("held") & (F.col("label") >= STRANGER)))
    least = lambda odds: F.greatest(F.lit(0.5), F.percentile(odds, F.lit(1 - FALSE_SHARE)))
    notice = least(F.when(F.col("label") == NONE, _notice_odds()))
    return LicenceModel(terms, model, *scored.agg(notice, least(F.array_max(_family_odds()))).first())


def _notice_odds() -> Column:
    return 1 - F.get(vector_to_array("probability"), F.lit(NONE))


def _family_odds() -> Column:
    return F.slice(vector_to_array("probability"), 1, len(FAMILIES))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap) of each paragraph, numbered from 0, that is a licence notice.

    ``family`` is "unknown" where the classifier isn't sure of one or nothing confirms it; ``overlap`` is the largest
    share of runs of three words in common with a text of the likeliest family, of the shorter of both. Null and
    empty texts give no rows, repeated documents repeated ones. Other columns are ignored.
    """
    texts = docs.sparkSession.createDataFrame([(i, t) for i, f in enumerate(FAMILIES) for t in TEXTS[f]], "family_ int, text string")
    texts = _words(texts).groupBy("family_").agg(F.collect_list(_runs(F.col("words"))).alias("known"))
    scored = model.classifier.transform(model.terms.transform(_terms(paragraphs(docs))))
    notices = scored.where(_notice_odds() >= model.notice).withColumn("odds", _family_odds())
    notices = notices.withColumn("probability_", F.array_max("odds")).withColumn("family_", (F.array_position("odds", F.array_max("odds")) - 1).cast("int"))
    # One row per family: a handful, whatever the corpus.
    rows = notices.withColumn("runs", _runs(F.col("words"))).join(F.broadcast(texts), "family_", "left")
    shared = F.transform("known", lambda k: F.size(F.array_intersect("runs", k)) / F.greatest(F.least(F.size("runs"), F.size(k)), F.lit(1)))
    rows = rows.withColumn("overlap", F.array_max(shared))
    named = F.rlike("text", F.get(F.array(*(F.lit(NAMED[f]) for f in FAMILIES)), "family_"))
    known = (F.col("probability_") >= model.sure) & (named | (F.col("overlap") >= MIN_OVERLAP))
    family = F.when(known, F.get(F.array(*map(F.lit, FAMILIES)), "family_")).otherwise(UNKNOWN)
    return rows.select("doc_id", "paragraph", family.alias("family"), F.col("probability_").alias("probability"), "overlap")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_licences(docs, fit_licences(docs))
