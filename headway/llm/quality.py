"""Quality filter by the perplexity of an n-gram model of trusted texts.

The model is an interpolated modified Kneser-Ney model of characters, one for
each language, trained on a bounded sample of texts that people labelled as
good. Spark counts the n-grams; the counts of the sample are few enough for
one machine, which turns them into probabilities for all tasks. A text is as
good as its perplexity is low; each language has its own limit, a quantile
over all of its trusted texts. For that, no text is read by a model that it
trained: the sample is dealt into folds, and a model of the other folds reads
each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm import common

# Bytes of the longest n-gram.
ORDER = 5
# Trusted texts for each language that the model is trained on, at most.
TRAINING_TEXTS = 3000
# Parts of the sample that are left out in turn to set the limits.
FOLDS = 5
# Share of trusted texts that a language's limit lets pass.
PASSING = 0.995
# How much worse than that quantile a text may be; limits of small languages are rough.
MARGIN = 1.05
_PAD = b"\n" * (ORDER - 1)
_PERPLEXITIES = "doc_id long, lang string, perplexity double"


def _keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the bytes before it in one number, for texts with room between them; begins and ends."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(_PAD + _PAD.join(raw), np.uint8)
    lengths = np.array([len(t) for t in raw], np.int64)
    begin = np.cumsum(lengths + ORDER - 1) - lengths
    key = np.zeros(len(data), np.uint64)
    for k in range(ORDER):
        key[k:] |= data[:len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    return key, begin, begin + lengths


def _grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for (lang, fold), same in frame.groupby(["lang", "fold"]):
            key, begin, end = _keys(same["text"].tolist())
            edge = np.zeros(len(key) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, end, -1)
            found, n = np.unique(key[np.cumsum(edge[:-1]) > 0], return_counts=True)
            yield pd.DataFrame({"lang": lang, "fold": fold, "gram": found.view(np.int64), "n": n})


def kneser_ney(counts: pd.DataFrame) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    """Probabilities of an interpolated modified Kneser-Ney model of one language.

    ``counts`` has ``gram`` (the predicted byte last, the bytes before it
    above) and ``n``. Yields for each size the n-grams with their ``p``,
    interpolated with all shorter ones, and the contexts with their weight
    ``back`` on the shorter model.
    """
    tables = {ORDER: (counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy(np.int64))}
    for size in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each byte seen before it.
        tables[size] = np.unique(tables[size + 1][0] & np.uint64((1 << 8 * size) - 1), return_counts=True)
    shorter = (np.zeros(1, np.uint64), np.full(1, 1 / 256))
    for size, (gram, n) in sorted(tables.items()):
        order = np.argsort(gram)
        gram, n = gram[order], n[order]
        n1, n2, n3, n4 = ((n == k).sum() for k in (1, 2, 3, 4))
        discounts = np.array([0.5, 0.75, 0.9])      # where there are too few n-grams to estimate them
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = np.maximum(0.05, [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        less = np.minimum(discounts[np.minimum(n, 3) - 1], n)
        contexts, at = np.unique(gram >> np.uint64(8), return_inverse=True)
        total = np.bincount(at, n)
        back = np.bincount(at, less) / total
        below = gram & np.uint64((1 << 8 * (size - 1)) - 1)
        p = (n - less) / total[at] + back[at] * shorter[1][np.searchsorted(shorter[0], below)]
        yield size, "p", gram, p
        yield size, "back", contexts, back
        shorter = (gram, p)


class Model:
    """The probabilities as hash tables of numpy arrays, for lookups of many n-grams at once."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.tables: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for lang, own in counts.groupby("lang"):
            for size, column, key, value in kneser_ney(own):
                self.tables[lang, size, column] = (key, np.log(value))

    def find(self, lang: str, size: int, column: str, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables[lang, size, column]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return keys[at] == key, values[at]

    def log(self, lang: str, key: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each n-gram."""
        out, back = np.full(len(key), -np.log(256.0)), np.zeros(len(key))
        left = np.arange(len(key))
        for size in range(ORDER, 0, -1):
            gram = key[left] & np.uint64((1 << 8 * size) - 1)
            hit, value = self.find(lang, size, "p", gram)
            out[left[hit]] = value[hit] + back[left[hit]]
            left, gram = left[~hit], gram[~hit]
            hit, value = self.find(lang, size, "back", gram >> np.uint64(8))
            back[left[hit]] += value[hit]
        out[left] += back[left]
        return out


def training_texts(docs: DataFrame, trusted: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``texts`` of the ``trusted`` texts of each ``lang``, chosen by hash and dealt into folds."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = trusted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    # The ids of the sample are bounded, so they go to the texts and not the texts to them.
    sample = F.broadcast(sample.select("doc_id", (F.col("place") % FOLDS).alias("fold")))
    return common.store(docs.select("doc_id", "lang", "text").join(sample, "doc_id"), "training-texts")


def gram_counts(sample: DataFrame) -> DataFrame:
    """How often each fold of each language has an n-gram."""
    return common.store(sample.select("lang", "fold", "text").mapInPandas(
        _grams, "lang string, fold int, gram long, n long").groupBy("lang", "fold", "gram").agg(F.sum("n").alias("n")), "grams")


def fitted(counts: DataFrame) -> Model:
    """A model of the counted folds; their number of n-grams is bounded by the size of the sample."""
    return Model(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def train(docs: DataFrame, trusted: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """A model of at most ``texts`` of the ``trusted`` texts of each ``lang``."""
    return fitted(gram_counts(training_texts(docs, trusted, texts)))


def _read(model: Model, frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``perplexities`` of the texts of ``frame``."""
    known = sorted({lang for lang, _, _ in model.tables})
    size = frame["text"].str.len().fillna(0).to_numpy(np.int64)
    for i, j in common.groups_of(size, size, 1 << 20):
        part = frame.iloc[i:j]
        best = np.full(len(part), np.nan)
        for lang in known:
            mine = np.flatnonzero(((part["lang"] == lang) | ~part["lang"].isin(known)).to_numpy())
            if not len(mine):
                continue
            key, begin, end = _keys(part["text"].iloc[mine].tolist())
            found, at = np.unique(key, return_inverse=True)
            total = np.concatenate([[0.0], np.cumsum(model.log(lang, found)[at])])
            n = end - begin
            value = np.where(n > 0, np.exp(-(total[end] - total[begin]) / np.maximum(n, 1)), np.nan)
            best[mine] = np.fmin(best[mine], value)
        yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang": part["lang"].to_numpy(),
                            "perplexity": pd.array(np.where(np.isnan(best), None, best), "Float64")})


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` for each byte of the whole text.

    A text in a language that the model lacks is read by the language that
    suits it best. Without any text the perplexity is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from _read(shared.value, frame)
    return docs.select("doc_id", "lang", "text").mapInPandas(run, _PERPLEXITIES)


def unseen(sample: DataFrame, counts: DataFrame) -> DataFrame:
    """``perplexities`` of the training texts, each under a model of the folds that it is not in.

    The only text of a language has no such model, and its perplexity is null.
    The size of the sample bounds what a task gets.
    """
    def run(texts: pd.DataFrame, grams: pd.DataFrame) -> pd.DataFrame:
        model = Model(grams.groupby(["lang", "gram"], as_index=False)["n"].sum())
        return pd.concat(_read(model, texts)) if len(texts) else pd.DataFrame(columns=["doc_id", "lang", "perplexity"])

    others = counts.withColumn("out", F.explode(F.array(*map(F.lit, range(FOLDS))))).where("out <> fold").select(
        "lang", F.col("out").alias("fold"), "gram", "n")
    return sample.select("doc_id", "lang", "fold", "text").groupBy("lang", "fold").cogroup(
        others.groupBy("lang", "fold")).applyInPandas(run, _PERPLEXITIES)


def judged(docs: DataFrame, trusted_ids: DataFrame, texts: int = TRAINING_TEXTS, passing: float = PASSING,
           margin: float = MARGIN) -> DataFrame:
    """Perplexity of each document, the limit of its language, and whether it passes.

    ``docs`` has a unique ``doc_id``, ``text`` and ``lang``; ``trusted_ids``
    has the ``doc_id`` of texts known to be good. Empty and null texts don't
    pass. A language with fewer than two trusted texts, or a null one, has the
    highest limit of all. Without any limit there is nothing to judge by, and
    all other texts pass. Returns ``doc_id, lang, perplexity, limit, kept``.
    """
    trusted = docs.where("lang is not null and text <> ''").select("doc_id", "lang").join(
        trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = training_texts(docs, trusted, texts)
    counts = gram_counts(sample)
    model = fitted(counts)
    if not model.tables:
        text = F.coalesce(F.trim("text"), F.lit(""))
        return docs.select("doc_id", "lang", F.lit(None).cast("double").alias("perplexity"),
                           F.lit(None).cast("double").alias("limit"), (text != "").alias("kept"))
    scores = common.store(perplexities(docs, model), "perplexities")
    others = scores.join(trusted.select("doc_id"), "doc_id").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_anti")
    limits = others.union(unseen(sample, counts)).groupBy("lang").agg(
        (F.percentile_approx("perplexity", passing, 10000) * margin).alias("limit"))
    # One row for each language of the model.
    limits = common.store(limits, "limits")
    highest = limits.agg(F.max("limit")).first()[0]
    out = scores.join(F.broadcast(limits), "lang", "left").withColumn("limit", F.coalesce("limit", F.lit(highest).cast("double")))
    return out.select("doc_id", "lang", "perplexity", "limit",
                      (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))).alias("kept"))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of documents that people labelled as good and not toxic."""
    return common.read(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its perplexity under a model of trusted texts, and whether it passes."""
    return judged(common.read(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir))
