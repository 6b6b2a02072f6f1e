"""Toxicity of texts: a linear classifier on character n-grams, scaled by naive Bayes.

Features are the distinct character 3- to 6-grams of the lower-cased text,
hashed into buckets. Each counts with the log ratio of its smoothed document
frequencies in toxic and in other labelled texts, and texts are scaled to about
one length; logistic regression learns a weight for each bucket on top of that. Only the buckets that tell the classes apart
best enter the model, which keeps it small and scoring fast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.samples import fold, spread
from quakelens.llm.work import mapped, ship_package, slices, staged, table

GRAM_LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 20
#: Expected number of labelled texts to learn from, per class.
SAMPLE_PER_CLASS = 6_000
KEPT_BUCKETS = 2_048
#: Labelled texts that must hold a bucket for it to enter the model.
LEAST_TEXTS = 3
#: Tasks that count the sample; each returns one count per class and bucket.
COUNTING_TASKS = 6
#: Newton steps of the fit, and steps that solve for the direction of each.
STEPS = 25
INNER_STEPS = 60
PENALTY = 0.01
REJECT_FROM = 0.7
#: Characters of a long text that are hashed at a time.
SPAN = 1 << 16


def buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, with repeats, span by span.

    One space is added on either side, so that words at the ends look like others.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), SPAN):
        part = codes[start:start + SPAN + GRAM_LENGTHS[-1] - 1]
        rolling = part.copy()
        for length in range(2, GRAM_LENGTHS[-1] + 1):
            if len(part) < length:
                break
            rolling = rolling[:len(part) - length + 1] * np.uint32(0x01000193) ^ part[length - 1:]
            if length in GRAM_LENGTHS:
                mixed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(0x2C1B3C6D + 2 * length)
                yield mixed >> np.uint32(12)


class ToxicityModel:
    """A weight for each kept bucket, and a bias."""

    def __init__(self, kept: np.ndarray, ratio: np.ndarray):
        self.place = np.zeros(BUCKETS, np.int32)
        self.place[kept] = np.arange(1, len(kept) + 1)
        self.ratio = ratio
        self.weights = np.zeros(len(kept))
        self.bias = 0.0

    def features(self, text: str | None) -> np.ndarray:
        """Numbers of the kept buckets that occur in a text."""
        found = [(at := self.place[part])[at > 0] for part in buckets(text or "")]
        return np.unique(np.concatenate(found)) - 1 if found else np.empty(0, np.int64)

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """Logistic regression over all given texts, by Newton steps with conjugate gradients."""
        if not len(texts) or not len(self.weights):
            share = (toxic.sum() + 0.5) / (len(toxic) + 1)
            self.bias = float(np.log(share / (1 - share)))
            return
        column = np.concatenate(texts)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        value = self.ratio[column]
        value = value / np.sqrt(np.bincount(row, value ** 2, len(texts)) + 1)[row]
        # The bias comes last and has no penalty.
        penalty = np.append(np.full(len(self.weights), PENALTY), 0.0)

        def margins(w: np.ndarray) -> np.ndarray:
            return np.bincount(row, value * w[column], len(texts)) + w[-1]

        def gathered(errors: np.ndarray) -> np.ndarray:
            return np.append(np.bincount(column, value * errors[row], len(self.weights)), errors.sum())

        def loss(w: np.ndarray) -> float:
            return np.logaddexp(0, margins(w) * (1 - 2 * toxic)).sum() + (penalty * w * w).sum() / 2

        w = np.zeros(len(penalty))
        for _ in range(STEPS):
            chance = 1 / (1 + np.exp(-np.clip(margins(w), -30, 30)))
            slope, curve = gathered(chance - toxic) + penalty * w, chance * (1 - chance)
            if np.abs(slope).max() < 1e-3:
                break
            step, left, way = np.zeros(len(w)), -slope, -slope
            for _ in range(INNER_STEPS):
                bent = gathered(curve * margins(way)) + penalty * way
                far = (left @ left) / (way @ bent)
                step, rest = step + far * way, left - far * bent
                way, left = rest + (rest @ rest) / (left @ left) * way, rest
                if left @ left < 1e-4 * (slope @ slope):
                    break
            before, share = loss(w), 1.0
            while share > 1e-4 and loss(w + share * step) > before:
                share /= 2
            w = w + share * step
        self.weights, self.bias = w[:-1], float(w[-1])

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        ratios = self.ratio[found := self.features(text)]
        margin = self.weights[found] @ ratios / np.sqrt(ratios @ ratios + 1) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, counts = np.zeros(2, np.int64), np.zeros((2, BUCKETS), np.int32)
    for batch in slices(batches):
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            texts[toxic] += 1
            found = list(buckets(text))
            if found:
                counts[toxic, np.unique(np.concatenate(found))] += 1
    for toxic in range(2):
        yield pa.record_batch([pa.array([toxic], pa.int32()), pa.array([texts[toxic]]),
                               pa.array([counts[toxic].tobytes()], pa.binary())],
                              ["toxic", "texts", "counts"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` and the texts of ``docs`` with the same id.

    Labels other than 0 and 1 don't count; null texts count as empty. Without
    labelled texts every score is one half.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(toxic_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    drawn = spread(known, "doc_id", "toxic", SAMPLE_PER_CLASS, 2)
    texts_of = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample is bounded, so it can be broadcast and the texts needn't be shuffled.
    sample = staged(texts_of.join(F.broadcast(drawn), "doc_id").select("text", "toxic")
                    .repartition(COUNTING_TASKS), "labelled")
    texts, counts = np.zeros(2), np.zeros((2, BUCKETS))
    for part in mapped(sample.coalesce(COUNTING_TASKS), _bucket_counts,
                       "toxic int, texts long, counts binary").toLocalIterator():
        texts[part["toxic"]] += part["texts"]
        counts[part["toxic"]] += np.frombuffer(part["counts"], np.int32)
    share = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    # How surely a bucket tells the classes apart: its log ratio over that ratio's standard error.
    certainty = np.abs(ratio) / np.sqrt(1 / (counts[0] + 1) + 1 / (counts[1] + 1))
    certainty[counts.sum(axis=0) < LEAST_TEXTS] = 0
    kept = np.sort(np.argsort(-certainty, kind="stable")[:KEPT_BUCKETS])
    kept = kept[certainty[kept] > 0]
    model = ToxicityModel(kept, ratio[kept])
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.features(t).astype(np.int32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "found"])

    fitted = [(row["toxic"], np.frombuffer(row["found"], np.int32))
              for row in mapped(sample, featurize, "toxic int, found binary").toLocalIterator()]
    model.fit([found for _, found in fitted], np.array([toxic for toxic, _ in fitted], float))
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, from whole texts; a null text counts as empty."""
    spark = SparkSession.active()
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, source_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = learn_toxicity(docs, table(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
