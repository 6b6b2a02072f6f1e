"""The language of a text, by word frequencies with backoff to character n-grams.

The model holds how often each word, and each character n-gram of words, occurs
per language. A known word scores its log frequency in each language. An unseen
word falls back to its character 4-grams, then to shorter ones, down to single
characters: the longest length of which the model knows at least one n-gram
counts. The language with the greatest sum over all words of a text wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelens.llm.samples import fold, spread
from quakelens.llm.work import mapped, slices, table

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: Expected number of labelled texts to learn from, per language.
SAMPLE_PER_LANGUAGE = 4_000
MAX_LANGUAGES = 200
#: Words, and n-grams of each length, that the model keeps per language (the most frequent).
KEPT_PER_LANGUAGE = 20_000
#: Scored words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
UNDETERMINED = "und"


def grams(word: str, length: int) -> list[str]:
    """The n-grams of a word with its start and end marked; single characters are unmarked."""
    if length == 1:
        return list(word)
    marked = f" {word} "
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = {}
    for batch in slices(batches):
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
    for lang, seen in words.items():
        # Length 0 stands for whole words.
        counts = {0: seen}
        for length in range(1, LONGEST_GRAM + 1):
            counts[length] = Counter()
            for word, n in seen.items():
                for gram in grams(word, length):
                    counts[length][gram] += n
        for length, found in counts.items():
            yield pa.record_batch(
                [pa.array([lang] * len(found), pa.string()), pa.array([length] * len(found), pa.int32()),
                 pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                ["lang", "length", "gram", "n"])


class LanguageModel:
    """Log frequencies per language of words (length 0) and character n-grams."""

    def __init__(self, counts: list[tuple[str, int, str, int, int]]):
        """``counts`` has language, length, gram, occurrences, and all occurrences of that length."""
        self.languages = sorted({row[0] for row in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        totals = np.ones((LONGEST_GRAM + 1, len(self.languages)))
        for lang, length, _, _, total in counts:
            totals[length, place[lang]] = total
        self.tables: list[dict[str, np.ndarray]] = []
        for length in range(LONGEST_GRAM + 1):
            found: dict[str, np.ndarray] = {}
            for lang, size, gram, n, _ in counts:
                if size == length:
                    found.setdefault(gram, np.full(len(self.languages), 0.5))[place[lang]] += n
            self.tables.append({gram: np.log(n / (totals[length] + 1)) for gram, n in found.items()})

    def score(self, word: str) -> np.ndarray:
        """The word's log frequency per language, from the longest form that is known."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            parts = [p for g in grams(word, length) if (p := self.tables[length].get(g)) is not None]
            if parts:
                return np.mean(parts, axis=0)
        return np.zeros(len(self.languages))


class _Remembered(dict):
    """Row numbers of scored words; the scores are rows of one matrix."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1 << 12, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.score(word)
        self[word] = row
        return row


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of ``labelled``; rows without text or language don't count."""
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang"))
    sample = spread(rows, "doc_id", "lang", SAMPLE_PER_LANGUAGE, MAX_LANGUAGES).where(
        "text is not null").select("text", "lang")
    counts = mapped(sample, _count, "lang string, length int, gram string, n long").groupBy(
        "lang", "length", "gram").agg(F.sum("n").alias("n"))
    of_length = Window.partitionBy("lang", "length")
    ranked = counts.select(
        "lang", "length", "gram", "n", F.sum("n").over(of_length).alias("total"),
        F.row_number().over(of_length.orderBy(F.desc("n"), "gram")).alias("rank"))
    kept = ranked.where(F.col("rank") <= KEPT_PER_LANGUAGE).drop("rank")
    return LanguageModel([tuple(row) for row in kept.toLocalIterator()])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text.

    ``score`` is the language's share of the likelihood under equal priors. Of
    equally likely languages the first by name wins. A null text, a text
    without a letter, and any text under a model without languages give ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(shared.value)
        languages = shared.value.languages
        for batch in slices(batches):
            if len(known) > REMEMBERED_WORDS:
                known = _Remembered(shared.value)
            names, scores = [], []
            for text in batch["text"].to_pylist():
                words = WORD.findall(text.lower()) if text and languages else ()
                if not words:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                total = known.scores[rows].sum(axis=0)
                best = int(total.argmax())
                names.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()),
                                   pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return mapped(rows, run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
