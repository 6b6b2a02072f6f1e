"""Quality rules for texts: a linear-chain conditional random field marks each line as content.

Every non-blank line is described by a few yes-or-no features. The field scores
a labelling by weights of features per label and of label changes between
neighbouring lines; Viterbi decoding finds the best one. A text is kept if
content lines hold at least half of its word characters, and if it passes the
base rules on length and repetition.

Only whole texts are marked good or bad. So that the field learns where content
ends, it is trained on spans of good and of bad texts joined to one sequence,
whose lines count as content and as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.samples import spread
from quakelens.llm.work import mapped, slices, staged, table

LEAST_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEAST_CONTENT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
#: Expected number of labelled texts to learn from, per class.
SAMPLE_PER_CLASS = 2_000
#: Lines of a sampled text that one span holds; longer texts give several spans.
SPAN_LINES = 32
STEPS = 150
PENALTY = 1e-3
#: Upper bounds of the classes that a line's measures fall into.
BOUNDS = {"words": (3, 8, 20, 60), "symbol_share": (0.0, 0.02, 0.1), "capital_share": (0.02, 0.15, 0.6),
          "mark_share": (0.01, 0.06, 0.15), "distinct_share": (0.3, 0.6, 0.85), "digit_share": (0.0, 0.05, 0.2),
          "word_length": (2.5, 4.0, 7.0, 10.0)}
FEATURES = 1 + sum(len(b) + 1 for b in BOUNDS.values()) + 2
#: The signs whose shares of a line are measured, as UTF-8.
_SYMBOLS, _MARKS, _DIGITS = SYMBOLS.encode(), b"!?;:/\\=+_~^@[]{}\"'", b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENDS = tuple(sign.encode() for sign in ".!?…。")


def line_measures(words: list[bytes], repeated: bool) -> list[float]:
    """The measures of one line, and whether it equals an earlier one."""
    joined = b"".join(words)
    size, chars = len(joined), len(joined.decode("utf-8", "replace"))
    symbols, capitals, marks, digits = (
        (size - len(joined.translate(None, signs))) / chars for signs in (_SYMBOLS, _CAPITALS, _MARKS, _DIGITS))
    return [len(words), symbols, capitals, marks, len(set(words)) / len(words), digits, chars / len(words),
            repeated, joined.endswith(_ENDS)]


def features(measures: np.ndarray) -> np.ndarray:
    """Yes-or-no features of lines: the class of each measure, and the two plain ones."""
    columns = [np.ones(len(measures))]
    for place, bounds in enumerate(BOUNDS.values()):
        level = np.searchsorted(bounds, measures[:, place], "left")
        columns.extend((level == i).astype(float) for i in range(len(bounds) + 1))
    columns.extend(measures[:, len(BOUNDS):].T)
    return np.stack(columns, axis=1)


def read_text(text: str | None) -> tuple[tuple[int, int, int, int, int], np.ndarray, np.ndarray]:
    """Base counts of a text, and word characters and features of its non-blank lines.

    The counts are words, characters in words, symbols, repeated lines, and
    words in three-word windows that occur at least twice.
    """
    raw = (text or "").encode("utf-8")
    seen, repeats, measures, words = set(), 0, [], []
    for line in raw.split(b"\n"):
        # The white space of bytes is exactly the ASCII characters that part words here.
        found = line.split()
        if found:
            again = line in seen
            seen.add(line)
            repeats += again
            measures.append(line_measures(found, again))
            words += found
    chars = np.array([round(m[0] * m[6]) for m in measures], np.int64)
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    counts = (len(words), int(chars.sum()), symbols, repeats, repeated_words(words))
    return counts, chars, features(np.array(measures, float).reshape(len(measures), len(BOUNDS) + 2))


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice, each word counted once."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) > 1 << 21:  # three numbers no longer fit 63 bits
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(number) + ids[2:]
    else:
        windows = (ids[:-2] * len(number) + ids[1:-1]) * len(number) + ids[2:]
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


class LineField:
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 2))
        self.change = np.zeros((2, 2))

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """The most probable labels of a text's lines, by Viterbi; ties go to content."""
        if not len(lines):
            return np.empty(0, np.int64)
        own = (lines @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.change.tolist()
        bad, good = own[0]
        came = []
        for next_bad, next_good in own[1:]:
            from_bad = (bad + stay0 > good + to0, bad + to1 > good + stay1)
            came.append(from_bad)
            bad, good = (next_bad + (bad + stay0 if from_bad[0] else good + to0),
                         next_good + (bad + to1 if from_bad[1] else good + stay1))
        label = int(good >= bad)
        labels = [label]
        for from_bad in reversed(came):
            label = int(not from_bad[label])
            labels.append(label)
        return np.array(labels[::-1])

    def fit(self, sequences: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Maximum likelihood by gradient steps over all sequences at once.

        ``sequences`` and the ``labels`` of their lines are padded to one length.
        """
        count, longest, _ = sequences.shape
        inside = np.arange(longest) < lengths[:, None]
        truth = np.eye(2)[labels] * inside[:, :, None]
        true_change = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        total, speed = inside.sum(), [np.zeros_like(self.weights), np.zeros_like(self.change)]
        for _ in range(STEPS):
            own = sequences @ self.weights
            ahead, back = np.zeros((count, longest, 2)), np.zeros((count, longest, 2))
            ahead[:, 0] = own[:, 0]
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.change, axis=1) + own[:, t]
                ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(self.change + (own[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(inside[:, t + 1, None], step, 0)
            norm = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            expected = np.exp(ahead + back - norm) * inside[:, :, None]
            slope = np.einsum("ntf,ntl->fl", sequences, truth - expected) / total - PENALTY * self.weights
            pair = (ahead[:, :-1, :, None] + self.change + (own + back)[:, 1:, None, :] - norm[..., None])
            moved = (np.exp(pair) * inside[:, 1:, None, None]).sum(axis=(0, 1))
            change_slope = (true_change - moved) / total - PENALTY * self.change
            speed = [0.9 * speed[0] + slope, 0.9 * speed[1] + change_slope]
            self.weights += speed[0]
            self.change += speed[1]


def join_spans(spans: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training sequences of ``spans`` (label, features of lines), with lengths and labels of lines.

    Each good span is joined to a bad one, every other time behind it. Spans
    without a partner stay alone.
    """
    bad, good = ([span for span in spans if span[0] == label] for label in range(2))
    pairs = [[a, b] if place % 2 else [b, a] for place, (a, b) in enumerate(zip(bad, good))]
    joined = pairs + [[span] for span in bad[len(pairs):] + good[len(pairs):]]
    lengths = np.array([sum(len(lines) for _, lines in parts) for parts in joined])
    sequences = np.zeros((len(joined), lengths.max(), FEATURES))
    labels = np.zeros(sequences.shape[:2], int)
    for place, parts in enumerate(joined):
        sequences[place, :lengths[place]] = np.concatenate([lines for _, lines in parts])
        labels[place, :lengths[place]] = np.repeat([label for label, _ in parts], [len(lines) for _, lines in parts])
    return sequences, lengths, labels


def learn_lines(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                quality_col: str = "quality") -> LineField:
    """Learn from a bounded sample of ``labels`` (1 good, 0 bad) and the texts with the same id.

    Without labelled texts all lines are content.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(quality_col).cast("int").alias("quality")).where("quality in (0, 1)")
    drawn = spread(known, "doc_id", "quality", SAMPLE_PER_CLASS, 2)
    # The sample is bounded, so it can be broadcast and the texts needn't be shuffled.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            quality, found = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["quality"].to_pylist()):
                lines = read_text(text)[2].astype(np.int8)
                for start in range(0, len(lines), SPAN_LINES):
                    quality.append(label)
                    found.append(lines[start:start + SPAN_LINES].tobytes())
            yield pa.record_batch([pa.array(quality, pa.int32()), pa.array(found, pa.binary())],
                                  ["quality", "lines"])

    described = staged(mapped(texts, describe, "quality int, lines binary"), "lines")
    # Very long texts give many sequences; the same expected number of each class is drawn from them.
    drawn = spread(described, "lines", "quality", SAMPLE_PER_CLASS, 2).collect()
    field = LineField()
    if not drawn:
        return field
    field.fit(*join_spans([(row["quality"], np.frombuffer(row["lines"], np.int8).reshape(-1, FEATURES))
                           for row in drawn]))
    return field


def judge(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``kept`` and ``content_share`` of every row.

    A null, empty or blank text has no words and fails the base rules.
    """
    shared = docs.sparkSession.sparkContext.broadcast((field.weights, field.change))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LineField()
        own.weights, own.change = shared.value
        for batch in slices(batches):
            rows, shares = [], []
            for text in batch["text"].to_pylist():
                counts, chars, lines = read_text(text)
                rows.append(counts)
                shares.append(float(chars @ own.decode(lines)) / counts[1] if counts[1] else 0.0)
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.record_batch([batch["doc_id"], *[pa.array(np.ascontiguousarray(c)) for c in columns],
                                   pa.array(shares, pa.float64())], ["doc_id", *names, "content_share"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = mapped(rows, run, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", content_share double")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return found.select("doc_id", *names, failed.alias("base_failed"),
                        (~failed & (F.col("content_share") >= LEAST_CONTENT_SHARE)).alias("kept"), "content_share")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts and verdict of every document, by lines learned from the quality labels."""
    docs = table(spark, source_dir, "documents")
    return judge(docs, learn_lines(docs, table(spark, source_dir, "labels")))
