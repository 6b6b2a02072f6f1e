"""Spelling variants: frequent words and the rare ones that differ from them by one letter.

Words that differ by one inserted, deleted or replaced letter have letter counts
whose squared distance is at most two. The words are put into blocks of equal
length that also agree in how many of their letters belong to each of a few
groups of letters. One edit moves a word to a neighbouring block at most, so each
word visits those blocks, where one matrix product gives its squared distances
to all words. The few pairs within two are then checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.llm.blocks import met
from quakelens.llm.work import mapped, slices, small, staged

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter words have too many neighbours that mean something else.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a near one that is so many times as frequent.
DOMINANCE = 10
#: Letters of about equal frequency; all others form one more group.
LETTER_GROUPS = ("eshup", "anlmv", "trdgfkj")
#: Bits of a group's letter count in the number of a block; greater counts start again from 0.
COUNT_BITS = 12
#: Words of one block that a task compares others with; larger blocks are cut into parts.
BLOCK_WORDS = 16_384
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Squared distances, and letters of candidate pairs, that are held at a time.
CELLS = 1 << 24


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs in all whole texts; only A to Z are lower-cased.

    Words are stretches of Latin letters. Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])
            counts.clear()
            return rows

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                # Bytes lower-case ASCII letters only.
                words = LETTERS.findall((text or "").encode().lower().decode())
                counts.update([word for word in words if len(word) >= least_letters])
                if len(counts) >= COUNTED_WORDS:
                    yield flush()
        yield flush()

    found = mapped(docs.select(text_col), run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def block_number(counts: list[Column]) -> Column:
    """One number for the letters of each group that a word has."""
    number = F.lit(0).cast("long")
    for count in counts:
        number = F.shiftleft(number, COUNT_BITS).bitwiseOR(F.pmod(count, F.lit(1 << COUNT_BITS)).cast("long"))
    return number


def group_counts(word: Column) -> Column:
    """How many letters of a word belong to each group."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in LETTER_GROUPS]
    return F.array(*counts, F.length(word) - sum(counts[1:], counts[0]))


def visits(groups: Column) -> Column:
    """The block of a word, and those where words with one letter more or another letter are.

    Of two neighbouring blocks of one length, the words of one visit the other.
    """
    places = range(len(LETTER_GROUPS) + 1)

    def visit(guest: int, **by: int) -> Column:
        number = block_number([groups[i] + by.get(f"g{i}", 0) for i in places])
        return F.struct(F.lit(guest).alias("guest"), number.alias("number"))

    return F.array(visit(0), visit(1), *[visit(2, **{f"g{i}": 1}) for i in places],
                   *[visit(2, **{f"g{i}": -1, f"g{j}": 1}) for i, j in combinations(places, 2)])


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, filled up with zeros, and its length."""
    text = np.array(words, dtype=np.str_)
    return text.view(np.uint32).reshape(len(words), -1), np.char.str_len(text)


#: Column of each letter's count: a to z, then the letters from U+00C0 on; column 0 is for what fills up a word.
COLUMN = np.zeros(256, np.int64)
COLUMN[[*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = range(1, 91)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each word has each Latin letter."""
    width = int(COLUMN.max()) + 1
    cells = COLUMN[points] + np.arange(0, len(points) * width, width)[:, None]
    return np.bincount(cells.ravel(), minlength=len(points) * width).reshape(-1, width)[:, 1:].astype(np.float32)


def one_edit(one: np.ndarray, one_size: np.ndarray, two: np.ndarray, two_size: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one replaced letter or one that only the longer word has."""
    width = max(one.shape[1], two.shape[1]) + 1
    one, two = (np.pad(points, ((0, 0), (0, width - points.shape[1]))) for points in (one, two))
    swap = one_size < two_size
    one, two = np.where(swap[:, None], two, one), np.where(swap[:, None], one, two)
    more = np.abs(one_size - two_size)
    short = np.minimum(one_size, two_size)
    differ = one != two
    replaced = (more == 0) & (differ.sum(1) == 1)
    # Equal up to the first difference, and from there on when the longer word is moved by one.
    first = differ.argmax(1)
    later = np.arange(width - 1) >= first[:, None]
    moved = (one[:, 1:] != two[:, :-1]) & later & (np.arange(width - 1) < short[:, None])
    return replaced | ((more == 1) & ~moved.any(1))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of ``words`` that differ by one letter, once in either order."""
    words = staged(words.select("word", "n", group_counts(F.col("word")).alias("groups")), "grouped")
    blocks = words.select("word", "n", F.inline(visits(F.col("groups"))))
    sizes = words.groupBy(block_number([F.col("groups")[i] for i in range(len(LETTER_GROUPS) + 1)]).alias("number")).count()
    crowded = staged(sizes.where(F.col("count") > BLOCK_WORDS), "crowded")
    parts = small(crowded.select("number", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts")))
    cut = blocks.join(parts, "number", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # A word is in one part of its block; guests visit all parts.
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    part = F.when(F.col("guest") == 0, own).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = cut.select("number", "guest", "word", "n", F.explode(part).alias("part")).select(
        F.struct("number", "part").alias("key"), "guest", "word", "n")
    packed = dealt.select(F.concat_ws("/", "key.number", "key.part").alias("block"), "guest", "word", "n")

    def prepare(own: pa.Table):
        names = own["word"].to_pylist()
        points, sizes = letters(names)
        counts = letter_counts(points)
        used = counts.any(0)
        # |a - b|^2 = |a|^2 + |b|^2 - 2ab: with two more columns, one product gives half of 2 - |a - b|^2.
        # Letters that the block lacks add nothing to ab.
        norms = (counts ** 2).sum(1)[:, None]
        factor = np.hstack((counts[:, used], 1 - norms / 2, np.ones_like(norms))).T.copy()
        return np.array(names, object), own["n"].to_numpy(), points, sizes, used, factor

    def meet(block, guests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, n, points, sizes, used, factor = block
        step = max(1, CELLS // len(names))
        for start in range(0, guests.num_rows, step):
            part = guests.slice(start, step)
            words = part.column("word").to_pylist()
            guest_points, guest_sizes = letters(words)
            guest_counts = letter_counts(guest_points)
            norms = (guest_counts ** 2).sum(1)[:, None]
            halves = np.hstack((guest_counts[:, used], np.ones_like(norms), -norms / 2)) @ factor
            one, two = np.divmod(np.flatnonzero(halves >= 0), len(names))
            held = max(1, CELLS // (points.shape[1] + guest_points.shape[1]))
            near = np.concatenate([np.empty(0, bool)] + [one_edit(
                guest_points[one[i:i + held]], guest_sizes[one[i:i + held]], points[two[i:i + held]], sizes[two[i:i + held]])
                for i in range(0, len(one), held)])
            one, two = one[near], two[near]
            words = np.array(words, object)
            # Words of one block visit it themselves and meet twice.
            once = (part.column("guest").to_numpy()[one] == 2) | (words[one] < names[two])
            one, two = one[once], two[once]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[one], pa.string()), pa.array(part.column("n").to_numpy()[one]),
                 pa.array(names[two], pa.string()), pa.array(n[two])], ["word", "n", "near", "near_n"])

    return met(packed, prepare, meet, "word string, n long, near string, near_n long")


def spelling_forms(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every word of ``words`` (``word, n``, each word once).

    ``form`` is the most frequent word that differs by one letter (of equally
    frequent ones the first in code-point order), if it is ``dominance`` times
    as frequent, else null. ``root`` is the word at the end of the chain of
    forms, or the word itself. No words give an empty result.
    """
    words = staged(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    both = pairs.select("word", "near", "near_n").union(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = F.col("near_n") >= dominance * F.col("n")
    found = staged(words.join(best, "word", "left").withColumn("near_n", -F.col("best.less")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")), "forms")
    # Each step along the forms leads to a word that is many times as frequent, so chains are short.
    roots = staged(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
