"""Stretches of a text in which the same words come again and again, and the text without them.

A run is a stretch of words that equals itself shifted by its period and that no
neighbouring word extends. Every run ends in a square (two equal halves of one
period each) after which the text goes on differently. Such a square starts at
two suffixes whose common prefix is exactly one period long, so both lie in one
interval of the suffix array, on either side of a place where the common prefix
of neighbours (LCP) has that length. For each such place the suffixes of the
smaller side are looked up one period further and one period back: if that
suffix lies on the other side, there is a square. Squares are then rotated to
the left as far as the words agree, which gives the runs.

All steps work on NumPy arrays over the words of many texts at once; suffixes of
different texts never share a prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.llm.work import mapped, slices

#: A run repeats its period at least so often and has at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Texts are searched together until they have so many words; a longer text is searched alone.
WORDS_AT_ONCE = 250_000
#: Suffixes that are looked up at a time.
LOOKUPS = 1 << 22
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_ranks(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The suffix array of numbered words, its LCP array and the ranks by the first 1, 2, 4, ... words.

    Each text ends with a word 0, which no two suffixes share. Only suffixes
    that still agree with a neighbour are sorted again in each round.
    """
    total = len(words)
    keys = texts * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.concatenate(([True], keys[1:] != keys[:-1]))
    first = np.maximum.accumulate(np.where(starts, np.arange(total), 0))
    rank = np.empty(total, np.int64)
    rank[order] = first
    levels, split_at = [rank], np.zeros(total, np.int8)
    alone = starts & np.concatenate((starts[1:], [True]))
    slots = np.flatnonzero(~alone)
    while len(slots):
        rank, step = levels[-1], 1 << (len(levels) - 1)
        suffixes = order[slots]
        keys = rank[suffixes] * total + rank[suffixes + step]
        sorting = np.argsort(keys)
        suffixes, keys = suffixes[sorting], keys[sorting]
        order[slots] = suffixes
        starts = np.concatenate(([True], keys[1:] != keys[:-1]))
        # A group that was there before starts anew where it did; only places inside it are new.
        new = starts & (slots != keys // total)
        split_at[slots[new]] = len(levels)
        rank = rank.copy()
        rank[suffixes] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))]
        levels.append(rank)
        slots = slots[~(starts & np.concatenate((starts[1:], [True])))]
    common = np.zeros(total, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        places = np.flatnonzero(split_at > level)
        reach = common[places]
        same = levels[level][order[places - 1] + reach] == levels[level][order[places] + reach]
        common[places] = reach + (same << level)
    return order, common, levels


def intervals(common: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the suffix array with a common prefix, and the first and last suffix that share it.

    Suffixes left of a place share more than that prefix with their neighbours,
    so two suffixes lie on both sides of one place only. With ``least`` of four
    or more, places whose prefix fewer than four suffixes share are left out.
    """
    padded = np.concatenate((common, np.zeros(3, np.int64)))
    places = np.flatnonzero(common)
    if least >= 4:
        # Three neighbouring places must reach as deep; most don't.
        two_left, left, right, two_right = (padded[places + shift] >= padded[places] for shift in (-2, -1, 1, 2))
        places = places[(two_left & left) | (left & right) | (right & two_right)]
    depth = common[places]
    lows = [padded]
    while lows[-1].any() and len(lows[-1]) > 1 << len(lows):
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    low, high = places.copy(), places + 1
    for level in range(len(lows) - 1, -1, -1):
        width = 1 << level
        at = low - width
        low = np.where((at >= 0) & (lows[level][np.maximum(at, 0)] > depth), at, low)
        at = np.minimum(high, len(lows[level]) - 1)
        high = np.where((high == at) & (lows[level][at] >= depth), high + width, high)
    return places, low - 1, high - 1


def squares(order: np.ndarray, common: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of the squares after which the text goes on differently."""
    places, first, last = intervals(common, least)
    place_of = np.empty(len(order), np.int64)
    place_of[order] = np.arange(len(order))
    left_is_smaller = places - first <= last - places + 1
    start = np.where(left_is_smaller, first, places)
    sizes = np.where(left_is_smaller, places - first, last - places + 1)
    other_low = np.where(left_is_smaller, places, first)
    other_high = np.where(left_is_smaller, last, places - 1)
    depth = common[places]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    ends = np.cumsum(sizes)
    cut = 0
    while cut < len(places):
        done = ends[cut - 1] if cut else 0
        until = max(cut + 1, int(np.searchsorted(ends, done + LOOKUPS, "right")))
        part = np.repeat(np.arange(cut, until), sizes[cut:until])
        suffixes = order[start[part] + np.arange(len(part)) - (ends[part] - sizes[part] - done)]
        for further in (depth[part], -depth[part]):
            partner = suffixes + further
            place = place_of[np.maximum(partner, 0)]
            hit = (partner >= 0) & (place >= other_low[part]) & (place <= other_high[part])
            found.append((np.minimum(suffixes, partner)[hit], depth[part][hit]))
        cut = until
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(words: np.ndarray, texts: np.ndarray, least_periods: int = LEAST_PERIODS,
              least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and then period.

    ``words`` holds the numbered words of texts one after the other, each with
    a 0 behind its last word; ``texts`` numbers their texts.
    """
    order, common, levels = suffix_ranks(words, texts)
    start, period = squares(order, common, least_periods)
    end = start + 2 * period
    for level in range(len(levels) - 1, -1, -1):
        # Rotating to the left by a power of two: the words before both halves agree.
        back = start - (1 << level)
        ranks = levels[level]
        same = (back >= 0) & (ranks[np.maximum(back, 0)] == ranks[np.maximum(back, 0) + period])
        start = np.where(same, back, start)
    sorting = np.lexsort((period, end, start))
    start, end, period = start[sorting], end[sorting], period[sorting]
    # The same stretch is found again with multiples of its period.
    known = np.zeros(len(start), bool)
    known[1:] = (start[1:] == start[:-1]) & (end[1:] == end[:-1])
    length = end - start
    keep = ~known & (length >= np.maximum(least_words, least_periods * period))
    start, length, period = start[keep], length[keep], period[keep]
    sorting = np.lexsort((period, start))
    return start[sorting], length[sorting], period[sorting]


def searched(texts: list[str | None], least_periods: int, least_words: int) -> tuple[list, list]:
    """Per text its runs and its words without those that a run repeats, joined by one space."""
    split = [(text or "").encode().split() for text in texts]
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(words) + 1 for words in split], np.int64)
    flat = np.fromiter(chain.from_iterable(chain(map(number.__getitem__, words), (0,)) for words in split),
                       np.int64, int(sizes.sum()))
    start, length, period = find_runs(flat, np.repeat(np.arange(len(split)), sizes), least_periods, least_words)
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins, start, "right") - 1
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    repeated = np.cumsum(change) > 0
    runs, left = [], []
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    for text, words in enumerate(split):
        low, high = bounds[text], bounds[text + 1]
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in zip(
            (start[low:high] - begins[text]).tolist(), length[low:high].tolist(), period[low:high].tolist())])
        if low < high:
            kept = ~repeated[begins[text]:begins[text] + len(words)]
            words = [words[i] for i in np.flatnonzero(kept)]
        left.append(b" ".join(words).decode())
    return runs, left


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of every whole text, and the text with each run's period once.

    Words are separated by ASCII white space and numbered from 0. A run has at
    least ``least_periods`` (two or more) times its period and at least
    ``least_words`` words. Null and empty texts have no runs and an empty
    ``collapsed``. Every row is a text of its own, also with a null or repeated
    id; other columns are not looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            cut, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text or "") // 6
                if size >= WORDS_AT_ONCE or i == len(texts) - 1:
                    runs, left = searched(texts[cut:i + 1], least_periods, least_words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(cut, i + 1 - cut), pa.array(runs, pa.list_(pa.struct(
                            [(name, pa.int64()) for name in ("start", "length", "period")]))), pa.array(left, pa.string())],
                        ["doc_id", "runs", "collapsed"])
                    cut, size = i + 1, 0

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return mapped(named, run, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text the number of its runs, the one that repeats its period most often, and digests of the rest."""
    def longer(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best["period"].isNull() | more, run).otherwise(best)

    none = F.lit(None).cast(RUNS[len("array<"):-1])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.reduce("runs", none, longer))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
