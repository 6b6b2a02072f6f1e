"""Benchmark items in documents, with a few edits allowed: pigeonhole pieces and Myers' distance.

An item may differ from the passage in a document by one edit per
``CHARS_PER_EDIT`` characters. Cut into one piece more than it may have edits,
at least one piece occurs unchanged wherever the item does. One automaton finds
all pieces of all items in a text; around each find, Myers' bit-parallel
algorithm computes the edit distance of the whole item. Items too short for an
edit are found exactly, as whole words where the script has spaces.

Texts are compared as lower-case words joined by single spaces, so case,
punctuation and white space don't count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.work import mapped, slices, table

CHARS_PER_EDIT = 16
#: Items of fewer words and fewer characters are common phrases; they count only as a whole document.
LEAST_WORDS = 5
LEAST_CHARS = 10
#: Characters of items that are searched in one pass over the documents.
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"\w+")
#: Characters of scripts that write words without spaces: Thai to Tibetan, Burmese, Khmer, kana and Chinese.
#: One says as much as two letters or more.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff"
                      "\uff66-\uff9f\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    return " ".join(WORD.findall(text.lower())) if text else ""


def common_phrase(item: str) -> bool:
    """Whether an item is too short to tell a document that holds it from others."""
    return item.count(" ") + 1 < LEAST_WORDS and len(item) + len(UNSPACED.findall(item)) < LEAST_CHARS


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether a part of a plain text neither begins nor ends within a word that spaces set apart."""
    return all(at in (0, len(text)) or " " in text[at - 1:at + 1] or UNSPACED.search(text, at - 1, at + 1)
               for at in (start, stop))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length, with their places in the item."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> int:
    """The least edit distance between an item and any part of a text."""
    where: dict[str, int] = defaultdict(int)
    for place, char in enumerate(item):
        where[char] |= 1 << place
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    least = score
    for char in text:
        same = where.get(char, 0)
        vertical = same | down
        horizontal = ((same & up) + up ^ up) | same
        rise, fall = down | ~(horizontal | up) & full, up & horizontal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            least = min(least, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
    return least


class ItemSearch:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.whole: dict[str, list[int]] = defaultdict(list)
        self.items: list[tuple[str, int, list[int]]] = []
        self.finder = ahocorasick.Automaton()
        for item_id, item in items:
            self.whole[item].append(item_id)
        starts: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item, ids in self.whole.items():
            if not common_phrase(item):
                edits = len(item) // CHARS_PER_EDIT
                for place, piece in pieces(item, edits):
                    starts[piece].append((len(self.items), place + len(piece)))
                self.items.append((item, edits, ids))
        for piece, found in starts.items():
            self.finder.add_word(piece, found)
        if starts:
            self.finder.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """``item, distance`` of every item that occurs in a text."""
        text = plain(text)
        short = self.whole.get(text, ()) if common_phrase(text) else ()
        found = [(item_id, 0) for item_id in short]
        exact: set[int] = set()
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for end, places in self.finder.iter(text) if self.items else ():
            for number, offset in places:
                item, edits, _ = self.items[number]
                if not edits:
                    if number not in exact and whole_words(text, end + 1 - len(item), end + 1):
                        exact.add(number)
                    continue
                start = max(end + 1 - offset - edits, 0)
                stop = start + len(item) + 2 * edits
                spans = windows[number]
                if spans and start <= spans[-1][1]:
                    spans[-1] = [min(start, spans[-1][0]), max(stop, spans[-1][1])]
                else:
                    spans.append([start, stop])
        found += [(item_id, 0) for number in exact for item_id in self.items[number][2]]
        for number, spans in windows.items():
            item, edits, ids = self.items[number]
            least = min(least_distance(item, text[a:b]) for a, b in spans)
            if least <= edits:
                found += [(item_id, least) for item_id in ids]
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if item := plain(text):
            block.append((item_id, item))
            size += len(item)
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    yield block


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """``doc_id, item_id, distance`` of every item that a document holds.

    All documents are searched for the items in blocks of bounded size. Null
    and empty texts hold nothing; null and empty items are nowhere. Repeated
    rows of either table give repeated rows.
    """
    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = ItemSearch(shared.value)
            for batch in slices(batches):
                rows = [(doc_id, *hit) for doc_id, text in zip(
                    batch["doc_id"].to_pylist(), batch["text"].to_pylist()) if text for hit in searcher.find(text)]
                columns = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "item_id", "distance"])

        return mapped(rows, run, "doc_id long, item_id long, distance long")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    listed = items.select(F.col(item_col).cast("long"), F.col("text"))
    return reduce(DataFrame.union, [search(block) for block in _blocks(listed)])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its edit distance."""
    return contaminated(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
