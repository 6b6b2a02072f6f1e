"""Byte-level BPE encoding and decoding of whole texts, with a lexicon of frequent words.

The words of all texts are counted; the most frequent ones are encoded once and
compiled into a transducer file that every task memory-maps. Other words are
merged pair by pair, in the order of the tokenizer's merge list. Both ways give
the same ids, so the lexicon changes speed only.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.lexicon import Lexicon, write_lexicon
from quakelens.llm.work import mapped, slices, table

TOKENIZER = "byte_bpe_50k.json"
LEXICON_WORDS = 50_000
#: Words that a task counts, or remembers with their ids, before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Longer words are merged with a heap.
LONG_WORD = 100
ID_MASK, UNMERGED = (1 << 32) - 1, 1 << 62
#: The words of the byte-level scheme: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space begins a word, so a text can be cut there, unless white space stands on both sides of it.
AMONG_SPACE = re.compile(r"\s \s")
SINGLE_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")


def spaced(text: str) -> list[str]:
    """A text cut at spaces that begin a word; those spaces are left out."""
    return SINGLE_SPACE.split(text) if AMONG_SPACE.search(text) else text.split(" ")


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level BPE vocabulary, read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        names, vocabulary = byte_names(), model["model"]["vocab"]
        self.words = {number: bytes(names[c] for c in token) for token, number in vocabulary.items()}
        self.single = [0] * 256
        for number, word in self.words.items():
            if len(word) == 1:
                self.single[word[0]] = number
        # Place in the merge list, and below it the id of the merged pair.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank << 32 | vocabulary[left + right]
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.words |= {number: text.encode() for text, number in self.special.items()}

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word: always merge the first pair in the merge list, the leftmost if it repeats."""
        ids = [self.single[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank = self.merges.get
        ranks = [rank(pair, UNMERGED) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < UNMERGED:
            at = ranks.index(best)
            ids[at:at + 2] = [best & ID_MASK]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), UNMERGED)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), UNMERGED)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for a word of any length, with a heap of pairs instead of a search for each merge."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        ready = [(merges[pair], place, *pair) for place, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(ready)
        while ready:
            merged, place, left, right = heapq.heappop(ready)
            gone = after[place]
            if ids[place] != left or gone >= len(ids) or ids[gone] != right:
                continue
            ids[place], ids[gone] = merged & ID_MASK, -1
            following = after[place] = after[gone]
            if following < len(ids):
                before[following] = place
                if (pair := (ids[place], ids[following])) in merges:
                    heapq.heappush(ready, (merges[pair], place, *pair))
            if (previous := before[place]) >= 0 and (pair := (ids[previous], ids[place])) in merges:
                heapq.heappush(ready, (merges[pair], previous, *pair))
        return [i for i in ids if i >= 0]


class _Words(dict):
    """Ids of words as bytes, merged when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.pairs.merge(word.encode("utf-8"))
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class _Spaced(dict):
    """Ids of what follows a single space, that space included: from the lexicon, or word by word."""

    def __init__(self, words: _Words, lexicon: Lexicon):
        super().__init__()
        self.words, self.lexicon = words, lexicon

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = f" {piece}"
        found = self.lexicon.find(text.encode("utf-8"))
        if found is None:
            found = b"".join(map(self.words.__getitem__, WORD.findall(text)))
        self[piece] = found
        return found


class Encoder:
    """Encodes whole texts; special tokens in a text are recognised as such."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon):
        self.pairs, self.words = pairs, _Words(pairs)
        self.spaced = _Spaced(self.words, lexicon)
        self.special = {text: np.array([number], "<u4").tobytes() for text, number in pairs.special.items()}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        parts = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
        return b"".join(self.special.get(part) or self._plain(part) for part in parts)

    def _plain(self, text: str) -> bytes:
        first, *others = spaced(text)
        return b"".join([*map(self.words.__getitem__, WORD.findall(first)), *map(self.spaced.__getitem__, others)])

    def decode(self, ids: bytes) -> str:
        raw = b"".join(map(self.pairs.words.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """What most often follows a single space, over all texts; of equally frequent ones the first by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                   ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                seen.update(spaced(text)[1:])
            if len(seen) > REMEMBERED_WORDS:
                yield counted()
                seen.clear()
        yield counted()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    counts = mapped(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def _shared_lexicon(spark: SparkSession, pairs: BytePairs, words: list[str]) -> str:
    """Compile a lexicon and send it to all executors; returns the file's name there."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="quakelens-"), name)
    encoded = ((f" {word}", [pairs.merge(w.encode("utf-8")) for w in WORD.findall(f" {word}")]) for word in words)
    write_lexicon(path, [(text.encode("utf-8"), list(chain(*ids))) for text, ids in encoded])
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every row: little-endian 32-bit ids, and the text they decode to.

    A null text counts as empty and has no ids. ``tokenizer_path`` names a
    byte-level BPE file on the machine that plans the job; it is read once there.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    lexicon = _shared_lexicon(spark, BytePairs(definition), frequent_words(docs, text_col))
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(BytePairs(shared.value), Lexicon(SparkFiles.get(lexicon)))
        for batch in slices(batches):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()),
                                   pa.array([encoder.decode(i) for i in ids], pa.string())],
                                  ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return mapped(rows, run, "doc_id long, ids binary, decoded string")


def digests(encoded: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, number of ids, digests of the ids and of the decoded text, and other columns asked for."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), *others)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the tokenizer in a folder, by default ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return digests(encode(table(spark, source_dir, "documents"), path))
