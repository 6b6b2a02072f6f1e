"""Near-duplicate documents by SimHash fingerprints, searched through anchor points.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the text's word shingles. Two fingerprints link when at most four bits differ.

Of three bands of 21 or 22 bits, one differs in at most one bit then. Within a
band, the codewords of a covering code are the anchors: a perfect Hamming code
over the first 15 bits (covering radius 1) next to all values of the other
bits. Each fingerprint lives at its nearest anchor and visits every anchor
within the covering radius plus one bit, so the two fingerprints of a link meet
at an anchor where one of them lives. Only there they are compared, on all 64
bits. Equal fingerprints are merged before the search, and each comparison
batch returns a spanning forest of its links instead of all pairs, so groups of
copies cost as much as their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.components import connected_components
from quakelens.llm.work import mapped, slices, staged, table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and number of bits of each band; a link differs in at most one bit in one of them.
BANDS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
#: Anchors with more rows than this are dealt out over several tasks.
ANCHOR_ROWS = 100_000
#: Fingerprint pairs compared at a time.
PAIRS_AT_ONCE = 1 << 21

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: lower-cased ASCII letters, words between ASCII white space.

    A text with fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in
         zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())),
        dtype="<u8", count=len(words) - span + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` of every document; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t or b"", shingle_words) for t in batch["text"].to_pylist()],
                             dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return mapped(rows, run, "doc_id long, bits long")


def code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Of each 15-bit word: its nearest Hamming codeword, and the seven codewords two bits away.

    The syndrome of a word is the exclusive or of the positions (1 to 15) of its
    set bits; codewords have syndrome 0. A codeword itself has no others within
    two bits; its row repeats it.
    """
    words = np.arange(1 << CODE_BITS, dtype=np.int64)
    syndrome = np.zeros_like(words)
    for position in range(1, CODE_BITS + 1):
        syndrome ^= np.where(words >> (position - 1) & 1, position, 0)
    flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    nearest = words ^ flip
    others = np.repeat(nearest[:, None], CODE_BITS // 2, axis=1)
    filled = np.zeros_like(words)
    for first in range(1, CODE_BITS + 1):
        second = syndrome ^ first
        rows = np.flatnonzero((second > first) & (syndrome > 0))
        others[rows, filled[rows]] = words[rows] ^ (1 << (first - 1)) ^ (1 << (second[rows] - 1))
        filled[rows] += 1
    return nearest, others


def anchors_of(bits: np.ndarray, nearest: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, lives, bits`` rows: the anchors where each fingerprint lives or visits."""
    anchor, lives, owner = [], [], []
    for band, (first, width) in enumerate(BANDS):
        part = (bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        code, rest = part & ((1 << CODE_BITS) - 1), part >> CODE_BITS
        base = band << width + 1
        home = base + nearest[code] + (rest << CODE_BITS)
        anchor.append(home)
        lives.append(np.ones(len(bits), bool))
        owner.append(bits)
        off = np.flatnonzero(nearest[code] != code)
        near = base + others[code[off]] + (rest[off, None] << CODE_BITS)
        flips = home[:, None] ^ (1 << np.arange(CODE_BITS, width))
        for visited, who in ((near, bits[off]), (flips, bits)):
            anchor.append(visited.ravel())
            lives.append(np.zeros(visited.size, bool))
            owner.append(np.repeat(who, visited.shape[1]))
    return np.concatenate(anchor), np.concatenate(lives), np.concatenate(owner)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, instead of all links given."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            break
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := root[root], root):
            root = up
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links_at_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by anchor, those that live there first."""
    home_at, home = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        at, bits = batch["place"].to_numpy(), batch["bits"].to_numpy()
        lives = batch["lives"].to_numpy(zero_copy_only=False)
        home_at, home = np.concatenate([home_at, at[lives]]), np.concatenate([home, bits[lives]])
        start, end = np.searchsorted(home_at, at, "left"), np.searchsorted(home_at, at, "right")
        total = np.concatenate(([0], np.cumsum(end - start)))
        for pair in range(0, int(total[-1]), PAIRS_AT_ONCE):
            index = np.arange(pair, min(pair + PAIRS_AT_ONCE, int(total[-1])))
            row = np.searchsorted(total, index, "right") - 1
            one, two = bits[row], home[start[row] + index - total[row]]
            differing = np.bitwise_count((one ^ two).view(np.uint64))
            near = (differing <= max_bits) & (differing > 0)
            if near.any():
                a, b = spanning_forest(one[near], two[near])
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
        last = home_at == at[-1]
        home_at, home = home_at[last], home[last]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all of ``bits`` within ``max_bits`` (at most 5), without all pairs."""
    if not 0 < max_bits < 2 * len(BANDS):
        raise ValueError("three bands find links of 1 to 5 differing bits")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, others = code_tables()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                anchor, lives, bits = anchors_of(
                    batch["bits"].slice(start, 4096).to_numpy(), nearest, others)
                yield pa.record_batch([pa.array(anchor), pa.array(lives), pa.array(bits)],
                                      ["anchor", "lives", "bits"])

    visits = mapped(distinct.select("bits"), expand, "anchor long, lives boolean, bits long")
    # At most one row per anchor, of which there are 524,288 at any input size.
    crowded = visits.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS).select(
        "anchor", F.ceil(F.col("count") / ANCHOR_ROWS).cast("int").alias("shares"))
    shares = F.coalesce("shares", F.lit(1))
    dealt = visits.join(F.broadcast(crowded), "anchor", "left").select(
        "anchor", "lives", "bits",
        F.explode(F.when(F.col("lives"), F.sequence(F.lit(0), shares - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("bits"), shares).cast("int")))).alias("share"))
    placed = dealt.select((F.col("anchor") + F.shiftleft(F.col("share").cast("long"), 32)).alias("place"),
                          "lives", "bits")
    met = placed.repartition("place").sortWithinPartitions("place", F.desc("lives"))
    return mapped(met, lambda batches: _links_at_anchors(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest id that can be reached over links, the document's own included.
    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows are kept; an empty table gives an empty result.
    """
    found = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "bits")
    grouped = staged(distinct.join(groups, "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")), "grouped")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return found.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(table(spark, source_dir, "documents"))
