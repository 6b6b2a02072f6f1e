"""Lines that repeat across texts, exactly or nearly: one of each group stays.

A line is described by its character shingles: the windows of five characters
that begin at every character. The smallest hashes of the set are a sample of
it that similar lines mostly share; the first few of the sample, in several
orders, make one band each. Lines that share a band are compared by the exact
Jaccard similarity of their whole shingle sets, first with one line of the band,
then only with lines of the band that other groups hold, so that a large group
of copies is not compared with itself. The one line is that of a random
occurrence, in a group of edited copies thus most likely the original. Links
grow into groups, and of each group the line that comes first in the corpus
stays.

Shingles are hashed and compared on NumPy arrays inside the tasks; everything else
is DataFrame joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quakelens.llm.components import connected_components
from quakelens.llm.shingles import band_keys, jaccard, parity_words, portions, set_sizes, shingle_sets
from quakelens.llm.work import ROW, light, mapped, numbered, slices, small, staged, table

#: Shorter lines are blank lines, signs and stock phrases that a text may need where they stand.
LEAST_CHARS = 18
SIMILARITY = 0.8
#: Shingles that only one of two similar lines has, at most, as a part of the sizes of both sets.
MOST_DIFFERENT = (1 - SIMILARITY + 1e-9) / (1 + SIMILARITY - 1e-9)
#: Smallest shingle hashes of a line that its bands are made of.
SAMPLE = 32
#: Lines of similarity s share a band with a probability of about 1 - (1 - s ** BAND_HASHES) ** BANDS.
BANDS = 10
BAND_HASHES = 5
#: 64-bit numbers of a line that tell most pairs of too many different shingles apart.
PARITY_WORDS = 8
#: Pairs whose lines are compared at a time.
PAIRS_AT_ONCE = 4096


def signed_lines(docs: DataFrame) -> DataFrame:
    """``ROW, doc_id, line_no, hash, n, bands`` of all lines long enough to be told apart.

    ``hash`` stands for the line in lower case without spaces at its ends, ``n``
    is the number of its shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(row, number, plain) for row, text in enumerate(batch.column(2).to_pylist()) if text
                     for number, line in enumerate(text.split("\n")) if len(plain := line.strip(" ").lower()) >= LEAST_CHARS]
            lines = [line for *_, line in found]
            for start, end in portions(lines):
                keys = shingle_sets(lines[start:end])
                rows = pa.array([row for row, *_ in found[start:end]])
                bands = band_keys(keys, end - start, SAMPLE, BANDS, BAND_HASHES)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array([number for _, number, _ in found[start:end]], pa.int32()),
                    pa.array(np.array([line_hash(line) for line in lines[start:end]], np.uint64).view(np.int64)),
                    pa.array(set_sizes(keys, end - start), pa.int32()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                ], [ROW, "doc_id", "line_no", "hash", "n", "bands"])

    rows = docs.select(ROW, "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return mapped(rows, run, f"{ROW} long, doc_id {kind}, line_no int, hash long, n int, bands array<long>")


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"))


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash, line`` of the lines at the places ``wanted`` (``ROW, line_no, hash``), in lower case and trimmed."""
    numbers = staged(wanted.groupBy(ROW).agg(F.collect_list(F.struct("line_no", "hash")).alias("places")), "numbers")
    found = docs.select(ROW, "text").join(small(numbers), ROW).select(F.split("text", "\n").alias("lines"), "places")
    return found.select(F.inline(F.transform("places", lambda place: F.struct(
        place["hash"].alias("hash"), F.get("lines", place["line_no"]).alias("line")))))


def parities(texts: DataFrame) -> DataFrame:
    """``hash, p0, p1, ...``: the :func:`parity_words` of the lines ``texts`` (``hash, line``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line.strip(" ").lower() for line in batch.column(1).to_pylist()]
            for start, end in portions(lines):
                found = parity_words(shingle_sets(lines[start:end]), end - start, PARITY_WORDS)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *map(pa.array, found.T.copy())], names)

    names = ["hash", *[f"p{i}" for i in range(PARITY_WORDS)]]
    return mapped(texts.select("hash", "line"), run, ", ".join(f"{name} long" for name in names))


def similar_pairs(pairs: DataFrame) -> DataFrame:
    """``a, b`` of the ``pairs`` whose lines ``one`` and ``two`` are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(begin, PAIRS_AT_ONCE)
                ones, twos = ([line.strip(" ").lower() for line in part.column(c).to_pylist()] for c in ("one", "two"))
                near = [jaccard(ones[start:end], twos[start:end]) >= SIMILARITY - 1e-9
                        for start, end in portions([one + two for one, two in zip(ones, twos)])]
                yield part.select(["a", "b"]).filter(pa.array(np.concatenate([np.empty(0, bool), *near])))

    return mapped(pairs.select("a", "b", "one", "two"), run, "a long, b long")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after more ``links`` between groups, where a line without a group is its own."""
    joined = staged(connected_components(links), "joined")
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("smallest"))
    grown = groups.join(moved, "component", "left").select("node", F.coalesce("smallest", "component").alias("component"))
    return staged(grown.union(joined.join(groups, "node", "left_anti")), "groups")


def line_groups(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """``node, component`` of the hashes of all lines that are similar to a different line.

    ``signed`` are the :func:`signed_lines` of ``docs``.
    """
    # Copies of a line have the same bands and count once, so no band is as large as a group of copies.
    different = signed.groupBy("hash").agg(F.first("n").alias("n"), F.first("bands").alias("bands"))
    band = Window.partitionBy("band")
    # The line with the smallest hash, a random one, is the centre; bands of one line need no comparison.
    members = staged(different.select("hash", "n", F.explode("bands").alias("band")).select(
        "band", "hash", "n", F.min(F.struct("hash", "n")).over(band).alias("centre"), F.max("hash").over(band).alias("high"),
    ).where("centre.hash < high and hash <> centre.hash").drop("high"), "members")
    # Sets of very different sizes can't be similar.
    alike = F.least("n", "m") >= SIMILARITY * F.greatest("n", "m") - 1e-9
    compared = staged(members.select("hash").union(members.select("centre.hash")).distinct(), "compared")
    places = signed.select("hash", ROW, "line_no").join(small(compared), "hash", "left_semi").groupBy("hash").agg(
        F.min(F.struct(ROW, "line_no")).alias("place"))
    texts = staged(line_texts(docs, places.select("hash", "place.*")), "texts")

    def links(pairs: DataFrame) -> DataFrame:
        one, two = texts.select(F.col("hash").alias("a"), F.col("line").alias("one")), texts.select(
            F.col("hash").alias("b"), F.col("line").alias("two"))
        return similar_pairs(pairs.join(one, "a").join(two, "b"))

    pairs = members.select(F.col("hash").alias("a"), F.col("centre.hash").alias("b"), "n", F.col("centre.n").alias("m"))
    groups = staged(connected_components(links(pairs.where(alike).select("a", "b").distinct())), "groups")
    # Members of one band in different groups may still be similar to each other, except to the
    # centre, which all were compared with. One link between two groups says as much as many.
    grouped = staged(members.join(groups.withColumnRenamed("node", "hash"), "hash", "left").select(
        "band", "hash", "n", F.coalesce("component", "hash").alias("group")), "grouped")
    split = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    apart = staged(grouped.join(split, "band", "left_semi"), "apart")
    # Most of these pairs are not similar. The join itself leaves out those that differ in too many bits, and
    # thus in too many shingles, so that neither they nor their texts are ever written.
    told = apart.join(parities(texts.join(apart.select("hash").distinct(), "hash", "left_semi")), "hash")
    words = [f"p{i}" for i in range(PARITY_WORDS)]
    one = told.select("band", F.col("hash").alias("a"), "n", F.col("group").alias("of_a"), *words)
    two = told.select("band", F.col("hash").alias("b"), F.col("n").alias("m"), F.col("group").alias("of_b"),
                      *[F.col(word).alias(f"{word}_b") for word in words])
    differing = sum((F.bit_count(F.col(word).bitwiseXOR(F.col(f"{word}_b"))) for word in words), F.lit(0))
    close = differing <= (F.col("n") + F.col("m")) * MOST_DIFFERENT + 1e-6
    more = one.join(two, "band").where((F.col("of_a") < F.col("of_b")) & alike & close).select("a", "b").distinct()
    near = links(more).join(groups.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a", "left").join(
        groups.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left")
    return merged(groups, near.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``ROW, drop``: per row of ``docs`` the numbers of its lines that repeat an earlier line of the corpus."""
    signed = staged(signed_lines(docs), "signed")
    groups = staged(line_groups(docs, signed).withColumnRenamed("node", "hash"), "groups")
    placed = signed.select(ROW, "doc_id", "line_no", "hash").join(groups, "hash", "left").select(
        ROW, "doc_id", "line_no", F.coalesce("component", "hash").alias("group"))
    # The first line in the order of ids, null ids last, then of rows with equal ids.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW, "line_no")
    first = staged(placed.groupBy("group").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("lines")).where("lines > 1").select(
        "group", F.col(f"first.{ROW}").alias("first_row"), F.col("first.line_no").alias("first_line")), "first")
    dropped = placed.join(first, "group").where(f"{ROW} <> first_row or line_no <> first_line")
    return staged(dropped.groupBy(ROW).agg(F.collect_set("line_no").alias("drop")), "dropped")


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines in ``text``, and with ``n_lines`` and ``n_dropped``.

    Lines are compared in lower case without white space at their ends. Lines of
    fewer than ``LEAST_CHARS`` characters always stay, as do all rows: a text of
    which nothing new is left becomes empty. Null texts stay null and have no
    lines. Ids may be null or repeated: each row is a text of its own.
    """
    rows = numbered(docs)
    texts = rows.select(ROW, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = rows.join(light(repeated_lines(texts), "drop").withColumnRenamed("drop", "_drop"), ROW, "left")
    lines = F.split(F.col(text_col), "\n")
    left = F.filter(lines, lambda line, number: ~F.array_contains("_drop", number))
    return joined.select(
        *[F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")).alias(text_col)
          if name == text_col else F.col(name) for name in docs.columns if name not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of the corpus.

    Each document has an id of its own, which serves as the key of its row.
    """
    docs = table(spark, source_dir, "documents").withColumn(ROW, F.col("doc_id"))
    return dedupe_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
