"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def spread(rows: DataFrame, id_col: str, class_col: str, per_class: int,
           max_classes: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all rows of a smaller class.

    Rows are chosen by a hash of their id, so the choice is the same in every
    run. Of more than ``max_classes`` classes, the most frequent are sampled.
    The sample's expected size is at most ``per_class * max_classes`` rows.
    Rows with a null class are left out.
    """
    known = rows.where(F.col(class_col).isNotNull())
    counts = known.groupBy(class_col).count().orderBy(F.desc("count"), class_col).limit(max_classes)
    share = {row[0]: min(1.0, per_class / row[1]) for row in counts.collect()}
    if not share:
        return known.limit(0)
    rates = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.where(drawn < F.coalesce(F.element_at(rates, F.col(class_col)), F.lit(0.0)))
