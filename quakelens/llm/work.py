"""Tables of the text corpus, and intermediate tables that survive lost executors."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import quakelens
from quakelens.session import shared_dir

#: Rows that one Arrow record batch is cut into before a batch of texts is worked on.
SLICE_ROWS = 512
#: Rows of a narrow table that every executor can hold: about 50 MB.
BROADCAST_ROWS = 1_000_000
#: Column with a key of each row, for tables whose ids may be null or repeated.
ROW = "_row"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the written rows instead of computing them again, also
    after an executor was lost.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a key of each row in the column ``ROW``, written once so that it never changes.

    A table that has the column already is taken as it is.
    """
    return df if ROW in df.columns else staged(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def small(df: DataFrame) -> DataFrame:
    """A staged table of few columns, marked to be broadcast if it has few rows.

    Beyond ``BROADCAST_ROWS`` it joins like any other table, by a shuffle.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def light(df: DataFrame, numbers: str) -> DataFrame:
    """A staged table with a key and an array of ``numbers``, marked to be broadcast if all that is no more than :func:`small` allows.

    A table of long texts that it is joined to then stays where it is.
    """
    # A dozen numbers take the room of a row.
    rows = df.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size(numbers)), F.lit(0)) / 12).first()[0]
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that Python objects of few texts live at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


#: Applications whose tasks can import this package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application."""
    context = spark.sparkContext
    package = Path(quakelens.__file__).parent
    if context.applicationId not in _SHIPPED and package.is_dir():
        target = Path(tempfile.mkdtemp(prefix="quakelens-")) / package.name
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _SHIPPED.add(context.applicationId)


def mapped(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
           schema: str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
