"""Published tables on plain Parquet, replaced only when complete.

A table is a folder holding one sub-folder per published version and a small
append-only log of finished versions. Writing a new version never touches the
current one; the version becomes current only once its data is fully written
and its log entry committed, so a reader sees either the old or the new table,
never a half-written one. Old versions are left in place for readers that
still hold them.

A table with one folder per partition value can also be changed in part: the new
version then holds new folders for the changed values only and names the old
version's folders for all others.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakelens.session import shared_dir


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, tag: str) -> "TableStore":
        """The store for outputs derived from one input dataset.

        The root is ``spark.quakelens.warehouse`` when set, else a folder
        under the shared checkpoint folder.
        """
        base = spark.conf.get("spark.quakelens.warehouse", None) or (
            shared_dir(spark) + "/warehouse")
        return cls(spark, f"{base.rstrip('/')}/{tag}")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def new_version_path(self, name: str) -> tuple[str, str]:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/{name}/v={version}"

    def commit(self, name: str, version: str, path: str, schema: str | None = None,
               parts: list[str] | None = None) -> None:
        """Log a finished version; ``schema`` (JSON) lets a table without rows be read back.

        ``parts`` names the partition folders of a version that shares some with earlier ones.
        """
        # One literal row built on the JVM side; no Python rows to serialise.
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(version).alias("version"), F.lit(path).alias("path"),
            F.lit(schema).cast("string").alias("schema"),
            (F.lit(None) if parts is None else F.array(*map(F.lit, parts))).cast("array<string>").alias("parts"))
        entry.write.mode("append").parquet(self._log_path(name))

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return it read back.

        ``partition_by`` writes one folder per value; ``sort_within`` orders
        rows inside each file so that readers can skip row groups.
        """
        version, path = self.new_version_path(name)
        if partition_by:
            # Group rows by output folder, but let adaptive execution split a
            # folder that holds a large share of all rows over several tasks
            # (a plain repartition would send each folder to one task).
            df = df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*((partition_by or []) + sort_within))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version, path, df.schema.json())
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_parts(self, name: str, rows: DataFrame, partition_by: str, values: list[str | None],
                      sort_within: list[str] | None = None) -> DataFrame:
        """A new version in which ``rows`` are all that the partitions ``values`` hold; the others stay.

        ``values`` are partition values as text. The table must have been
        published with ``partition_by``.
        """
        current = self._current(name)
        version, path = self.new_version_path(name)
        schema = StructType.fromJson(json.loads(current["schema"]))
        rows = rows.select(*schema.names)
        rows.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *(sort_within or [])).write.partitionBy(
            partition_by).parquet(path)
        replaced = {"__HIVE_DEFAULT_PARTITION__" if value is None else value for value in values}
        kept = [part for part in self._parts(current, schema) if part.rsplit("=", 1)[1] not in replaced]
        parts = kept + self._folders(self.spark.read.schema(schema).parquet(path))
        self.commit(name, version, path, current["schema"], parts)
        return self.read(name)

    def share(self, source: str, name: str, without: str) -> DataFrame:
        """Publish the current version of table ``source`` as table ``name``, less one column.

        Versions never change, so both name the same folders and no row is copied.
        """
        current = self._current(source)
        schema = StructType.fromJson(json.loads(current["schema"]))
        fewer = StructType([field for field in schema if field.name != without])
        version, _ = self.new_version_path(name)
        self.commit(name, version, current["path"], fewer.json(), self._parts(current, schema))
        return self.read(name)

    @staticmethod
    def _folders(df: DataFrame) -> list[str]:
        return sorted({file.rsplit("/", 1)[0] for file in df.inputFiles()})

    def _parts(self, row: Row, schema: StructType) -> list[str]:
        if row["parts"] is not None:
            return list(row["parts"])
        return self._folders(self.spark.read.schema(schema).parquet(row["path"]))

    def _current(self, name: str) -> Row | None:
        log = self.spark.read.schema("version string, path string, schema string, parts array<string>")
        try:
            return log.parquet(self._log_path(name)).orderBy(F.desc("version")).first()
        except AnalysisException:  # no version published yet
            return None

    def read(self, name: str) -> DataFrame | None:
        row = self._current(name)
        if row is None:
            return None
        reader = self.spark.read
        if not row["schema"]:
            return reader.parquet(row["path"])
        schema = StructType.fromJson(json.loads(row["schema"]))
        if not row["parts"]:
            return reader.schema(schema).parquet(row["path"])
        # The versions that the folders belong to look like one more partition column.
        base = row["parts"][0].rsplit("/", 2)[0]
        return reader.schema(schema).option("basePath", base).parquet(*row["parts"]).select(*schema.names)
