"""Reading the stored input tables by name.

The catalogue's inputs are Parquet tables, one folder or file per table under
a common input folder. Readers name the columns they need so that Spark
prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns of each input table, in stored order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "feed_polls": ["poll_id", "run_id", "endpoint", "started_at", "http_status",
                   "content_encoding", "latency_ms", "transport_error"],
    "feed_responses": ["response_id", "poll_id", "received_at", "http_status",
                       "content_encoding", "body"],
    "quake_deliveries": ["poll_id", "pos", "received_at", "eventID", "otime", "updated",
                         "mag", "magType", "lat", "lon", "depth", "agency", "status",
                         "estatus", "emode", "felt", "region"],
    "quake_events": ["event_id", "otime", "updated", "mag", "mag_type", "lat", "lon",
                     "depth", "agency", "status", "estatus", "emode", "felt", "region",
                     "etldate"],
    "places": ["geonameid", "name", "asciiname", "alternatenames", "latitude", "longitude",
               "fclass", "fcode", "country", "cc2", "admin1", "admin2", "admin3", "admin4",
               "population", "elevation", "gtopo30", "timezone", "moddate"],
    "alternate_names": ["alternatenameid", "geonameid", "isolanguage", "alternatename",
                        "ispreferredname", "isshortname", "iscolloquial", "ishistoric"],
    "countries": ["iso_alpha2", "iso_alpha3", "iso_numeric", "fips_code", "name", "capital",
                  "areainsqkm", "population", "continent", "tld", "currencycode",
                  "currencyname", "phone", "postalcode", "postalcoderegex", "languages",
                  "geonameid", "neighbors", "equivfipscode"],
    "dump_lines": ["line_id", "file", "line_no", "line"],
    "poll_requests": ["request_id", "run_id", "endpoint", "sent_at", "predicate",
                      "http_status", "events"],
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables come back with their declared columns."""
    df = spark.read.parquet(table_path(source_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
