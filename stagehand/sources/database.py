"""Read the six base tables from a relational database over JDBC, in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.model import BASE_SCHEMAS, Tables

# The column each table is split on: its key, or the gig id for per-gig tables, whose
# rows then arrive grouped much as the later per-gig shuffles want them.
SPLIT_COLUMN = {
    "act": "actid",
    "venue": "venueid",
    "gig": "gigid",
    "act_gig": "gigid",
    "gig_ticket": "gigid",
    "ticket": "ticketid",
}


def jdbc_options(url: str, table: str, column: str, lower: int, upper: int,
                 partitions: int, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options that split ``table`` into ``partitions`` ranges of ``column``."""
    return {
        **(properties or {}),
        "url": url,
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(max(upper, lower + 1)),
        "numPartitions": str(max(1, partitions)),
        "fetchsize": (properties or {}).get("fetchsize", "10000"),
        "preferTimestampNTZ": "true",
    }


def read_database_table(spark: SparkSession, url: str, name: str, partitions: int,
                        properties: dict[str, str] | None = None,
                        table_prefix: str = "") -> DataFrame:
    """One table, read by ``partitions`` concurrent range queries on its split column.

    The range comes from one ``MIN``/``MAX`` query; every row is read, since the
    first and last ranges are open-ended.  Columns are cast to the declared types.
    """
    table = f"{table_prefix}{name}"
    column = SPLIT_COLUMN[name]
    bounds = (spark.read.format("jdbc")
              .options(**(properties or {}), url=url,
                       query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = (spark.read.format("jdbc")
          .options(**jdbc_options(url, table, column, lo, hi, partitions, properties)).load())
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name)
                       for f in BASE_SCHEMAS[name].fields])


def read_database_tables(spark: SparkSession, url: str, partitions: int = 64,
                         properties: dict[str, str] | None = None,
                         table_prefix: str = "") -> Tables:
    """The six base tables from the database at ``url`` (with its JDBC driver on the classpath)."""
    return Tables(**{n: read_database_table(spark, url, n, partitions, properties, table_prefix)
                     for n in BASE_SCHEMAS})
