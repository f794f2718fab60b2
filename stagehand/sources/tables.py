"""Load and save the base tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.model import BASE_SCHEMAS, KEYS, REQUEST_SCHEMAS, Requests, Tables

def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise ValueError(f"table {name}: missing column {f.name}")
        t = have[f.name]
        if t != f.dataType:
            raise ValueError(
                f"table {name}: column {f.name} is {t.simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one table, check it against its declared schema, and return exactly those columns.

    The file's own schema is read from its metadata (no data scan, nothing
    inferred from values); a missing or mistyped column raises.  Extra columns
    are dropped so column pruning reaches the scan.
    """
    df = spark.read.format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")
    _check_schema(name, df.schema, schema)
    return df.select(*schema.fieldNames())


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """The six base tables under ``path`` (``<path>/<table>.<fmt>``), typed as declared."""
    return Tables(**{n: read_table(spark, path, n, s, fmt) for n, s in BASE_SCHEMAS.items()})


class StoredTables(Tables):
    """The base tables under ``path``, each opened and checked when it is first used."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet") -> None:
        object.__setattr__(self, "_source", (spark, path, fmt))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in BASE_SCHEMAS:
            raise AttributeError(name)
        spark, path, fmt = self._source
        df = read_table(spark, path, name, BASE_SCHEMAS[name], fmt)
        object.__setattr__(self, name, df)
        return df


def load_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> Requests:
    """The three raw request tables under ``path``, typed as declared."""
    return Requests(**{n: read_table(spark, path, n, s, fmt) for n, s in REQUEST_SCHEMAS.items()})


# Sort order inside files, so Parquet min/max statistics can skip row groups
# for the common lookups (by gig, by venue, by act and time).
_FILE_ORDER = {
    "act": ("actid",),
    "venue": ("venueid",),
    "gig": ("venueid", "gigdatetime"),
    "act_gig": ("gigid", "ontime"),
    "gig_ticket": ("gigid",),
    "ticket": ("gigid",),
}


def write_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                mode: str = "errorifexists") -> None:
    """Save one base table as ``<path>/<name>.<fmt>``, rows sorted within files for skipping."""
    (df.sortWithinPartitions(*_FILE_ORDER[name])
       .write.mode(mode).format(fmt).save(f"{path.rstrip('/')}/{name}.{fmt}"))


def write_tables(t: Tables, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Save the six tables as ``<path>/<table>.<fmt>``, loadable again by ``load_tables``.

    Never point ``path`` at a folder the plan of ``t`` still reads: write to a
    new location and switch readers over afterwards.
    """
    for name, df in t.items():
        write_table(df, name, path, fmt, mode)


def table_counts(t: Tables) -> DataFrame:
    """One row per table: table_name and row_count, in one job over all six tables."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in t.items()]
    return reduce(DataFrame.unionByName, parts)
