"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import stagehand
from stagehand.session import new_work_dir

#: Rows handed to a per-text function at a time, so that its lists stay small beside long texts.
ROWS = 256


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the session's shared folder and read it back, which cuts its lineage."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_shipped: set[str] = set()


def ship_package(df: DataFrame) -> None:
    """Send this package to the executors, once per application."""
    context, package = df.sparkSession.sparkContext, Path(stagehand.__file__).parent
    if context.applicationId not in _shipped and package.is_dir():
        target = f"{tempfile.mkdtemp(prefix='package-')}/{package.name}"
        context.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned when a task of this Python worker last asked for ``name``.

    Tasks of one stage so share what takes long to build.  See ``map_arrow`` for when it is let go.
    """
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def _let_go(but: str) -> None:
    for name in _kept.keys() - {but}:
        del _kept[name]
    pa.default_memory_pool().release_unused()


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str, keeps: str = "") -> DataFrame:
    """``df.mapInArrow``, with this package sent to the executors.

    Spark uses a Python worker for many stages, so each task first lets go of what others ``kept``,
    but for the name in ``keeps``.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _let_go(keeps)
        yield from run(batches)

    ship_package(df)
    return df.mapInArrow(task, schema)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """Run a function over the rows in small Arrow batches.

    ``make`` builds the function once per task, so that tables it needs are set up there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                yield f(batch.slice(start, ROWS))

    return map_arrow(df, run, schema)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, add: Callable[[Column, Column], Column], zero: Column, block: int = 256) -> Column:
    """For each value of an array, all values up to it added up.

    ``add`` must be associative.  Blocks are added up on their own, then carried forward, so that the time does not
    grow with the square of the array's size.
    """
    def fold(xs: Column, start: Column, before: bool) -> Column:
        def step(state: Column, x: Column) -> Column:
            return let(add(state["last"], x), lambda total: F.struct(
                total.alias("last"), F.concat(state["all"], F.array(state["last"] if before else total)).alias("all")))

        none = F.slice(F.array(start), 1, 0)
        return F.aggregate(xs, F.struct(start.alias("last"), none.alias("all")), step, lambda state: state["all"])

    def carried(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, zero, add))
        return F.flatten(F.zip_with(blocks, fold(totals, zero, True), lambda b, start: fold(b, start, False)))

    def cut(all_: Column) -> Column:
        last = F.call_function("div", F.size(all_) - 1, F.lit(block)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(all_, k * block + 1, F.lit(block)))

    return let(values, lambda v: let(cut(v), carried))


def packed_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second: small ones compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_numbers(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(8, -1).T.tobytes(), kind)
