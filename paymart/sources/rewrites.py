"""Rewriting stored files that others read and that a stream or job still adds to.

Files of a table are never changed in place.  A rewrite puts its new files beside
the table, under `<path>.rewrites`, and then a list of the files they stand for.
It counts from the moment that list is complete: readers see the old files until
then and the new ones afterwards, and a rewrite that stops half-way changes
nothing.  The table's own folder, with the log of a streaming sink in it, stays as
it is, so the stream goes on from its checkpoint.

One rewrite runs at a time.  File names pass through the Spark driver, as they do in any
scan.  Replaced files are not deleted; `replaced_files` names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.sources.filesystem import file_system, has_data

FILE_COLUMNS = ("_file", "_row", "_bytes", "_rewritten")


def _plain(file: str) -> str:
    """A file's path as readers take it, whichever way Spark reported it."""
    return unquote(file.replace(":///", ":/", 1))


def _runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete rewrites."""
    lists = f"{path.rstrip('/')}.rewrites/replaced"
    if not has_data(spark, lists):
        return []
    files, at = file_system(spark, lists)
    found = [str(x.getPath()) for x in files.listStatus(at)]
    return sorted(x.rsplit("/", 1)[-1] for x in found if has_data(spark, f"{x}/_SUCCESS"))


def replaced_files(spark: SparkSession, path: str) -> set[str]:
    """Files that no reader needs any more, for the storage's own retention rules to delete."""
    lists = [f"{path.rstrip('/')}.rewrites/replaced/{run}" for run in _runs(spark, path)]
    return {r[0] for r in spark.read.schema("file string").parquet(*lists).collect()} if lists else set()


def read_rewritten(spark: SparkSession, path: str, schema: StructType, with_files: bool = False, only: Collection[str] | None = None) -> DataFrame:
    """The table's rows: its own files and those of rewrites, without the replaced ones.

    `with_files` adds each row's file, place in it, the file's size and whether
    a rewrite made it (`FILE_COLUMNS`).  `only` restricts the read to some files.
    """
    path = path.rstrip("/")

    def finish(rows: DataFrame, rewritten: bool) -> DataFrame:
        meta = [F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.col("_metadata.file_size"), F.lit(rewritten)]
        return rows.select(*schema.names, *[x.alias(n) for x, n in zip(meta, FILE_COLUMNS, strict=True) if with_files])

    own, runs = spark.read.schema(schema).parquet(path), _runs(spark, path)
    if not runs and only is None:
        return finish(own, False)
    gone, parts = replaced_files(spark, path), []
    data = f"{path}.rewrites/data"
    folders = [x for x in (f"{data}/run={run}" for run in runs) if has_data(spark, x)]
    stored = [(own, path, False)] + ([(spark.read.schema(schema).option("basePath", data).parquet(*folders), data, True)] if folders else [])
    for rows, base, rewritten in stored:
        files = [f for f in map(_plain, rows.inputFiles()) if f not in gone and (only is None or f in only)]
        if files:
            parts.append(finish(spark.read.schema(schema).option("basePath", base).parquet(*files), rewritten))
    if not parts:
        return finish(own, False).limit(0)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def current_files(spark: SparkSession, path: str, schema: StructType) -> set[str]:
    """Files that a reader of the table reads now."""
    return {_plain(f) for f in read_rewritten(spark, path, schema).inputFiles()} if has_data(spark, path) else set()


def rewrite_files(spark: SparkSession, path: str, rows: DataFrame, replaced: Collection[str], partition_by: Sequence[str] = ()) -> None:
    """Let `rows` stand for the `replaced` files (as `_file` has them); without any, they are added."""
    run, root = uuid.uuid4().hex, f"{path.rstrip('/')}.rewrites"
    rows.write.partitionBy(*partition_by).parquet(f"{root}/data/run={run}")
    names = spark.createDataFrame([(_plain(f),) for f in replaced], "file string")
    names.coalesce(1).write.parquet(f"{root}/replaced/{run}")


def read_files(spark: SparkSession, path: str, schema: StructType, files: Collection[str]) -> DataFrame:
    """Rows of some files of the table (as `_file` has them), with `FILE_COLUMNS`."""
    return read_rewritten(spark, path, schema, with_files=True, only={_plain(f) for f in files})
