"""Flat token files: writing them, and counting their documents' tokens.

A file is a bare sequence of token ids, two bytes each, high byte first.  An
end mark closes each document; there is no index.  The files of a folder, in
the order of their names, form one stream, so a document may run on in the
next file.

Counting cuts the files into blocks and searches each block for end marks with
one vectorised comparison.  Where documents cross blocks, a prefix scan over
the blocks (running maxima and counts) supplies the last mark before each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The first id after a vocabulary padded to 50,304; as bytes it is also a valid UTF-8 character.
END_MARK = 50_304
BLOCK_TOKENS = 1 << 20


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        for start in range(0, batch.num_rows, 1000):
            rows = [np.asarray(x.values, np.int32).astype(">u2").tobytes() if x.is_valid else b"" for x in lists.slice(start, 1000)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["tokens"])


def write_token_files(encoded: DataFrame, path: str, ids_column: str = "ids", end_mark: int = END_MARK) -> None:
    """Write each row's ids and an end mark, in row order, one file a partition.

    Ids must lie below 65,536 and differ from the mark.  Null ids write an
    empty document.  The mark's two bytes must form a UTF-8 character, since
    Spark's text writer puts it after each row.
    """
    packed = encoded.select(ids_column).mapInArrow(_pack, "tokens binary")
    packed.select(F.col("tokens").cast("string").alias("value")).write.option("lineSep", end_mark.to_bytes(2, "big").decode()).text(path)


def _search(end_mark: int):
    """Places of the end marks in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.frombuffer(content.as_buffer(), ">u2")
                for block, start in enumerate(range(0, len(tokens), BLOCK_TOKENS)):
                    ends = start + np.flatnonzero(tokens[start : start + BLOCK_TOKENS] == end_mark)
                    size = min(BLOCK_TOKENS, len(tokens) - start)
                    yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([block], pa.int32()), pa.array([size], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "size", "ends"])

    return run


def count_document_tokens(spark: SparkSession, path: str, end_mark: int = END_MARK) -> DataFrame:
    """Tokens of each document: document (0, 1, ... in the stream), file and place (where it ends), n_tokens.

    `place` counts the end marks of the file.  Tokens after the last mark form
    a last document with a null place.  Files may have at most 2 GB, as
    Spark's reader of binary files takes them.  Empty files hold nothing.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(_search(end_mark), "file string, block int, size long, ends array<long>").checkpoint()
    of_file = blocks.groupBy("file").agg(F.sum("size").alias("tokens"), F.max(F.array_max("ends")).alias("last"), F.sum(F.size("ends")).alias("marks"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    of_file = of_file.withColumn("first_token", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).withColumn("first_document", F.coalesce(F.sum("marks").over(earlier), F.lit(0)))
    of_file = of_file.withColumn("mark_before", F.coalesce(F.max(F.col("first_token") + F.col("last")).over(earlier), F.lit(-1)))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.withColumn("own_before", F.max(F.array_max("ends")).over(earlier)).withColumn("marks_before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    placed = scanned.join(of_file.select("file", "first_token", "first_document", "mark_before"), "file")
    before = F.coalesce(F.col("own_before"), F.col("mark_before") - F.col("first_token"))
    length = lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.col("before")) - 1
    placed = placed.withColumn("before", before).select("file", "first_document", "marks_before", F.posexplode(F.transform("ends", length)).alias("i", "n_tokens"))
    closed = placed.select((F.col("first_document") + F.col("marks_before") + F.col("i")).alias("document"), "file", (F.col("marks_before") + F.col("i")).alias("place"), "n_tokens")

    total = of_file.agg(F.sum("tokens").alias("tokens"), F.sum("marks").alias("document"), F.max(F.col("first_token") + F.col("last")).alias("last"), F.max("file").alias("file"))
    rest = total.select("document", "file", F.lit(None).cast("long").alias("place"), (F.col("tokens") - F.coalesce("last", F.lit(-1)) - 1).alias("n_tokens"))
    return closed.unionByName(rest.where("n_tokens > 0"))
