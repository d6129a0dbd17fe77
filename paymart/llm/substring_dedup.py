"""Remove long passages that repeat across documents.

Every window of `width` consecutive words gets a Rabin-Karp fingerprint.  The
fingerprints are dealt by value over the cluster, so all occurrences of a
window meet in one task, which keeps those of the smallest document id and
marks the rest.  Marked windows of a document merge into maximal intervals,
whose words are cut.

Fingerprints travel packed by block of documents, about nine bytes a window
instead of a row each.  A window that very many documents hold takes a few
bytes for each of them in its task.  Two different windows share a 64-bit
fingerprint with a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import BYTE_BASE, BYTE_CODES, find_words, mix, stretch_hashes, text_pieces, window_hashes

WINDOW_WORDS = 50


def _deal_windows(width: int, parts: int):
    """Pack the fingerprints of each block of documents by their target part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_pieces(batch.column(1), 4 << 20):
                starts, ends, before = find_words(data, offsets)
                if len(starts) < width:
                    continue
                windows, hashes = window_hashes(stretch_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE), before, width)
                part = (hashes % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                hashes, windows = hashes[order], windows[order].astype(np.int32)
                owners = (ids[first:end].astype(np.int64).tobytes(), before.astype(np.int32).tobytes())
                full = np.flatnonzero(np.diff(cuts))
                for some in np.array_split(full, max(1, len(full) // 64)):
                    rows = [(int(p), *owners, hashes[a:b].tobytes(), _steps(windows[a:b])) for p, a, b in zip(some, cuts[some], cuts[some + 1], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 4, strict=True)], names=["part", "ids", "before", "hashes", "steps"])

    return run


def _steps(ascending: np.ndarray) -> bytes:
    """Ascending numbers as differences, each byte plane apart so that it compresses."""
    return np.diff(ascending, prepend=np.int32(0)).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<i4")[:, 0], dtype=np.int64)


def _mark_repeats(parts: int):
    """Windows of one part that also start in a document with a smaller id.

    They travel on packed by the part of their document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners, places = [], [], []
        for batch in batches:
            for _, ids, before, own, steps in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                before, windows = np.frombuffer(before, np.int32), _numbers(steps)
                rows = np.searchsorted(before, windows, "right") - 1
                hashes.append(np.frombuffer(own, np.uint64))
                owners.append(np.frombuffer(ids, np.int64)[rows])
                places.append((windows - before[rows]).astype(np.int32))
        if not hashes:
            return
        hashes, owners, places = np.concatenate(hashes), np.concatenate(owners), np.concatenate(places)
        order = np.argsort(hashes)
        hashes = hashes[order]
        heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        least = np.minimum.reduceat(owners[order], heads)
        later = order[owners[order] > np.repeat(least, np.diff(np.append(heads, len(hashes))))]
        owners, places = owners[later], places[later]
        part = (mix(owners.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(cuts))
        for some in np.array_split(full, len(full) // 64 + 1):
            packed = [pa.array([x[order[cuts[p] : cuts[p + 1]]].tobytes() for p in some], pa.binary()) for x in (owners, places)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *packed], names=["part", "owners", "places"])

    return run


def _merge_windows(width: int):
    """Maximal intervals of each document's marked windows, as starts and ends in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, places = [], []
        for batch in batches:
            owners += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
            places += [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(2)]
        if not owners:
            return
        owners, places = np.concatenate(owners), np.concatenate(places)
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        breaks = np.flatnonzero((owners[1:] != owners[:-1]) | (places[1:] > places[:-1] + width)) + 1
        heads, tails = np.append(0, breaks), np.append(breaks, len(owners)) - 1
        edges = np.stack([places[heads], places[tails] + width], -1).ravel()
        ids, first = np.unique(owners[heads], return_index=True)
        offsets = np.append(first, len(heads)) * 2
        for start in range(0, len(ids), 10_000):
            some = slice(start, start + 10_000)
            at = offsets[start : start + 10_001]
            lists = pa.ListArray.from_arrays(pa.array(at - at[0], pa.int32()), pa.array(edges[at[0] : at[-1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), lists], names=["doc_id", "edges"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked intervals' words out of each text."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(pa.list_(pa.int32()))), ("kept_text", pa.string())])
    for batch in batches:
        rows: list[dict] = []
        size = 0
        for doc_id, text, edges in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode().split()
            edges = edges.as_py() or []
            kept = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)], strict=True) for w in words[a:b]] if edges else words
            rows.append({"doc_id": doc_id.as_py(), "n_words": len(words), "n_removed": len(words) - len(kept), "removed": list(zip(edges[::2], edges[1::2], strict=True)), "kept_text": b" ".join(kept).decode()})
            size += len(rows[-1]["kept_text"])
            if size > 16 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window that a document with a smaller id also holds.

    Words end at ASCII white space.  Windows are judged on the texts as given.
    Returns doc_id, n_words, n_removed, removed (intervals [start, end) in
    words) and kept_text (kept words joined by one space).

    A null or empty text has no words.  A row without id keeps its whole text
    and removes nothing elsewhere.  Copies under one id don't remove each
    other.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.where("doc_id is not null").mapInArrow(_deal_windows(width, parts), "part int, ids binary, before binary, hashes binary, steps binary")
    marked = dealt.repartitionById(parts, F.col("part")).mapInArrow(_mark_repeats(parts), "part int, owners binary, places binary")
    merged = marked.repartitionById(parts, F.col("part")).mapInArrow(_merge_windows(width), "doc_id long, edges array<int>")
    joined = rows.join(merged, "doc_id", "left").select("doc_id", "text", "edges")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, removed array<array<int>>, kept_text string")
