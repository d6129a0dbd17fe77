"""Byte-level BPE encoding and decoding of whole documents.

Documents are split into words by the tokenizer's own split pattern.  Each
worker keeps a table of the distinct words it has met, encodes every new one
once, and joins the ids back by the words' positions.  The table holds at most
`TABLE_WORDS` words and then starts afresh, so memory stays bounded.  Decoding
looks each id up in the vocabulary's table of byte pieces.

The words are not gathered into one table for the whole corpus: most distinct
words occur once or twice, and bringing their ids back to the documents would
shuffle more bytes than the corpus holds.

Decoding runs in the JVM: the vocabulary's table of pieces is a constant of the
query, so no second Python worker stands beside the encoder's.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.text_arrays import text_pieces

TABLE_WORDS = 200_000

#: How byte-level vocabularies of this family split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _WordTable:
    """Ids of distinct words, filled as words turn up."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.split(text)
        parts = self.special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self.split(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's offsets in them."""
        if len(self.rows) > TABLE_WORDS:
            self.clear()
        words, before = [], [0]
        for text in texts:
            words += self.words(text)
            before.append(len(words))
        if new := [word for word in dict.fromkeys(words) if word not in self.rows]:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))])
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[rows]
        ends = np.zeros(len(words) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        return self.ids[np.repeat(self.starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends[before]


@cache
def _word_table(path: str) -> _WordTable:
    """One table for all tasks of a worker: loading the vocabulary takes time and memory."""
    return _WordTable(path)


def _encoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(path)
        for batch in batches:
            for first, end, _, _ in text_pieces(batch.column(1)):
                texts = [x or "" for x in batch.column(1).slice(first, end - first).to_pylist()]
                ids, offsets = table.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], names=["doc_id", "ids"])

    return run


@cache
def byte_pieces(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Bytes that print are written as themselves, the others as characters from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    code = {ord(chr(b)): b for b in plain} | {256 + i: b for i, b in enumerate(other)}
    pieces = {i: bytes(code[ord(c)] for c in word) for word, i in stored["model"]["vocab"].items() if all(ord(c) in code for c in word)}
    pieces |= {x["id"]: x["content"].encode() for x in stored.get("added_tokens", ())}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def encode_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: doc_id and ids (array of int).

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library;
    every executor must be able to open it.  Strings of the file's special
    tokens become those tokens.  A null or empty text has no ids; rows are kept
    as they are, repeated ones too; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_encoder(tokenizer), schema)


def decode_documents(encoded: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """Add decoded_text, the text that the ids stand for, to a table of ids.

    Ids that the vocabulary lacks, and nulls, stand for nothing.  Bytes that
    don't form a character become U+FFFD.  Null ids give an empty text.
    """
    pieces = F.split(F.lit(" ".join(x.hex() for x in byte_pieces(tokenizer))), " ")
    found = F.transform(ids_column, lambda i: F.get(pieces, i))
    text = F.make_valid_utf8(F.unhex(F.array_join(found, "")).cast("string"))
    return encoded.withColumn("decoded_text", F.coalesce(text, F.lit("")))
