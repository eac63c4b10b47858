"""Token ids of documents in binary files that give quick access to short documents.

A file holds, in order: the 4 bytes ``TIDZ``; the hash of the shared dictionary (8
bytes); one zstandard frame per document, compressed by itself with that dictionary,
whose content is its ids as little-endian unsigned 32-bit integers; for every document
its id, where its frame starts and its number of ids (three little-endian 64-bit
integers; -2^63 stands for a null id); the number of documents (8 bytes).  A table
beside the files, written by Spark, lists the files that belong to the corpus in
order; files of lost or repeated tasks are not in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAGIC = b"TIDZ"
NO_ID = -2**63
CACHED_WORDS = 900_000
"""A task forgets the words it has encoded when it holds this many, which bounds its memory."""

_encoders: dict[tuple[str, bool], "Encoder"] = {}


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class Encoder:
    """Encodes texts to the bytes of their ids with a tokenizer file.

    ``by_word`` is for tokenizers whose ids of a text are those of the words between
    its white space, one after another: each word is then encoded once.  New words go
    to the tokenizer together, with ``MARK`` between them to tell their ids apart.
    """

    MARK = "~"

    def __init__(self, tokenizer_file: str, by_word: bool) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_file(tokenizer_file), by_word
        self.known: dict[bytes, bytes] = {}
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.tokenizer.encode(f" {self.MARK} ".join(words), add_special_tokens=False).ids, "<u4")
        marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else ids[:0]
        if len(marks) != len(words) - 1:
            return self._encode(words)
        return [ids[a:b].tobytes() for a, b in zip([0, *(marks + 1)], [*marks, len(ids)], strict=True)]

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        for first in range(0, len(texts), 64):
            part = [t or "" for t in texts[first:first + 64]]
            if not self.by_word:
                yield from self._encode(part)
                continue
            words = [t.encode().split() for t in part]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            fresh = list(set().union(*words).difference(self.known))
            for k in range(0, len(fresh), 500):
                some = fresh[k:k + 500]
                self.known.update(zip(some, self._encode_words([w.decode() for w in some]), strict=True))
            for doc in words:
                yield b"".join(map(self.known.__getitem__, doc))


def _encoder(tokenizer_file: str, by_word: bool) -> Encoder:
    """The encoder of this Python process, kept between tasks with the words it knows."""
    key = (tokenizer_file, by_word)
    if key not in _encoders:
        _encoders[key] = Encoder(*key)
    return _encoders[key]


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A zstandard dictionary for id arrays; plain sample bytes where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                      by_word: bool = False, sample: int = 1000, level: int = 3) -> DataFrame:
    """Encode whole texts into files under ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs an integer ``doc_id`` and ``text``.  ``end_id`` follows each document;
    a null text is empty; null ids come first; repeated rows are documents of their own.
    The dictionary learns from ``sample`` documents.  Returns the table of files: ``number``
    (their order), ``file``, ``n_docs``, ``n_tokens``.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()
    some = docs.select("text", F.xxhash64("doc_id", "text").alias("h")).orderBy("h").limit(sample)
    encode = Encoder(tokenizer_file, by_word)
    data = train_dictionary([ids + end for ids in encode([r["text"] for r in some.toLocalIterator()])])
    mark = np.array([xxhash.xxh3_64_intdigest(data)], "<u8").tobytes()
    system, root = _open(folder)
    system.create_dir(root)
    with system.open_output_stream(f"{root}/dictionary") as out:
        out.write(data)
    shared = spark.sparkContext.broadcast(data)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer_file, by_word)
        press = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(shared.value),
                                         write_content_size=True)
        out, name, index, at = None, f"tokens-{uuid.uuid4().hex}", [], len(MAGIC) + len(mark)
        for batch in batches:
            if out is None and len(batch):
                system, root = _open(folder)
                out = system.open_output_stream(f"{root}/{name}")
                out.write(MAGIC + mark)
            keys = batch["doc_id"].astype("Int64").fillna(NO_ID).astype("int64")
            for key, ids in zip(keys, encode(batch["text"].tolist()), strict=True):
                frame = press.compress(ids + end)
                out.write(frame)
                index.append((key, at, len(ids) // 4 + 1))
                at += len(frame)
        if out is not None:
            table = np.array(index, "<i8")
            out.write(table.tobytes() + np.array([len(table)], "<i8").tobytes())
            out.close()
            yield pd.DataFrame({"number": [TaskContext.get().partitionId()], "file": [name],
                                "n_docs": [len(table)], "n_tokens": [int(table[:, 2].sum())]})

    order = ["doc_id", F.xxhash64("text")]
    files = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInPandas(write, "number int, file string, n_docs long, n_tokens long"))
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_file(folder: str, name: str) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, bytes of its ids) of every document of a file, in order."""
    system, root = _open(folder)
    with system.open_input_stream(f"{root}/dictionary") as source:
        data = source.read()
    with system.open_input_file(f"{root}/{name}") as source:
        size = source.size()
        head, count = source.read_at(12, 0), int(np.frombuffer(source.read_at(8, size - 8), "<i8")[0])
        if head != MAGIC + np.array([xxhash.xxh3_64_intdigest(data)], "<u8").tobytes():
            raise ValueError(f"{name} was not written with the dictionary of {folder}")
        last = size - 8 - 24 * count
        index = np.frombuffer(source.read_at(24 * count, last), "<i8").reshape(-1, 3)
        ends = np.append(index[1:, 1], last)
        expand = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        first = 0
        while first < count:
            until = max(int(np.searchsorted(ends, index[first, 1] + 2**24, "right")), first + 1)
            start = int(index[first, 1])
            part = source.read_at(int(ends[until - 1]) - start, start)
            for (key, at, _), end in zip(index[first:until].tolist(), ends[first:until].tolist(), strict=True):
                yield None if key == NO_ID else key, expand.decompress(part[at - start:end - start])
            first = until


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("number", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"], strict=True):
                rows = [(key, len(ids) // 4, crc32(ids)) for key, ids in read_file(folder, name)]
                out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_crc32"])
                out["doc_id"] = out["doc_id"].astype("Int64")
                out.insert(1, "start", start + out["n_tokens"].cumsum() - out["n_tokens"])
                yield out

    return (placed.repartitionByRange(max(files.count(), 1), "number")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
