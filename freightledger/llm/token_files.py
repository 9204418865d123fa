"""Token ids of a corpus in flat binary files, with compact document boundaries.

A file holds the ids of its documents one after another, so a trainer can map it
into memory. Where each document ends is a growing sequence, kept in Elias-Fano
form: the lower bits of every number as they are, the upper ones in unary. That
takes about ``2 + log2(ids / documents)`` bits a document instead of 64, and every
256th place of the unary part is noted, so a single boundary is found without
reading the others. The document ids, which grow too, are kept alike.

Layout, little-endian: ids of 2 or 4 bytes; ends; document ids; footer. The folder
also has a Parquet table ``files`` with each file's place in the whole corpus.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 256                        # set bits between noted places
CACHED_WORDS = 1_000_000            # about 150 MB in a worker
CHUNK = 1 << 20                     # ids that are read at once, or one document's
_HEAD = "<QQIB"      # first value, unary bits, values, lower bits
_FOOTER = "<QQQQB3s"  # ids, bytes of ends, bytes of document ids, documents without id, id width, mark
_MARK = b"TF1"


class GrowingNumbers:
    """A sequence of 64-bit integers that never shrinks, in Elias-Fano form."""

    def __init__(self, data: bytes):
        self.first, self.n_unary, self.count, self.n_lower = struct.unpack_from(_HEAD, data)
        plane, at = -(-self.count // 8), struct.calcsize(_HEAD)
        self._lower = np.frombuffer(data, np.uint8, plane * self.n_lower, at).reshape(self.n_lower, plane)
        at += plane * self.n_lower
        self._unary = np.frombuffer(data, np.uint8, -(-self.n_unary // 8), at)
        self._samples = np.frombuffer(data, "<u4", -(-self.count // SAMPLE), at + len(self._unary))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        if not len(values):
            return struct.pack(_HEAD, 0, 0, 0, 0)
        first = int(values[0])
        rest = values.astype(np.int64).view(np.uint64) - np.uint64(first % (1 << 64))
        n_lower = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        planes = [np.packbits((rest >> np.uint64(bit)).astype(np.uint8) & 1, bitorder="little") for bit in range(n_lower)]
        places = (rest >> np.uint64(n_lower)).astype(np.int64) + np.arange(len(rest))
        unary = np.zeros(int(places[-1]) + 1, np.uint8)
        unary[places] = 1
        return b"".join([struct.pack(_HEAD, first % (1 << 64), len(unary), len(rest), n_lower), *(p.tobytes() for p in planes),
                         np.packbits(unary, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes()])

    def _joined(self, upper: np.ndarray, index: np.ndarray) -> np.ndarray:
        value = upper.astype(np.uint64)
        for plane in self._lower[::-1]:
            value = (value << np.uint64(1)) | ((plane[index >> 3] >> (index & 7)) & 1).astype(np.uint64)
        return (value + np.uint64(self.first)).view(np.int64)

    def __getitem__(self, i: int) -> int:
        """One number, found from the noted place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self._samples[i // SAMPLE])
        end = int(self._samples[i // SAMPLE + 1]) if i // SAMPLE + 1 < len(self._samples) else self.n_unary
        bits = np.unpackbits(self._unary[start >> 3:(end >> 3) + 1], bitorder="little")[start & 7:]
        place = start + int(np.flatnonzero(bits)[i % SAMPLE])
        return int(self._joined(np.array([place - i]), np.array([i]))[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self._unary, bitorder="little", count=self.n_unary))
        index = np.arange(self.count)
        return self._joined(places - index, index)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, path = _located(path)
        self._file = system.open_input_file(path)
        size = self._file.size()
        self.n_ids, ends, names, self.n_unnamed, self.width, mark = struct.unpack(_FOOTER, 
            self._file.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        if mark != _MARK:
            raise ValueError(f"{path} is no token file")
        at = self.n_ids * self.width
        self.ends = GrowingNumbers(self._file.read_at(ends, at))
        self.doc_ids = GrowingNumbers(self._file.read_at(names, at + ends))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from one place to another."""
        return np.frombuffer(self._file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def close(self) -> None:
        self._file.close()


def _located(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


class WordEncoder(dict):
    """Ids of words by a tokenizer that drops white space, so that texts may be cut there; common words are kept."""

    def __init__(self, settings: str):
        from tokenizers import Tokenizer
        self._encode = Tokenizer.from_str(settings).encode
        self._one = super().__getitem__

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(word, add_special_tokens=False).ids).tobytes() if word else b""
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        return b"".join(map(self._one, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def _encoder(settings: str) -> WordEncoder:
    return WordEncoder(settings)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of id; one row per file written.

    Returns ``file, documents, ids, start``, also stored as the table ``files`` of
    the folder; ``start`` counts the ids in earlier files. ``end_id`` follows every
    document. A null or empty text has only that. Documents without an id come
    last; those with equal ids stand side by side, in a fixed order. An empty table
    gives an empty ``files``. Other columns are ignored. The tokenizer must drop
    white space between words. ``folder`` must be new, on storage that all
    executors share and Arrow can open. A file appears under its name once it is
    complete, so tasks may run again.
    """
    from tokenizers import Tokenizer
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    width = 2 if max(Tokenizer.from_str(settings).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    sent = spark.sparkContext.broadcast(settings)
    end = array("I", [end_id]).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}.ids"
        system, path = _located(f"{folder}/{name}")
        half = f"{path}.{context.taskAttemptId()}.tmp"
        encode, out, total, ends, names, unnamed = _encoder(sent.value).encode, None, 0, [], [], 0
        for batch in batches:
            if out is None and batch.num_rows:
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(half)
            for number, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                total += len(ids)
                ends.append(total)
                if number is None:
                    unnamed += 1
                else:
                    names.append(number)
        if out is None:
            return
        tables = [GrowingNumbers.encode(np.array(values, np.int64)) for values in (ends, names)]
        out.write(b"".join([*tables, struct.pack(_FOOTER, total, *map(len, tables), unnamed, width, _MARK)]))
        out.close()
        system.move(half, path)
        yield pa.RecordBatch.from_pydict({"file": [name], "documents": [len(ends)], "ids": [total]})

    text = F.col(text_column).cast("string")
    order = [F.col("doc_id").asc_nulls_last(), F.col("tie")]  # the tie also divides a very common id
    written = (documents.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"),
                                F.xxhash64(text).alias("tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select("doc_id", "text").mapInArrow(write, "file string, documents bigint, ids bigint"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = f"{folder}/counts"
    written.write.parquet(counts)
    # One row per file: few enough to be added up in one task.
    (spark.read.schema(written.schema).parquet(counts)
     .withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).write.parquet(f"{folder}/files"))
    return spark.read.schema("file string, documents bigint, ids bigint, start bigint").parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it, and ``ids`` are unsigned
    32-bit integers, little-endian.
    """
    files = spark.read.schema("file string, documents bigint, ids bigint, start bigint").parquet(f"{folder}/files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(f"{folder}/{row['file']}")
            ends = file.ends.all()
            starts = np.append(0, ends[:-1])
            names = pa.array([*file.doc_ids.all().tolist(), *[None] * file.n_unnamed], pa.int64())
            at = 0
            while at < len(ends):
                to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, "right")))
                ids = file.ids(int(starts[at]), int(ends[to - 1])).astype("<u4")
                cuts = (np.append(starts[at], ends[at:to]) - starts[at]) * 4
                yield pa.RecordBatch.from_arrays(
                    [names[at:to], pa.array(starts[at:to] + row["start"]), pa.array((ends - starts)[at:to]),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(ids)])
                     .cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                at = to
            file.close()

    return (files.select("file", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
