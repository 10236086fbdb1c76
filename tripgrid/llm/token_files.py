"""Store tokenised documents in compact files that give quick access to single documents.

Each document's ids are written as an array and compressed on their own.  Short arrays
compress badly by themselves, so all share one zstandard dictionary, trained on arrays
from the whole corpus.  A file holds, in this order:

1. the compressed documents, one after the other, in ascending order of id
2. an index, an Arrow stream of ``doc_id``, ``n_tokens`` and ``end``, the place behind each document
3. a footer: the dictionary's SHA-256, the bytes per id, the place of the index and a mark

So one read of the index finds a document, and a second one fetches it.  The folder also
holds the dictionary, named by its hash, and ``manifest``, a table of the files that count.
A task that fails or runs twice may leave a further file, which the manifest doesn't list.

* A null or empty text is a document of its end token alone.
* Null ids come first.  Documents of equal id stand next to each other, in any order.
* An empty table gives a manifest without files.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripgrid.llm.packing import WordEncoder, read_vocabulary
from tripgrid.llm.tables import documents, stored
from tripgrid.session import scratch_path

END_TOKEN = 0
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on about this many passages of at most so many characters.  Its size
#: is fixed, and training gains little beyond a hundred times that size.
SAMPLE, PASSAGE = 3_000, 4_000
LEVEL = 3
#: Compressed bytes in a file, about.
FILE_BYTES = 128 << 20

INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("end", pa.int64())])
FOOTER = "<32sBQ8s"
MARK = b"TOKENS01"


# -- one file ------------------------------------------------------------------------

def _place(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it, for any store that pyarrow knows."""
    return pa.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _width(largest: int) -> str:
    """The array type that holds ids up to ``largest``."""
    return "<u2" if largest < 1 << 16 else "<u4"


def _dictionary(folder: str, name: str) -> zstandard.ZstdCompressionDict:
    store, path = _place(f"{folder}/{name}.dictionary")
    with store.open_input_stream(path) as file:
        return zstandard.ZstdCompressionDict(file.read())


class TokenFile:
    """A file of compressed documents, open for reading.

    ``index`` has a row for each document: ``doc_id, n_tokens, end``.
    """

    def __init__(self, folder: str, name: str):
        store, path = _place(f"{folder}/{name}")
        self.file = store.open_input_file(path)
        size = self.file.size() - struct.calcsize(FOOTER)
        digest, width, index, mark = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size))
        if mark != MARK:
            raise ValueError(f"{path} is not a file of tokens")
        self.type = f"<u{width}"
        self.index = pa.ipc.open_stream(self.file.read_at(index, size - index)).read_all()
        self.ends = self.index["end"].to_numpy()
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(folder, digest.hex()))

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in that row of the index; reads no other document."""
        start = int(self.ends[row - 1]) if row else 0
        return np.frombuffer(self.decompressor.decompress(self.file.read_at(int(self.ends[row]) - start, start)), self.type)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each document with that id."""
        return [self.ids(row) for row in np.flatnonzero(self.index["doc_id"].to_numpy() == doc_id).tolist()]


# -- writing -------------------------------------------------------------------------

def train_dictionary(docs: DataFrame, encoder: WordEncoder, width: str) -> bytes:
    """A dictionary for the id arrays of ``docs``, or nothing if they are too few to train one."""
    # Documents are drawn evenly, and each passage from anywhere in its document.
    start = F.floor(F.rand(2) * (F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1)).cast("int") + 1
    rows = docs.select("text").sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1).select(F.substring("text", start, F.lit(PASSAGE)).alias("text"))
    arrays = [np.frombuffer(encoder(row["text"] or ""), "<u4").astype(width).tobytes() for row in rows.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def compressed(docs: DataFrame, vocabulary: bytes, dictionary: bytes, width: str, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, n_tokens, frame``: each document's ids, compressed on their own."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, trained = shared.value
        encoder = WordEncoder(ranks)
        compressor = zstandard.ZstdCompressor(LEVEL, dict_data=_prepared(trained))
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            lengths, frames = [], []
            for text in batch.column(1):
                ids = np.frombuffer(encoder(text.as_py() or "") + end, "<u4")
                lengths.append(len(ids))
                frames.append(compressor.compress(ids.astype(width).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, frame binary")


def _prepared(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    trained = zstandard.ZstdCompressionDict(dictionary)
    if dictionary:
        trained.precompute_compress(LEVEL)
    return trained


def _write_files(frames: DataFrame, folder: str, digest: bytes, width: str) -> DataFrame:
    """Write each partition to a file; ``number, name, documents, tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index, end = TaskContext.get().partitionId(), [], 0
        # A name of its own for each attempt, so attempts never write to the same file.
        name = f"part-{number:06}-{uuid.uuid4().hex}.tokens"
        store, path = _place(f"{folder}/{name}")
        file = None
        for batch in batches:
            file = file or store.open_output_stream(path)
            frames = batch.column(2)
            ends = end + np.cumsum(pa.compute.binary_length(frames).to_numpy(zero_copy_only=False), dtype="int64")
            for frame in frames:
                file.write(frame.as_buffer())
            if len(ends):
                end = int(ends[-1])
            index.append(pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ends)], schema=INDEX))
        if file is None:
            return
        table = pa.Table.from_batches(index)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, INDEX) as stream:
            stream.write_table(table)
        packed = buffer.getvalue()
        file.write(packed)
        file.write(struct.pack(FOOTER, digest, int(width[-1]), packed.size, MARK))
        file.close()
        yield pa.RecordBatch.from_pylist([{"number": number, "name": name, "documents": len(table), "tokens": pa.compute.sum(table["n_tokens"]).as_py() or 0}])

    return frames.mapInArrow(run, "number long, name string, documents long, tokens long")


@dataclass
class TokenStore:
    """A folder of token files."""

    folder: str

    def files(self, spark: SparkSession) -> DataFrame:
        """The files in order: ``name, documents, tokens, start``, the ids in all files before."""
        return spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, spark: SparkSession) -> DataFrame:
        """Every document, read back: ``doc_id, start, n_tokens, ids``.

        ``start`` counts the ids of all documents before; ``ids`` are little-endian
        unsigned 32-bit numbers.
        """
        folder = self.folder

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                    file = TokenFile(folder, name)
                    lengths = file.index["n_tokens"].to_numpy()
                    starts = start + np.cumsum(lengths) - lengths
                    for first in range(0, len(lengths), 1000):
                        rows = range(first, min(first + 1000, len(lengths)))
                        ids = [file.ids(row).astype("<u4").tobytes() for row in rows]
                        part = slice(first, rows.stop)
                        yield pa.RecordBatch.from_arrays([file.index["doc_id"].slice(first, len(rows)).combine_chunks(), pa.array(starts[part]),
                                                          pa.array(lengths[part]), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

        files = self.files(spark).select("name", "start")
        # One file each, in as many tasks as there are files.
        spread = files.repartition(max(files.count(), 1), "name")
        return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def write_tokens(docs: DataFrame, folder: str, vocabulary: bytes, end_token: int = END_TOKEN) -> TokenStore:
    """Tokenise ``docs`` and write them to ``folder``, which must be new."""
    spark, encoder = docs.sparkSession, WordEncoder(vocabulary)
    width = _width(max(encoder.encoding.max_token_value, end_token))
    dictionary = train_dictionary(docs, encoder, width)
    digest = hashlib.sha256(dictionary).digest()
    store, path = _place(f"{folder}/{digest.hex()}.dictionary")
    with store.open_output_stream(path) as file:
        file.write(dictionary)
    # Compressed once, then put in order: Spark looks at the rows twice to divide them evenly.
    frames = stored(compressed(docs, vocabulary, dictionary, width, end_token).withColumn("row", F.monotonically_increasing_id()), "frames")
    total = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-total // FILE_BYTES))
    ordered = frames.repartitionByRange(files, "doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "n_tokens", "frame")
    written = stored(_write_files(ordered, folder, digest, width), "files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("number").write.parquet(f"{folder}/manifest")
    return TokenStore(folder)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list what they hold: the place, length and checksum of each document."""
    store = write_tokens(documents(spark, folder), scratch_path(spark, "tokens"), read_vocabulary())
    return store.documents(spark).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
