"""Files of a raw folder as wholes: their bytes, sizes and checksums.

A checksum needs a file's bytes in order, so each file is read by one task, but only a block at
a time: memory depends neither on the size of a file nor on what it holds. Files are dealt out
over all tasks by name. Names come from the listing that Spark makes of the folder, which has
empty files too; like all of Spark's readers it leaves out names that begin with "_" or ".".
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import plain_path

BLOCK_BYTES = 4 << 20
#: Files that one task takes on, before more tasks are planned.
FILES_PER_TASK = 64


def file_blocks(uri: str, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The bytes of a file in order, up to `size` of them at a time."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as stream:
        while block := stream.read(size):
            yield block


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """(uri) of every file in a folder, empty ones included."""
    names = spark.read.option("recursiveFileLookup", str(recursive).lower()).format("binaryFile").load(folder).inputFiles()
    listed = spark.createDataFrame([(name,) for name in names], "uri string")
    return listed.repartition(max(1, -(-len(names) // FILES_PER_TASK), min(len(names), spark.sparkContext.defaultParallelism)))


def file_checksums(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """(path, n_bytes, sha256) of every file in a folder, so that copies of it can be compared.

    Paths are decoded to the names that the files carry; bytes count as they are."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                digest, size = hashlib.sha256(), 0
                for block in file_blocks(uri):
                    digest.update(block)
                    size += len(block)
                yield pa.RecordBatch.from_pydict({"uri": [uri], "n_bytes": [size], "sha256": [digest.hexdigest()]})

    found = list_files(spark, folder, recursive).mapInArrow(summed, "uri string, n_bytes long, sha256 string")
    return found.select(plain_path(F.col("uri")).alias("path"), "n_bytes", "sha256")


def read_whole_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """(path, content) of every file in a folder, empty ones included.

    A file is one value here, so it must fit into a task's memory and hold less than 2 GB;
    `file_checksums` and the line readers have no such limit."""
    files = spark.read.option("recursiveFileLookup", str(recursive).lower()).format("binaryFile").load(folder)
    full = files.select(plain_path(F.col("_metadata.file_path")).alias("path"), "content")
    names = list_files(spark, folder, recursive).select(plain_path(F.col("uri")).alias("path"))
    return names.join(full, "path", "left").select("path", F.coalesce("content", F.lit(b"")).alias("content"))
