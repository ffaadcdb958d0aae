"""Token-id sequences in length-delimited binary files, with an offset index for random reads.

A file is a run of records. A record is the payload's length (unsigned 64-bit
little-endian), the masked CRC-32 of those eight bytes, the payload and the
payload's masked CRC-32. A payload is the ids of one document and the end id,
little-endian, two bytes each when the vocabulary has at most 65,536 ids and
four otherwise.

Documents are range-partitioned by ``doc_id``; each task streams its documents
into one new file, so files and the records in them ascend by ``doc_id`` (null
ids first, repeated ids in a fixed order). The index is a Parquet table. A file
left by a failed or repeated task attempt has a name of its own and no index
row, so it is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import open_store
from railpulse.llm.tokens import piece_encoder

END_ID = 2
INDEX_SCHEMA = "doc_id long, part int, file string, position long, length long, n_tokens long, start_in_part long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_HEAD = struct.Struct("<QI")
_FOOT = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and offset, so that data which holds checksums still has a useful one."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record of the file format."""
    length = struct.pack("<Q", len(payload))
    return length + _FOOT.pack(masked_crc(length)) + payload + _FOOT.pack(masked_crc(payload))


def read_record(stream) -> bytes:
    """The payload of the record at the stream's position; raises ValueError if either checksum is off."""
    head = stream.read(_HEAD.size)
    length, crc = _HEAD.unpack(head)
    if masked_crc(head[:8]) != crc:
        raise ValueError("damaged record length")
    payload = stream.read(length)
    if _FOOT.unpack(stream.read(_FOOT.size))[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text into record files under ``folder`` and return the stored index.

    ``folder`` must be new and visible to all executors. A null or empty text
    becomes the end id alone. Columns other than ``doc_id`` and ``text`` are
    ignored. An empty table gives an empty index and no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, position, total = piece_encoder(vocabulary), None, 0, 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        store, base = open_store(folder)
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if stream is None:
                    store.create_dir(f"{base}/records", recursive=True)
                    stream = store.open_output_stream(f"{base}/records/{name}")
                rows = []
                for text in batch.column(1):
                    payload = encoder.encode(text.as_py()) + end
                    record, count = frame(payload), len(payload) // encoder.dtype.itemsize
                    stream.write(record)
                    rows.append((position, len(record), count, total))
                    position, total = position + len(record), total + count
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * len(rows), pa.int32()), pa.array([name] * len(rows)), *columns],
                    names=["doc_id", "part", "file", "position", "length", "n_tokens", "start_in_part"])
        finally:
            if stream is not None:
                stream.close()

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Read each indexed record back: ``doc_id``, ``start``, ``n_tokens`` and the ids' CRC-32.

    ``start`` counts the ids of all earlier documents, ``ids_crc32`` is that of
    the ids as little-endian unsigned 32-bit integers. Both checksums of every
    record are verified. The rows of ``index`` may come in any order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = piece_encoder(vocabulary).dtype
        store, base = open_store(folder)
        name, stream = None, None
        for batch in batches:
            counts, sums = [], []
            for file, position in zip(batch.column("file").to_pylist(), batch.column("position").to_pylist()):
                if file != name:
                    if stream is not None:
                        stream.close()
                    name, stream = file, store.open_input_file(f"{base}/records/{file}")
                if stream.tell() != position:
                    stream.seek(position)
                ids = np.frombuffer(read_record(stream), dtype=dtype)
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
        if stream is not None:
            stream.close()

    # One row for each file, so this running sum is short.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("in_part")).select(
        "part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    placed = index.join(parts, "part").withColumn("start", F.col("before") + F.col("start_in_part"))
    return placed.select("doc_id", "start", "file", "position").mapInArrow(read, READ_SCHEMA)


def record_files(folder: str) -> list[str]:
    """The names of the record files under ``folder``."""
    store, base = open_store(folder)
    found = store.get_file_info(FileSelector(f"{base}/records", allow_not_found=True))
    return sorted(x.base_name for x in found if x.type == FileType.File)
