"""Read and write token ids as compact binary files, in document order.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most of them take one byte in
:mod:`foldwise.llm.stream_vbyte`. The output folder contains:

- ``ranks``: a Parquet table of ``rank``, ``token_id`` and ``count``.
- ``shards/*.svb``: the documents, ordered by file name. All numbers are little-endian. Each file contains the
  magic bytes ``SVB1``, the document count and the CRC-32 of the body (32 bits each), followed by one index entry
  per document (``INDEX_ENTRY_DTYPE``), all control bytes, and all data bytes.
- ``manifest``: a Parquet table of each ``file`` with ``n_docs``, ``n_tokens`` and ``start`` (global token offset).
  It is written last, so a folder without it is incomplete.

Executors access the shards through PyArrow, which supports shared mounts, HDFS, S3 and similar filesystems.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldwise.arrays import to_vector
from foldwise.llm import stream_vbyte
from foldwise.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
    get_sizes,
    sliced_udf,
    iter_slices,
)
from foldwise.llm.frames import materialize
from foldwise.llm.vocabulary import PieceEncoder, parse_vocabulary, broadcast_tokenizer
from foldwise.session import core_count, hadoop_path, small_frame

MAGIC_BYTES = b"SVB1"
HEADER = struct.Struct("<4sII")
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_data_bytes", "<u4")]
)
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, token_bytes binary"


@lru_cache(maxsize=1)
def _load_tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _tokenize(
    content: str, end_id: int, id_type: np.dtype, text_batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    tokenizer = _load_tokenizer(content)

    def encode(texts: list[str]) -> np.ndarray:
        # Encode one text at a time to limit the tokenizer to the task's single core.
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        return np.fromiter(chain.from_iterable(encodings), np.int32)

    for id_lists in map(PieceEncoder(parse_vocabulary(content), encode), text_batches):
        ids = np.insert(
            to_vector(id_lists.flatten()).astype(id_type),
            get_sizes(id_lists).cumsum(),
            end_id,
        )
        yield unflatten_bytes(
            ids, sizes_to_offsets(get_sizes(id_lists) + 1) * id_type.itemsize
        ).cast(pa.binary())


def _iter_token_id_slices(
    batches: Batches, id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            data, offsets = flatten_bytes(batch["ids"][row_slice])
            yield batch[row_slice], data.view(id_type), np.diff(
                offsets
            ) // id_type.itemsize


def _count(id_type: np.dtype, n_ids: int, batches: Batches) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for _, ids, _ in _iter_token_id_slices(batches, id_type):
        counts += np.bincount(ids, minlength=n_ids)
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], ["token_id", "count"]
    )


def _compress_tokens(
    id_type: np.dtype, rank_of: np.ndarray, batches: Batches
) -> Batches:
    for docs, ids, sizes in _iter_token_id_slices(batches, id_type):
        control, data = (
            stream.cast(pa.binary())
            for stream in stream_vbyte.pack(rank_of.take(ids), sizes)
        )
        yield pa.record_batch(
            [docs["doc_id"], sizes, control, data],
            ["doc_id", "n_tokens", "control", "data"],
        )


def _serialize_shard(docs: pa.RecordBatch) -> bytes:
    index = np.empty(len(docs), INDEX_ENTRY_DTYPE)
    index["doc_id"], index["has_id"] = to_vector(
        docs["doc_id"].fill_null(0)
    ), to_vector(docs["doc_id"].is_valid())
    index["n_tokens"], index["n_data_bytes"] = to_vector(docs["n_tokens"]), get_sizes(
        docs["data"]
    )
    body = b"".join(
        [
            index.tobytes(),
            flatten_bytes(docs["control"])[0],
            flatten_bytes(docs["data"])[0],
        ]
    )
    return HEADER.pack(MAGIC_BYTES, len(docs), zlib.crc32(body)) + body


def _write_shards(uri: str, shard_bytes: int, batches: Batches) -> Batches:
    """Write each shard to a temporary file and rename it once complete. Task retries produce the same files."""
    fs, folder = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_id, docs in enumerate(
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["data"], shard_bytes)
    ):
        name = f"{partition_id:07d}-{shard_id:05d}.svb"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(_serialize_shard(docs))
        fs.move(temp_path, f"{folder}/{name}")
        n_tokens = int(to_vector(docs["n_tokens"]).sum())
        entry = {
            "task": partition_id,
            "file": name,
            "n_docs": len(docs),
            "n_tokens": n_tokens,
            "start": start,
        }
        yield pa.RecordBatch.from_pylist([entry])
        start += n_tokens


def _read_shard(content: bytes, name: str, start: int, id_of: np.ndarray) -> Batches:
    body = memoryview(content)[HEADER.size :]
    magic, n_docs, checksum = HEADER.unpack(content[: HEADER.size].ljust(HEADER.size))
    if magic != MAGIC_BYTES or checksum != zlib.crc32(body):
        raise ValueError(f"token file {name} is damaged")
    index = np.frombuffer(body, INDEX_ENTRY_DTYPE, n_docs)
    sizes = index["n_tokens"].astype(np.int64)
    control_offsets = sizes_to_offsets(stream_vbyte.n_control_bytes(sizes))
    starts = start + sizes_to_offsets(sizes)
    streams = np.frombuffer(body, np.uint8, offset=index.nbytes)
    control = unflatten_bytes(streams, control_offsets)
    data = unflatten_bytes(
        streams,
        control_offsets[-1] + sizes_to_offsets(index["n_data_bytes"].astype(np.int64)),
    )
    doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
    for row_slice in iter_slices(data, 1 << 19):
        ranks = stream_vbyte.unpack(
            flatten_bytes(control[row_slice])[0],
            flatten_bytes(data[row_slice])[0],
            sizes[row_slice],
        )
        ids = unflatten_bytes(
            id_of.take(ranks), 4 * sizes_to_offsets(sizes[row_slice])
        ).cast(pa.binary())
        columns = {
            "doc_id": doc_ids[row_slice],
            "start": starts[row_slice],
            "n_tokens": sizes[row_slice],
            "token_bytes": ids,
        }
        yield pa.record_batch(columns)


def _read_shards(uri: str, id_of: np.ndarray, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as stream:
            yield from _read_shard(stream.read(), entry["file"], entry["start"], id_of)


def _shard_uri(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, f"{folder}/shards")
    return fs.makeQualified(path).toUri().toASCIIString()


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert each file's ``start`` to a global token offset. The running sum covers only one row per task."""
    offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    task_offsets = (
        shards.groupBy("task")
        .agg(F.sum("n_tokens").alias("total"))
        .select("task", offset.alias("before"))
    )
    return (
        shards.join(task_offsets, "task")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("task", "before")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 1 << 24,
    tokens_per_task: int = 1 << 24,
) -> DataFrame:
    """Encode each full ``text`` with the tokenizers library, append ``end_id``, and write the ids to a new folder.

    Documents are written in ascending ``doc_id`` order to shards of up to about ``shard_bytes`` and are never split.
    A null or empty text produces only the end id. Every row is written: null ids sort last, and rows with the same
    id are ordered by content hash. Other columns are ignored, and empty input produces a folder without
    shards. Returns the manifest. Raises ``FileExistsError`` if the folder is not empty.
    """
    spark = docs.sparkSession
    folder = str(folder).rstrip("/")
    fs, path = hadoop_path(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    n_ids = max(len(parse_vocabulary(tokenizer_bc.value).tokens), end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)
    tokenize = sliced_udf(
        spark,
        lambda text_batches: _tokenize(
            tokenizer_bc.value, end_id, id_type, text_batches
        ),
        "binary",
    )
    tokens = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            tokenize(F.make_valid_utf8(F.col("text"))).alias("ids"),
        )
    )

    # Safe to collect: the number of totals is bounded by the vocabulary size, regardless of corpus size.
    counts = map_batches(
        tokens.select("ids"),
        partial(_count, id_type, n_ids),
        "token_id long, count long",
    )
    totals = sorted(
        counts.groupBy("token_id").sum("count").collect(),
        key=lambda row: (-row[1], row[0]),
    )
    ranked = [(rank, token_id, count) for rank, (token_id, count) in enumerate(totals)]
    small_frame(spark, ranked, "rank int, token_id int, count long").coalesce(
        1
    ).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(n_ids, np.uint32)
    rank_of[[token_id for token_id, _ in totals]] = np.arange(len(totals))

    n_partitions = max(
        sum(count for _, count in totals) // tokens_per_task, core_count(spark)
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("n_tokens", "control", "data")
    schema = "doc_id long, n_tokens long, control binary, data binary"
    compressed = map_batches(
        tokens, partial(_compress_tokens, id_type, rank_of), schema
    )
    ordered = compressed.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    fs.mkdirs(hadoop_path(spark, f"{folder}/shards")[1])
    write = partial(_write_shards, _shard_uri(spark, folder), shard_bytes)
    shards = materialize(
        map_batches(
            ordered,
            write,
            "task long, file string, n_docs long, n_tokens long, start long",
        )
    )
    _with_global_offsets(shards).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents written by :func:`write_token_files`. A corrupt file raises an error.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_bytes``: the
    original ids as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    folder = str(folder).rstrip("/")
    ranks = sorted(
        spark.read.parquet(f"{folder}/ranks").select("rank", "token_id").collect()
    )
    id_of = np.array([token_id for _, token_id in ranks], "<u4")
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    shards = manifest.repartition(max(manifest.count() // 4, core_count(spark)))
    return map_batches(
        shards, partial(_read_shards, _shard_uri(spark, folder), id_of), TOKEN_SCHEMA
    )
