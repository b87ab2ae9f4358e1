"""Tests for token shards: Stream VByte encoding and lossless file round trips."""

import zlib
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from foldwise.llm import jobs, stream_vbyte
from foldwise.llm.batches import flatten_bytes
from foldwise.llm.token_files import read_token_files, write_token_files
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import documents, prose, read_table_rows, with_clashing_columns


def read_tokens_in_file_order(spark, token_dir):
    rows = read_token_files(spark, token_dir).sort("start").collect()
    assert [row.start for row in rows] == [
        sum(row.n_tokens for row in rows[:n]) for n in range(len(rows))
    ]
    return [
        (row.doc_id, np.frombuffer(row.token_bytes, "<u4").tolist()) for row in rows
    ]


def test_control_and_data_byte_layout():
    control, data = stream_vbyte.pack(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255]), np.array([4, 1])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00]), b"\0"]
    assert data.to_pylist() == [bytes(range(1, 11)), b"\xff\0\0\0"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=11), max_size=5))
def test_pack_unpack_round_trip(lists):
    values = np.array(list(chain(*lists)), np.uint32)
    sizes = np.array(list(map(len, lists)), np.int64)
    control, data = (
        flatten_bytes(part)[0] for part in stream_vbyte.pack(values, sizes)
    )
    assert stream_vbyte.unpack(control, data, sizes).tolist() == values.tolist()


def test_job_matches_reference_tokenizer(spark, small_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        expected.append(
            (
                row["doc_id"],
                start,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        start += len(token_ids)
    assert collect_sorted_tuples(jobs.token_shards(spark, small_dir)) == expected


def test_frequent_tokens_get_short_codes_and_shards_are_sorted_by_doc_id(
    spark, tmp_path, tokenizer
):
    texts = [prose(n, 200) for n in range(80)]
    token_dir = tmp_path / "my tökens"
    manifest = write_token_files(
        documents(spark, texts).repartition(6),
        token_dir,
        end_id=70_000,
        shard_bytes=1500,
    )
    assert read_tokens_in_file_order(spark, token_dir) == [
        (n, [*tokenizer.encode(text).ids, 70_000]) for n, text in enumerate(texts)
    ]
    names, starts, sizes = zip(
        *collect_sorted_tuples(manifest, "file", "start", "n_tokens")
    )
    files = sorted((token_dir / "shards").iterdir())
    assert names == tuple(file.name for file in files)
    assert len(names) > 16
    assert list(starts) == sorted(starts)
    assert sum(file.stat().st_size for file in files) < 1.4 * sum(sizes)
    counts = [
        count
        for _, count in collect_sorted_tuples(
            spark.read.parquet(str(token_dir / "ranks")), "rank", "count"
        )
    ]
    assert counts == sorted(counts, reverse=True)

    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), token_dir)
    # Truncate a shard to simulate corruption.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, token_dir).collect()


def test_handles_edge_case_rows(spark, tmp_path, tokenizer):
    rows = [
        (-3, None),
        (0, ""),
        (2, "twice"),
        (2, "twice"),
        (2**62, prose(0, 400_000)),
        (None, "a<|endoftext|>!"),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [row[1] for row in rows[::-1]], ids=[row[0] for row in rows[::-1]]
        )
    )
    write_token_files(docs, tmp_path / "odd")
    assert read_tokens_in_file_order(spark, tmp_path / "odd") == [
        (n, [*tokenizer.encode(text or "").ids, 0]) for n, text in rows
    ]
    assert write_token_files(docs.limit(0), tmp_path / "empty").count() == 0
    assert read_tokens_in_file_order(spark, tmp_path / "empty") == []
