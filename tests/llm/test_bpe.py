"""Tests of the BPE implementation against the tokenizers library."""

import random
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import bpe, jobs, vocabulary
from foldwise.llm.vocabulary import PieceEncoder, parse_vocabulary
from foldwise.session import small_frame
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import documents, prose, read_table_rows, with_clashing_columns

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\v\x1c\x85\xa0  　​\0'.!=aeé好1²",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|",
        "🙂",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    vocab = parse_vocabulary(tokenizer_file.read_text())
    return PieceEncoder(vocab, bpe.MergeTable(vocab).encode)


def encode_with_library(tokenizer, texts):
    return [
        enc.ids
        for enc in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS | st.none(), max_size=6))
def test_token_ids_match_library_for_arbitrary_text(encoder, tokenizer, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == encode_with_library(
        tokenizer, texts
    )


def test_pretokenization_matches_library_across_unicode(encoder, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
        0xE0001,
        0x10FFFF,
    ]
    texts = [f"{character}'s\n\n{character}" for character in map(chr, code_points)]
    assert encoder(pa.array(texts)).to_pylist() == encode_with_library(tokenizer, texts)


def test_encodes_million_character_word(encoder, tokenizer):
    texts = ["".join(random.Random(0).choices(ascii_lowercase, k=1_000_000))]
    assert encoder(pa.array(texts)).to_pylist() == encode_with_library(tokenizer, texts)


def test_full_piece_cache_does_not_affect_encoding(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_BYTES", 3000)
    for texts in ([prose(seed, 90)] for seed in range(30)):
        assert encoder(pa.array(texts)).to_pylist() == encode_with_library(
            tokenizer, texts
        )


def test_round_trip_job_digests_match_library(spark, small_dir, tokenizer):
    rows = read_table_rows(small_dir, "documents")
    expected = []
    for row, ids in zip(
        rows, encode_with_library(tokenizer, [row["text"] for row in rows])
    ):
        digest_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    result = jobs.bpe_round_trip(spark, small_dir)
    assert collect_sorted_tuples(result) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    emoji_ids = tokenizer.encode("🙂").ids
    sequences = [
        emoji_ids,
        emoji_ids[:1],
        [emoji_ids[0], 64, emoji_ids[-1]],
        [50256, 99_999, 64],
        [],
    ]
    df = small_frame(
        spark,
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert collect_sorted_tuples(bpe.decode(df), "doc_id", "decoded") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark, tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 100_001,
        " " * 5000 + "x",
        prose(0, 400_000),
        "end<|endoftext|> next",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(texts))
    ).coalesce(1)
    expected = [
        (ids, text or "", "mine")
        for ids, text in zip(encode_with_library(tokenizer, texts), texts)
    ]
    for result in (bpe.round_trip(docs), bpe.decode(bpe.encode(docs))):
        assert result.columns == docs.columns
        assert (
            list(
                zip(
                    *result.select("token_ids", "decoded", "fields")
                    .toArrow()
                    .to_pydict()
                    .values()
                )
            )
            == expected
        )
    assert bpe.round_trip(docs.limit(0)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, ["text"]),
            str(tokenizer_file.with_name("word_bpe_49k.json")),
        )
