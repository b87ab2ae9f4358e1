"""Deterministic sampling of training text for each language.

Texts are split into excerpts and sampled round-robin: one excerpt from every text, starting at an offset chosen by the
text's hash, then a second from each, and so on. Excerpts are sorted by round (``turn``), then by their own hash. The
sample is a prefix of that ordering, so it depends only on a language's distinct texts and is unaffected by duplicates,
empty rows or partitioning.

Each task keeps only its local prefix. These are merged in two stages, the first salted, so that no single task
receives all of a language's data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foldwise.llm.batches import Batches, unflatten_bytes, map_batches
from foldwise.llm.cross_parsing import has_letter, normalize_texts

_EXCERPTS_SCHEMA = "lang string, place int, turn int, excerpt binary"
_N_SALTS = 256


class _ExcerptPool:
    """Bounded buffer that keeps a language's distinct excerpts with the lowest sort keys, enough to fill its capacity."""

    def __init__(self, capacity: int):
        self._capacity, self._size = capacity, 0
        self._keys: dict[bytes, tuple[int, int]] = {}
        self.last = math.inf, 0

    def offer(self, excerpt: bytes, round_index: int) -> None:
        sort_key = round_index, xxh3_64_intdigest(excerpt)
        if sort_key < self._keys.get(excerpt, self.last):
            self._keys[excerpt] = sort_key
            self._size += len(excerpt)
            if self._size >= 2 * self._capacity:
                self.trim()

    def trim(self) -> dict[bytes, tuple[int, int]]:
        """Evict excerpts beyond the byte capacity and return the rest in sorted order."""
        entries, self._keys, self._size = (
            sorted(zip(self._keys.values(), self._keys)),
            {},
            0,
        )
        for sort_key, excerpt in entries:
            self._keys[excerpt] = sort_key
            self._size += len(excerpt)
            if self._size >= self._capacity:
                self.last = sort_key
                break
        return self._keys


def _pools_to_batches(pools: dict[str, _ExcerptPool]) -> Batches:
    for lang, pool in pools.items():
        if sample := pool.trim():
            rounds = [round_index for round_index, _ in sample.values()]
            int_arrays = (
                pa.array(values, pa.int32()) for values in (range(len(sample)), rounds)
            )
            yield pa.record_batch(
                [[lang] * len(sample), *int_arrays, list(sample)],
                ["lang", "place", "turn", "excerpt"],
            )


def _iter_excerpts(text: bytes, excerpt_bytes: int) -> Iterator[str]:
    n_chunks = math.ceil(len(text) / excerpt_bytes)
    text_hash = xxh3_64_intdigest(text)
    for round_index in range(n_chunks):
        start = (text_hash + round_index) % n_chunks * excerpt_bytes
        yield text[start : start + excerpt_bytes].decode(errors="ignore")


def _sample_partition(capacity: int, excerpt_bytes: int, batches: Batches) -> Batches:
    pools = defaultdict(partial(_ExcerptPool, capacity))
    for batch in batches:
        rows = zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
        active = [
            (pools[lang], _iter_excerpts(text, excerpt_bytes)) for lang, text in rows
        ]
        for round_index in count():
            candidates = [
                (pool, it, next(it, None))
                for pool, it in active
                if round_index <= pool.last[0]
            ]
            active = [(pool, it) for pool, it, chunk in candidates if chunk is not None]
            if not active:
                break
            chunks = pa.array(
                [chunk for _, _, chunk in candidates if chunk is not None]
            )
            excerpts = unflatten_bytes(*normalize_texts(chunks)).to_pylist()
            for (pool, _), is_valid, excerpt in zip(
                active, has_letter(chunks), excerpts
            ):
                if is_valid:
                    pool.offer(excerpt.rstrip() + b" ", round_index)
    return _pools_to_batches(pools)


def _merge(capacity: int, batches: Batches) -> Batches:
    pools = defaultdict(partial(_ExcerptPool, capacity))
    for batch in batches:
        for row in batch.to_pylist():
            pools[row["lang"]].offer(row["excerpt"], row["turn"])
    return _pools_to_batches(pools)


def sample_excerpts(
    labeled_docs: DataFrame, capacity: int, excerpt_bytes: int
) -> DataFrame:
    """Sample distinct excerpts for each ``lang`` until they reach ``capacity`` bytes.

    Excerpts with no letters are skipped. ``place`` is an excerpt's position in its language's sample.
    """
    texts = labeled_docs.select("lang", F.col("text").cast("binary")).dropna()
    excerpts = map_batches(
        texts, partial(_sample_partition, capacity, excerpt_bytes), _EXCERPTS_SCHEMA
    )
    for partition_keys in (
        ["lang", F.pmod(F.xxhash64("excerpt"), F.lit(_N_SALTS))],
        ["lang"],
    ):
        excerpts = map_batches(
            excerpts.repartition(*partition_keys),
            partial(_merge, capacity),
            _EXCERPTS_SCHEMA,
        )
    return excerpts
