"""Tests for SimHash grouping against brute-force pairwise Hamming distances."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from foldwise.llm import jobs
from foldwise.llm.simhash import (
    Ring,
    drop_near_duplicates,
    group_fingerprints,
    simhash_groups,
)
from foldwise.session import small_frame
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import (
    documents,
    prose,
    reference_connected_components,
    read_table_rows,
    with_clashing_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_chain_filter_accepts_every_difference_at_max_distance(max_distance):
    ring = Ring(max_distance)
    chains_by_start = [
        [(threshold, int(mask)) for threshold, mask in ring.chains(start).items()]
        for start in range(ring.n_segments)
    ]
    assert all(chains[-1] == (max_distance, 2**64 - 1) for chains in chains_by_start)
    for bits in combinations(range(64), max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & mask).bit_count() <= threshold
                for threshold, mask in chains
            )
            for chains in chains_by_start
        )


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_groups_transitive_matches_and_dense_clusters(spark, max_distance):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for n in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
        )
        values.append((values[0] if n % 3 == 0 else rng.choice(values)) ^ flip_mask)
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result = group_fingerprints(
        small_frame(spark, signed_rows, "doc_id long, fingerprint long"),
        max_distance,
        block_rows=25,
    )
    assert dict(collect_sorted_tuples(result, "doc_id", "component_id")) == groups(
        fingerprints, max_distance
    )


def test_job_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_table_rows(tiny_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in sorted(groups(fingerprints, 2).items())
    ]
    assert collect_sorted_tuples(jobs.text_near_copies(spark, tiny_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 30_000)
    texts = [
        None,
        "",
        " \t\v",
        "One",
        "one\r\n",
        "a  B",
        "É é É\xa0x\x1fy z",
        "é é é\xa0x\x1fy z",
        long_text,
        long_text + "more",
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, "One", "no id"], ids=[*range(10), 3, None])
    )
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_sorted_tuples(simhash_groups(docs))
    ]
    assert actual == list(
        zip(fingerprints, fingerprints.values(), [0, 0, 0, 3, 3, 5, 6, 7, 8, 8])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "place") == [
        (doc_id, "mine") for doc_id in (0, 3, 5, 6, 7, 8)
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
