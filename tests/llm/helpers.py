"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from foldwise.llm.tables import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA
from foldwise.session import small_frame

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "bucket check component_id content copy_no count cut cut_owner decoded doc fields findings fingerprint found hash "
    "identity ids key lang_pred n_links node owner parts passages place prediction rank rate removed rest root salt "
    "scope score shuffle_key start table token_ids version x "
    "block cutoff features file floors grade inputs is_anchor position shard shelf signature tile whitened window"
).split()

# Finnish, Indonesian, Italian and source code: all in Latin script, but not in any of the corpus languages.
FOREIGN_TEXTS = [
    "Aamulla kävelimme järven rantaan ja katselimme, kuinka sumu nousi hitaasti veden pinnalta.",
    "Setiap pagi ibu pergi ke pasar untuk membeli sayur dan buah yang masih segar bersama anak-anak.",
    "Ogni mattina il fornaio apre la bottega prima dell'alba e prepara il pane per tutto il paese.",
    "def mean(values):\n    total = sum(value for value in values if value is not None)\n"
    "    return total / len(values)",
]


def documents(spark, texts, ids=None, langs=None, sources=None):
    n = len(texts)
    rows = zip(
        range(n) if ids is None else ids,
        texts,
        langs or ["en"] * n,
        sources or ["web"] * n,
    )
    return small_frame(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def embeddings(spark, vectors, ids=None, labels=None):
    n = len(vectors)
    arrays = [
        None if vector is None else [None if x is None else float(x) for x in vector]
        for vector in vectors
    ]
    return small_frame(
        spark,
        zip(range(n) if ids is None else ids, arrays, labels or [0] * n),
        EMBEDDINGS_SCHEMA,
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def prose(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ten", "dor", "su", "pe", "ran"),
    sentence_words=8,
):
    """Generate random text in sentences of up to ``sentence_words`` words, each with a trailing space."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        " ".join(words[i : i + sentence_words]) + ". "
        for i in range(0, n_words, sentence_words)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: set() for node in nodes}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
