"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source's rate is how often its documents must be repeated, on average, for it to fill its share of the mix.
Each document draws its number of copies from the Poisson distribution with that mean. The draw inverts the
distribution at a hash of the document, so it is the same on any cluster and after any failure.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import literal_rows, salted_join, materialize, uniform

MAX_BROADCAST_BYTES = 16 << 20
# Counts further than this many standard deviations from the mean are rarer than a 53-bit draw can tell.
_POISSON_TAIL_STDDEVS = 10


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """For each ``source``: its ``n_bytes`` of text, its target ``share`` of the mix and its repetition ``rate``.

    The mix is to hold ``epochs`` times the bytes of the corpus. Shares follow ``weights``, in which a source that
    is not named has none. Without them they follow each source's size to the power ``exponent``: 1 leaves the
    corpus as it is and 0 makes all sources equal. A source without any text gets no share.
    """
    if (
        not all(
            0 <= value < math.inf
            for value in (epochs, exponent, *(weights or {}).values())
        )
        or weights == {}
    ):
        raise ValueError(
            "weights must not be empty, and they, exponent and epochs must be finite and not negative"
        )
    size = F.col("n_bytes")
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_bytes")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(size, exponent))
    else:
        wanted = [
            (F.lit(name).cast("string"), float(weight))
            for name, weight in weights.items()
        ]
        named = F.broadcast(literal_rows(docs.sparkSession, wanted, ["name", "weight"]))
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
    sizes = materialize(
        sizes.select("source", size, F.when(size > 0, F.col("weight")).alias("weight"))
    )
    share = F.coalesce(
        F.try_divide("weight", sizes.agg(F.sum("weight")).scalar()), F.lit(0.0)
    )
    rate = F.try_divide(F.col("share") * epochs * sizes.agg(F.sum(size)).scalar(), size)
    return sizes.select("source", size, share.alias("share")).withColumn(
        "rate", F.coalesce(rate, F.lit(0.0))
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """For each source that is drawn from, the ``least`` possible count and the Poisson ``cdf`` from there on.

    Masses are built up from the ratios of neighbouring counts and then normalised, so large rates do not underflow.
    """
    rate = F.col("rate")
    n = F.col("n")
    least = F.col("least")
    reach = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 2)
    source = Window.partitionBy("source")
    so_far = source.orderBy(n).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rates.filter(rate > 0)
        .withColumn("least", F.greatest(F.floor(rate - reach), F.lit(0)))
        .withColumn("n", F.explode(F.sequence(least, F.ceil(rate + reach))))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.when(n > least, F.log(rate / n)).otherwise(0.0)).over(so_far)
            ),
        )
        .withColumn("cdf", F.sum("mass").over(so_far) / F.sum("mass").over(source))
        .groupBy("source")
        .agg(
            F.min(least).alias("least"),
            F.sort_array(F.collect_list("cdf")).alias("cdf"),
        )
    )


def poisson_resample(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 1,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Repeat each document a Poisson number of times, at the ``rate`` of its ``source``, and shuffle all copies.

    The distributions are broadcast if their measured size allows it, and joined on salted sources otherwise.
    """
    # Wrapped in an array, a null source joins like any other.
    key = F.array("source").alias("key")
    identity = [
        F.lit(seed),
        F.col("doc_id"),
        F.when(F.col("doc_id").isNull(), F.col("text")),
    ]
    rows = docs.select(
        key, F.xxhash64(*identity).alias("identity"), F.struct("*").alias("doc")
    )
    tables = materialize(_build_poisson_cdfs(rates))
    n_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + 8 * F.size("cdf") + 64
    is_small = (tables.agg(F.sum(n_bytes)).first()[0] or 0) <= max_broadcast_bytes
    tables = tables.select(key, "least", "cdf")
    rows = (
        rows.join(F.broadcast(tables), "key")
        if is_small
        else salted_join(rows, tables, "key")
    )

    draw = uniform(F.col("identity"))
    n_copies = F.col("least") + F.size(F.filter("cdf", lambda below: below <= draw))
    counted = rows.select("doc", "identity", n_copies.alias("n_copies"))
    numbers = F.when(F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1))
    copies = counted.select("doc", "identity", F.explode(numbers).alias("copy_no"))
    kept = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("copy_no", "shuffle_key")
    ]
    return copies.select(
        *kept, "copy_no", F.xxhash64("identity", "copy_no").alias("shuffle_key")
    ).sort("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share of the text; see :func:`source_rates`.

    Returns one row for each copy, in the random order of ``shuffle_key``, with all of the document's columns and
    ``copy_no`` from 0. These two replace any columns of the same names. Shares are met in expectation.

    Null is a source of its own. Null and empty texts weigh nothing but are drawn like the rest of their source,
    and long texts are copied whole. Draws go by ``doc_id``, or by the text where that is null, so repeated rows
    each get the same copies. An empty table gives no rows.
    """
    return poisson_resample(
        docs, compute_source_rates(docs, weights, exponent, epochs), seed
    )
