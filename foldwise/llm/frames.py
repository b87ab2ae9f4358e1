"""DataFrame helpers shared by several operators. All of them execute entirely in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import get_checkpoint_dir

SALTS_PER_PARTITION = 4


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's staging directory on shared storage. It can be deleted once the application ends."""
    return f"{get_checkpoint_dir(spark)}/staged-{spark.sparkContext.applicationId}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the staging directory and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet table is compressed, supports column pruning, and gives the planner its true size.
    """
    path = f"{get_staging_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to handle skew.

    With S salts in total, a key with more than 1/S of the rows gets a number of salts proportional to its
    share, and its lookup row is replicated for each. Fewer than S keys can be that large, which bounds the
    broadcast size. Unless ``counts`` provides the ``count`` of each key, ``df`` is also scanned to compute it.
    """
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(join_key).count() if counts is None else counts
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.select(
        F.col(join_key).alias("hot_key"), F.ceil(share * n_salts).alias("n_salts")
    ).filter("n_salts > 1")

    def with_salt(
        input_df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = input_df.join(
            F.broadcast(hot_keys), F.col(join_key).eqNullSafe(F.col("hot_key")), "left"
        )
        return joined.select(
            *input_df.columns, salt_fn(F.coalesce("n_salts", F.lit(1))).alias("salt")
        )

    salted_df = with_salt(df, lambda n: F.pmod(F.xxhash64(*df.columns), n))
    replicated_lookup = with_salt(
        lookup, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )
    return salted_df.join(replicated_lookup, [join_key, "salt"], how).drop("salt")


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan."""
    structs = [
        F.struct(
            *(F.lit(value).alias(name) for value, name in zip(row, names, strict=True))
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    name = unique_column_name(df, "fields")
    tmp_df = df.withColumn(name, struct)
    return tmp_df.withColumns(
        {field: F.col(name)[field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it per element in an array lambda."""
    return F.transform(F.array(value), func)[0]


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seeds``, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)
