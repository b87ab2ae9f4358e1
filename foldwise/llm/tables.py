"""Schemas and readers for the Parquet tables used by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings using the schema in the files, since vectors may be stored as floats or doubles."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding", "label"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
