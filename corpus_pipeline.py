"""From raw documents to token ids: filter by language, drop near copies, mask secrets, mix sources, and encode.

Run it with ``python corpus_pipeline.py --input FOLDER --output FOLDER``. Each stage is written to Parquet and read back
by the next, so losing an executor does not recompute earlier stages and intermediate output can be inspected. A rerun
with the same output folder resumes from the first stage that is incomplete or whose input or config has changed.
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import Field, dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.dataset import config_digest
from foldwise.llm import bpe
from foldwise.llm.language import MODEL, fit_languages, filter_known_languages
from foldwise.llm.mixing import mix_sources
from foldwise.llm.secret_findings import generate_synthetic_findings
from foldwise.llm.secret_scan import scan_secrets, train_secret_classifier
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.llm.tables import read_documents
from foldwise.session import build_session, small_frame
from foldwise.sources.store import Outputs

log = logging.getLogger("foldwise.corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_LETTER = r"\p{L}"
_FINISHED = "stage string, commit_no int, made_from string"


def _stage_field(stage: str, default: object, help_text: str) -> Field:
    return field(default=default, metadata={"stage": stage, "help": help_text})


@dataclass(frozen=True)
class PipelineConfig:
    """Per-stage configuration. Every field is also exposed as a command-line option."""

    language_model: str | None = _stage_field(
        "language_id", None, "a stored model to use instead of the labels"
    )
    language_sample_bytes: int = _stage_field(
        "language_id", 1 << 16, "how much text each language is learned from"
    )
    language_tolerance: float = _stage_field(
        "language_id", 0.4, "by what share a text may exceed the usual bits"
    )
    shingle_words: int = _stage_field("simhash_dedup", 3, "words in a shingle")
    max_distance: int = _stage_field(
        "simhash_dedup", 2, "most bits in which near copies differ"
    )
    secret_findings: str | None = _stage_field(
        "secret_scan", None, "a table of reviewed findings to learn from"
    )
    min_secret_score: float = _stage_field(
        "secret_scan", 0.5, "the share of votes from which a candidate is masked"
    )
    exponent: float = _stage_field(
        "source_mixing", 0.5, "a source's share follows its size to this power"
    )
    epochs: float = _stage_field(
        "source_mixing", 1.0, "the size of the mix, in multiples of the corpus"
    )
    seed: int = _stage_field("source_mixing", 1, "decides the copies and their order")
    tokenizer_path: str | None = _stage_field(
        "bpe_encoding", None, "a byte-level BPE file"
    )


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Drop documents in unknown languages, using the saved model or else one fitted on the documents' labels.

    Texts that are null, empty or have no letters are dropped. Each row is classified independently on its full text, so
    duplicates and rows without an id or label are kept if their language is recognised. If the model is empty, every
    text containing a letter is kept and a warning is logged.
    """
    docs = docs.select(COLUMNS)
    if settings.language_model:
        model = spark.read.schema(MODEL).parquet(settings.language_model)
    else:
        model = fit_languages(docs, settings.language_sample_bytes)
    if model.isEmpty():
        log.warning(
            "no language is known, so only the texts without a letter are dropped"
        )
        return docs.filter(F.col("text").rlike(_LETTER))
    return filter_known_languages(docs, model, tolerance=settings.language_tolerance)


def deduplicate(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group. Drop rows with a null id.

    Documents are compared on their full text. Null, empty and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), settings.shingle_words, settings.max_distance
    )


def mask_secrets(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Texts are scanned in full; null and empty texts are left unchanged.
    """
    findings = (
        spark.read.parquet(settings.secret_findings)
        if settings.secret_findings
        else generate_synthetic_findings(spark)
    )
    scanned = scan_secrets(
        docs.select(COLUMNS),
        train_secret_classifier(findings),
        "source",
        settings.min_secret_score,
    )
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return scanned.withColumn("n_chars", n_chars).select(COLUMNS)


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Resample each source in proportion to a power of its size, then shuffle. Copies keep their id and full text.

    Null counts as a separate source. Null and empty texts add no weight but are still sampled, as is each duplicate.
    """
    return mix_sources(
        docs.select(COLUMNS), None, settings.exponent, settings.epochs, settings.seed
    ).select(COLUMNS)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Tokenize each text without truncation and flag whether it round-trips. Null and empty texts yield no tokens."""
    return bpe.round_trip(docs.select(COLUMNS), settings.tokenizer_path).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def _table_fingerprint(df: DataFrame) -> str:
    """Return an order-independent content hash. Modifying, adding or duplicating any row changes it."""
    return config_digest(
        *df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28, 0)"))
        ).first()
    )


def _stage_config(
    spark: SparkSession, settings: PipelineConfig, stage: str
) -> dict[str, object]:
    """Return one stage's config. Tables are identified by their content hash, and the tokenizer by its path."""
    config = {
        spec.name: getattr(settings, spec.name)
        for spec in fields(settings)
        if spec.metadata["stage"] == stage
    }
    table_keys = (
        name for name in ("language_model", "secret_findings") if config.get(name)
    )
    return config | {
        name: _table_fingerprint(spark.read.parquet(config[name]))
        for name in table_keys
    }


def _validate_language_labels(docs: DataFrame, settings: PipelineConfig) -> None:
    text_docs = docs.filter(F.col("text").rlike(_LETTER))
    if (
        not settings.language_model
        and text_docs.dropna(subset="lang").isEmpty()
        and not text_docs.isEmpty()
    ):
        raise ValueError(
            "no text has a lang to learn from; label some, or give a stored language_model"
        )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage to a table of the same name, and return the final output.

    Columns not in ``COLUMNS`` are dropped, and empty input yields empty output at every stage. Raises ``ValueError``
    if no text has a language label and no language model is configured. The ``finished`` table records a fingerprint
    of the input and config of each completed stage.
    """
    outputs = Outputs.of_job(spark, "corpus_pipeline", output_dir)
    docs = read_documents(spark, sf_dir)
    _validate_language_labels(docs, settings)
    stage_log = outputs.table("finished")
    # Without an output folder there is nothing to resume, so skip the full scan needed for the fingerprint.
    fingerprint, completed = (
        (_table_fingerprint(docs), stage_log.read(_FINISHED).collect())
        if output_dir
        else ("", [])
    )
    for name, stage in STAGES:
        table = outputs.table(name)
        fingerprint = config_digest(
            fingerprint, name, _stage_config(spark, settings, name)
        )
        if (
            table.exists()
            and (name, table.commits()[-1].number, fingerprint) in completed
        ):
            log.info("stage %s is up to date", name)
            docs = table.read()
        else:
            docs = table.replace(stage(spark, docs, sf_dir, settings))
            stage_log.append(
                small_frame(
                    spark, [(name, table.commits()[-1].number, fingerprint)], _FINISHED
                )
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="stages go to FOLDER/corpus_pipeline",
    )
    for spec in fields(PipelineConfig):
        flag = "--" + spec.name.replace("_", "-")
        arg_type = str if spec.default is None else type(spec.default)
        parser.add_argument(
            flag,
            type=arg_type,
            default=spec.default,
            help=spec.metadata["help"] + " (default: %(default)s)",
        )
    options = vars(parser.parse_args())
    folders = options.pop("input"), options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    tokens = run(build_session("corpus pipeline"), *folders, PipelineConfig(**options))
    tokens.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
