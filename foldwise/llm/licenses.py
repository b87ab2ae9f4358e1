"""Detect the licence of each file using only built-in Spark functions.

Licence headers and licence files are matched to templates by TF-IDF cosine similarity. The vectors are sparse: one
row per term, joined to the templates' posting lists. A file that declares no licence inherits one from the licence
file in its nearest ancestor directory, found by joining on path prefixes.

Labelling a restricted file as permissive is the worst error, so any unrecognised declaration is ``NOASSERTION``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import bind, literal_rows, salted_join, materialize
from foldwise.llm.license_passages import (
    NOTICE_WORDS,
    Templates,
    extract_license_passages,
)
from foldwise.llm.license_templates import CUES, FALLBACK_LICENSE, TEMPLATES
from foldwise.session import core_count

UNKNOWN = "NOASSERTION"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|unlicense|copying)(-[^/]*|\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"

# Target text size per task. Its terms and postings take on the order of 100 times as much memory.
CHARACTERS_PER_TASK = 1 << 20

_FILE = ["doc_id", "path"]
# Patterns for spelling variants, mapped to their canonical form.
_SPELLINGS = {
    "licenc": "licens",
    r"(?:\b|(?<=gpl))v\.? ?(?=\d)": " version ",
    r"(?<=\d)\.0\b": "",
}


def _term_weights(passages: DataFrame, *keys: str) -> DataFrame:
    """Return the unigrams and bigrams of each ``passage``, with sublinear ``tf`` and first position (``place``)."""
    text = F.lower("passage")
    for pattern, replacement in _SPELLINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\d]*+|\d++(?:\.\d++)?"), 0)

    def add_bigrams(terms: Column) -> Column:
        return F.concat(
            terms,
            F.transform(
                terms, lambda word, i: F.concat(word, F.lit(" "), F.get(terms, i + 1))
            ),
        )

    terms = passages.select(
        *keys, F.posexplode(bind(words, add_bigrams)).alias("place", "term")
    ).dropna(subset="term")
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf"), F.min("place").alias("place")
    )


def _is_key_term() -> Column:
    """Flag the terms that distinguish similar templates: the version and, for a short notice, the highest-IDF word."""
    template_window = Window.partitionBy("license", "wording")
    term = F.col("term")
    position = F.col("place")
    is_notice = (
        F.max(F.when(~term.contains(" "), position)).over(template_window)
        < NOTICE_WORDS
    )
    is_version = F.when(is_notice, term.rlike(r"^[\d.]+$")).otherwise(
        term.rlike(r"^version [\d.]+$")
    )
    idf_order = F.when(
        is_notice & term.rlike(r"^\p{L}\S*$"), F.struct(-F.col("idf"), position)
    )
    version, rarest_word = (
        F.min_by(term, order).over(template_window)
        for order in (F.when(is_version, position), idf_order)
    )
    return term.eqNullSafe(version) | term.eqNullSafe(rarest_word)


def _build_postings(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index with each term's ``idf`` across licences and L2-normalised ``weight`` per template."""
    template_rows = [
        (name, variant_id, passage)
        for name, texts in templates.items()
        for variant_id, passage in enumerate(
            [f"SPDX-License-Identifier: {name}", *texts]
        )
    ]
    terms = _term_weights(
        literal_rows(spark, template_rows, ["license", "wording", "passage"]),
        "license",
        "wording",
    )
    n_licenses = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    template_window = Window.partitionBy("license", "wording")
    weight = F.col("tf") * F.col("idf")
    return (
        terms.withColumn("idf", 1 + F.log(len(templates) / n_licenses))
        .withColumns(
            {
                "weight": weight / F.sqrt(F.sum(weight * weight).over(template_window)),
                "is_key": _is_key_term(),
            }
        )
        .withColumn("n_keys", F.count_if("is_key").over(template_window))
        .groupBy("term", "idf")
        .agg(
            F.collect_list(
                F.struct("license", "wording", "n_keys", "weight", "is_key")
            ).alias("postings")
        )
    )


def match_passages(
    passages: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``score`` for each ``passage_id`` whose ``passage`` reaches ``min_cosine``.

    ``differs`` is true if the passage lacks a key term, such as the version, from every matching template of that
    licence. Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF. Only the template
    index is broadcast, and its size is independent of the input files.
    """
    index = F.broadcast(
        materialize(_build_postings(passages.sparkSession, templates).coalesce(1))
    )
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    n_characters = passages.agg(F.sum(F.length("passage"))).first()[0] or 0
    n_partitions = max(
        -(-n_characters // CHARACTERS_PER_TASK), core_count(passages.sparkSession)
    )
    vectors = (
        _term_weights(passages.repartition(n_partitions, "passage_id"), "passage_id")
        .join(index, "term", "left")
        .withColumn(
            "own_weight",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage_id"))),
        )
    )
    cosine = F.round(F.sum(F.col("own_weight") * F.col("weight")), 9)
    lacks_key_term = F.count_if("is_key") < F.max("n_keys")
    candidates = (
        vectors.select("passage_id", "own_weight", F.inline("postings"))
        .groupBy("passage_id", "license", "wording")
        .agg(cosine.alias("score"), lacks_key_term.alias("differs"))
        .filter(F.col("score") >= min_cosine)
        .groupBy("passage_id", "license")
        .agg(F.max("score").alias("score"), F.min("differs").alias("differs"))
    )
    return _select_best_claims(candidates, ["passage_id"])


def _select_best_claims(
    claims: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the top claim per key, ranked by ``order_by``, grants before reserved rights, score, then name."""
    value_cols = [name for name in claims.columns if name not in keys]
    sort_key = F.struct(
        *order_by,
        F.col("license") == UNKNOWN,
        F.col("license") == FALLBACK_LICENSE,
        -F.col("score"),
    )
    best_claims = claims.groupBy(*keys).agg(
        F.min(F.struct(sort_key.alias("order"), *value_cols)).alias("claim")
    )
    return best_claims.select(*keys, *(f"claim.{name}" for name in value_cols))


def _match_first_grants(
    files: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return each file's best match and its first sentence, ignoring matches that start after any grant has ended."""
    passages = files.select(*_FILE, F.inline("passages")).withColumn(
        "passage_id", F.unhex(F.md5("passage"))
    )
    unique_passages = passages.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    matches = materialize(
        match_passages(unique_passages, templates, min_cosine)
        .filter("NOT differs")
        .drop("differs")
    )
    file_matches = salted_join(passages.drop("passage"), matches, "passage_id").drop(
        "passage_id"
    )
    # Keep one row per sentence span, so the window stays bounded even if many rows share an id and a path.
    spans = _select_best_claims(file_matches, [*_FILE, "first", "last"])
    first_end = F.min(F.when(F.col("license") != FALLBACK_LICENSE, F.col("last"))).over(
        Window.partitionBy(*_FILE)
    )
    candidates = spans.withColumn("first_end", first_end).filter(
        "first_end IS NULL OR first <= first_end"
    )
    return _select_best_claims(
        candidates.select(*_FILE, "license", "score", "first"), _FILE
    )


def _detect_declared_licenses(
    files: DataFrame, is_license_file: Column, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return each file's declared ``license`` and ``score``, if any. Restrictions override the earliest claim."""
    max_position = F.lit(2**31 - 1)
    grants = _match_first_grants(files, templates, min_cosine)
    grants = grants.withColumn(
        "first",
        F.when(F.col("license") != FALLBACK_LICENSE, F.col("first")).otherwise(
            max_position
        ),
    )
    unknown_position = F.coalesce(
        F.when(F.col("is_restricted"), -1),
        "first_statement",
        F.when(is_license_file, max_position),
    )
    unknown = files.select(
        *_FILE,
        F.lit(UNKNOWN).alias("license"),
        F.lit(0.0).alias("score"),
        unknown_position.alias("first"),
    )
    return _select_best_claims(
        grants.unionByName(unknown.dropna(subset="first")), _FILE, F.col("first")
    ).drop("first")


def _ancestor_directories(path: Column) -> Column:
    """Return a path's ancestor directories, from the root (an empty string) to its parent."""
    parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    return bind(
        parts,
        lambda names: F.transform(
            names, lambda _, i: F.array_join(F.slice(names, 1, i), "/")
        ),
    )


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_cosine: float = 0.7,
    cues: Sequence[str] = CUES,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, slash-separated ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, the cosine similarity as ``score``, the ``license_path`` of the declaring
    file, and ``origin``: 'header', 'license_file', 'inherited', or 'none' (the previous three columns are then null).
    A header may appear anywhere in a text of any length and overrides an inherited licence. The first licence in a
    text takes precedence over any mentioned or bundled later. Ties are broken alphabetically.

    A file is ``NOASSERTION`` with score 0 if its first declared licence matches no template in name and version, if
    it has an unknown SPDX tag, if it denies a licence or is marked proprietary, or if it is a licence file with no
    match. Such a file inherits nothing and, if it is a licence file, blocks inheritance from higher directories.

    Null or empty text declares no licence, and a null path inherits none. Rows with the same id and path, including
    nulls, are treated as one file. Other columns are ignored, and empty input returns no rows.
    """
    is_license_file = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    extracted = extract_license_passages(
        F.col("text"), is_license_file, templates, cues
    )
    files = materialize(files.select(*_FILE, extracted.alias("found"))).select(
        *_FILE, "found.*"
    )
    declared = materialize(
        _detect_declared_licenses(files, is_license_file, templates, min_cosine)
    ).withColumn("license_path", F.col("path"))

    directory = F.element_at(_ancestor_directories(F.col("path")), -1).alias(
        "directory"
    )
    dir_licenses = _select_best_claims(
        declared.filter(is_license_file).select(
            directory, "license", "score", "license_path"
        ),
        ["directory"],
    )
    exploded_dirs = F.posexplode(F.reverse(_ancestor_directories(F.col("path"))))
    ancestors = files.select(*_FILE, exploded_dirs.alias("distance", "directory"))
    inherited = (
        salted_join(ancestors, dir_licenses, "directory")
        .drop("directory")
        .withColumn("origin", F.lit("inherited"))
    )
    direct = declared.withColumns(
        {
            "distance": F.lit(-1),
            "origin": F.when(is_license_file, "license_file").otherwise("header"),
        }
    )
    defaults = files.select(*_FILE, F.lit("none").alias("origin"))
    claims = direct.unionByName(inherited).unionByName(
        defaults, allowMissingColumns=True
    )
    return _select_best_claims(
        claims, _FILE, F.col("distance").isNull(), F.col("distance")
    ).drop("distance")
