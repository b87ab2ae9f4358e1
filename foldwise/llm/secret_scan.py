"""Finding and masking credentials, with built-in functions only.

A generous pattern proposes candidates. A random forest, trained on labelled findings, then removes the false
positives by each candidate's length, character transitions, dictionary coverage, path and neighbouring words.
The trained forest is a SQL expression, so a scan is a single projection that shuffles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import bind, unique_column_name, materialize
from foldwise.llm.secret_patterns import (
    CANDIDATE_PATTERN,
    COVERAGE_FEATURES,
    RATE_FEATURES,
    INDICATOR_FEATURES,
)

MASK = "[SECRET]"
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretClassifier:
    """A trained forest: MLlib's ``model``, and SQL for the share of its trees that call the features ``x`` a secret."""

    model: RandomForestClassificationModel
    sql: str


def features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """What the forest knows of a candidate, as a struct of numbers. Runs of blanks before it count as one."""
    squeezed = F.regexp_replace(
        F.right(before, F.lit(8 * CONTEXT_CHARS)), r"[ \t]+", " "
    )
    around = {
        "before": F.right(squeezed, F.lit(CONTEXT_CHARS)),
        "after": F.left(after, F.lit(CONTEXT_CHARS)),
    }
    texts = {
        name: F.lower(F.coalesce(text, F.lit("")))
        for name, text in {**around, "path": path}.items()
    }
    texts["candidate"], length = candidate, F.length(candidate)
    values = {
        "length": length,
        **{
            name: F.regexp_count(candidate, F.lit(pattern)) / length
            for name, pattern in RATE_FEATURES.items()
        },
        **{
            name: 1 - F.length(F.regexp_replace(candidate, part, "")) / length
            for name, part in COVERAGE_FEATURES.items()
        },
        **{
            name: texts[where].rlike(pattern)
            for name, (where, pattern) in INDICATOR_FEATURES.items()
        },
    }
    return F.struct(
        *(value.cast("double").alias(name) for name, value in values.items())
    )


def _tree_to_sql(lines: Iterator[str], names: list[str]) -> str:
    """Turn the lines in which MLlib describes a tree into nested conditions."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_to_sql(lines, names)
    _ = next(lines)
    high = _tree_to_sql(lines, names)
    return f"if(x.{names[int(feature)]} <= {threshold}D, {low}, {high})"


def train_secret_classifier(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 10,
    feature_share: float = 0.5,
    max_findings: int = 100_000,
    seed: int = 1,
) -> SecretClassifier:
    """Learn from reviewed findings: ``candidate``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``.

    At most ``max_findings`` of them, picked by a hash, are used. Findings without a candidate or a label are left
    out. Raises ``ValueError`` unless both secrets and false positives remain.
    """
    inputs = [F.col(name) for name in ("candidate", "before", "after", "path")]
    usable = findings.filter(
        (F.col("candidate") != "") & F.col("is_secret").isNotNull()
    )
    sample = (
        usable.select(*inputs, "is_secret")
        .sort(F.xxhash64(*inputs), "is_secret")
        .limit(max_findings)
    )
    examples = materialize(
        sample.select(
            F.col("is_secret").cast("double").alias("label"),
            features(*inputs).alias("x"),
        )
    )
    if not 0 < (examples.agg(F.avg("label")).first()[0] or 0) < 1:
        raise ValueError("the findings must include both secrets and false positives")
    names = examples.schema["x"].dataType.names
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
        examples.select("label", "x.*")
    )
    learner = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=str(float(feature_share)),
        seed=seed,
    )
    # MLlib draws its bootstrap samples by partition. With one, every cluster grows the same trees.
    model = learner.fit(vectors.coalesce(1))
    votes = " + ".join(
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), names)
        for tree in model.trees
    )
    return SecretClassifier(model, f"({votes}) / {n_trees}")


def _prefix_sums(values: Column) -> Column:
    """The sums of an array's prefixes, by doubling. Appending one at a time would take quadratic time."""

    def widen(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, widen
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretClassifier,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``. ``path`` may name a column that tells where a text is from.

    Every row comes back with all its columns, and with two more in place of any of their names: ``n_secrets``, and
    ``findings``, which has for each candidate its ``start`` from 0 and ``length`` in characters of the original
    text, the forest's ``score``, and ``is_secret``. A score right at ``min_score`` is a secret. The candidates
    themselves are never returned.

    A quoted value is one candidate up to its closing quote, whatever it holds. One without quotes ends at white space.

    Texts of any length are scanned whole. Null and empty ones stay as they are and have no findings, and a null
    path is an empty one. Rows are scanned each on its own, so repeats get equal results and an empty table stays so.
    """
    parts, found = (unique_column_name(docs, name) for name in ("parts", "found"))
    text = F.col("text")
    origin = F.col(path) if path else F.lit("")

    def describe(values: Column, gaps: Column) -> Column:
        def in_context(value: Column, i: Column) -> Column:
            return features(
                value,
                F.concat_ws("", F.get(values, i - 1), gaps[i]),
                gaps[i + 1],
                origin,
            )

        described = F.transform(values, in_context)
        return F.struct(
            values.alias("values"), gaps.alias("gaps"), described.alias("features")
        )

    def take_apart(leads: Column) -> Column:
        """What leads up to a value counts as part of the gap before it."""
        matches = F.when(
            F.size(leads) > 0, F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
        ).otherwise(leads)
        unmatched = F.when(
            F.size(leads) > 0, F.split(text, CANDIDATE_PATTERN)
        ).otherwise(F.array(text))
        values = F.zip_with(
            matches, leads, lambda match, lead: F.substr(match, F.length(lead) + 1)
        )
        gaps = F.zip_with(
            unmatched, leads, lambda gap, lead: F.concat_ws("", gap, lead)
        )
        return bind(F.array(values, gaps), lambda both: describe(both[0], both[1]))

    values = F.col(parts)["values"]
    gaps = F.col(parts)["gaps"]
    ends = _prefix_sums(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    )
    scores = F.expr(f"transform({parts}.features, x -> {forest.sql})")

    def finding(one: Column) -> Column:
        length = F.length(one["value"])
        score = one["score"]
        fields = {
            "start": one["end"] - length,
            "length": length,
            "score": score,
            "is_secret": score >= min_score,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def rejoined(gap: Column, i: Column) -> Column:
        shown = F.when(F.get(found, i)["is_secret"], MASK).otherwise(F.get(values, i))
        return F.concat_ws("", gap, shown)

    leads = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 1
    )
    findings = F.transform(
        F.arrays_zip(values.alias("value"), ends.alias("end"), scores.alias("score")),
        finding,
    )
    n_secrets = F.size(F.filter(found, lambda one: one["is_secret"]))
    masked = F.when(
        n_secrets > 0, F.array_join(F.transform(gaps, rejoined), "")
    ).otherwise(text)
    scanned = docs.withColumn(parts, bind(leads, take_apart)).withColumn(
        found, findings
    )
    return scanned.withColumns(
        {"text": masked, "n_secrets": n_secrets, "findings": F.col(found)}
    ).drop(parts, found)
