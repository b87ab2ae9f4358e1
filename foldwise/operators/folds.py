"""Balanced, deterministic cross-validation folds.

Fold sizes differ by at most one row, and never depend on how the rows are stored or partitioned.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.functions.numeric import constant_array
from foldwise.operators.ranking import (
    BucketedOrder,
    class_order,
    key_order,
    shuffled_order,
    with_ranks,
)
from foldwise.session import checkpoint, spread

# Sentinel outer fold that no row belongs to. Holding it out trains on the whole table.
NO_FOLD = -1

# Sentinel inner fold for rows in the outer test fold.
TEST = -1


@dataclass(frozen=True)
class FoldScheme(ABC):
    """A strategy for splitting the rows of a data set into ``k`` folds, numbered from 0."""

    k: int

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError(f"need at least two folds, not {self.k}")

    @property
    def validation_folds(self) -> Sequence[int]:
        """The folds that are held out in turn."""
        return range(self.k)

    @abstractmethod
    def order(self, data: DataSet) -> BucketedOrder:
        """Return the row ordering used to assign folds."""

    def fold_of(self, rank: Column, n_rows: int) -> Column:
        """Map a row's rank to its fold."""
        return rank % self.k

    def assign(self, data: DataSet) -> DataFrame:
        """Return the rows with a ``fold`` column added."""
        return self.assign_among(data, {"fold": F.lit(True)})

    def folded(self, data: DataSet) -> DataSet:
        """Return the data set with the ``fold`` column that learners expect."""
        return data.derived(self.assign(data), self)

    def assign_among(self, data: DataSet, subsets: Mapping[str, Column]) -> DataFrame:
        """Assign folds independently within each named subset. Rows outside a subset get null in its column."""
        ranked, sizes = with_ranks(data.rows, self.order(data), subsets)
        return ranked.withColumns(
            {
                name: self.fold_of(F.col(name), sizes[name]).cast("int")
                for name in subsets
            }
        )


@dataclass(frozen=True)
class Shuffled(FoldScheme):
    """Seeded random folds."""

    seed: int = 1

    def order(self, data: DataSet) -> BucketedOrder:
        return shuffled_order(data.rows, self.seed)


@dataclass(frozen=True)
class Holdout(Shuffled):
    """A single random split that uses the last of ``k`` shuffled folds for validation and the rest for training."""

    k: int = 2

    @property
    def validation_folds(self) -> Sequence[int]:
        return (self.k - 1,)

    def set_name(self, fold: Column) -> Column:
        return F.when(fold == self.k - 1, "validation").otherwise("subtrain")


@dataclass(frozen=True)
class RoundRobin(FoldScheme):
    """Folds assigned round-robin in ``row_id`` order."""

    def order(self, data: DataSet) -> BucketedOrder:
        return key_order(data.rows)


@dataclass(frozen=True)
class Stratified(FoldScheme):
    """Folds assigned round-robin in class order, so every fold preserves the class proportions."""

    def order(self, data: DataSet) -> BucketedOrder:
        if data.n_classes is None:
            raise ValueError(f"'{data.name}' has no classes to stratify by")
        return class_order(data.rows, data.n_classes)


@dataclass(frozen=True)
class Contiguous(RoundRobin):
    """Consecutive blocks in ``row_id`` order. Any remainder is distributed over the first folds."""

    def fold_of(self, rank: Column, n_rows: int) -> Column:
        base_size, n_large_folds = divmod(n_rows, self.k)
        large_fold = F.call_function("div", rank, F.lit(base_size + 1))
        small_fold = F.call_function(
            "div", rank - n_large_folds, F.lit(max(base_size, 1))
        )
        return F.when(large_fold < n_large_folds, large_fold).otherwise(small_fold)


# Default nested cross-validation schemes. The seeds differ so that inner folds are independent of outer ones.
OUTER_FOLDS = Shuffled(3, seed=1)
INNER_FOLDS = Shuffled(3, seed=2)


@dataclass(frozen=True, eq=False)
class NestedDataSet(DataSet):
    """A materialized data set with each row's outer ``fold`` and its inner folds under each of ``schemes``.

    The ``nesting`` column concatenates, in scheme order, the arrays :func:`with_inner_folds` produces for ``folds``.
    """

    folds: tuple[int, ...] = ()
    schemes: tuple[FoldScheme | None, ...] = ()

    def entries(self, scheme: FoldScheme | None) -> slice:
        """Return the slice of ``nesting`` that holds a scheme's inner folds."""
        start = self.schemes.index(scheme) * len(self.folds)
        return slice(start, start + len(self.folds))

    def by_scheme(self, scheme: FoldScheme | None) -> DataFrame:
        """Return the rows with the ``inner_folds`` column for one scheme."""
        inner_folds = F.slice(
            "nesting", self.entries(scheme).start + 1, len(self.folds)
        )
        return self.rows.withColumn("inner_folds", inner_folds).drop("nesting")


def without_folds(data: DataSet) -> DataSet:
    """Prepare the data set for a fit on all rows, which holds out ``NO_FOLD``."""
    return replace(
        data.with_rows(data.rows.withColumn("fold", F.lit(0))),
        origin=data.origin and (data, NO_FOLD),
    )


def with_inner_folds(
    data: DataSet, folds: Sequence[int], scheme: FoldScheme | None
) -> DataFrame:
    """Split the training rows of each outer fold into inner folds, without duplicating rows.

    Adds ``inner_folds``, with one entry for each of ``folds``: ``TEST`` if the row is in that fold, and
    otherwise its inner fold, which is always 0 if ``scheme`` is None.
    """
    train_filters = {
        f"_inner_{i}": F.col("fold") != fold for i, fold in enumerate(folds)
    }
    if scheme is None:
        rows = data.rows.withColumns(
            {name: F.when(is_train, 0) for name, is_train in train_filters.items()}
        )
    else:
        rows = scheme.assign_among(data, train_filters)
    inner_folds = F.array(*[F.coalesce(name, F.lit(TEST)) for name in train_filters])
    return rows.withColumn("inner_folds", inner_folds).drop(*train_filters)


def assign_nested_folds(
    data: DataSet,
    folds: Iterable[int],
    schemes: Iterable[FoldScheme | None],
    outer: FoldScheme | None = None,
) -> NestedDataSet:
    """Assign nested folds for reuse across learners. A data set that already has them is returned unchanged.

    ``outer`` assigns the ``fold`` column, which must otherwise exist already. Only the keys are ranked, once per
    distinct scheme. The features are then joined to them in a single shuffle and checkpointed once.
    """
    folds = tuple(folds)
    schemes = tuple(dict.fromkeys([None, *schemes]))
    if (
        isinstance(data, NestedDataSet)
        and outer is None
        and data.folds == folds
        and set(schemes) <= set(data.schemes)
    ):
        return data
    keys = data.keys.drop("content")
    keys = (outer.assign(data.with_rows(keys)) if outer else keys).withColumn(
        "nesting", F.array().cast("array<int>")
    )
    for scheme in schemes:
        keys = with_inner_folds(data.with_rows(keys), folds, scheme)
        keys = keys.withColumn("nesting", F.concat("nesting", "inner_folds")).drop(
            "inner_folds"
        )
    keys = keys.select("row_id", "fold", "nesting").hint("shuffle_hash")
    rows = checkpoint(spread(data.rows.drop("fold", "nesting")).join(keys, "row_id"))
    return NestedDataSet(
        data.name,
        rows,
        data.width,
        data.n_classes,
        (data, (outer, folds)),
        folds,
        schemes,
    )


def explode_outer_folds(nested: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Explode the output of :func:`with_inner_folds` to one row per outer ``fold``, with its ``inner_fold``."""
    other_cols = [
        name for name in nested.columns if name not in ("fold", "inner_folds")
    ]
    exploded = nested.select(
        *other_cols, F.posexplode("inner_folds").alias("_place", "inner_fold")
    )
    return exploded.withColumn(
        "fold", F.get(constant_array(folds, "int"), F.col("_place"))
    ).drop("_place")


def explode_inner_splits(by_outer_fold: DataFrame, scheme: FoldScheme) -> DataFrame:
    """Explode the output of :func:`explode_outer_folds` to one row per inner split, with its ``set_name``."""
    row_fold = F.col("_own")
    held_out = F.col("inner_fold")
    return (
        by_outer_fold.withColumnRenamed("inner_fold", "_own")
        .withColumn(
            "inner_fold", F.explode(constant_array(scheme.validation_folds, "int"))
        )
        .withColumn(
            "set_name",
            F.when(row_fold == TEST, "test")
            .when(row_fold == held_out, "validation")
            .otherwise("subtrain"),
        )
        .drop("_own")
    )
