"""Statistics over the setups-by-models matrix of errors, with bootstrap intervals.

Models stay rows of a table, and the matrix knows them only by their numbers there, so there may be any number of them.

A `Statistic` is the mean over setups of a term per *cell* (a model, or a pair of models). A task turns its own setups
into one partial sum per cell and resample, so neither the pairs within a setup nor the resampled setups ever become
rows. A `Rule` may be anything else; it is handed the resampled rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    percentile,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from castgauge.functions.numbers import defined, integer_divide
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import with_position
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize

BLOCK_SETUPS = 8192

_MAX_TERMS_PER_BATCH = 4_000_000
_CELLS_PER_TASK = 16_384
_RESAMPLES_PER_TASK = 125

# From rows of `resample`, `setup_id`, `model_name`, `error` and `weight` (how often the resample drew the setup) to a
# row per `resample` and `model_name` with a column for each figure. The rows also have the model's number as `model`,
# which is much cheaper to join and group by than its name.
Rule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Statistic:
    """`terms` maps errors (setups x models) to terms of that shape; `finish` turns a mean term into the value."""

    name: str
    terms: Callable[..., np.ndarray]
    finish: Callable[[Column], Column] = lambda mean: mean


@dataclass(frozen=True)
class PairStatistic(Statistic):
    """A statistic of ordered pairs. `terms` takes the first and the second model's errors, as arrays that broadcast."""


@dataclass(frozen=True)
class Bootstrap:
    """How many times to resample the setups with replacement, and how much of the outcomes an interval covers."""

    n_resamples: int = 1000
    level: float = 0.95
    seed: int = 123

    def __post_init__(self) -> None:
        if self.n_resamples < 1 or not 0 < self.level < 1:
            raise ValueError(
                "A bootstrap needs at least one resample and a level strictly between 0 and 1"
            )

    def bounds(self, name: str, outcome: Column) -> list[Column]:
        """Aggregates over the resamples: the percentile bounds `<name>_lower` and `<name>_upper` of an outcome."""
        tails = {"lower": (1 - self.level) / 2, "upper": (1 + self.level) / 2}
        return [
            percentile(outcome, share).alias(f"{name}_{side}")
            for side, share in tails.items()
        ]


def _compute_win_rates(errors: np.ndarray) -> np.ndarray:
    """The share of a setup's other models that each model beats, a tie counting half; from ranks, not from pairs."""
    ahead = [
        np.searchsorted(ordered, row) + np.searchsorted(ordered, row, "right") - 1
        for ordered, row in zip(np.sort(errors), errors)
    ]
    return 1 - np.array(ahead) / np.float64(2 * (errors.shape[1] - 1))


def _skill_score(mean_log_ratio: Column) -> Column:
    return 1 - exp(mean_log_ratio)


def model_statistics() -> list[Statistic]:
    """Win rate and skill score of each model, for a matrix of clipped relative errors."""
    return [
        Statistic("win_rate", _compute_win_rates),
        Statistic("skill_score", np.log, _skill_score),
    ]


def pair_statistics(
    min_ratio: float | None, max_ratio: float | None
) -> list[Statistic]:
    """Win rate and skill score of each ordered pair of models, for a matrix of plain errors."""

    def log_ratios(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.log(
            np.clip(
                np.where(own == other, 1.0, own / (other + 0.0)), min_ratio, max_ratio
            )
        )

    win_rate = PairStatistic(
        "win_rate", lambda own, other: (own < other) + 0.5 * (own == other)
    )
    return [win_rate, PairStatistic("skill_score", log_ratios, _skill_score)]


def numbered_models(rows: DataFrame) -> DataFrame:
    """The distinct `model_name`s, each with its number `model` from 0 in the order of names."""
    names = materialize(rows.select("model_name").distinct(), "models")
    return materialize(
        with_position(names, ["model_name"]).withColumnRenamed("position", "model"),
        "numbered-models",
    )


def sample_block_counts(
    block: int, n_setups: int, block_setups: int, bootstrap: Bootstrap
) -> np.ndarray:
    """For each resample, how many of its `n_setups` draws fall into one block of consecutive setups.

    The draws are halved binomially down a tree over the blocks, seeded per node. Every block thus finds its own share
    of one exact multinomial draw, without any task knowing the others'.
    """
    draws = np.full(bootstrap.n_resamples, n_setups)
    low = 0
    high = math.ceil(n_setups / block_setups)
    while high - low > 1:
        middle = (low + high) // 2
        share = (
            (middle - low)
            * block_setups
            / (min(high * block_setups, n_setups) - low * block_setups)
        )
        left = np.random.default_rng([bootstrap.seed, low, high]).binomial(draws, share)
        low, high, draws = (
            (low, middle, left) if block < middle else (middle, high, draws - left)
        )
    return draws


@dataclass(frozen=True)
class _Resampling:
    """Resamples of numbered setups, which tasks draw by block of setups and by share of the resamples."""

    bootstrap: Bootstrap
    n_setups: int
    block_setups: int

    def apply(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        function: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Call `function(setups, resample numbers, weights by resample and setup)` for each block, share and key."""

        def of_block(key: tuple[pa.Scalar, ...], setups: pa.Table) -> pa.Table:
            block = key[0].as_py()
            first = key[1].as_py()
            size = setups.num_rows
            draws = sample_block_counts(
                block, self.n_setups, self.block_setups, self.bootstrap
            )
            draws = draws[first : first + _RESAMPLES_PER_TASK]
            generator = np.random.default_rng(
                [self.bootstrap.seed, block, block + 1, first + 1]
            )
            weights = np.array(
                [
                    np.bincount(generator.integers(size, size=n), minlength=size)
                    for n in draws
                ]
            )
            return pa.table(
                function(
                    setups.sort_by("setup_id"), first + np.arange(len(draws)), weights
                )
            )

        firsts = sequence(
            lit(0), lit(self.bootstrap.n_resamples - 1), lit(_RESAMPLES_PER_TASK)
        )
        block = integer_divide(col("position"), self.block_setups)
        work = rows.select("*", block.alias("block"), explode(firsts).alias("first"))
        keys = ["block", "first", *keys]
        return (
            work.repartition(get_parallelism(rows.sparkSession), *keys)
            .groupBy(*keys)
            .applyInArrow(of_block, schema)
        )


@dataclass(frozen=True)
class _WeightedSums:
    """The weighted sums of some statistics' terms. Pairs are split into parts of `models_per_part` first models."""

    terms: dict[str, Callable[..., np.ndarray]]
    models_per_part: int | None

    def __call__(
        self,
        rows: pa.RecordBatch | pa.Table,
        resamples: np.ndarray,
        weights: np.ndarray,
    ) -> dict:
        errors = np.stack(rows["errors"].to_numpy(zero_copy_only=False))
        first_model = rows["first_model"][0].as_py()
        step = max(
            1, _MAX_TERMS_PER_BATCH // (errors.shape[1] * (self.models_per_part or 1))
        )

        def terms_of(term: Callable[..., np.ndarray], chunk: np.ndarray) -> np.ndarray:
            if self.models_per_part is None:
                return term(chunk)
            own = chunk[:, first_model : first_model + self.models_per_part, None]
            return term(own, chunk[:, None, :]).reshape(len(chunk), -1)

        with np.errstate(all="ignore"):
            chunks = [
                slice(start, start + step) for start in range(0, len(errors), step)
            ]
            sums = {
                name: sum(
                    weights[:, chunk].astype(float) @ terms_of(term, errors[chunk])
                    for chunk in chunks
                )
                for name, term in self.terms.items()
            }
        resample, cell = np.indices(next(iter(sums.values())).shape).reshape(2, -1)
        keys = {
            "resample": resamples[resample],
            "cell": cell + first_model * errors.shape[1],
        }
        return (
            keys
            | {"drawn": weights.sum(axis=1)[resample]}
            | {name: found.ravel() for name, found in sums.items()}
        )


@dataclass(frozen=True)
class ErrorMatrix:
    """One row per `setup_id` with `errors`, a list that has one entry for each of the `numbered_models`."""

    rows: DataFrame
    models: DataFrame
    n_models: int

    @classmethod
    def of(cls, results: DataFrame, error: str, otherwise: Column) -> Self:
        """Lay out a column of the `counted` results; a model without one gets the setup's `otherwise`."""
        models = numbered_models(results)
        n_models = models.count()
        at = col("model").cast("int").alias("at")
        entry = when(isnotnull(error), struct(at, col(error).alias("error")))
        setups = lookup_join(
            results.filter("counted"), models, ["model_name"], ["setup_id"]
        ).groupBy("setup_id")
        known = setups.agg(
            sort_array(collect_list(entry)).alias("known"),
            F.first(otherwise).alias("otherwise"),
        )

        def gap(after: Column, before: Column | int) -> Column:
            return array_repeat(
                "otherwise", before - coalesce(get("known", after)["at"], lit(-1)) - 1
            )

        filled = transform(
            "known",
            lambda found, place: array_append(
                gap(place - 1, found["at"]), found["error"]
            ),
        )
        errors = concat(flatten(filled), gap(F.size("known") - 1, n_models))
        return cls(known.select("setup_id", errors.alias("errors")), models, n_models)

    def named(self, rows: DataFrame, number: Column, name: str) -> DataFrame:
        """The rows, led by the name of the model with a number."""
        models = self.models.withColumnRenamed("model_name", name)
        return models.join(rows.withColumn("model", number), "model").drop("model")

    def estimate(
        self,
        statistics: Sequence[Statistic],
        bootstrap: Bootstrap | None = None,
        block_setups: int = BLOCK_SETUPS,
    ) -> DataFrame:
        """One row per `cell` with each statistic, and its `_lower` and `_upper` percentile bounds under a bootstrap.

        A cell is a model's number, or for pairs the first one's times the number of models plus the second one's. All
        statistics and cells share the same resamples, which depend on the seed but not on row order or partitioning.
        """
        n_models = max(self.n_models, 1)
        of_pairs = isinstance(statistics[0], PairStatistic)
        per_part = (
            min(n_models, max(1, _CELLS_PER_TASK // n_models)) if of_pairs else None
        )
        sums = _WeightedSums(
            {statistic.name: statistic.terms for statistic in statistics}, per_part
        )
        first_models = explode(
            sequence(lit(0), lit(n_models - 1), lit(per_part or n_models))
        )
        schema = "resample long, cell long, drawn long, " + ", ".join(
            f"{name} double" for name in sums.terms
        )

        def finished(partials: DataFrame) -> DataFrame:
            values = [
                defined(s.finish(F.sum(s.name) / F.sum("drawn"))).alias(s.name)
                for s in statistics
            ]
            return partials.groupBy("cell", "resample").agg(*values).drop("resample")

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, n_models, per_part or n_models):
                    part = batch.append_column(
                        "first_model", pa.repeat(first, len(batch))
                    )
                    yield pa.record_batch(
                        sums(part, np.zeros(1, int), np.ones((1, len(batch)), int))
                    )

        if bootstrap is None:
            return finished(self.rows.mapInArrow(add_up, schema))
        rows, resampling = self._numbered(bootstrap, block_setups)
        parts = rows.withColumn("first_model", first_models)
        outcomes = finished(resampling.apply(parts, ["first_model"], sums, schema))
        bounds = outcomes.groupBy("cell").agg(
            *(b for name in sums.terms for b in bootstrap.bounds(name, col(name)))
        )
        return (
            finished(rows.mapInArrow(add_up, schema))
            .join(bounds, "cell")
            .select("cell", *_with_bound_names(sums.terms))
        )

    def apply_rule(
        self, rule: Rule, bootstrap: Bootstrap, block_setups: int = BLOCK_SETUPS
    ) -> DataFrame:
        """One row per `model_name` with each figure of the rule, and its bounds over the resamples of `estimate`.

        The rule gets about two thirds of the matrix once for each resample, and all of it as resample -1. Those rows
        are never stored: each scan unpacks them from a list of weights per setup. A rule should aggregate them before
        it shuffles.
        """

        def packed(
            setups: pa.Table, resamples: np.ndarray, weights: np.ndarray
        ) -> dict:
            lists = pa.FixedSizeListArray.from_arrays(
                weights.T.ravel(), len(resamples)
            ).cast(pa.list_(pa.int32()))
            own = {name: setups[name] for name in ("setup_id", "errors")}
            ends = {
                "first": np.full(len(lists), resamples[0]),
                "last": np.full(len(lists), resamples[-1]),
            }
            return own | ends | {"weights": lists}

        rows, resampling = self._numbered(bootstrap, block_setups)
        schema = "setup_id long, errors array<double>, first long, last long, weights array<int>"
        whole = rows.selectExpr(
            "setup_id", "errors", "-1L AS first", "-1L AS last", "array(1) AS weights"
        )
        setups = materialize(
            resampling.apply(rows, [], packed, schema).unionByName(whole),
            "resample-weights",
        )
        # These rows are small for the work that they unpack into, so they are dealt out evenly, whatever their size.
        setups = setups.repartitionByRange(
            get_parallelism(rows.sparkSession), "first", "setup_id"
        )
        cells = setups.withColumn("resamples", sequence("first", "last"))
        cells = cells.select("*", posexplode_outer("errors").alias("model", "error"))
        cells = lookup_join(cells, self.models, ["model"], ["setup_id"])
        draws = cells.select("*", posexplode_outer("resamples").alias("at", "resample"))
        draws = draws.withColumn("weight", get("weights", "at").cast("long")).filter(
            "weight > 0"
        )
        outcomes = rule(
            draws.select(
                "resample", "weight", "setup_id", "error", "model_name", "model"
            )
        )

        names = [
            name
            for name in outcomes.columns
            if name not in ("resample", "model_name", "model")
        ]
        is_whole = col("resample") < 0
        exact = [F.max(when(is_whole, col(name))).alias(name) for name in names]
        bounds = [
            bound
            for name in names
            for bound in bootstrap.bounds(name, when(~is_whole, col(name)))
        ]
        return (
            outcomes.groupBy("model_name")
            .agg(*exact, *bounds)
            .select("model_name", *_with_bound_names(names))
        )

    def _numbered(
        self, bootstrap: Bootstrap, block_setups: int
    ) -> tuple[DataFrame, _Resampling]:
        rows = materialize(self.rows, "error-matrix")
        block_setups = max(
            1, min(block_setups, _MAX_TERMS_PER_BATCH // max(self.n_models, 1))
        )
        return with_position(rows, ["setup_id"]), _Resampling(
            bootstrap, rows.count(), block_setups
        )


def _with_bound_names(names: Iterable[str]) -> list[str]:
    return [name + part for name in names for part in ("", "_lower", "_upper")]
