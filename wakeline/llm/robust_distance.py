"""Mahalanobis distances from minimum covariance determinant (MCD) fits per group, in Spark SQL.

The estimator follows Rousseeuw and Van Driessen (1999): concentration steps (C-steps) from several
initial estimates, then one reweighting step. All groups are fitted together, and each step is one
aggregation with a map-side combine, so a skewed group costs no more than its share of the rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    log1p,
    min_by,
    percentile_approx,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from wakeline.llm.frames import store
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.lookups import join_lookup, join_sized_lookup

SUPPORT_FRACTION = 0.75
MIN_GROUP_SIZE = 50
MAX_STEPS = 10

_TRIAL_KEYS = ["group", "start"]
_REWEIGHTING_QUANTILE = 0.975
_MIN_IMPROVEMENT = 0.02
_BINS_PER_LOG_UNIT = 16
_NORMAL_IQR = 1.349
_BYTES_PER_VALUE = 24


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    std_floors: Mapping[str, float],
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Add ``distance``, each row's squared robust Mahalanobis distance within its group.

    ``df`` should already be materialized. ``std_floors`` maps each feature column to a standard
    deviation whose square is added to the fitted variance, so the covariance stays invertible when
    a feature is constant. The fit uses the central ``support_fraction`` of a group's distinct
    points, so duplicates count once. A group with fewer than ``min_group_size`` points falls back
    to its parent group by dropping the last grouping column, and so on up to the whole table.
    Null is treated as a regular group value. A null feature gives a null distance.
    """
    space = _FeatureSpace(std_floors)
    keys = [_group_key(group_cols[:depth]) for depth in range(len(group_cols), -1, -1)]
    non_null = df.dropna(subset=space.names)
    points = store(
        non_null.select(explode(array(*keys)).alias("group"), *std_floors).distinct()
    )
    reference_groups = store(
        _select_reference_groups(non_null, points, keys, min_group_size)
    )
    points = store(
        join_lookup(points, reference_groups.select("group").distinct(), ["group"])
    )

    models = reference_groups.join(
        _fit_robust_models(points, space, support_fraction), "group"
    ).drop("group")
    joined = join_lookup(
        df.withColumn("own_group", keys[0]), models, ["own_group"], "left"
    )
    return joined.select(*df.columns, space.distance.alias("distance"))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _group_key(columns: Sequence[str]) -> Column:
    return xxhash64(to_json(struct(lit(len(columns)), *columns)))


def _select_reference_groups(
    df: DataFrame, points: DataFrame, keys: Sequence[Column], min_size: int
) -> DataFrame:
    """Map each ``own_group`` to the most specific enclosing ``group`` with enough points."""
    hierarchies = df.select(array(*keys).alias("chain")).distinct()
    candidates = hierarchies.selectExpr(
        "chain[0] AS own_group", "posexplode(chain) AS (breadth, group)"
    )
    return (
        candidates.join(points.groupBy("group").count(), "group")
        .filter((col("count") >= min_size) | (col("breadth") == len(keys) - 1))
        .groupBy("own_group")
        .agg(min_by("group", "breadth").alias("group"))
    )


class _FeatureSpace:
    """SQL expression builder for feature moments and models (centre and inverse covariance)."""

    def __init__(self, std_floors: Mapping[str, float]):
        self.names = list(std_floors)
        self.size = len(std_floors)
        self._floors = [floor**2 for floor in std_floors.values()]
        self._pairs = list(combinations_with_replacement(range(self.size), 2))
        self.terms = {"n": "1D"} | {
            f"sum_{i}": name for i, name in enumerate(self.names)
        }
        self.terms |= {
            f"sum_{i}_{j}": f"{self.names[i]} * {self.names[j]}" for i, j in self._pairs
        }
        self.moments = [
            expr(f"sum({term}) AS {name}") for name, term in self.terms.items()
        ]
        deviations = [f"({name} - centre_{i})" for i, name in enumerate(self.names)]
        self.distance = expr(
            " + ".join(
                f"{1 if i == j else 2} * inverse_{i}_{j} * {deviations[i]} * {deviations[j]}"
                for i, j in self._pairs
            )
        )

    def from_quartiles(self, points: DataFrame) -> DataFrame:
        """Estimate group moments from medians and IQRs, assuming independent normal features."""
        quartiles = points.groupBy("group").agg(
            *(
                percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
                for name in self.names
            )
        )
        medians = [f"{name}[1]" for name in self.names]
        variances = [
            f"pow(({name}[2] - {name}[0]) / {_NORMAL_IQR}, 2)" for name in self.names
        ]
        return quartiles.selectExpr(
            "group",
            "1D AS n",
            *(f"{median} AS sum_{i}" for i, median in enumerate(medians)),
            *(
                f"{medians[i]} * {medians[j]} + {variances[i] if i == j else 0} AS sum_{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def to_models(self, moments: DataFrame, fraction: float = 1) -> DataFrame:
        """Convert the moments of the central ``fraction`` of points to Gaussian parameters."""
        size = self.size
        correction = self._consistency(fraction)
        entries = {
            (i, j): f"{correction}D * (sum_{i}_{j} / n - sum_{i} * sum_{j} / (n * n))"
            f" + {self._floors[i] if i == j else 0}D"
            for i, j in self._pairs
        }
        matrix = ", ".join(
            entries[min(i, j), max(i, j)] for i in range(size) for j in range(size)
        )
        return with_columns_evaluated_once(
            moments, swept=expr(self._sweep(f"array({matrix})"))
        ).selectExpr(
            *(name for name in moments.columns if name not in self.terms),
            "swept.log_det",
            *(f"sum_{i} / n AS centre_{i}" for i in range(size)),
            *(f"-swept.m[{i * size + j}] AS inverse_{i}_{j}" for i, j in self._pairs),
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance consistency factor for the central ``fraction`` of a Gaussian."""
        if fraction == 1:
            return 1
        cutoff = chi_square_quantile(fraction, self.size) / (self.size + 2)
        return fraction / _wilson_hilferty_distribution(self.size + 2).cdf(
            cutoff ** (1 / 3)
        )

    def _sweep(self, matrix: str) -> str:
        """Build sweep-operator SQL for a flattened matrix's negated inverse and log determinant."""
        row = f"at div {self.size}"
        column = f"at % {self.size}"
        pivot = f"s.m[k * {self.size + 1}]"
        return f"""
            aggregate(
              sequence(0, {self.size - 1}),
              named_struct('m', {matrix}, 'log_det', 0D),
              (s, k) -> named_struct(
                'm', transform(s.m, (x, at) -> CASE
                  WHEN {row} = k AND {column} = k THEN -1 / x
                  WHEN {row} = k OR {column} = k THEN x / {pivot}
                  ELSE x - s.m[at - {column} + k] * s.m[k * {self.size} + {column}] / {pivot} END),
                'log_det', s.log_det + ln({pivot})))"""


def _fit_robust_models(
    points: DataFrame, space: _FeatureSpace, support_fraction: float
) -> DataFrame:
    """Fit one reweighted model per group, using the trial that reaches the smaller determinant."""
    initial_moments = (
        points.groupBy("group", lit("mean").alias("start"))
        .agg(*space.moments)
        .unionByName(space.from_quartiles(points).withColumn("start", lit("median")))
    )
    models = store(
        space.to_models(initial_moments).withColumn("log_det", lit(float("inf")))
    )
    model_bytes = models.count() * len(models.columns) * _BYTES_PER_VALUE
    trials = points.withColumn("start", explode(lit(["mean", "median"])))
    for _ in range(MAX_STEPS):
        joined = join_sized_lookup(trials, models, model_bytes, _TRIAL_KEYS)
        models = store(
            space.to_models(
                _run_concentration_step(joined, space, support_fraction),
                support_fraction,
            )
        )
        if models.filter(
            col("log_det") < col("log_det_before") - _MIN_IMPROVEMENT
        ).isEmpty():
            break

    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    best_models = models.withColumn("place", rank).filter("place = 1")
    inliers = join_sized_lookup(points, best_models, model_bytes, ["group"]).filter(
        space.distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, space.size)
    )
    return space.to_models(
        inliers.groupBy("group").agg(*space.moments), _REWEIGHTING_QUANTILE
    )


def _run_concentration_step(
    trials: DataFrame, space: _FeatureSpace, support_fraction: float
) -> DataFrame:
    """Compute the moments of the ``support_fraction`` of points nearest to each model.

    Points are aggregated into narrow distance bins, so only the bins are sorted. The bin that
    crosses the support fraction gets a partial weight, which also handles ties.
    """
    distance_bin = F.floor(_BINS_PER_LOG_UNIT * log1p(space.distance)).alias("shell")
    bin_moments = trials.groupBy(*_TRIAL_KEYS, "log_det", distance_bin).agg(
        *space.moments
    )
    window = Window.partitionBy(*_TRIAL_KEYS)
    excess = F.sum("n").over(window.orderBy("shell")) - support_fraction * F.sum(
        "n"
    ).over(window)
    return (
        bin_moments.withColumn("weight", least(lit(1.0), 1 - excess / col("n")))
        .filter("weight > 0")
        .groupBy(*_TRIAL_KEYS)
        .agg(
            F.max("log_det").alias("log_det_before"),
            *(expr(f"sum(weight * {name}) AS {name}") for name in space.terms),
        )
    )
