"""Per-group minimum covariance determinant (MCD) estimation using only Spark built-in functions.

The MCD estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant, so it tolerates up to 50% outliers. It is computed with the concentration steps
(C-steps) of Rousseeuw and Van Driessen (1999): select the half closest to the current estimate,
refit, and repeat. Each step is one aggregation over all groups. Moments are summed per narrow
distance bin (a *ring*), so no group's points are sorted or collected in a single task. The ring at
the 50% cutoff gets a fractional weight, which also resolves ties.

Every estimate is shrunk towards a prior model, less so for larger groups, so that it is defined for
any group size. A model has a ``center``, a row-major ``covariance``, its inverse ``precision`` and
its ``log_det``.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.frames import (
    estimate_input_bytes,
    get_shuffle_partitions,
    union_all,
)
from hearthlake.operators.joins import join_to_one
from hearthlake.session import temporary_settings
from hearthlake.sources.scratch import frees_scratch, materialize

# Distance bins per unit of log squared distance; each is about 3% wider than the previous one.
RINGS = 32

# Fraction of a normally distributed group that is used for the final, reweighted estimate.
REWEIGHTED_SHARE = 0.975

# Keeps the prior covariance invertible when a coordinate is constant.
_MIN_VARIANCE = 1e-6

# Bytes of stored input points per task when merging partial sums.
_BYTES_PER_MERGE = 16 << 20

# The fit runs many short steps with known input sizes. Adaptive query execution and whole-stage
# codegen bring no benefit here and use a lot of driver memory.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}


@frees_scratch
def fit_robust_models(
    points: DataFrame,
    priors: DataFrame | None = None,
    prior_weight: float = 1.0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one ``model`` per ``group`` to the coordinates in the ``point`` array column.

    Args:
        priors: Each group's ``prior`` model, also used as its initial estimate. Defaults to the
            medians and variances of the group's coordinates.
        prior_weight: Weight of the prior covariance, in points. The prior center has weight 1.
        tolerance: A group has converged when a step lowers its log determinant by at most this.
    """
    with temporary_settings(points.sparkSession, _STATIC_PLAN_CONF):
        n_dims = (points.select(F.size("point")).first() or [1])[0]
        n_partitions = estimate_input_bytes(points) // _BYTES_PER_MERGE + 1
        n_partitions = min(n_partitions, get_shuffle_partitions(points.sparkSession))
        priors = materialize(
            (priors or _estimate_initial_priors(points, n_dims)).coalesce(n_partitions)
        )
        converged = _run_concentration_steps(
            points, priors, n_dims, n_partitions, prior_weight, tolerance
        )

        is_inlier = squared_mahalanobis_distance(n_dims) <= chi_square_quantile(
            REWEIGHTED_SHARE, n_dims
        )
        with_models = join_to_one(points, converged, "group", "inner")
        inliers = with_models.withColumn("share", is_inlier.cast("double")).groupBy(
            "group"
        )
        partials = union_all(
            [inliers.agg(*_moment_sums(n_dims, "share")), priors]
        ).coalesce(n_partitions)
        model = _model_from_moments(
            n_dims, _truncation_factor(REWEIGHTED_SHARE, n_dims), prior_weight
        ).alias("model")
        return materialize(
            _aggregate_moments(partials, n_dims, "1", "prior").select("group", model)
        )


def _run_concentration_steps(
    points: DataFrame,
    priors: DataFrame,
    n_dims: int,
    n_partitions: int,
    prior_weight: float,
    tolerance: float,
) -> DataFrame:
    """Run C-steps and return each group's ``model`` after its first step without improvement."""
    model = _model_from_moments(
        n_dims, _truncation_factor(0.5, n_dims), prior_weight
    ).alias("model")
    converged = []
    has_improved = (F.col("log_det_before") - F.col("model.log_det") > tolerance).alias(
        "progress"
    )
    # The initial model is not fitted to a half-sample, so the first step always counts as progress.
    initial_model = F.col("prior").withField("log_det", F.lit(math.inf))
    active = priors.select("group", "prior", initial_model.alias("model"))
    while True:
        half_moments = _closest_half_moments(points, active, n_dims, n_partitions)
        refitted = half_moments.select("group", "prior", "log_det_before", model)
        step_result = materialize(
            refitted.select("group", "prior", "model", has_improved)
        )
        converged.append(
            step_result.filter(~F.col("progress")).select("group", "model")
        )
        if (active := step_result.filter("progress")).isEmpty():
            return union_all(converged)


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` under ``model`` (null if no model)."""
    offsets = [f"(point[{i}] - model.center[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * model.precision[{i * n_dims + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _truncation_factor(fraction: float, n_dims: int) -> float:
    """Return the covariance bias factor of a normal sample truncated to its central fraction."""
    return _chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2) / fraction


def _estimate_initial_priors(points: DataFrame, n_dims: int) -> DataFrame:
    axes = range(n_dims)
    summary = points.groupBy("group").agg(
        *(
            F.expr(f"percentile_approx(point[{i}], 0.5, 1000) AS median_{i}")
            for i in axes
        ),
        *(
            F.expr(f"var_pop(point[{i}]) + {_MIN_VARIANCE}D AS variance_{i}")
            for i in axes
        ),
    )
    diagonal = [f"variance_{i}" if i == j else "0D" for i in axes for j in axes]
    return summary.select(
        "group",
        _model_from_covariance([f"median_{i}" for i in axes], diagonal).alias("prior"),
    )


def _moment_expressions(n_dims: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(n_dims), 2)
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(n_dims)}
    second_moments = {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    return {"weight": "1D", **first_moments, **second_moments}


def _moment_sums(n_dims: int, weight_expr: str = "1") -> list[Column]:
    return [
        F.expr(f"sum({weight_expr} * {expr}) AS {name}")
        for name, expr in _moment_expressions(n_dims).items()
    ]


def _closest_half_moments(
    points: DataFrame, active: DataFrame, n_dims: int, n_partitions: int
) -> DataFrame:
    """Return each active group's ``prior`` and the moments of the half closest to its ``model``."""
    with_models = join_to_one(points, active.select("group", "model"), "group", "inner")
    ring = F.floor(
        F.log(F.greatest(squared_mahalanobis_distance(n_dims), F.lit(1e-6))) * RINGS
    )
    ring_moments = with_models.groupBy("group", ring.alias("ring")).agg(
        *_moment_sums(n_dims)
    )
    previous_state = active.selectExpr(
        "group", "prior", "model.log_det AS log_det_before"
    )
    group_window = Window.partitionBy("group")
    half_weight = F.ceil(F.sum("weight").over(group_window) / 2)
    inner_weight = F.sum("weight").over(group_window.orderBy("ring")) - F.col("weight")
    fraction = F.least(
        F.greatest((half_weight - inner_weight) / F.col("weight"), F.lit(0.0)),
        F.lit(1.0),
    )
    partials = (
        union_all([ring_moments, previous_state])
        .coalesce(n_partitions)
        .withColumn("share", fraction)
    )
    return _aggregate_moments(
        partials, n_dims, "share", "prior", "log_det_before"
    ).coalesce(n_partitions)


def _aggregate_moments(
    partials: DataFrame, n_dims: int, weight_expr: str, *passthrough_cols: str
) -> DataFrame:
    """Sum partial moments per group, dropping groups that have none.

    One extra input row per group supplies the values of ``passthrough_cols``.
    """
    sums = (
        F.expr(f"sum({weight_expr} * {name}) AS {name}")
        for name in _moment_expressions(n_dims)
    )
    values = (F.any_value(name, True).alias(name) for name in passthrough_cols)
    return (
        partials.groupBy("group")
        .agg(*sums, *values)
        .filter(F.col("weight").isNotNull())
    )


def _model_from_moments(
    n_dims: int, truncation_factor: float, prior_weight: float
) -> Column:
    """Build a model from a row's moments and ``prior``. The moments may have zero weight."""

    def covariance_sql(i: int, j: int) -> str:
        scatter = (
            f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / greatest(weight, 1))"
        )
        prior_scatter = f"{prior_weight}D * prior.covariance[{i * n_dims + j}]"
        return f"({scatter} / {truncation_factor}D + {prior_scatter}) / (weight + {prior_weight}D)"

    center = [f"(sum_{i} + prior.center[{i}]) / (weight + 1)" for i in range(n_dims)]
    return _model_from_covariance(
        center, [covariance_sql(i, j) for i in range(n_dims) for j in range(n_dims)]
    )


def _model_from_covariance(center: list[str], covariance: list[str]) -> Column:
    """Build a model struct from SQL expressions for its center and covariance."""
    n_dims = len(center)
    matrix = ", ".join(covariance)
    # Applying the sweep operator to every pivot yields the negated inverse; the product of the
    # pivots is the determinant.
    return F.expr(f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('log_det', 0D, 'cells', array({matrix})),
            (swept, k) -> named_struct(
                'log_det', swept.log_det + ln(swept.cells[k * {n_dims + 1}]),
                'cells', transform(swept.cells, (cell, n) -> CASE
                    WHEN n = k * {n_dims + 1} THEN -1 / cell
                    WHEN k IN (n DIV {n_dims}, n % {n_dims}) THEN cell / swept.cells[k * {n_dims + 1}]
                    ELSE cell - swept.cells[n - n % {n_dims} + k]
                        * swept.cells[k * {n_dims} + n % {n_dims}] / swept.cells[k * {n_dims + 1}]
                END)),
            swept -> named_struct(
                'log_det', swept.log_det,
                'center', array({", ".join(center)}),
                'covariance', array({matrix}),
                'precision', transform(swept.cells, cell -> -cell)))
    """)
