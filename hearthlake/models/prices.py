"""Home price prediction and a repeat-sales price index."""

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import is_true
from hearthlake.models.scaling import standardize_features
from hearthlake.operators.frames import create_literal_df, repartition_if_small
from hearthlake.operators.joins import join_to_one
from hearthlake.schema import RATINGS
from hearthlake.sources.scratch import materialize

# Clip features at this many standard deviations to limit the effect of data entry errors.
_MAX_SCORE = 4.0
# Clip log-price residuals to limit a single home's effect on its neighborhood's premium.
_MAX_RESIDUAL = 1.0
# Shrinkage prior: a neighborhood with this many priced homes gets half of its observed premium.
_PREMIUM_PRIOR = 2.0
_RIDGE = 1e-4


def price_model(db: Database, holdout_every: int = 5) -> DataFrame:
    """Predict each home's price and flag homes offered below the prediction.

    Log price is regressed on home size and neighborhood attributes. Residuals are averaged per
    neighborhood into a premium, which is shrunk toward zero for small samples. Homes whose id is
    divisible by ``holdout_every`` form the holdout set: they are scored but not used in training.
    """
    homes = repartition_if_small(db["homes"].drop("address", "agent_id"))
    enriched = join_to_one(homes, db["neighborhoods"].drop("name"), "neighborhood_id")
    is_holdout = F.col("property_id") % holdout_every == 0
    label = F.when(~is_holdout & (F.col("price") > 0), F.log("price"))
    dataset = materialize(
        enriched.withColumns({"is_holdout": is_holdout, "label": label})
    )
    training = dataset.where(F.col("label").isNotNull())

    fitted_log_price = _fit_log_price(training)
    residual = _clip(F.col("label") - fitted_log_price, _MAX_RESIDUAL)
    premiums = training.groupBy("neighborhood_id").agg(
        (F.sum(residual) / (F.count("*") + _PREMIUM_PRIOR)).alias("premium")
    )
    predicted = F.exp(fitted_log_price + F.coalesce("premium", F.lit(0.0)))
    is_undervalued = (F.col("price") > 0) & (F.col("price") < F.col("predicted_price"))
    return (
        join_to_one(dataset, premiums, "neighborhood_id")
        .select(
            "property_id", "is_holdout", "price", predicted.alias("predicted_price")
        )
        .withColumn("undervalued", is_true(is_undervalued))
    )


def _fit_log_price(training: DataFrame) -> Column:
    """Fit the log-price regression and return it as an expression; 0 if ``training`` is empty."""
    if training.isEmpty():
        return F.lit(0.0)
    log_area = F.log(F.when(F.col("area_sqft") > 0, F.col("area_sqft")))
    raw_features = {
        "area": log_area,
        "bedrooms": F.col("bedrooms"),
        "bathrooms": F.col("bathrooms"),
        "schools": F.when(
            F.col("school_rating").isin(*RATINGS), F.col("school_rating")
        ),
        "air": F.col("air_quality_index"),
        "crime": F.col("crime_float"),
    }
    z_scores = {
        name: _clip(z_score, _MAX_SCORE)
        for name, z_score in standardize_features(training, raw_features).items()
    }
    # Use room counts as a proxy when the area is missing.
    no_area = log_area.isNull().cast("double")
    area_proxies = [
        no_area,
        no_area * z_scores["bedrooms"],
        no_area * z_scores["bathrooms"],
    ]
    features = [*z_scores.values(), *area_proxies]
    examples = training.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _clip(value: Column, bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))


def repeat_sales_index(db: Database) -> DataFrame:
    """Compute a monthly repeat-sales price index (Bailey, Muth and Nourse, 1963).

    Months connected by resales share a ``base_month``, their earliest, at which the index is 100.
    Spark aggregates the sales to two values per month pair. Only those are collected to the driver,
    so the linear system scales with the number of months rather than the number of sales.
    """
    month_pairs = _aggregate_resales_by_month_pair(db["sale_transactions"]).toPandas()
    ddl = "month date, base_month date, pair_cnt bigint, price_index double"
    return create_literal_df(
        db.spark, _solve_index(month_pairs) if len(month_pairs) else [], ddl
    )


def _aggregate_resales_by_month_pair(sales: DataFrame) -> DataFrame:
    """Count resales and sum their log growth for each (``earlier``, ``later``) month pair.

    Consecutive sales in different months are the last of one month and the first of another, so a
    home's window partition needs only one row per month.
    """
    order = F.struct("sale_date", "transaction_id")
    monthly = (
        sales.dropna(subset=["property_id", "sale_date"])
        .where(F.col("amount") > 0)
        .groupBy("property_id", F.trunc("sale_date", "month").alias("later"))
        .agg(
            F.min_by("amount", order).alias("opening"),
            F.max_by("amount", order).alias("closing"),
        )
    )
    window = Window.partitionBy("property_id").orderBy("later")
    growth = F.log("opening") - F.log(F.lag("closing").over(window))
    return (
        monthly.select(
            F.lag("later").over(window).alias("earlier"), "later", growth.alias("step")
        )
        .dropna()
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("step").alias("growth"))
    )


def _solve_index(edges: pd.DataFrame) -> list[dict]:
    """Solve the normal equations, whose matrix is the Laplacian of the graph of months."""
    codes, months = pd.factorize(
        pd.concat([edges["earlier"], edges["later"]]), sort=True
    )
    earlier, later = np.split(codes, 2)
    size = len(months)
    adjacency = np.zeros((size, size))
    adjacency[earlier, later] = adjacency[later, earlier] = edges["pairs"]
    growth = np.bincount(later, edges["growth"], size) - np.bincount(
        earlier, edges["growth"], size
    )

    base, labels = None, np.arange(size)
    while not np.array_equal(base, labels):
        base, labels = labels, np.minimum(
            labels, np.where(adjacency > 0, labels, size).min(axis=1)
        )

    non_base = base != np.arange(size)
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    log_index = np.zeros(size)
    log_index[non_base] = np.linalg.solve(
        laplacian[np.ix_(non_base, non_base)], growth[non_base]
    )
    return [
        {
            "month": months[i],
            "base_month": months[base[i]],
            "pair_cnt": int(adjacency[i].sum()),
            "price_index": 100 * float(np.exp(log_index[i])),
        }
        for i in range(size)
    ]
