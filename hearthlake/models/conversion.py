"""Predict inspection-to-purchase conversion from visitor feedback."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import is_true
from hearthlake.operators.frames import repartition_if_small
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import materialize

_BUYER_PROPERTY_KEYS = ["buyer_id", "property_id"]


def inspection_conversion_model(
    db: Database, holdout_every: int = 5, num_features: int = 1 << 15
) -> DataFrame:
    """Return each inspection's purchase outcome and predicted conversion probability.

    The model is a logistic regression on hashed term frequencies of the full feedback text.
    Inspections whose buyer id is divisible by ``holdout_every`` form the holdout set, which is
    scored for evaluation but excluded from training.
    """
    inspections = materialize(_label_inspections(db, holdout_every))
    train_df = inspections.filter(~F.col("is_holdout")).withColumn(
        "label", F.col("bought").cast("int")
    )
    n_train, n_purchases = train_df.agg(F.count("*"), F.count_if("bought")).first()
    if 0 < n_purchases < n_train:
        stages = [
            HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(
                regParam=1 / n_train, standardization=False, maxIter=30, tol=1e-5
            ),
        ]
        inspections = Pipeline(stages=stages).fit(train_df).transform(inspections)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit((n_purchases + 1) / (n_train + 2))
    return inspections.select(
        "inspection_id", "is_holdout", "bought", score.alias("score")
    )


def _label_inspections(db: Database, holdout_every: int) -> DataFrame:
    valid_df = db["inspections"].dropna(
        subset=[*_BUYER_PROPERTY_KEYS, "inspection_date"]
    )
    purchases = (
        db["sale_transactions"]
        .groupBy(*_BUYER_PROPERTY_KEYS)
        .agg(F.max("sale_date").alias("latest"))
    )
    # Unlike lower(), upper() also case-folds characters whose uppercase form is two letters.
    text = F.upper(F.coalesce("feedback", F.lit("")))
    inspections = join_to_one(
        repartition_if_small(valid_df.distinct()),
        purchases,
        _BUYER_PROPERTY_KEYS,
        skewed_like=valid_df,
    )
    return inspections.select(
        "inspection_id",
        (F.col("buyer_id") % holdout_every == 0).alias("is_holdout"),
        is_true(F.col("latest") >= F.col("inspection_date")).alias("bought"),
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words"),
    )
