"""In-hospital mortality risk model for the campaign's disease and its complications."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    when,
)

from epiframe.campaign import Campaign
from epiframe.codes import MALE
from epiframe.operators.outcomes import has_diagnosis
from epiframe.sources.workspace import materialize

_REFERENCE_AGE = 50


def score_stays(
    hospital_stays: DataFrame, campaign: Campaign, training_year: str
) -> DataFrame:
    """Train on stays billed entirely in one source year and predict the mortality ``risk`` of all other stays.

    The model is a logistic regression on age, intensive care, diagnosis and sex. The ``died`` label is returned for
    model evaluation and does not affect the prediction for its own stay.
    """
    stays = materialize(
        hospital_stays.filter(has_diagnosis(campaign.broad_diagnoses))
        .groupBy("n_aih")
        .agg(
            F.max("age").alias("age"),
            F.max(when(col("died").isin(0, 1), col("died"))).alias("died"),
            bool_or(col("intensive_days") > 0).alias("intensive"),
            bool_or(has_diagnosis(campaign.diagnoses)).alias("narrow"),
            bool_or(col("sex") == MALE).alias("male"),
            bool_and(col("source_year") == training_year).alias("past"),
        )
    )
    risk = _fit_risk_model(stays.filter("past").dropna(subset="died"))
    return stays.filter(~col("past")).select("n_aih", "age", "died", risk.alias("risk"))


def _build_features() -> list[Column]:
    scaled_age = (col("age") - _REFERENCE_AGE) / 10
    features = [
        scaled_age,
        scaled_age * scaled_age,
        isnull("age"),
        col("intensive"),
        col("narrow"),
        col("male"),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Return the fitted probability as a column expression, or a smoothed death rate if either class is absent."""
    num_stays, num_deaths = training_df.agg(
        count("*"), count_if(col("died") == 1)
    ).first()
    if num_deaths in (0, num_stays):
        return lit((num_deaths + 0.5) / (num_stays + 1))
    # The L2 penalty is a standard normal prior on each standardised coefficient, so it weakens as the sample grows.
    estimator = LogisticRegression(labelCol="died", regParam=1 / num_stays, tol=1e-5)
    model = estimator.fit(
        training_df.select(
            "died", array_to_vector(array(*_build_features())).alias("features")
        )
    )
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight
        for feature, weight in zip(_build_features(), weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
