"""Age band imputation for doses whose invalid age would otherwise be classified as infant or elderly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from epiframe.codes import AGE_BANDS, FALSE_POSITIVE_KEYWORDS
from epiframe.functions.ages import is_usable_age
from epiframe.functions.ratios import share_of_total
from epiframe.functions.text import contains_any_keyword
from epiframe.operators.aggregation import count_by
from epiframe.operators.skew import broadcast_if_small
from epiframe.sources.workspace import materialize

# Grouping keys from coarsest to finest, each with the pseudo-count (in doses) that smooths it towards its parent level.
_SMOOTHING_LEVELS = {
    ("inputs.group_code",): 1,
    ("inputs.group_code", "inputs.dose_code"): 20,
    ("inputs",): 20,
}


def predict_age_bands(doses: DataFrame, training_year: str) -> DataFrame:
    """Train on one source year's doses with a valid age, and predict the age band of all remaining doses.

    The prediction is the most likely band given the care group, dose type, care category, sex, and whether the vaccine
    is a similarly named childhood vaccine. Rare and unseen combinations are smoothed towards coarser groups.
    ``known_band`` holds the true band where available, so that the predictions can be evaluated.
    """
    is_childhood_vaccine = contains_any_keyword(
        "vaccine_name", FALSE_POSITIVE_KEYWORDS
    ).alias("childhood_vaccine")
    examples = doses.select(
        "co_documento",
        "source_year",
        struct(
            "group_code", "dose_code", "category_code", "sex", is_childhood_vaccine
        ).alias("inputs"),
        when(is_usable_age(col("age_text")), col("age_band")).alias("known_band"),
    )
    is_training = (col("source_year") == training_year) & col("known_band").isNotNull()
    model = materialize(
        _get_most_likely_bands(
            examples.withColumn("label", when(is_training, col("known_band")))
        )
    )
    predictions = examples.filter(~is_training).join(
        broadcast_if_small(model), "inputs", "left"
    )
    return predictions.select("co_documento", "known_band", "predicted_band")


def _get_most_likely_bands(examples: DataFrame) -> DataFrame:
    """Predict one band per feature combination. Levels are aggregated separately, so windows hold one row per band."""
    label_counts = examples.groupBy("inputs", "label").count()
    band_counts = materialize(
        label_counts.withColumn("band", explode(lit(list(AGE_BANDS))))
        .groupBy("inputs", "band")
        .agg(
            F.sum(when(col("label") == col("band"), col("count")).otherwise(0)).alias(
                "seen"
            )
        )
    )
    class_priors = count_by(band_counts, ["band"], "seen").select(
        "band", share_of_total("seen").alias("chance")
    )
    probabilities = class_priors.withColumn("level", lit(0))
    parent_key = lit(0)
    for keys, prior_weight in _SMOOTHING_LEVELS.items():
        counts = count_by(
            band_counts,
            [struct(*keys).alias("level"), parent_key.alias("parent"), "band"],
            "seen",
        )
        with_prior = counts.join(
            probabilities.selectExpr("level AS parent", "band", "chance"),
            ["parent", "band"],
        )
        group_total = F.sum("seen").over(Window.partitionBy("level"))
        probability = (col("seen") + prior_weight * col("chance")) / (
            group_total + prior_weight
        )
        probabilities = with_prior.withColumn("chance", probability)
        parent_key = struct(*keys)
    predicted_band = F.max(struct("chance", "band"))["band"].alias("predicted_band")
    return (
        probabilities.dropna(subset="chance")
        .groupBy("level.inputs")
        .agg(predicted_band)
    )
