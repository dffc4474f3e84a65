"""Poisson regression of municipal admission rates on coverage, adjusted for the share of elderly residents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from epiframe.functions.ratios import safe_divide
from epiframe.operators.aggregation import sum_by
from epiframe.operators.regression import fit_poisson
from epiframe.sources.workspace import materialize

_EFFECT_COLUMNS = {"coverage": "coverage_effect", "elderly_share": "elderly_effect"}


def expected_admissions(municipal_totals: DataFrame) -> DataFrame:
    """Return each municipality's expected admissions, with the maximum-likelihood coefficients on every row.

    The model is ``expected = population * exp(intercept + coverage_effect * x + elderly_effect * z)``, where ``x`` is
    doses per resident relative to the overall rate and ``z`` is the elderly share. Municipalities with a missing
    elderly population are dropped. The estimates are null if there are no doses or no admissions at all.
    """
    municipalities = materialize(municipal_totals.dropna(subset="elderly_population"))
    totals = sum_by(municipalities, [], ["doses", "admissions", "population"]).first()
    overall_coverage = safe_divide(lit(totals.doses), lit(totals.population))
    municipalities = municipalities.withColumns(
        {
            "coverage": safe_divide(
                safe_divide("doses", "population"), overall_coverage
            ),
            "elderly_share": safe_divide("elderly_population", "population"),
        }
    )

    coefficients = dict.fromkeys(["intercept", *_EFFECT_COLUMNS.values()])
    if totals.doses and totals.admissions:
        fitted = fit_poisson(
            municipalities,
            count="admissions",
            exposure="population",
            features=list(_EFFECT_COLUMNS),
        )
        coefficients = dict(zip(coefficients, fitted, strict=True))

    log_rate = sum(
        (col(effect) * col(name) for name, effect in _EFFECT_COLUMNS.items()),
        col("intercept"),
    )
    return municipalities.withColumns(
        {name: lit(value).cast("double") for name, value in coefficients.items()}
    ).select(
        "municipality",
        "doses",
        "admissions",
        (col("population") * exp(log_rate)).alias("expected"),
        *coefficients
    )
