"""Record-level views of prepared doses for inspection."""

from pyspark.sql import DataFrame

from epiframe.operators.sampling import stratified_sample


def dose_view(prepared: DataFrame) -> DataFrame:
    """Select the location, date and demographic columns used by the report filters."""
    location_cols = ["source_state", "state", "region", "municipality"]
    return prepared.select(
        *location_cols, "dose_date", "age", "age_band", "sex", "race_code", "group_name"
    )


def dose_sample(doses: DataFrame) -> DataFrame:
    """Return a weighted 1% sample stratified by source state and age band, with every stratum represented."""
    strata = ["source_state", "age_band"]
    return stratified_sample(
        doses.select(*strata, "dose_date", "state", "municipality", "sex", "age"),
        strata,
    )
