"""Version ordering used to determine the current version of a dose record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from epiframe.codes import CANCELLED_STATUS

# Version columns in order of precedence: latest entry time, with ties broken by cancellation, then the greatest values.
VERSION_COLUMNS = {
    "dt_entrada_rnds": "timestamp_ntz",
    "cancelled": "boolean",
    "dt_vacina": "string",
    "ds_vacina": "string",
    "sg_uf_paciente": "string",
}


def with_cancelled_flag(raw_doses_df: DataFrame) -> DataFrame:
    """Add a ``cancelled`` flag that is true for the cancelled status and false for any other, including null."""
    return raw_doses_df.withColumn(
        "cancelled", col("st_documento").eqNullSafe(CANCELLED_STATUS)
    )


def version() -> Column:
    """Return a row's version as a sortable struct. A record's maximum version is its current one."""
    return struct(*VERSION_COLUMNS)
