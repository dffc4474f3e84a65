"""Read prepared doses written by other tools, with legacy or current column names and numeric types."""

import logging
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from epiframe.functions.dates import period_label
from epiframe.operators.preparation import COPIED_COLUMNS, PREPARED_COLUMNS
from epiframe.operators.unions import union_strict, union_widening
from epiframe.sources.errors import MissingColumnError, MissingInputError
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.prepared_store import PARTITION_KEYS
from epiframe.sources.registers import Slice
from epiframe.sources.schemas import empty_table

logger = logging.getLogger(__name__)

# Aliases of the prepared columns in other layouts. The current layout uses the dose register's column names.
CURRENT_COLUMN_NAMES = {
    **COPIED_COLUMNS,
    "dose_date": "dt_vacina",
    "age": "nu_idade_paciente",
    "age_band": "faixa_etaria",
    "region": "regiao",
    "year": "ano_vacina",
    "month": "mes",
    "period": "mes_ano",
}
LEGACY_COLUMN_NAMES = {
    "state": "sg_uf",
    "municipality": "co_municipio_ibge",
    "sex": "co_sexo",
    "race_code": "co_raca_cor",
    "year": "ano",
}

# DataFrame libraries often store dates as nanosecond timestamps, which Spark can only read with this setting.
NANOS_AS_LONG_SETTINGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}
_NANOSECONDS_PER_DAY = 86_400 * 10**9


def normalize_columns(
    batch_df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select prepared columns from a batch, resolving each by its canonical, current or legacy name, in that order.

    A missing optional column is omitted. A missing required column raises ``MissingColumnError``.
    """
    column_lookup = {column.lower(): column for column in batch_df.columns}
    selected_columns = []
    for name in (*required, *optional):
        aliases = [
            alias
            for alias in (
                name,
                CURRENT_COLUMN_NAMES.get(name),
                LEGACY_COLUMN_NAMES.get(name),
            )
            if alias
        ]
        source_column = next(
            (column_lookup[alias] for alias in aliases if alias in column_lookup), None
        )
        if source_column:
            selected_columns.append(batch_df[source_column].alias(name))
        elif name in required:
            raise MissingColumnError(
                f"The batch has none of the columns {', '.join(aliases)}"
            )
    return batch_df.select(*selected_columns)


def read_mixed_layouts(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read and union Parquet batches of any layout. Optional columns are null in batches that lack them."""
    empty_df = empty_table(
        spark, {name: PREPARED_COLUMNS[name] for name in (*required, *optional)}
    )
    return union_widening(
        [empty_df, *(_read_batch(spark, path, required, optional) for path in paths)]
    )


def list_cached_partitions(spark: SparkSession, cache_dir: str) -> dict[Slice, str]:
    """Return the path of each partition in a cache laid out as ``cache_pni_<year>/uf_<state>.parquet``."""
    fs = FileSystem(spark)
    if not fs.exists(cache_dir):
        raise MissingInputError(f"There is no cache at {cache_dir}")
    partition_paths = {
        (unquote(year[1]), unquote(state[1])): join(cache_dir, year[0], state[0])
        for year in filter(
            None, map(re.compile("cache_pni_(.*)").fullmatch, fs.names(cache_dir))
        )
        for state in filter(
            None,
            map(
                re.compile(r"uf_(.*)\.parquet").fullmatch,
                fs.names(join(cache_dir, year[0])),
            ),
        )
    }
    if not partition_paths:
        logger.warning("%s holds no cache_pni_<year>/uf_<state>.parquet", cache_dir)
    return partition_paths


def read_cached_partitions(
    spark: SparkSession, paths: Mapping[Slice, str]
) -> DataFrame:
    """Read cached partitions into the prepared store's schema. All columns except ``group_name`` are required."""
    optional = ["group_name"]
    required = [
        name for name in PREPARED_COLUMNS if name not in (*PARTITION_KEYS, *optional)
    ]
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in PREPARED_COLUMNS.items()
    ]
    dfs = [empty_table(spark, PREPARED_COLUMNS)]
    for partition, path in paths.items():
        df = _read_batch(spark, path, required, optional)
        derived_columns = dict(zip(PARTITION_KEYS, map(lit, partition))) | {
            name: lit(None) for name in {*optional} - {*df.columns}
        }
        if dict(df.dtypes)["dose_date"] == "bigint":
            derived_columns["dose_date"] = expr(
                f"date_from_unix_date(int(dose_date DIV {_NANOSECONDS_PER_DAY}))"
            )
        dfs.append(df.withColumns(derived_columns).selectExpr(*cast_exprs))
    # Recompute the period, because tools that store nullable years as floats write values such as "2025.0-5.0".
    return union_strict(dfs).withColumn("period", period_label())


def _read_batch(
    spark: SparkSession, path: str, required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    try:
        return normalize_columns(spark.read.parquet(path), required, optional)
    except MissingColumnError as error:
        raise MissingColumnError(f"{path}: {error}") from None
