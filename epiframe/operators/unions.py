"""Three strategies for unioning DataFrames. All match columns by name and keep duplicate rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_strict(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, raising ``ValueError`` if their column names or types differ."""
    first, *others = dfs
    for other in others:
        if dict(other.dtypes) != dict(first.dtypes):
            raise ValueError(
                f"Cannot stack {other.schema.simpleString()} on {first.schema.simpleString()}"
            )
    return reduce(DataFrame.unionByName, others, first)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_widening(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames like ``union_by_name``, widening each column to a common type.

    Spark widens numeric types automatically, but it would cast strings to a numeric type and fail on non-numeric
    values. A column that is a string in any input is therefore cast to string in all of them.
    """
    dfs = list(dfs)
    dtypes_by_col = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            dtypes_by_col[name].add(dtype)
    cols_to_cast = {
        name
        for name, dtypes in dtypes_by_col.items()
        if "string" in dtypes and len(dtypes) > 1
    }
    return union_by_name(
        df.withColumns(
            {
                name: df[name].cast("string")
                for name in df.columns
                if name in cols_to_cast
            }
        )
        for df in dfs
    )


def union_with_source_label(
    dfs_by_source: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames with matching schemas, prepending a ``label_col`` column that names each row's source."""
    return union_strict(
        df.select(lit(source).alias(label_col), "*")
        for source, df in dfs_by_source.items()
    )


def create_placeholder_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame to union before aggregating, so that its group appears even without data."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
