"""Counts and sums by key. Partial aggregation runs before the shuffle, so skewed keys add no extra cost.

Null keys form their own groups. Reports that exclude them do so explicitly with ``dropna``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from epiframe.operators.unions import union_by_name
from epiframe.sources.workspace import materialize


def total(measure: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 when there are no non-null values."""
    return coalesce(F.sum(measure), lit(0))


def weight(df: DataFrame, measure: str) -> Column:
    """Return the row weight: the ``measure`` column for pre-aggregated data, or 1 for individual records."""
    return col(measure) if measure in df.columns else lit(1)


def count_by(
    df: DataFrame, keys: Sequence[Column | str], measure: str = "doses"
) -> DataFrame:
    """Count records by key, or roll up pre-aggregated counts, into the ``measure`` column.

    Both give the same result, so a report built on this function can also read from a stored summary.
    """
    return df.groupBy(*keys).agg(total(weight(df, measure)).alias(measure))


def count_by_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], measure: str = "doses"
) -> dict[str, DataFrame]:
    """Count by several named grouping sets in one pass and materialize the result until the application ends.

    The sets are aggregated independently, not as a cross product. A subset of another set is not aggregated again:
    it gets the finer-grained rows of its superset, which ``count_by`` can roll up.
    """
    requested_sets = list(dict.fromkeys(map(frozenset, grouping_sets.values())))
    maximal_sets = [
        keys
        for keys in requested_sets
        if not any(keys < other for other in requested_sets)
    ]
    columns = sorted(set().union(*maximal_sets))
    grouped = df.groupingSets([sorted(keys) for keys in maximal_sets], *columns)
    counts = materialize(
        grouped.agg(
            F.grouping_id().alias("rolled_up"),
            total(weight(df, measure)).alias(measure),
        )
    )

    def select_counts(keys: Sequence[str]) -> DataFrame:
        superset = next(
            candidate for candidate in maximal_sets if candidate.issuperset(keys)
        )
        grouping_id = sum(
            2**bit
            for bit, column in enumerate(reversed(columns))
            if column not in superset
        )
        return counts.filter(col("rolled_up") == grouping_id).select(*keys, measure)

    return {name: select_counts(keys) for name, keys in grouping_sets.items()}


def count_dated_doses(doses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count doses like ``count_by`` with ``year`` among the keys, excluding doses that have no date.

    Undated groups are filtered on their null sum. Spark would push a filter on the key below the aggregation, which
    would parse every date twice.
    """
    dated_weight = when(isnotnull("year"), weight(doses, "doses"))
    return (
        doses.groupBy(*keys)
        .agg(F.sum(dated_weight).alias("doses"))
        .dropna(subset="doses")
    )


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum several measures by key, keeping their names."""
    return df.groupBy(*keys).agg(
        *(total(measure).alias(measure) for measure in measures)
    )


def count_tables_by(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    including: DataFrame | None = None,
) -> DataFrame:
    """Count several tables by the same keys into one column each, with 0 where a table has no rows.

    Equivalent to a null-safe full outer join of the separate counts, but needs only one shuffle.

    Args:
        tables: Records or pre-aggregated counts, keyed by the name of their count column.
        keys: Grouping columns, present in every table.
        including: Keys to include in the result even if they appear in no table.
    """
    weighted_dfs = [
        df.select(*keys, weight(df, name).alias(name)) for name, df in tables.items()
    ]
    if including is not None:
        weighted_dfs.append(including.select(*keys))
    return sum_by(union_by_name(weighted_dfs), keys, list(tables))


def join_counts(
    df: DataFrame, counts: DataFrame | None, keys: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left-join counts that have one row per key, filling missing counts with 0.

    The join is null-safe and preserves null keys. Conflicting count column names get ``suffix``. If ``counts`` is
    ``None``, ``df`` is returned unchanged, so callers need no special handling for an unavailable source.
    """
    if counts is None:
        return df
    left = df.alias("left")
    right = counts.alias("right")
    join_condition = [
        col(f"left.{key}").eqNullSafe(col(f"right.{key}")) for key in keys
    ]
    measures = [
        coalesce(f"right.{name}", lit(0)).alias(
            f"{name}{suffix}" if name in df.columns else name
        )
        for name in counts.columns
        if name not in keys
    ]
    return left.join(right, join_condition, "left").select("left.*", *measures)
