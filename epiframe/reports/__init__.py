"""Report transformations that take typed DataFrames and return a DataFrame.

They are independent of the data source: input can come from a ``Study`` or the prepared store, optionally filtered by
a ``DoseFilter``. Reports that only count doses also accept finer-grained, pre-aggregated counts in place of records.
"""
