"""Batch jobs that read the registers, write their outputs (overwritten on rerun) and return their main table.

The entry points take the same arguments: a session, the data directory, an output directory (default: a new one under
``spark.checkpoint.dir``), the source years and states to process (default: all), and the campaign.
"""
