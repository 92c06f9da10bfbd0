"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame over the cluster's cores when it has fewer
    partitions than cores (a small table or micro-batch stored as one row
    group), with a round-robin repartition. Wide inputs, as every large
    table is, are returned unchanged, so at scale this adds no shuffle."""
    cores = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
