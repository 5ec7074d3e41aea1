"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.session import work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet under the session's checkpoint folder, and read back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
