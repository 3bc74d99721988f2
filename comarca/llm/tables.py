"""Tables that cut a job's lineage, in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comarca.sources.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's spark.checkpoint.dir and read it back.

    A lost executor then costs a read, not the work before it, and what was
    decided once (samples, groups) stays decided.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
