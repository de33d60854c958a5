"""SQL over named views.

Reports can be written as SQL text as well as with the DataFrame API;
Catalyst plans both the same way.  Register the joined table (or a stored
snapshot) under a name and run SQL over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql``."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
