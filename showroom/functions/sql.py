"""SQL functions for analysts querying the lakehouse tables in Spark SQL.

``me()`` is a table function returning the signed-in user's email, so "my"
queries can join on it; ``rate1(num, den)`` is the percentage rounded half-up
to one decimal used throughout the reports (null when ``den`` is 0).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION me() RETURNS TABLE (email STRING) RETURN SELECT current_user()",
    "CREATE OR REPLACE TEMPORARY FUNCTION rate1(num BIGINT, den BIGINT) RETURNS DOUBLE RETURN "
    "CAST(round(CAST(num AS DECIMAL(28,0)) * 100 / nullif(den, 0), 1) AS DOUBLE)",
)


def register_sql_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS:
        spark.sql(statement)
