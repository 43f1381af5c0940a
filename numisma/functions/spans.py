"""The year span of a coin type as a function for SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_FUNCTION = "fn_coin_span"
SPAN_VIEW = "coin_year_spans"


def register_span_function(coins: DataFrame) -> None:
    """Let SQL text of this session call ``fn_coin_span(type id)`` on any column or literal.

    It gives max_year - min_year of the type's coin with the lowest id, and NULL
    for a NULL or unknown type id or a missing year.  The function is itself a
    query, so a call on a column is planned as one join with the spans.
    """
    span = F.col("max_year").cast("int") - F.col("min_year").cast("int")
    spans = coins.groupBy("api_id").agg(F.min_by(span, F.col("id")).alias("year_span"))
    spans.createOrReplaceTempView(SPAN_VIEW)
    coins.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {SPAN_FUNCTION}(type_id BIGINT) RETURNS INT
        RETURN (SELECT max(year_span) FROM {SPAN_VIEW} WHERE api_id = type_id)
    """)
