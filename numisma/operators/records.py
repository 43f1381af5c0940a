"""Rows of a stored table given as JSON records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numisma import schema as S

BAD_RECORD = "_bad_record"


def read_records(records: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """One row of ``table`` for each JSON object in the text column ``value``.

    A field that a record omits takes the column's declared default, else NULL.
    A field given as null stays NULL, even where the column has a default.
    Fields that the table lacks are ignored.  ``_bad_record`` holds the text of
    a record that is not an object, or has a value that its column can't hold;
    it is NULL for all others.
    """
    columns = S.ALL_TABLES[table].fields
    declared = T.StructType([*columns, T.StructField(BAD_RECORD, T.StringType())])
    read = records.select(
        "value",
        F.from_json("value", declared, {"columnNameOfCorruptRecord": BAD_RECORD}).alias("given"),
        F.json_object_keys("value").alias("names"),
    )
    defaults = {**S.DEFAULTS.get(table, {}), **{c: now for c in S.STAMPED.get(table, [])}}

    def value(field: T.StructField):
        omitted = F.lit(defaults.get(field.name)).cast(field.dataType)
        return F.when(F.array_contains("names", field.name), F.col("given")[field.name]).otherwise(omitted).alias(field.name)

    bad = F.when(F.col("names").isNull(), F.col("value")).otherwise(F.col("given")[BAD_RECORD])
    return read.select(*map(value, columns), bad.alias(BAD_RECORD))
