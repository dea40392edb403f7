"""Routing and merging: side outputs, typed unions and mapping two inputs to one type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_tag(df: DataFrame, tag: Column, tags: list[str], tag_name: str = "tag") -> dict[str, DataFrame]:
    """Split rows into named outputs by a tag expression.

    Returns ``{"main": <empty>, tag: rows with that tag, ...}``; rows whose tag
    is not listed (or is null) go nowhere.  Each output is its own DataFrame
    and can be written to its own sink.
    """
    tagged = df.withColumn(tag_name, tag)
    outputs = {t: tagged.filter(F.col(tag_name) == F.lit(t)) for t in tags}
    outputs["main"] = tagged.limit(0)
    return outputs


def same_types(a: DataFrame, b: DataFrame) -> bool:
    fa = {f.name: f.dataType for f in a.schema.fields}
    fb = {f.name: f.dataType for f in b.schema.fields}
    return fa == fb


def union_all_checked(*inputs: DataFrame) -> DataFrame:
    """Merge inputs of the same type, keeping duplicates.

    Spark's union would coerce differing column types; here they must match.
    """
    first = inputs[0]
    for other in inputs[1:]:
        if not same_types(first, other):
            raise TypeError(f"inputs differ in type: {first.schema.simpleString()} "
                            f"vs {other.schema.simpleString()}")
    out = first
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out


def union_distinct_sql(spark, views: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Register each input as a named view and combine them with SQL ``UNION``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    cols = ", ".join(f"`{c}`" for c in columns)
    query = " UNION ".join(f"SELECT {cols} FROM {name}" for name in views)
    return spark.sql(query)


def connect_map(a: DataFrame, map_a: list[Column], b: DataFrame, map_b: list[Column]) -> DataFrame:
    """Map two differently typed inputs to one type and merge them."""
    return union_all_checked(a.select(*map_a), b.select(*map_b))
