"""Typed reads from semi-structured JSON held as VARIANT.

A record key can be absent, JSON null, or hold a value of the wrong type; each case
is told apart here, because the feed's defaults depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON parsed by a table made in this context may repeat keys of an object, in whatever session.

    Spark fixes the setting in the plan when the table is made, not when it runs.
    """
    before = spark.conf.get(_REPEATED_KEYS, None)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.unset(_REPEATED_KEYS) if before is None else spark.conf.set(_REPEATED_KEYS, before)


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT; SQL NULL when the key is absent or ``v`` is no object."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def is_present(value: Column) -> Column:
    return value.isNotNull()


def is_json_null(value: Column) -> Column:
    return value.isNotNull() & F.is_variant_null(value)


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL."""
    return kind_of_schema(value, F.schema_of_variant(value))


def kind_of_schema(value: Column, s: Column) -> Column:
    """:func:`kind` from an already computed ``schema_of_variant`` column."""
    return (F.when(value.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), F.lit("OBJECT"))
            .when(s.startswith("ARRAY"), F.lit("ARRAY"))
            .when(s == "STRING", F.lit("STRING"))
            .when(s == "BOOLEAN", F.lit("BOOLEAN"))
            .when(s == "VOID", F.lit("NULL"))
            .when(s.isin(*_NUMERIC) | s.startswith("DECIMAL"), F.lit("NUMBER"))
            .otherwise(F.lit("OTHER")))


def whole_number(value: Column, target: str) -> Column:
    """The value as ``target`` (int or bigint) if it is a whole JSON number in range, else NULL.

    7 and 7.0 both give 7; strings such as '7', fractions and booleans give NULL.
    """
    written, as_double = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    whole = written.rlike(r"^-?[0-9]+(\.0+)?$") | (written.contains("E") & (as_double == F.floor(as_double)))
    return F.when((kind(value) == "NUMBER") & whole, F.try_variant_get(value, "$", target))


def text_with_default(value: Column, default: str) -> Column:
    """A string key: ``default`` when absent, NULL when JSON null, else its text."""
    return (F.when(value.isNull(), F.lit(default))
            .when(F.is_variant_null(value), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(value, "$", "string")))
