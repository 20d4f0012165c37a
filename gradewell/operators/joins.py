"""Joins against lookup tables, safe for hot keys.

Token streams are heavily skewed: one word may be a large share of all
rows.  A lookup table (lexicon, lemma forms, word vectors) is broadcast when
its size in bytes, measured first, is under a bound; beyond it the big side is
salted and the table replicated per salt, so a hot key is spread over many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SALTS = 32


def table_bytes(table: DataFrame) -> int:
    """About how many bytes the table's values take in memory, from one scan."""

    def width(field: T.StructField) -> Column:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.octet_length(field.name) + 16
        if isinstance(field.dataType, T.ArrayType):
            return F.greatest(F.size(field.name), F.lit(0)) * 8 + 16
        return F.lit(8)

    row = sum((F.coalesce(width(f), F.lit(8)) for f in table.schema.fields), F.lit(16))
    return table.agg(F.sum(row.cast("long"))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    salt_by: Column | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``df`` (large, possibly skewed on ``on``) with a lookup ``table``.

    ``how`` is one of left, inner, left_semi, left_anti: each ``df`` row meets
    at most one replica of the table, so salting never changes the result.
    ``salt_by`` is a deterministic column of ``df`` used to pick the salt
    (defaults to a hash of the whole row), so recomputed tasks agree.
    """
    if table_bytes(table) <= max_broadcast_bytes:
        return df.join(F.broadcast(table), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    salt_src = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    return salted_join(df, table, keys, how, salt_src, salts)


def salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, salt_by: Column, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Join with each key of ``df`` spread over ``salts`` tasks and ``table`` repeated for each."""
    salted = df.withColumn("_salt", F.pmod(salt_by, F.lit(salts)))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(replicated, keys + ["_salt"], how).drop("_salt")
