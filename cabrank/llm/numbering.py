"""Surrogate keys for corpora in which one id refers to more than one text.

Operators compute their results by ``doc_id`` and join them back to the texts. With a reused id, one text
would get the results of another, so such a corpus is assigned surrogate keys for the duration of the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cabrank.llm.staging import broadcast_or_salted_join, materialize


@dataclass(frozen=True)
class SurrogateKeyMapper:
    """Maps each distinct (id, text) pair to a surrogate key, ordered by id and then by text hash.

    If every id has a single text, the ids already serve as keys: ``table`` is ``None`` and no join is
    needed. If no id is duplicated, the text column is not read at all.
    """

    table: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame, null_ids: bool = False) -> SurrogateKeyMapper:
        """Build the key mapping. Duplicate rows share a key; null ids get one only if ``null_ids`` is set."""
        keys = docs.select("doc_id", _text_hash().alias("text_hash"))
        keys = keys if null_ids else keys.filter(col("doc_id").isNotNull())
        if _has_unique_ids(keys) or _has_unique_ids(
            keys := materialize(keys.distinct())
        ):
            return cls(None)
        return cls(
            materialize(
                keys.orderBy(*keys.columns).withColumn(
                    "number", monotonically_increasing_id()
                )
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's surrogate key as ``doc_id``, its ``text``, and its original columns as ``row``."""
        rows = docs.select("doc_id", "text", struct("*").alias("row"))
        if self.table is None:
            return rows
        # Null join keys never match, so coalesce them to 0. The hash includes the id, so a real 0 stays distinct.
        join_keys = {"doc_id": coalesce("doc_id", lit(0)), "text_hash": _text_hash()}
        keyed_rows = broadcast_or_salted_join(
            rows.withColumns(join_keys),
            self.table.withColumn("doc_id", join_keys["doc_id"]),
            list(join_keys),
        )
        return keyed_rows.select(col("number").alias("doc_id"), "text", "row")

    def restore(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the surrogate keys in ``columns`` with the original ids."""
        for column in columns if self.table is not None else ():
            id_lookup = self.table.select(
                col("number").alias(column), col("doc_id").alias("given_id")
            )
            df = (
                broadcast_or_salted_join(df, id_lookup, [column])
                .withColumn(column, col("given_id"))
                .select(*df.columns)
            )
        return df


def _text_hash() -> Column:
    return xxhash64("doc_id", "text")


def _has_unique_ids(keys: DataFrame) -> bool:
    return (
        not keys.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count()
    )
