"""Find literal phrases in a text column without a cross join of phrases and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    contains,
    explode,
    length,
    lit,
    regexp_extract_all,
    substring,
)

from cabrank.operators.skew import join_dimension

_PREFIX_LENGTH = 3


def find_first_phrase_matches(
    phrases: DataFrame, df: DataFrame, text_col: str, id_col: str
) -> DataFrame:
    """For each distinct non-empty ``phrase``, return the lowest ``id_col`` whose ``text_col`` contains it.

    A text can contain a phrase only if it contains the phrase's prefix. Joining on the prefix
    finds the candidates, and the full phrase is then checked against the full text.
    """
    search_phrases = phrases.filter(length("phrase") > 0).select("phrase").distinct()
    search_phrases = search_phrases.withColumn(
        "_anchor", substring("phrase", 1, _PREFIX_LENGTH)
    )
    # A lookahead extracts all overlapping n-grams of one length in a single pass over the text.
    ngrams = (
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{n + 1}}}))"))
        for n in range(_PREFIX_LENGTH)
    )
    text_ngrams = df.select(
        id_col, text_col, explode(array_distinct(concat(*ngrams))).alias("_anchor")
    )
    candidates = join_dimension(text_ngrams, search_phrases, ["_anchor"], "inner")
    return (
        candidates.filter(contains(text_col, "phrase"))
        .groupBy("phrase")
        .agg(F.min(id_col).alias(id_col))
    )
