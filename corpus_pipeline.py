"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. The first stage drops null texts, and the second drops duplicate rows
and rows with a null id; every stage still accepts such rows, as documented by its operator. Different
texts that share an id are treated as distinct documents throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabrank.llm.decontamination import drop_contaminated
from cabrank.llm.jaccard_join import drop_near_duplicates
from cabrank.llm.language_id import fit_language_classifier, filter_by_language
from cabrank.llm.packing import pack_sequences
from cabrank.llm.queries import explode_packed_pieces, read_table, tokenizer_path
from cabrank.llm.staging import materialize, workspace
from cabrank.llm.substring_dedup import deduplicate_substrings


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or cannot be confidently classified as one of the corpus languages.

    Texts too short to classify confidently are kept, unless their script is foreign to the corpus.
    """
    return filter_by_language(docs, fit_language_classifier(docs))


def one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, drop empty documents and recompute ``n_chars``."""
    deduped = deduplicate_substrings(docs, min_bytes=100).filter(length("text") > 0)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return one row per piece with its position, ``ids`` and checksum."""
    return explode_packed_pieces(pack_sequences(docs, tokenizer_path()))


STAGES = [
    ("language_id", known_languages),
    ("jaccard_join", one_of_each_near_duplicate),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as stage:
        for _, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))
