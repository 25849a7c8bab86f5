"""Queries that run each operator with production parameters on a full table in a data directory.

The results are summaries that are cheap to audit. The operators themselves return the texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, inline, lit

from cabrank.llm.decontamination import contamination_report
from cabrank.llm.jaccard_join import cluster_near_duplicates
from cabrank.llm.language_id import fit_language_classifier, identify_languages
from cabrank.llm.language_model import fit_language_model, unigram_baseline
from cabrank.llm.multi_index import build_multi_index
from cabrank.llm.numbering import SurrogateKeyMapper
from cabrank.llm.packing import pack_sequences
from cabrank.llm.sharding import write_shuffled_shards
from cabrank.llm.substring_dedup import substring_dedup_report
from cabrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_classifier,
    classify_urls,
    label_by_host_words,
)
from cabrank.llm.warc import parse_page_id, read_warc, write_warc
from cabrank.sources.files import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# Hostname keywords that indicate adult content, advertising, gambling, or loan and pharmacy spam.
SPAM_HOST_WORDS = "adult porn xxx ads adserver spam bets betting casino poker payday pills viagra".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 2, lit(False))


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    pieces = pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens that each have the corpus's mixture of sources."""
    docs = read_table(spark, data_dir, "documents")
    return explode_packed_pieces(
        pack_sequences(docs, tokenizer_path(tokenizer_dir))
    ).drop("ids")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for every twentieth embedding, targeting 97% recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_multi_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    return index.search(queries, k, index.visits_for_recall(queries, k))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order as eight shards with equal row counts, and summarise the written rows."""
    docs = read_table(spark, data_dir, "documents")
    written_docs = write_shuffled_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), shards=8
    )
    return written_docs.selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report what remains of each document."""
    return substring_dedup_report(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the rules, falling back to a tree model trained to recognise spam host URLs.

    The rules would make poor training labels: they do not cover the URLs that the model has to classify.
    """
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        URL_RULES,
        fit_url_classifier(label_by_host_words(pages, SPAM_HOST_WORDS)),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on six sevenths of the documents, and score all alongside an exact unigram baseline.

    Every row is scored on its own text, even if its id is null or shared with other texts.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (~held_out(7)).alias("is_training")
    )
    key_mapper = SurrogateKeyMapper.of(docs, null_ids=True)
    keyed_docs = key_mapper.apply(docs)
    baseline = unigram_baseline(keyed_docs, col("row.is_training"))
    scores = fit_language_model(docs.filter("is_training")).score(keyed_docs)
    joined = baseline.join(
        scores.groupBy("doc_id").agg(F.min("score").alias("score")), "doc_id", "left"
    )
    joined = key_mapper.restore(joined, "doc_id")
    return joined.select(
        "doc_id", held_out(7).alias("held_out"), *baseline.columns[1:], "score"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, with revisit records for duplicate payloads, and summarise the records read back."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir, split_bytes=4 << 20).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
