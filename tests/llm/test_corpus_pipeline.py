"""Test the pipeline end to end on a corpus with one injected case per stage."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cabrank.llm.queries import tokenizer_path
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 60)
CLEAN_ROWS = [
    (n, generate_text(n, 200, language), language, f"source{n % 2}")
    for n, language in enumerate(["en", "fr", "de"] * 8)
]
DIRTY_ROWS = [
    (100, "1234 5678", "en", "source0"),
    (101, None, None, None),
    (102, CLEAN_ROWS[0][1], "en", "source0"),
    (103, make_near_duplicate(CLEAN_ROWS[1][1], 2, 0), "fr", "source1"),
    (
        104,
        f"{generate_text(104, 100)}({PASSAGE}){generate_text(204, 100)}",
        "en",
        "source0",
    ),
    (105, f"{generate_text(105, 100)}[{PASSAGE}]{generate_text(205, 100)}", None, None),
    (
        106,
        f"{generate_text(106, 100)} {ITEM} {generate_text(206, 100)}",
        "en",
        "source1",
    ),
    (None, generate_text(107, 100), "en", "source1"),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(0, ITEM)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, data_dir, tokenizer_dir
):
    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_dir))
    expected = {row[0]: row[1] for row in [*CLEAN_ROWS, DIRTY_ROWS[4]]} | {
        105: f"{generate_text(105, 100)}[]{generate_text(205, 100)}"
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("cabrank-work-*"))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]))
@pytest.mark.parametrize("chosen", ["true", "false"])
def test_filter_stages_preserve_schema_on_dirty_or_empty_input(
    spark, data_dir, stage, chosen
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(chosen)
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert (
        len(CLEAN_ROWS) < len(rows) < len(CLEAN_ROWS + DIRTY_ROWS)
        if chosen == "true"
        else not rows
    )
