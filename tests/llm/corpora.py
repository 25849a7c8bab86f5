"""Helpers for building small test corpora. All texts, URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabrank.sources.inputs import create_local_df

SYLLABLES = {
    "en": "th er on an ing sh wh ly ed st tion ble".split(),
    "fr": "é è eau oi que aux ment ç ier elle ou ai".split(),
    "de": "sch ü ä ö ß heit lich ver ein ung ch be".split(),
}

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row bytes spans start end size id digest home block bucket label words shingle place rank it score "
    "queue run position ids content payload original host path rule verdict length vector cell record count"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate synthetic text from the syllables of ``language``."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; ``lang`` and ``source`` default to null."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def ascii_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
