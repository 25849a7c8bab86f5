"""Allow or block URLs by rule, falling back to boosted trees on URL features when no rule matches.

Training and scoring use only built-in Spark functions. Scoring is a projection plus two joins
against suffix statistics tables, which are broadcast when small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from cabrank.llm.sql_boosting import BoostedTrees, fit_boosted_trees
from cabrank.llm.staging import broadcast_or_salted_join, materialize, workspace

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Source column and regex for each suffix type: the top-level domain and the file extension.
_SUFFIX_PATTERNS = {
    "tld": ("host", r"\.([^.:]*+)(?::\d*+)?\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20

_LEXICAL_FEATURES = {
    "length": "length(text)",
    "host_length": "length(host)",
    "host_depth": r"regexp_count(host, r'[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(text, '[0-9]') / greatest(length(text), 1)",
    "parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
    "entropy": """aggregate(
        transform(
            array_distinct(regexp_extract_all(text, '(?s).', 0)),
            character -> 1 - length(replace(text, character)) / length(text)),
        0D,
        (bits, share) -> bits - share * log2(share))""",
}

FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix}_{name}"
        for suffix in _SUFFIX_PATTERNS
        for name in ("share", "block_rate")
    ),
)


@dataclass(frozen=True)
class SuffixStatistics:
    """Materialized lookup tables, one per suffix type, with each value's relative frequency and block rate."""

    tables: Mapping[str, DataFrame]
    block_rate: float

    def features(self, urls: DataFrame) -> DataFrame:
        """Add ``FEATURES`` to the output of ``parse_urls``. Unseen suffixes get share 0 and the global block rate."""
        urls = _with_suffixes(urls)
        for suffix, table in self.tables.items():
            defaults = {f"{suffix}_share": 0.0, f"{suffix}_block_rate": self.block_rate}
            urls = broadcast_or_salted_join(urls, table, [suffix]).fillna(defaults)
        urls = urls.withColumn("text", coalesce("url", lit("")))
        urls = urls.withColumn("query", regexp_extract("text", r"^[^?#]*+\?([^#]*)", 1))
        return urls.withColumns(
            {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
        )


@dataclass(frozen=True)
class UrlClassifier:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def parse_urls(pages: DataFrame) -> DataFrame:
    """Extract ``host`` (ASCII-lowercased) and ``path``. Both are empty if ``url`` is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A rule matches
    its host and all subdomains when the path starts with that prefix. Ties in length go to the rule listed first.
    ``rule`` and ``verdict`` are null if no rule matches.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    matches = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path_prefix)
        matches.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    urls = parse_urls(pages.select("page_id", "url"))
    return urls.withColumn("match", longest_match).select(*urls.columns, "match.*")


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak labels (``url``, ``verdict``) for an unlabelled crawl: ``block`` if the host contains a keyword.

    Hosts are tokenized into runs of a-z, so ``bets`` does not match ``alphabets``. Other URLs get ``allow``, or a
    null ``verdict`` if they have no host. The model is trained on URL features only and never sees the keywords.
    """
    host_words = regexp_extract_all("host", lit("[a-z]+"), 0)
    has_keyword = arrays_overlap(
        host_words, array(*map(lit, keywords)).cast("array<string>")
    )
    verdict = when(has_keyword, BLOCK).when(col("host") != "", ALLOW)
    return parse_urls(pages.select("url")).select("url", verdict.alias("verdict"))


def fit_url_classifier(
    labelled: DataFrame, max_examples: int = 50_000, **boosting_params
) -> UrlClassifier:
    """Fit a classifier that predicts ``verdict`` from ``url``, ignoring verdicts other than ``allow`` and ``block``.

    Suffix statistics cover all distinct labelled URLs. The trees are fitted to a hash-based sample of at most
    ``max_examples`` of them. With no training data, the classifier allows every URL.
    """
    url_labels = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    url_labels = url_labels.select(
        "url", (col("verdict") == BLOCK).alias("label")
    ).distinct()
    with workspace(labelled.sparkSession) as stage:
        urls = stage(_with_suffixes(parse_urls(url_labels)))
        url_count, blocked_count = urls.agg(count("*"), count_if("label")).first()
        block_rate = (blocked_count + 1) / (url_count + 2)
        tables = {}
        for suffix in _SUFFIX_PATTERNS:
            share = count("*") / max(url_count, 1)
            smoothed_rate = (count_if("label") + _PRIOR_URLS * block_rate) / (
                count("*") + _PRIOR_URLS
            )
            aggregations = share.alias(f"{suffix}_share"), smoothed_rate.alias(
                f"{suffix}_block_rate"
            )
            tables[suffix] = materialize(urls.groupBy(suffix).agg(*aggregations))
        suffix_stats = SuffixStatistics(tables, block_rate)

        sample_key = xxhash64("url", "label") / 2.0**64 + 0.5
        sample = (
            urls.filter(sample_key <= (2 * max_examples + 100) / max(url_count, 1))
            .orderBy(sample_key)
            .limit(max_examples)
        )
        examples = stage(suffix_stats.features(sample).select(*FEATURES, "label"))
        return UrlClassifier(
            suffix_stats, fit_boosted_trees(examples, FEATURES, **boosting_params)
        )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` for each row.

    A matching rule takes precedence. Otherwise, a URL is blocked only if its probability is strictly greater than
    ``threshold``. Null URLs are treated as empty. Null ids and duplicate rows are passed through.
    """
    scored = model.suffixes.features(apply_rules(pages, rules))
    scored = scored.withColumn("block_probability", model.trees.probability())
    verdict = coalesce(
        "verdict", when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability"
    )


def _with_suffixes(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {
            name: regexp_extract(column, pattern, 1)
            for name, (column, pattern) in _SUFFIX_PATTERNS.items()
        }
    )
