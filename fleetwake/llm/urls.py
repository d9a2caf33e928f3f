"""Rule-based URL classification, falling back to boosted trees on lexical features. Uses only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fleetwake.functions.values import quoted_col
from fleetwake.llm.boosting import BoostedTrees, fit_boosted_trees
from fleetwake.llm.documents import WHITESPACE, lower_ascii
from fleetwake.operators.joins import sealed
from fleetwake.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 200_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# HTML markup to strip: scripts, styles, comments, tags and entities. Unclosed markup matches to the end of the input.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!][^>]*>?|&#?\w{1,10};"

# Lexical features, as SQL expressions over the url, host, path and query columns.
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
}

# URL parts to target-encode: each value gets a count of labelled URLs and their block rate.
_URL_PARTS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "extension": "regexp_extract(path, '[.]([^./]*)$', 1)",
    "section": "regexp_extract(path, '^/([^/]*)/', 1)",
}

FEATURES = (
    *_LEXICAL_FEATURES,
    "entropy",
    "host_entropy",
    *(f"{part}_{stat}" for part in _URL_PARTS for stat in ("seen", "rate")),
)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the count (``seen``) and smoothed block ``rate`` of each hashed URL ``part``."""

    trees: BoostedTrees
    statistics: DataFrame


@dataclass(frozen=True)
class JunkThresholds:
    """A page is junk if its visible text violates any of these thresholds.

    ``max_signs`` limits the fraction of non-whitespace characters that are not letters, and ``max_capitals`` the
    fraction of letters that are uppercase. ``min_variety`` applies to the root type-token ratio (distinct words over
    the square root of total words), which for prose barely decreases with length.
    """

    min_letters: int = 100
    max_signs: float = 0.15
    max_capitals: float = 0.5
    min_variety: float = 3.0


def apply_rules(
    pages: DataFrame,
    rules: Mapping[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and ``path``, with the matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to allow or block. A rule matches its host and
    all subdomains if the URL's path starts with the prefix. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, rule and verdict are null. A null URL is treated as empty, and a URL without
    ``://`` has an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(lower_ascii(lit(f".{host}")))
        matches.append(
            when(
                host_matches & col("path").startswith(slash + path),
                lit([rule, rules[rule]]),
            )
        )
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = _parse_urls(
        pages.select(
            quoted_col(id_col).alias("page_id"), quoted_col(url_col).alias("url")
        )
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def sample_training_pages(
    pages: DataFrame, max_examples: int = MAX_EXAMPLES, url_col: str = "url"
) -> DataFrame:
    """Return the pages whose URLs :func:`train_url_model` would sample, so that only those need labelling."""
    url_hash = xxhash64(quoted_col(url_col))
    sampled_hashes = (
        pages.select(url_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
    )
    return pages.filter(url_hash <= sampled_hashes.agg(F.max("draw")).first()[0])


def label_by_content(
    pages: DataFrame,
    thresholds: JunkThresholds = JunkThresholds(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return a ``url`` and ``verdict`` for each page, based only on its visible text and never on the URL.

    A model trained on these labels predicts which URLs are not worth fetching. Unfetched pages (null HTML) get a null verdict.
    """
    content = pages.select(
        quoted_col(url_col).alias("url"),
        regexp_replace(quoted_col(html_col), _MARKUP_PATTERN, " "),
    )
    content = sealed(content.toDF("url", "text"))
    words = regexp_extract_all("text", lit(f"[^{WHITESPACE}]+"), 0)
    n_letters, n_uppercase = (
        length(regexp_replace("text", pattern, ""))
        for pattern in (r"[^\pL\pM]+", r"\P{Lu}+")
    )
    content = sealed(
        content.select(
            "url",
            words.alias("words"),
            n_letters.alias("letters"),
            n_uppercase.alias("capitals"),
        )
    )
    n_letters = col("letters")
    n_words = array_size("words")
    # Cap the threshold, since texts with very few words (e.g. in scripts without spaces) could never reach it.
    min_distinct_words = least(thresholds.min_variety * sqrt(n_words), n_words / 2)
    is_junk = (
        (n_letters < thresholds.min_letters)
        | (n_letters < (1 - thresholds.max_signs) * length(array_join("words", "")))
        | (col("capitals") > thresholds.max_capitals * n_letters)
        | (array_size(array_distinct("words")) < min_distinct_words)
    )
    return content.select(
        "url", when(is_junk, BLOCK).when(n_letters.isNotNull(), ALLOW).alias("verdict")
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 10,
    depth: int = 3,
) -> UrlModel:
    """Train a model on ``url`` and ``verdict`` rows, skipping unlabelled rows and deduplicating by URL.

    A URL with conflicting labels counts as blocked. Ties in split gain are broken by the order of ``FEATURES``.
    At most ``max_examples`` URLs are sampled by hash, which bounds the statistics table to five three-column rows
    per URL. One third of the URLs are used for the statistics and the rest for fitting the trees, to prevent
    target leakage.
    """
    examples = (
        sealed(labelled.select("url", "verdict"))
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("url")
        .agg(
            bool_or(col("verdict") == BLOCK).alias("blocked"),
            xxhash64("url").alias("draw"),
        )
        .orderBy("draw", "url")
        .limit(max_examples)
    )
    examples = _parse_urls(materialize(examples, "urls"))
    in_statistics_split = pmod("draw", lit(3)) == 0
    statistics = (
        examples.filter(in_statistics_split)
        .select(
            explode(array(*map(_hash_url_part, _URL_PARTS))).alias("part"), "blocked"
        )
        .groupBy("part")
        .agg(
            count("*").alias("seen"),
            ((count_if("blocked") + 1) / (count("*") + 2)).alias("rate"),
        )
    )
    statistics = materialize(statistics, "url-statistics")
    features = _with_features(examples.filter(~in_statistics_split), statistics).select(
        "blocked", *FEATURES
    )
    ensemble = fit_boosted_trees(
        materialize(features, "url-features"), FEATURES, "blocked", trees, depth
    )
    return UrlModel(ensemble, statistics)


def classify_urls(
    rule_results: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``block_score``, from 0 to 1, to the output of :func:`apply_rules`.

    A row with no matching rule is blocked if its score exceeds the threshold. A model trained on no
    URLs always scores 0.5, so it blocks nothing at the default threshold.
    """
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        _with_features(
            rule_results.select("page_id", "url", "host", "path", "rule", "verdict"),
            model.statistics,
        )
        .withColumn("block_score", model.trees.probability())
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", predicted_verdict).alias("verdict"),
            "block_score",
        )
    )


def cross_validate_by_host(
    labelled: DataFrame, folds: int = 3, threshold: float = 0.5, **train_kwargs
) -> DataFrame:
    """Return one row of metrics for unseen hosts. ``train_kwargs`` are passed to :func:`train_url_model`.

    Hosts are hashed into folds, and each fold is scored by a model trained on the others. ``precision`` and ``recall``
    treat block as the positive class and are null if undefined. ``majority_accuracy`` is the majority-class baseline.
    """
    labelled = materialize(labelled.select("url", "verdict"), "labels").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    fold = pmod(xxhash64("host"), lit(folds))

    def score_fold(fold_index: int) -> DataFrame:
        model = train_url_model(
            _parse_urls(labelled).filter(fold != fold_index), **train_kwargs
        )
        holdout = _with_features(
            _parse_urls(labelled).filter(fold == fold_index), model.statistics
        )
        return holdout.select("verdict", model.trees.probability().alias("block_score"))

    is_positive = col("verdict") == BLOCK
    is_predicted_positive = col("block_score") > threshold
    n_urls = count("*")
    n_positives = count_if(is_positive)
    n_true_positives = count_if(is_positive & is_predicted_positive)
    return reduce(DataFrame.union, map(score_fold, range(folds))).agg(
        n_urls.alias("urls"),
        try_divide(n_true_positives, count_if(is_predicted_positive)).alias(
            "precision"
        ),
        try_divide(n_true_positives, n_positives).alias("recall"),
        try_divide(count_if(is_positive == is_predicted_positive), n_urls).alias(
            "accuracy"
        ),
        try_divide(greatest(n_positives, n_urls - n_positives), n_urls).alias(
            "majority_accuracy"
        ),
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text in bits per character, or 0 for an empty text."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    return when(
        text != "",
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term),
    ).otherwise(0.0)


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return urls.withColumns({"url": url, "host": lower_ascii(host), "path": path})


def _hash_url_part(part: str) -> Column:
    return xxhash64(lit(part), expr(_URL_PARTS[part]))


def _with_features(urls: DataFrame, statistics: DataFrame) -> DataFrame:
    entropies = {"entropy": entropy(col("url")), "host_entropy": entropy(col("host"))}
    urls = urls.withColumn("query", regexp_extract("url", r"^[^?#]*\?([^#]*)", 1))
    urls = urls.withColumns(
        {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()} | entropies
    )
    for part in _URL_PARTS:
        part_statistics = broadcast(
            statistics.toDF(f"{part}_key", f"{part}_seen", f"{part}_rate")
        )
        urls = urls.withColumn(f"{part}_key", _hash_url_part(part)).join(
            part_statistics, f"{part}_key", "left"
        )
        urls = urls.fillna({f"{part}_seen": 0, f"{part}_rate": 0.5})
    return urls
