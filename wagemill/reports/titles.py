"""Fuzzy matching of free-text job titles in requests to common titles in the salary table.

Titles are compared by the Jaccard similarity of their token sets. Thousands of titles can meet the
threshold with each other (e.g. any word plus "data engineer"), so generating all qualifying pairs
would be quadratic. Instead, short titles are joined on token subsets, keeping only the best known
title per subset and token count. Long titles have too many subsets and are joined on their rarest
tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from wagemill.operators.lookup import Lookup
from wagemill.operators.requests import well_formed_requests
from wagemill.session import materialize, run_concurrently

MIN_KNOWN_TITLE_JOBS = 10
MIN_SIMILARITY = 0.5

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
# A title with this many tokens has 163 subsets that are large enough for a match.
_MAX_SHORT_TITLE_TOKENS = 8


def match_titles(requests: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return each requested title with its request count and the most similar known title.

    ``salaries`` must contain only complete rows. Ties are broken by highest job count, then by
    ascending title. The match is null if the title has no tokens or no candidate reaches
    ``MIN_SIMILARITY``.
    """
    titled_requests = well_formed_requests(requests).filter(isnotnull("job_title"))
    requested = titled_requests.groupBy("job_title").agg(count("*").alias("requests"))
    known = (
        salaries.groupBy(col("job_title").alias("matched_title"))
        .agg(count("*").alias("matched_jobs"))
        .filter(col("matched_jobs") >= MIN_KNOWN_TITLE_JOBS)
    )
    requested, known = run_concurrently(
        requests.sparkSession,
        lambda: materialize(_with_tokens(requested, "job_title", "asked")),
        lambda: materialize(
            _deduplicate_known_titles(
                _with_tokens(known, "matched_title", "known"), "known"
            )
        ),
    )
    token_sets = requested.select("asked", "asked_size").distinct()
    candidates = _match_short_titles(token_sets, known).unionByName(
        _match_long_titles(token_sets, known)
    )
    sort_key = struct(-col("similarity"), -col("matched_jobs"), "matched_title")
    match = struct("matched_title", "similarity", "matched_jobs")
    best_matches = candidates.groupBy("asked").agg(
        min_by(match, sort_key).alias("match")
    )
    return requested.join(best_matches, "asked", "left").select(
        "job_title", "requests", "match.*"
    )


def _with_tokens(titles: DataFrame, title_col: str, tokens_col: str) -> DataFrame:
    """Add the sorted distinct tokens as a space-separated ``tokens_col``, plus the token count."""
    tokens = sort_array(
        array_distinct(regexp_extract_all(lower(title_col), lit(_TOKEN_PATTERN), 0))
    )
    return titles.withColumns(
        {tokens_col: array_join(tokens, " "), f"{tokens_col}_size": size(tokens)}
    )


def _deduplicate_known_titles(known: DataFrame, key: str) -> DataFrame:
    """Keep the title with the most jobs per ``key`` and token count, breaking ties by title."""
    title = struct("matched_title", "matched_jobs")
    best_title = min_by(title, struct(-col("matched_jobs"), "matched_title")).alias(
        "best"
    )
    return (
        known.groupBy(key, "known_size")
        .agg(best_title)
        .select(key, "known_size", "best.*")
    )


def _match_short_titles(requested: DataFrame, known: DataFrame) -> DataFrame:
    """Match short titles by joining on token subsets.

    A subset may underestimate a pair's similarity, but the best match gets its exact score.
    """
    subset_lookup = Lookup.of(
        _deduplicate_known_titles(_explode_token_subsets(known, "known"), "subset")
    )
    candidates = subset_lookup.attach_to(
        _explode_token_subsets(requested, "asked"), ["subset"], "inner"
    )
    return _filter_by_similarity(candidates, size(_split_tokens("subset")))


def _explode_token_subsets(titles: DataFrame, tokens_col: str) -> DataFrame:
    token_count = col(f"{tokens_col}_size")
    masks = sequence(lit(1), F.pow(lit(2), token_count).cast("int") - 1)
    subset_tokens = F.filter(
        _split_tokens(tokens_col), lambda _, index: getbit("mask", index) == 1
    )
    return (
        titles.filter(token_count.between(1, _MAX_SHORT_TITLE_TOKENS))
        .withColumn("mask", explode(masks))
        .filter(bit_count("mask") >= token_count * MIN_SIMILARITY)
        .select(*titles.columns, array_join(subset_tokens, " ").alias("subset"))
    )


def _match_long_titles(requested: DataFrame, known: DataFrame) -> DataFrame:
    """Match pairs in which either title is long, using prefix filtering.

    With tokens sorted rarest first, two similar titles must share a token in their prefixes
    (roughly the first half of each).
    """
    requested = requested.filter(
        col("asked_size") > _MAX_SHORT_TITLE_TOKENS * MIN_SIMILARITY
    )
    known = known.filter(col("known_size") > _MAX_SHORT_TITLE_TOKENS * MIN_SIMILARITY)
    frequencies = Lookup.of(
        known.select(explode(_split_tokens("known")).alias("word"))
        .groupBy("word")
        .count()
    )
    is_long_flags = when(
        col("asked_size") > _MAX_SHORT_TITLE_TOKENS, lit([True, False])
    )
    requested_tokens = _explode_rare_tokens(requested, "asked", frequencies).withColumn(
        "known_is_long", explode(is_long_flags.otherwise(lit([True])))
    )
    known_tokens = _explode_rare_tokens(known, "known", frequencies).withColumn(
        "known_is_long", col("known_size") > _MAX_SHORT_TITLE_TOKENS
    )
    candidates = Lookup.of(known_tokens).attach_to(
        requested_tokens, ["word", "known_is_long"], "inner"
    )
    return _filter_by_similarity(
        candidates,
        size(array_intersect(_split_tokens("asked"), _split_tokens("known"))),
    )


def _explode_rare_tokens(
    titles: DataFrame, tokens_col: str, frequencies: Lookup
) -> DataFrame:
    hashed_titles = titles.withColumn("digest", sha2(tokens_col, 256))
    tokens = hashed_titles.select(
        "digest", explode(_split_tokens(tokens_col)).alias("word")
    )
    by_rarity = sort_array(collect_list(struct("count", "word")))["word"].alias(
        "by_rarity"
    )
    sorted_tokens = (
        frequencies.attach_to(tokens, ["word"]).groupBy("digest").agg(by_rarity)
    )
    token_count = col(f"{tokens_col}_size")
    prefix = F.slice(
        "by_rarity",
        1,
        (token_count - ceil(token_count * MIN_SIMILARITY) + 1).cast("int"),
    )
    return hashed_titles.join(sorted_tokens, "digest").select(
        *titles.columns, explode(prefix).alias("word")
    )


def _filter_by_similarity(pairs: DataFrame, intersection_size: Column) -> DataFrame:
    similarity = intersection_size / (
        col("asked_size") + col("known_size") - intersection_size
    )
    scored = pairs.select(
        "asked", "matched_title", similarity.alias("similarity"), "matched_jobs"
    )
    return scored.filter(col("similarity") >= MIN_SIMILARITY)


def _split_tokens(col_name: str) -> Column:
    return split(col_name, " ")
