"""Reports comparing predictions with reported salaries and with the current model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, nanvl, try_divide

from wagemill.functions.labels import first_matching_label, normalize_labels
from wagemill.models.scoring import Scorer
from wagemill.operators.cleaning import drop_incomplete
from wagemill.operators.lookup import Lookup
from wagemill.operators.ordering import with_running_total
from wagemill.operators.percentiles import percentile, summarize_histogram
from wagemill.operators.requests import well_formed_requests
from wagemill.schemas import DOUBLE, PREDICTION_LOG_SCHEMA, REQUEST_FIELDS, ROLE_COLUMNS
from wagemill.session import materialize, run_concurrently

# Peer groups and their grouping keys, from most to least specific.
_PEER_GROUPS = {
    "location": (*ROLE_COLUMNS, "company_location"),
    "title": ROLE_COLUMNS,
    "level": ("experience_level",),
}


def rescored_log(prediction_log: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore each logged request and return the old and new predictions and their difference."""
    logged = prediction_log.withColumn(
        "logged_salary", nanvl("predicted_salary", lit(None))
    )
    return scorer.score(logged).select(
        *REQUEST_FIELDS,
        "logged_salary",
        col("predicted_salary").alias("rescored_salary"),
        (col("predicted_salary") - col("logged_salary")).alias("salary_change"),
    )


def compare_predicted_to_actual(
    salaries: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Compare mean reported and predicted pay per role, including roles found in only one input."""
    reported = salaries.groupBy(*ROLE_COLUMNS).agg(
        count("*").alias("total_jobs"), avg("salary_in_usd").alias("average_salary")
    )
    predicted = (
        drop_incomplete(prediction_log, PREDICTION_LOG_SCHEMA.names)
        .groupBy(*ROLE_COLUMNS)
        .agg(
            count("*").alias("total_predictions"),
            avg("predicted_salary").alias("average_prediction"),
        )
    )
    return (
        reported.join(predicted, list(ROLE_COLUMNS), "full")
        .fillna(0, ["total_jobs", "total_predictions"])
        .withColumn(
            "prediction_ratio", try_divide("average_prediction", "average_salary")
        )
    )


def compute_market_ranks(
    requests: DataFrame, salaries: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the fraction of same-role salaries at or below each request's prediction.

    To avoid a many-to-many join, requests are unioned with peer salary counts and sorted by amount.
    Requests have a count of zero, so their running total is the number of preceding peers.
    """
    role_cols = [
        normalize_labels()["experience_level"].alias("experience_level"),
        "job_title",
    ]
    peer_counts = salaries.groupBy(
        *role_cols, col("salary_in_usd").cast(DOUBLE).alias("amount")
    ).count()
    scored_requests = scorer.scored_requests(requests).select(
        *role_cols,
        col("predicted_salary").alias("amount"),
        lit(0).alias("count"),
        "request_id",
    )
    # Peers have a null request_id, so they sort before requests with the same amount.
    combined = peer_counts.unionByName(scored_requests, allowMissingColumns=True)
    return (
        with_running_total(
            materialize(combined), ROLE_COLUMNS, ["amount", "request_id"], "count"
        )
        .filter(col("request_id").isNotNull())
        .select(
            "request_id",
            col("amount").alias("predicted_salary"),
            col("group_total").alias("peer_count"),
            col("running_total").alias("peers_at_or_below"),
            try_divide("running_total", "group_total").alias("market_rank"),
        )
    )


def compute_peer_medians(
    requests: DataFrame, salaries: DataFrame, least_peers: int = 10
) -> DataFrame:
    """Compute the median peer salary for each well-formed request.

    Uses the most specific group with at least ``least_peers`` salaries. The ``basis`` column
    identifies that group: ``location``, ``title``, ``level`` or, as a fallback, ``all``.
    """
    # Derive all groups from the finest-grained histogram so salaries are scanned once. The title
    # group uses it directly, since a rollup would shuffle most rows again before ranking.
    peers = salaries.withColumns(normalize_labels())
    histogram = materialize(
        peers.groupBy(*_PEER_GROUPS["location"], "salary_in_usd").count()
    )
    level_histogram = materialize(_roll_up_histogram(histogram, _PEER_GROUPS["level"]))
    histograms = {"location": histogram, "title": histogram, "level": level_histogram}
    steps = [
        partial(_group_medians, histograms[basis], basis, least_peers)
        for basis in _PEER_GROUPS
    ]
    *lookups, (total_peers, overall_median) = run_concurrently(
        salaries.sparkSession, *steps, partial(_overall_median, level_histogram)
    )

    enriched = well_formed_requests(requests).withColumns(normalize_labels())
    enriched = enriched.select("request_id", *_PEER_GROUPS["location"])
    for lookup, join_keys in zip(lookups, _PEER_GROUPS.values(), strict=True):
        enriched = lookup.attach_to(enriched, join_keys)

    def coalesce_metric(metric: str, fallback: object) -> Column:
        return coalesce(*(f"{basis}_{metric}" for basis in _PEER_GROUPS), lit(fallback))

    match_conditions = {
        basis: col(f"{basis}_peers").isNotNull() for basis in _PEER_GROUPS
    }
    return enriched.select(
        "request_id",
        coalesce(first_matching_label(match_conditions), lit("all")).alias("basis"),
        coalesce_metric("peers", total_peers).alias("peer_count"),
        coalesce_metric("median", overall_median).alias("median_salary"),
    )


def _group_medians(histogram: DataFrame, basis: str, least_peers: int) -> Lookup:
    medians = _histogram_medians(histogram, _PEER_GROUPS[basis]).filter(
        col("peers") >= least_peers
    )
    renames = {metric: f"{basis}_{metric}" for metric in ("peers", "median")}
    return Lookup.of(medians.withColumnsRenamed(renames))


def _overall_median(histogram: DataFrame) -> tuple[int, float | None]:
    global_histogram = _roll_up_histogram(histogram, []).withColumn(
        "everyone", lit(True)
    )
    overall = _histogram_medians(global_histogram, ["everyone"]).first()
    return (overall.peers, overall.median) if overall else (0, None)


def _roll_up_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    return histogram.groupBy(*keys, "salary_in_usd").agg(F.sum("count").alias("count"))


def _histogram_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize_histogram(
        histogram,
        keys,
        "salary_in_usd",
        F.sum("count").alias("peers"),
        percentile("salary_in_usd", 0.5).alias("median"),
        split_by=histogram.drop(*keys, "salary_in_usd", "count").columns,
    )
