"""Data drift reports comparing prediction requests with encoder labels and training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from wagemill.functions.labels import normalize_labels
from wagemill.models.encoders import LabelEncoders
from wagemill.models.features import derive_features
from wagemill.operators.columns import alias_columns
from wagemill.operators.requests import well_formed_requests
from wagemill.schemas import ENCODED_FEATURES, TEXT
from wagemill.session import materialize

_DRIFT_FEATURES = (*ENCODED_FEATURES, "remote_category", "company_region")
# Additive smoothing keeps the logarithm finite when a category is missing from one dataset.
_SMOOTHING = 0.5


def find_unseen_labels(requests: DataFrame, encoder_table: DataFrame) -> DataFrame:
    """Return unseen labels (encoded as -1) in well-formed requests, treating null as a label."""
    combination_counts = materialize(
        well_formed_requests(requests)
        .groupBy(*alias_columns(normalize_labels()))
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    total_requests = combination_counts.agg(F.sum("requests")).scalar()
    metric_columns = ["requests", "first_seen", "last_seen"]
    return (
        combination_counts.unpivot(
            metric_columns, list(ENCODED_FEATURES), "feature", "label_text"
        )
        .groupBy("feature", "label_text")
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") / total_requests).alias("request_share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(encoder_table, ["feature", "label_text"], "left_anti")
    )


def compute_population_stability(
    salaries: DataFrame, requests: DataFrame, encoders: LabelEncoders
) -> DataFrame:
    """Compute the population stability index of requests vs. salaries per categorical feature.

    PSI is 0 for identical distributions; by convention, a value above 0.25 warrants retraining.
    Labels are encoded first, so a feature's cardinality is bounded by its number of codes.
    """
    counts_df = _category_counts(salaries, encoders, "salary_rows").unionByName(
        _category_counts(well_formed_requests(requests), encoders, "request_rows"),
        allowMissingColumns=True,
    )
    feature_window = Window.partitionBy("feature")

    def smoothed_share(count_column: str) -> Column:
        smoothed_count = col(count_column) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    count_aggs = [F.sum(name).alias(name) for name in ("salary_rows", "request_rows")]
    p = col("salary_share")
    q = col("request_share")
    return (
        counts_df.fillna(0, ["salary_rows", "request_rows"])
        .groupBy("feature", "category")
        .agg(*count_aggs)
        .withColumns(
            {
                "salary_share": smoothed_share("salary_rows"),
                "request_share": smoothed_share("request_rows"),
            }
        )
        .groupBy("feature")
        .agg(
            count("*").alias("categories"),
            *count_aggs,
            F.sum((q - p) * log(q / p)).alias("stability_index"),
        )
    )


def _category_counts(
    df: DataFrame, encoders: LabelEncoders, count_column: str
) -> DataFrame:
    combination_counts = df.groupBy(
        *ENCODED_FEATURES, "work_year", "remote_ratio"
    ).count()
    label_columns = {name: col(name) for name in ENCODED_FEATURES}
    return (
        encoders.encode(derive_features(combination_counts), label_columns)
        .select(
            col("count").alias(count_column),
            *(col(name).cast(TEXT) for name in _DRIFT_FEATURES),
        )
        .unpivot(count_column, list(_DRIFT_FEATURES), "feature", "category")
    )
