"""Query entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.models.encoders import LabelEncoders
from wagemill.models.scoring import Scorer
from wagemill.operators.summary import summarize_pay
from wagemill.reports import (
    drift,
    estimates,
    pay,
    predictions,
    quality,
    spread,
    titles,
    topic,
)
from wagemill.schemas import PREDICTION_LOG_SCHEMA, SALARY
from wagemill.sources.data_folder import DataFolder


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay, remote work and job counts by experience level and job title."""
    return summarize_pay(
        DataFolder(spark, data_dir).complete_salaries(), arrival="row_id"
    )


def summary_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay by role and employment type, using normalized labels."""
    return pay.summarize_by_employment(DataFolder(spark, data_dir).complete_salaries())


def summary_by_clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay by job title, ignoring differences in case and whitespace."""
    return pay.summarize_by_clean_title(DataFolder(spark, data_dir).complete_salaries())


def pay_by_region_and_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay and job share for onsite, hybrid and remote work by year and company region."""
    return pay.summarize_by_region_and_remote(
        DataFolder(spark, data_dir).complete_salaries()
    )


def pay_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay by ISO alpha-3 country of residence, for domestic and foreign employers."""
    data = DataFolder(spark, data_dir)
    return pay.summarize_by_residence_country(
        data.complete_salaries(), data.read("country_codes")
    )


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay by year, level, company size and location, with all subtotals."""
    return pay.cube(DataFolder(spark, data_dir).complete_salaries())


def pay_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in average pay for each role."""
    return pay.compute_yearly_growth(DataFolder(spark, data_dir).complete_salaries())


def top_paying_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paying job titles for each year and company location."""
    return pay.rank_titles_by_pay(DataFolder(spark, data_dir).complete_salaries())


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote and onsite pay per company location, matching jobs on year and role."""
    return pay.compute_remote_pay_gap(DataFolder(spark, data_dir).complete_salaries())


def pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay percentiles for each experience level and job title."""
    return spread.compute_salary_bands(DataFolder(spark, data_dir).complete_salaries())


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers within each experience level and job title."""
    return spread.find_outliers(DataFolder(spark, data_dir).complete_salaries())


def currency_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries whose implied USD exchange rate is an outlier for their currency and year."""
    return spread.find_exchange_rate_outliers(
        DataFolder(spark, data_dir).read("job_salaries")
    )


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing fields cause the daily cleaning to drop salary and prediction rows."""
    data = DataFolder(spark, data_dir)
    salary_counts = quality.count_missing_values(
        data.read("job_salaries"), "job_salaries", SALARY
    )
    log_counts = quality.count_missing_values(
        data.read("new_predictions"), "new_predictions", PREDICTION_LOG_SCHEMA
    )
    return salary_counts.unionByName(log_counts)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-null values in the salary table that are outside the allowed codes and ranges."""
    data = DataFolder(spark, data_dir)
    return quality.find_domain_violations(
        data.read("job_salaries"), data.read("country_codes")
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate salary records."""
    return quality.find_duplicates(DataFolder(spark, data_dir).read("job_salaries"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of topic offsets that were never delivered."""
    return topic.find_offset_gaps(DataFolder(spark, data_dir).read("salary_messages"))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys in salary messages by day to detect new or misspelled keys."""
    return topic.count_keys_by_day(DataFolder(spark, data_dir).read("salary_messages"))


def rescore_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the prediction log with the current model and report the differences."""
    prediction_log = DataFolder(spark, data_dir).read("new_predictions")
    return predictions.rescored_log(prediction_log, Scorer.load(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged predictions with reported pay for each experience level and job title."""
    data = DataFolder(spark, data_dir)
    prediction_log = data.read("new_predictions")
    return predictions.compare_predicted_to_actual(
        data.complete_salaries(), prediction_log
    )


def prediction_market_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction's percentile rank among reported salaries for its level and title."""
    data = DataFolder(spark, data_dir)
    return predictions.compute_market_ranks(
        data.read("prediction_requests"),
        data.complete_salaries(),
        Scorer.load(spark, data_dir),
    )


def request_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median pay of each request's most specific peer group with enough salaries."""
    data = DataFolder(spark, data_dir)
    return predictions.compute_peer_medians(
        data.read("prediction_requests"), data.complete_salaries()
    )


def match_request_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested job title to the most similar title with enough reported salaries."""
    data = DataFolder(spark, data_dir)
    return titles.match_titles(
        data.read("prediction_requests"), data.complete_salaries()
    )


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request labels that are missing from the saved encoders."""
    data = DataFolder(spark, data_dir)
    return drift.find_unseen_labels(
        data.read("prediction_requests"), data.read("label_encoders")
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the requests and the reported salaries."""
    data = DataFolder(spark, data_dir)
    return drift.compute_population_stability(
        data.complete_salaries(),
        data.read("prediction_requests"),
        LabelEncoders(data.read("label_encoders")),
    )


def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay percentiles for each year, worldwide and by company location."""
    return estimates.estimate_pay_percentiles(
        DataFolder(spark, data_dir).complete_salaries()
    )


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title and record counts, per year and overall."""
    return estimates.estimate_distinct_counts(
        DataFolder(spark, data_dir).complete_salaries()
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which job titles appear in at least 1% of requests."""
    return estimates.estimate_frequent_titles(
        DataFolder(spark, data_dir).read("prediction_requests")
    )
