"""Deterministic, size-bounded sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from wagemill.llm.documents import sanitize_text
from wagemill.operators.lookup import Lookup


def is_holdout() -> Column:
    """Flag about 20% of ids, by CRC-32, for model evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def balanced_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning ``label``, full ``text`` and sampling ``rank``.

    ``labels`` must have ``doc_id`` and ``label``; whichever of these also exist in ``docs`` are the
    join keys. Label rows are deduplicated, and those with nulls are dropped. Each label gets a
    roughly equal share of the sample, or all of its rows if it has fewer. Sampling is hash-based,
    so the result does not depend on partitioning.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    labels_with_counts = Lookup.of(labels.groupBy("label").count()).attach_to(
        labels, ["label"]
    )
    # Estimate each row's rank within its label from its hash. Only low ranks reach the sort.
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * col("count")
    sampled_keys = (
        labels_with_counts.select("doc_id", "label", rank.alias("rank"))
        .filter(col("rank") <= 2 * max_examples)
        .orderBy("rank", "doc_id", "label")
        .limit(max_examples)
    )
    return (
        docs.join(
            broadcast(sampled_keys),
            [name for name in labels.columns if name in docs.columns],
        )
        .groupBy("doc_id", "label", "rank")
        .agg(F.max(sanitize_text()).alias("text"))
        .drop("doc_id")
    )
