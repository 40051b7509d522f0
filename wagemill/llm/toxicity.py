"""Toxicity scoring on deobfuscated text.

A single insult makes a text toxic regardless of its length, so the classifier is a noisy-OR: each
distinct word that starts with a learned stem has an independent probability of making the text
toxic. Stems are learned from the labels rather than a word list, so any labelled language works.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, greatest, lit, log, xxhash64

from wagemill.llm.batches import map_chunks
from wagemill.llm.deobfuscation import Deobfuscator
from wagemill.llm.documents import sanitize_text, with_struct_fields
from wagemill.llm.sampling import balanced_sample
from wagemill.llm.storage import Workspace

THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"[^\W\d_]{2,}")
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_MIN_LIKELIHOOD_RATIO_STATISTIC = 10.8
_PRIOR_EXPOSURE = 1.0
_EM_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: P(non-toxic) = exp(-rate), where rate sums the base and stem rates."""

    deobfuscator: Deobfuscator
    base_rate: float
    stem_rates: Mapping[str, float]

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in a chunk. Texts must be non-null."""
        prefixes = {stem[:_SHORTEST_STEM].rstrip() for stem in self.stem_rates}
        scores = []
        for text in texts.to_pylist():
            words = _extract_distinct_words(self.deobfuscator.restore_text(text))
            stem_counts = _count_stems(
                word for word in words if word[:_SHORTEST_STEM] in prefixes
            )
            rate = math.fsum(
                self.stem_rates.get(stem, 0) * count
                for stem, count in stem_counts.items()
            )
            scores.append(-math.expm1(-self.base_rate - rate))
        return pa.array(scores, pa.float64())


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, max_stems: int = 2000
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs`` and the classifier on at most ``max_examples`` of them.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null, a label other than 0 or 1, or no
    matching document are ignored, and a document with both labels counts once for each. The model
    has at most ``max_stems`` stems. Without toxic examples it scores every text 0.
    """
    deobfuscator = Deobfuscator.fit(docs)

    def count_chunk_stems(texts: pa.Array) -> pa.Array:
        deobfuscated = map(deobfuscator.restore_text, texts.to_pylist())
        counts = [
            list(_count_stems(_extract_distinct_words(text)).items())
            for text in deobfuscated
        ]
        return pa.array(counts, pa.map_(pa.string(), pa.int32()))

    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = balanced_sample(
        docs.select("doc_id", "text"),
        doc_labels.filter("label IN (0, 1)"),
        max_examples,
    )
    stems = map_chunks(col("text"), count_chunk_stems, "map<string, int>").alias(
        "stems"
    )
    with Workspace(docs.sparkSession, "toxicity_model") as work:
        examples = work.store(
            sample.select(xxhash64("rank", "label").alias("example"), "label", stems),
            "examples",
        )
        targets = examples.select("example", "label").toArrow().sort_by("example")
        is_toxic = targets["label"].to_numpy() == 1
        stem_counts = examples.select(
            "example", "label", explode("stems").alias("stem", "times")
        )
        toxic_stems = _select_toxic_stems(
            stem_counts, int(is_toxic.sum()), len(is_toxic), max_stems
        )
        features = stem_counts.join(broadcast(toxic_stems), "stem").toArrow()

    features = features.sort_by([("stem", "ascending"), ("example", "ascending")])
    vocabulary, stem_indices = np.unique(
        features["stem"].to_numpy(), return_inverse=True
    )
    example_indices = np.searchsorted(
        targets["example"].to_numpy(), features["example"].to_numpy()
    )
    base_rate, rates = _fit_noisy_or(
        example_indices, stem_indices, features["times"].to_numpy(), is_toxic
    )
    stem_rates = {
        stem: rate for stem, rate in zip(vocabulary, rates.tolist()) if rate > 1e-3
    }
    return ToxicityModel(deobfuscator, base_rate, stem_rates)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, based only on ``text``) and ``predicted`` (1 if score >= 0.5, else 0).

    Texts that are null or have no words get the model's base score, and long texts are not
    truncated. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing columns with these names are replaced.
    """
    scored = with_struct_fields(
        docs, {"score": map_chunks(sanitize_text(), model.score_texts, "double")}
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _extract_distinct_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(" ".join(set(text.split()))))


def _count_stems(words: Iterable[str]) -> Counter[str]:
    """Count the words that start with each stem. A trailing space marks a whole-word stem."""
    return Counter(
        f"{word} "[:length]
        for word in words
        for length in range(_SHORTEST_STEM, min(len(word) + 1, _LONGEST_STEM) + 1)
    )


def _select_toxic_stems(
    stem_counts: DataFrame, n_toxic: int, n_examples: int, max_stems: int
) -> DataFrame:
    """Select the stems most strongly associated with toxic examples by a likelihood-ratio test."""

    def entropy(toxic: Column, total: Column) -> Column:
        terms = [n * log(greatest(n, lit(1))) for n in (total, toxic, total - toxic)]
        return terms[0] - terms[1] - terms[2]

    toxic, total = col("toxic"), col("total")
    g_statistic = 2 * (
        entropy(lit(n_toxic), lit(n_examples))
        - entropy(toxic, total)
        - entropy(n_toxic - toxic, n_examples - total)
    )
    return (
        stem_counts.groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
        .filter(
            (toxic * n_examples > total * n_toxic)
            & (g_statistic > _MIN_LIKELIHOOD_RATIO_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "stem")
        .limit(max_stems)
        .select("stem")
    )


def _fit_noisy_or(
    example_indices: np.ndarray,
    stem_indices: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit the base rate and stem rates by expectation maximisation.

    Responsibility for a toxic example is split among its stems in proportion to their rates.
    """
    exposure = np.bincount(stem_indices, counts) + _PRIOR_EXPOSURE
    base_rate = 0.1
    rates = np.full(len(exposure), 0.1)
    for _ in range(_EM_ITERATIONS):
        total_rates = base_rate + np.bincount(
            example_indices, rates[stem_indices] * counts, len(is_toxic)
        )
        example_weights = is_toxic / -np.expm1(-np.maximum(total_rates, 1e-12))
        base_rate *= example_weights.sum() / (len(is_toxic) + _PRIOR_EXPOSURE)
        rates *= (
            np.bincount(stem_indices, example_weights[example_indices] * counts)
            / exposure
        )
    return float(base_rate), rates
