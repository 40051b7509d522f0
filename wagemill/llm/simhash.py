"""Near-duplicate detection with SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wagemill.llm.anchors import find_near_duplicate_edges
from wagemill.llm.batches import Words, map_chunks
from wagemill.llm.components import connected_components
from wagemill.llm.documents import document_key, sanitize_text
from wagemill.llm.storage import Workspace, hint_shuffle_join, store
from wagemill.operators.columns import unique_column_name

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute SimHash as a long, setting each bit that is set in over half the shingle hashes.

    Shingles are space-joined words, ASCII-lowercased and hashed with XXH64; duplicates are counted.
    A text shorter than one shingle forms a single shingle, and a text without words hashes to 0.
    """
    return map_chunks(
        sanitize_text(text), partial(_fingerprints, shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Rows with null ids are grouped like any other; a group
    with only null ids has a null ``component_id``. Sharing an id does not connect rows. Null and
    blank texts have fingerprint 0, duplicate rows are preserved, and empty input returns an empty
    result.
    """
    return _assign_group_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by the lowest text hash. Among rows with the same id and text, an arbitrary one
    is kept. All input columns are preserved, regardless of their names.
    """
    key_col = unique_column_name(docs, "document")
    groups = _assign_group_representatives(docs, shingle_words, max_distance)
    representatives = (
        groups.filter("document = leader")
        .select(col("leader").alias(key_col))
        .distinct()
    )
    # Match the key types exactly so deduplication and the join share one shuffle of the texts.
    return (
        docs.withColumn(
            key_col, document_key().cast(representatives.schema[key_col].dataType)
        )
        .dropDuplicates([key_col])
        .join(hint_shuffle_join(representatives), key_col)
        .drop(key_col)
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map each ``document`` to its group representative (``leader``).

    Fingerprints are deduplicated before the similarity search.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingles need a word, and the distance must not be negative")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with Workspace(docs.sparkSession, "simhash") as workspace:
        doc_fingerprints = workspace.store(
            docs.select(document_key().alias("document"), fingerprint), "rows"
        )
        unique_fingerprints = workspace.store(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first")
            ),
            "fingerprints",
        )
        components = connected_components(
            find_near_duplicate_edges(unique_fingerprints, max_distance), workspace
        )
        members = workspace.store(
            unique_fingerprints.join(
                components, col("fingerprint") == col("node"), "left"
            ).select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            ),
            "members",
        )
        representatives = workspace.store(
            members.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
        )
        assignments = members.join(representatives, "root").select(
            "fingerprint", "leader"
        )
        return store(
            doc_fingerprints.join(assignments, "fingerprint"), "near_duplicate_groups"
        )


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    row_indices, starts, ends = words.shingles(shingle_words)
    digests = map(xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64, len(row_indices))

    nonempty_rows, offsets, shingle_counts = np.unique(
        row_indices, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty_rows[2 * bit_counts > shingle_counts]] |= np.uint64(
            1 << bit
        )
    return pa.array(fingerprints.view(np.int64))
