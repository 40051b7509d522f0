"""Cross-document substring deduplication using De Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words, so a text is
a walk through the graph. A node where walks merge, branch, start or end is a *junction*. A *unitig*
is a nonbranching path between two junctions, and any walk that enters one traverses it in full.
Duplicates are therefore resolved once per unitig rather than once per window: the source is the
occurrence in the document with the smallest id, and each later occurrence is verified against the
words at the source position.

Most windows occur in only one document. Equal windows have equal minimizers, so windows whose
minimizer is unique to one document are pruned from the graph without affecting the result.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline_outer,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from wagemill.llm.batches import (
    PhraseHasher,
    Words,
    iter_chunks,
    map_chunks,
    make_struct_array,
)
from wagemill.llm.documents import (
    join_document_results,
    document_key,
    sanitize_text,
    with_struct_fields,
)
from wagemill.llm.storage import Workspace, hint_shuffle_join, store
from wagemill.operators.lookup import get_broadcast_threshold

WINDOW_WORDS = 50

_DOCUMENT_KEY_SCHEMA = (
    "document struct<has_no_id: boolean, doc_id: long, content: long>"
)
_NO_EDGE = 0
_BYTES_PER_JUNCTION = 64
_WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` each window of words that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``. A span has a ``start``
    and ``length`` in words, and the ``source_doc_id`` and ``source_start`` of its first
    occurrence; spans may overlap. Windows are matched against the original input. Remaining words
    keep their trailing whitespace, and texts without duplicates, including nulls, are unchanged.

    Rows with the same id are not deduplicated against each other. Rows with a null id are neither
    deduplicated nor used as a source.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("document"), sanitize_text().alias("text")
    )
    with Workspace(docs.sparkSession, "de_bruijn") as work:
        passages = _find_candidate_passages(texts, window, work)
        unitigs = _build_unitigs(passages, window, work)
        spans = store(_find_duplicate_occurrences(unitigs, work), "repeated_spans")

    docs_with_spans = join_document_results(docs, spans, document_key())
    removed_spans = coalesce("removed_spans", array())
    udf_input = struct(
        make_valid_utf8("text").alias("text"), removed_spans.alias("spans")
    )
    dedup_result = map_chunks(
        udf_input, _remove_spans, "text string, n_words long, n_removed long"
    )
    return with_struct_fields(docs_with_spans, dedup_result).withColumn(
        "removed_spans", removed_spans
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, work: Workspace
) -> DataFrame:
    """Return the passages whose windows share their minimizers with another document."""
    runs = work.store(
        texts.mapInArrow(
            partial(_find_minimizer_runs, window),
            f"{_DOCUMENT_KEY_SCHEMA}, minimizer long, start int, windows int",
        ),
        "runs",
    )
    shared_minimizers = work.store(
        _find_keys_with_multiple_values(runs, "minimizer", col("document.doc_id")),
        "shared",
    )
    candidates = work.store(
        runs.join(hint_shuffle_join(shared_minimizers), "minimizer", "left_semi")
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "windows"))).alias("runs")),
        "candidates",
    )
    passages = texts.join(hint_shuffle_join(candidates), "document").mapInArrow(
        partial(_merge_runs_into_passages, window),
        f"{_DOCUMENT_KEY_SCHEMA}, start int, text string",
    )
    return work.store(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _build_unitigs(passages: DataFrame, window: int, work: Workspace) -> DataFrame:
    """Return one row per unitig occurrence, with its first edge, position and text digest."""
    visits = passages.select("passage", "text").mapInArrow(
        partial(_emit_node_visits, window),
        "passage long, step int, node long, edge_in long, edge_out long",
    )
    junctions = work.store(
        _find_keys_with_multiple_values(
            visits, "node", xxhash64("edge_in", "edge_out")
        ),
        "junctions",
    )
    # Broadcast the junctions if they fit in memory, to avoid shuffling the far larger visits table.
    if junctions.count() * _BYTES_PER_JUNCTION <= get_broadcast_threshold(
        passages.sparkSession
    ):
        junctions = broadcast(junctions)
    unitig_heads = (
        visits.filter(col("edge_out") != _NO_EDGE)
        .join(junctions.withColumn("is_junction", lit(True)), "node", "left")
        .filter(col("is_junction") | (col("step") == 0))
        .groupBy("passage")
        .agg(sort_array(collect_list(struct("step", "edge_out"))).alias("heads"))
    )

    def build_occurrence(head: Column, index: Column) -> Column:
        end = coalesce(get("heads", index + 1).step + (window - 1), size("words"))
        unitig_text = array_join(F.slice("words", head.step + 1, end - head.step), " ")
        return struct(
            head.edge_out.alias("unitig"),
            unhex(sha2(unitig_text, 256)).alias("digest"),
            (col("start") + head.step).alias("start"),
            (end - head.step).alias("length"),
        )

    walks = with_struct_fields(
        passages.join(unitig_heads, "passage"), {"words": split("text", " ")}
    )
    return work.store(
        walks.select("document", inline_outer(transform("heads", build_occurrence))),
        "unitigs",
    )


def _find_duplicate_occurrences(unitigs: DataFrame, work: Workspace) -> DataFrame:
    """Collect each document's unitigs whose text also occurs in a document with a smaller id.

    Edges are 64-bit hashes, which can collide in a large corpus, so occurrences count as
    duplicates only if their text digests also match.
    """
    doc_id = col("document.doc_id")
    position = struct(doc_id.alias("source_doc_id"), col("start").alias("source_start"))
    sources = work.store(
        unitigs.groupBy("unitig", "digest")
        .agg(F.min(position).alias("first"), F.max(doc_id).alias("last_doc_id"))
        .filter(col("first.source_doc_id") < col("last_doc_id"))
        .select("unitig", "digest", "first.*"),
        "sources",
    )
    span = struct("start", "length", "source_doc_id", "source_start")
    return (
        unitigs.join(hint_shuffle_join(sources), ["unitig", "digest"])
        .filter(col("source_doc_id") < doc_id)
        .groupBy("document")
        .agg(sort_array(collect_set(span)).alias("removed_spans"))
    )


def _find_keys_with_multiple_values(
    rows: DataFrame, key: str, value: Column
) -> DataFrame:
    flagged_keys = rows.groupBy(key).agg(
        (F.min(value) != F.max(value)).alias("differs")
    )
    return flagged_keys.filter("differs").select(key)


def _find_minimizer_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share a minimizer (a window's lowest n-gram hash)."""
    ngram_size = max(1, window * 2 // 5)
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        row_indices, starts = words.windows(window)
        if not len(starts):
            continue
        ngram_starts = np.arange(len(words.values) - ngram_size + 1)
        ngram_hashes = PhraseHasher(words)(
            ngram_starts, ngram_starts + ngram_size
        ).view(np.int64)
        minimizers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]
        run_starts = np.flatnonzero(
            np.r_[True, (np.diff(minimizers) != 0) | (np.diff(row_indices) != 0)]
        )
        yield pa.record_batch(
            {
                "document": chunk["document"].take(row_indices[run_starts]),
                "minimizer": minimizers[run_starts],
                "start": (
                    starts[run_starts] - words.bounds[row_indices[run_starts]]
                ).astype(np.int32),
                "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_runs_into_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent runs into passages and extract their text."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        runs = chunk["runs"].flatten()
        row_indices = np.repeat(
            np.arange(len(chunk)), chunk["runs"].value_lengths().to_numpy()
        )
        starts = runs.field("start").to_numpy() + words.bounds[row_indices]
        ends = starts + runs.field("windows").to_numpy()
        has_gap = starts[1:] != ends[:-1]
        is_first = np.r_[True, has_gap]
        is_last = np.r_[has_gap, True]
        passage_texts = words.phrases(starts[is_first], ends[is_last] + window - 1)
        yield pa.record_batch(
            {
                "document": chunk["document"].take(row_indices[is_first]),
                "start": runs.field("start").filter(is_first),
                "text": pa.array(passage_texts, pa.string()),
            }
        )


def _emit_node_visits(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node visit in each passage, with its incoming and outgoing edges."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hasher = PhraseHasher(words)
        row_indices, starts = words.windows(window - 1)
        has_out_edge = starts + window <= words.bounds[row_indices + 1]
        edges = np.full(len(starts), _NO_EDGE, np.uint64)
        edges[has_out_edge] = (
            hasher(starts[has_out_edge], starts[has_out_edge] + window) | 1
        )
        yield pa.record_batch(
            {
                "passage": chunk["passage"].take(row_indices),
                "step": (starts - words.bounds[row_indices]).astype(np.int32),
                "node": hasher(starts, starts + window - 1).view(np.int64),
                "edge_in": np.roll(edges, 1).view(np.int64),
                "edge_out": edges.view(np.int64),
            }
        )


def _remove_spans(chunk: pa.StructArray) -> pa.StructArray:
    texts = chunk.field("text").to_pylist()
    n_words = Words.of(chunk.field("text")).counts
    n_removed = np.zeros_like(n_words)
    for row, spans in enumerate(chunk.field("spans")):
        if len(spans):
            keep_mask = np.ones(n_words[row], bool)
            starts, lengths = (
                spans.values.field(name).to_numpy() for name in ("start", "length")
            )
            for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
                keep_mask[start:end] = False
            texts[row] = "".join(
                compress(_WORD_WITH_SPACE_PATTERN.findall(texts[row]), keep_mask.data)
            )
            n_removed[row] = len(keep_mask) - keep_mask.sum()
    return make_struct_array(
        text=pa.array(texts, pa.string()), n_words=n_words, n_removed=n_removed
    )
