"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code: every point is within the covering radius of one
anchor, its *home anchor*. A point within distance t of another is within radius + t of the other's
home anchor. Each point is therefore replicated to all anchors within radius + t as a *probe*, and
compared with that anchor's *residents*, the points that have it as their home anchor.

A code over all 64 bits would need thousands of replicas per fingerprint. Instead, each half uses
the perfect Hamming code of length 31, and the threshold is split between the halves: fingerprints
within 4 bits are within 2 on the first half or within 1 on the second. This gives a replication
factor of about 172 over 2^27 anchors, with no false negatives.
"""

import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from wagemill.llm.batches import expand_ranges
from wagemill.llm.components import reduce_to_star_edges
from wagemill.operators.lookup import Lookup
from wagemill.session import create_small_dataframe

RESIDENTS_PER_CELL = 2048

_CODE_BITS = 31
_COVERING_RADIUS = 1
_COMPARISON_BATCH_SIZE = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    residents_per_cell: int = RESIDENTS_PER_CELL,
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect near-duplicate fingerprints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    ``fingerprints`` must have distinct longs in its ``fingerprint`` column. Skewed anchors are
    salted: their residents are spread over several cells and their probes are replicated to each
    cell, so no task has to hold all residents of a skewed anchor.
    """
    halves_df = fingerprints.select("fingerprint", explode(lit([0, 1])).alias("half"))
    point = expr("shiftrightunsigned(fingerprint, 32 * half)").bitwiseAND(
        2**_CODE_BITS - 1
    )
    points_df = halves_df.withColumns(
        {
            "point": point + col("half") * 2**_CODE_BITS,
            "syndrome": _compute_syndrome(point),
        }
    )
    flip_masks_df = _build_anchor_flip_masks(fingerprints.sparkSession, max_distance)

    def assign_anchors(masks_df: DataFrame) -> DataFrame:
        anchor = col("point").bitwiseXOR(col("flips")).alias("anchor")
        return points_df.join(broadcast(masks_df), ["half", "syndrome"]).select(
            "fingerprint", anchor
        )

    residents_df = assign_anchors(
        flip_masks_df.filter(bit_count("flips") <= _COVERING_RADIUS)
    )
    probes_df = assign_anchors(flip_masks_df)
    skewed_anchors = Lookup.of(
        residents_df.groupBy("anchor")
        .agg(ceil(count("*") / residents_per_cell).alias("cells"))
        .filter("cells > 1")
    )
    num_cells = coalesce("cells", lit(1))

    def assign_cells(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        return (
            skewed_anchors.attach_to(df, ["anchor"])
            .withColumn("seat", salt)
            .select(
                (col("seat") * 2**32 + col("anchor")).alias("cell"),
                lit(is_probe).alias("is_visitor"),
                "fingerprint",
            )
        )

    return (
        assign_cells(residents_df, pmod(xxhash64("fingerprint"), num_cells), False)
        .unionByName(
            assign_cells(probes_df, explode(sequence(lit(0), num_cells - 1)), True)
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_visitor")
        .mapInArrow(partial(_compare_in_cells, max_distance), "high long, low long")
    )


def _compute_syndrome(point: Column) -> Column:
    """Return the XOR of the 1-based positions of the set bits, which is zero for anchors."""
    parities = []
    for parity_bit in range(_CODE_BITS.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> parity_bit & 1
        )
        parities.append(bit_count(point.bitwiseAND(parity_mask)) % 2 * 2**parity_bit)
    return reduce(operator.add, parities)


def _build_anchor_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that map a point to each anchor in range, keyed by half and syndrome.

    The table size depends only on the distance: 5,489 rows for a distance of 4.
    """
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    mask_rows = [
        (
            half,
            reduce(operator.xor, positions, 0),
            sum(1 << (pos - 1) for pos in positions),
        )
        for half, threshold in enumerate(thresholds)
        for num_flips in range(_COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips)
    ]
    return create_small_dataframe(
        spark, mask_rows, StructType.fromDDL("half int, syndrome int, flips long")
    )


def _compare_in_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare probes with residents in each cell. Rows must be sorted by cell, residents first."""
    resident_cells = residents = np.empty(0, np.int64)
    for batch in batches:
        cells, is_probe, fingerprints = map(np.asarray, batch.columns)
        carryover_mask = np.isin(resident_cells, cells[:1])
        resident_cells = np.concatenate(
            [resident_cells[carryover_mask], cells[~is_probe]]
        )
        residents = np.concatenate([residents[carryover_mask], fingerprints[~is_probe]])

        starts = np.searchsorted(resident_cells, cells)
        counts = (
            np.searchsorted(resident_cells, cells, side="right") - starts
        ) * is_probe
        block_ids = np.cumsum(counts) // _COMPARISON_BATCH_SIZE
        high = low = np.empty(0, np.int64)
        for block in np.split(
            np.arange(len(cells)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            probe_indices, resident_indices = expand_ranges(
                starts[block], counts[block]
            )
            left = fingerprints[block][probe_indices]
            right = residents[resident_indices]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_edge = (left > right) & (distances <= max_distance)
            high, low = reduce_to_star_edges(
                np.r_[high, left[is_edge]], np.r_[low, right[is_edge]]
            )
        if len(high):
            yield pa.record_batch({"high": high, "low": low})
