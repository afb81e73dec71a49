"""Tiled set-similarity join that shuffles each set once per block instead of once per pair."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, lit

from adlantern.operators.joins import lookup_join

# Approximate sizes: shingles per block, maximum sets per block, and probe data per tile (in blocks).
BLOCK_SHINGLES = 1 << 16
BLOCK_SETS = 256
VISITING_BLOCKS = 8

_SHINGLE_BATCH_SIZE = 4096


def blocks_needed(size: str) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold sets of the given sizes."""
    return ceil(
        F.sum(greatest(size, lit(BLOCK_SHINGLES // BLOCK_SETS))) / BLOCK_SHINGLES
    )


def links_in_tiles(
    visits: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link each probe node to every other component with a set meeting the Jaccard threshold in a probed block.

    `sets` has each `node`'s `component`, `block` and `shingles`. `visits` holds the materialized probes, with
    `node`, `size` and `block`. A pair is considered only from its larger set, with ties going to the greater
    node ID, so it is never emitted twice. Heavily probed blocks are replicated across tiles to handle skew.
    """
    tile_counts = visits.groupBy("block").agg(
        ceil(blocks_needed("size") / VISITING_BLOCKS).alias("n_tiles")
    )
    salted = lookup_join(visits, tile_counts, "block", "inner").selectExpr(
        "block",
        "pmod(xxhash64(node, block), n_tiles) AS tile",
        "node",
        "true AS visiting",
    )
    probe_side = lookup_join(
        salted, sets.select("node", "component", "shingles"), "node", "inner"
    )
    build_side = lookup_join(sets, tile_counts, "block", "inner").selectExpr(
        *("block", "node", "component", "shingles"),
        "explode(sequence(0, n_tiles - 1)) AS tile",
        "false AS visiting",
    )
    tiled = probe_side.unionByName(build_side).groupBy("block", "tile")
    return tiled.applyInArrow(
        lambda tile: _find_similar_pairs(tile, threshold), "source long, target long"
    )


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, components, is_probe, sets = (
        tile[name].to_numpy() for name in ("node", "component", "visiting", "shingles")
    )
    sizes = np.array(list(map(len, sets)))
    build_rows = np.flatnonzero(~is_probe)
    ranks = np.argsort(np.lexsort((nodes, sizes)))
    block = _BitsetBlock(sets[build_rows])
    sources = []
    targets = []
    for probe in np.flatnonzero(is_probe):
        overlaps = block.overlaps(sets[probe])
        unions = sizes[probe] + sizes[build_rows] - overlaps
        similar = build_rows[
            threshold.denominator * overlaps >= threshold.numerator * unions
        ]
        similar = similar[
            (ranks[similar] < ranks[probe]) & (components[similar] != components[probe])
        ]
        representatives = dict(
            zip(components[similar].tolist(), nodes[similar].tolist())
        ).values()
        sources += [nodes[probe]] * len(representatives)
        targets += representatives
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


class _BitsetBlock:
    """A bitmap index with one row per distinct shingle and one bit per set in each row."""

    def __init__(self, sets: np.ndarray):
        self._shingles = np.sort(pa.array(np.concatenate(sets)).unique())
        self._n_sets = len(sets)
        self._holders = np.zeros((len(self._shingles), (len(sets) + 7) // 8), np.uint8)
        for index, shingles in enumerate(sets):
            self._holders[np.searchsorted(self._shingles, shingles), index // 8] |= (
                0x80 >> index % 8
            )

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `shingles`, which must be distinct."""
        rows = np.searchsorted(self._shingles, shingles)
        rows = rows[self._shingles.take(rows, mode="clip") == shingles]
        counts = np.zeros(self._n_sets, int)
        for offset in range(0, len(rows), _SHINGLE_BATCH_SIZE):
            bitmaps = self._holders[rows[offset : offset + _SHINGLE_BATCH_SIZE]]
            counts += np.unpackbits(bitmaps, axis=1, count=self._n_sets).sum(
                axis=0, dtype=np.uint16
            )
        return counts
