"""The exact highest dot products between two large tables of vectors, without scoring all pairs.

Candidates are grouped into shells of like length, and each shell into cones of like direction. No score in a cone
exceeds the two lengths times the cosine of the angle to its nearest edge (Ram and Gray, 2012; Teflioudi, Gemulla and
Mykytiuk, 2015). A seeker first tries the most promising cones, and then only those that can still beat its k-th best.
More candidates make more and narrower cones, so the share of the pairs that are scored falls as the tables grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    length,
    lit,
    shiftleft,
    size,
)

from shelfwise.functions.numeric import truncated_divide
from shelfwise.ml.linalg import to_numpy
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.tiles import compare_in_tiles
from shelfwise.operators.topk import top_per_group
from shelfwise.workspace import Scratch

CANDIDATES_PER_BLOCK = 5_000
# Bounds the sample and the table of bounds that tasks get, whatever the number of candidates.
MAX_CONES = 4096
_SAMPLES_PER_CONE = 32
_AXIS_ITERATIONS = 8
_FIRST_TRIES = 3
# Lengths within this ratio count as equal when shells are laid out.
_SHELL_RATIO = 1.02
# At most this many scores are held in a task's memory at a time.
_SCORES_PER_STEP = 2_000_000
# An angle near zero is known only to about this, so cones are widened by it.
_ANGLE_SLACK = 1e-6


class TopKResult(NamedTuple):
    """`best` has the two ids, `score` and `rank` from 1. `share_scored` is the share of all pairs that were scored."""

    best: DataFrame
    share_scored: float


def top_k_inner_product(
    seekers: DataFrame,
    candidates: DataFrame,
    k: int,
    per_block: int = CANDIDATES_PER_BLOCK,
) -> TopKResult:
    """For each seeker, the `k` candidates with the highest dot product; among equal scores, any.

    Both are stored tables of (id, factors), with finite vectors of one length. A zero vector scores 0 with all others.
    A cone has about `per_block` candidates, and one with over twice as many is cut into blocks.
    """
    seeker = seekers.columns[0]
    candidate = candidates.columns[0]
    n_candidates = candidates.count()
    with Scratch(seekers.sparkSession, "matches") as scratch:
        cones = _ConeIndex.of(
            candidates,
            n_candidates,
            min(math.ceil(n_candidates / per_block), MAX_CONES),
        )
        blocks = scratch.store(
            _assign_blocks(scratch.store(cones.place(candidates)), 2 * per_block)
        )
        bounds = _TierBounds.of(blocks, cones.axes)
        schema = f"{seeker} bigint, {candidate} bigint, score double"
        work = []

        def tried(
            askers: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]
        ) -> DataFrame:
            wishes = scratch.store(
                bounds.wishes(askers, choose).filter(size("wanted") > 0)
            )
            work.append(wishes.agg(F.sum("n_wanted")).first()[0] or 0)
            return compare_in_tiles(
                wishes,
                seeker,
                blocks,
                partial(_top_k_in_block, seeker, candidate, k),
                schema,
            )

        def ranked(found: DataFrame) -> DataFrame:
            return top_per_group(found, [seeker], [desc("score"), candidate], k)

        best = ranked(
            tried(seekers.withColumn("to_beat", lit(-math.inf)), bounds.most_promising)
        )
        if len(bounds.sizes) > _FIRST_TRIES:
            first = scratch.store(best)
            kth = first.filter(col("rank") == k).select(
                seeker, col("score").alias("to_beat")
            )
            later = tried(
                seekers.join(kth, seeker, "left").fillna(-math.inf, ["to_beat"]),
                bounds.still_hopeful,
            )
            best = ranked(first.drop("rank").union(later))
        return TopKResult(
            scratch.keep(best), sum(work) / max(seekers.count() * n_candidates, 1)
        )


class _TierBounds(NamedTuple):
    """One entry per tier: the first block of a cone, its next two, its next four and so on."""

    axes: np.ndarray
    widest: np.ndarray
    longest: np.ndarray
    shortest: np.ndarray
    first_blocks: np.ndarray
    last_blocks: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, axes: np.ndarray) -> _TierBounds:
        figures = (
            F.max("angle"),
            F.max("length"),
            F.min("length"),
            F.min("block"),
            F.max("block"),
            count("*"),
        )
        tiers = (
            blocks.groupBy("cone", "tier").agg(*figures).toArrow().sort_by("min(block)")
        )
        return cls(axes[to_numpy(tiers["cone"])], *map(to_numpy, tiers.columns[2:]))

    def most_promising(self, tastes: np.ndarray, to_beat: np.ndarray) -> np.ndarray:
        """For each seeker, flags for the longest tiers, and for those that would score best along their axis."""
        # Unlike a matrix product, this sum comes out the same in whichever batch a seeker arrives.
        promise = (
            sum(
                np.multiply.outer(taste, axis)
                for taste, axis in zip(tastes.T, self.axes.T)
            )
            * self.longest
        )
        n_tried = min(_FIRST_TRIES, len(self.sizes))
        chosen = np.zeros(promise.shape, bool)
        np.put_along_axis(
            chosen,
            np.argpartition(-promise, n_tried - 1, axis=1)[:, :n_tried],
            True,
            axis=1,
        )
        chosen[:, np.argsort(self.longest)[-n_tried:]] = True
        return chosen

    def still_hopeful(self, tastes: np.ndarray, to_beat: np.ndarray) -> np.ndarray:
        """For each seeker, flags for the other tiers in which a score can exceed `to_beat`."""
        lengths, directions = _norms_and_directions(tastes)
        angles = np.arccos(np.clip(directions @ self.axes.T, -1, 1))
        cosines = np.cos(np.maximum(angles - self.widest - _ANGLE_SLACK, 0))
        ceilings = (
            lengths[:, None]
            * cosines
            * np.where(cosines > 0, self.longest, self.shortest)
        )
        return (ceilings > to_beat[:, None]) & ~self.most_promising(tastes, to_beat)

    def wishes(
        self, askers: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Add the `wanted` blocks of the tiers that `choose` flags, and `n_wanted`, the candidates in them."""

        def wish(chosen: np.ndarray) -> pa.Array:
            n_blocks = self.last_blocks - self.first_blocks + 1
            tiers = np.nonzero(chosen)[1]
            ends = np.cumsum(n_blocks[tiers])
            numbers = np.repeat(
                self.last_blocks[tiers] + 1 - ends, n_blocks[tiers]
            ) + np.arange(n_blocks[tiers].sum())
            wanted = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(chosen @ n_blocks)).astype(np.int32), numbers
            )
            return pa.StructArray.from_arrays(
                [wanted, chosen @ self.sizes], ["wanted", "n_wanted"]
            )

        @arrow_udf("wanted array<bigint>, n_wanted bigint")
        def wished(factors: pa.Array, least: pa.Array) -> pa.Array:
            tastes = to_numpy(factors)
            to_beat = to_numpy(least)
            steps = _steps(len(tastes), len(self.sizes))
            return pa.concat_arrays(
                [wish(choose(tastes[rows], to_beat[rows])) for rows in steps]
            )

        askers = askers.filter(lit(len(self.sizes) > 0))
        return askers.withColumn("wish", wished("factors", "to_beat")).select(
            *askers.columns, "wish.*"
        )


def _steps(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(_SCORES_PER_STEP // n_columns, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the directions. A zero vector stays one, and so is at a right angle to every axis."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def _nearest_axis(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (directions[rows] @ axes.T).argmax(axis=1)
            for rows in _steps(len(directions), len(axes))
        ]
    )


class _ConeIndex(NamedTuple):
    """The lengths at which shells part, the `axes` of all cones, and the number of each shell's first cone."""

    borders: np.ndarray
    axes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, n_candidates: int, n_cones: int) -> _ConeIndex:
        """About `n_cones`, from a sample. They affect how much is scored, but not the result.

        From the longest vectors down, each shell holds twice as many as the one before, unless they are equally long.
        """
        share = min(n_cones * _SAMPLES_PER_CONE / max(n_candidates, 1), 1.0)
        drawn = candidates.sample(share, seed=0).union(candidates.limit(1))
        lengths, directions = _norms_and_directions(
            to_numpy(drawn.select("factors").toArrow()["factors"])
        )
        descending = -np.sort(-lengths[lengths > 0])
        per_cone = max(len(lengths) // max(n_cones, 1), 1)
        cuts = descending[
            per_cone
            * (2 ** np.arange(1, (len(descending) // per_cone).bit_length()) - 1)
        ]
        borders = np.unique(
            _SHELL_RATIO ** (np.rint(np.log(cuts) / math.log(_SHELL_RATIO)) - 0.5)
        )
        shells = np.where(lengths > 0, np.searchsorted(borders, lengths), -1)
        axes = [
            _spherical_kmeans(directions[shells == shell], per_cone)
            for shell in range(len(borders) + 1)
        ]
        return cls(borders, np.vstack(axes), np.cumsum([0, *map(len, axes)]))

    def place(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's `cone`, its `angle` to that cone's axis, and its `length`."""

        @arrow_udf("cone bigint, angle double, length double")
        def placed(factors: pa.Array) -> pa.Array:
            lengths, directions = _norms_and_directions(to_numpy(factors))
            shells = np.searchsorted(self.borders, lengths)
            cones = self.firsts[shells]
            for shell in np.unique(shells):
                own = self.axes[self.firsts[shell] : self.firsts[shell + 1]]
                cones[shells == shell] += _nearest_axis(
                    directions[shells == shell], own
                )
            angles = np.arccos(
                np.clip((directions * self.axes[cones]).sum(axis=1), -1, 1)
            )
            return pa.StructArray.from_arrays(
                [cones, angles, lengths], ["cone", "angle", "length"]
            )

        return candidates.withColumn("placed", placed("factors")).select(
            *candidates.columns, "placed.*"
        )


def _spherical_kmeans(directions: np.ndarray, per_axis: int) -> np.ndarray:
    """Unit vectors by k-means, one for about `per_axis` of the unit vectors given, and at least one."""
    if not len(directions):
        return np.eye(1, directions.shape[1])
    axes = np.random.default_rng(0).permutation(directions)[
        : max(round(len(directions) / per_axis), 1)
    ]
    for _ in range(_AXIS_ITERATIONS):
        sums = np.zeros_like(axes)
        np.add.at(sums, _nearest_axis(directions, axes), directions)
        weights, means = _norms_and_directions(sums)
        axes = np.where(weights[:, None] > 0, means, axes)
    return axes


def _assign_blocks(in_cones: DataFrame, per_block: int) -> DataFrame:
    """Add `block`, whose numbers run on within a cone from its longest vectors down, and `tier`."""
    by_length = in_cones.withColumn("shortness", -col("length"))
    ranked = scan(
        by_length, ["cone"], ["shortness", in_cones.columns[0]], place=row_number()
    )
    number = truncated_divide(col("place") - 1, per_block)
    numbered = {
        "block": shiftleft("cone", 32) + number,
        "tier": length(F.bin(number + 1)),
    }
    return ranked.withColumns(numbered).drop("shortness", "place")


def _top_k_in_block(
    seeker: str, candidate: str, k: int, seekers: pa.Table, block: pa.Table
) -> pa.Table:
    """Each seeker's `k` best candidates in one block, as far as they exceed its score `to_beat`."""
    tastes, to_beat, askers = (
        to_numpy(seekers[name]) for name in ("factors", "to_beat", seeker)
    )
    ids = to_numpy(block[candidate])
    vectors = to_numpy(block["factors"])
    n_best = min(k, len(block))
    found = []
    for rows in _steps(len(tastes), len(ids)):
        all_scores = tastes[rows] @ vectors.T
        best = np.argpartition(all_scores, -n_best, axis=1)[:, -n_best:]
        scores = np.take_along_axis(all_scores, best, axis=1)
        better = np.nonzero(scores > to_beat[rows, None])
        found.append(
            pa.table(
                {
                    seeker: askers[rows][better[0]],
                    candidate: ids[best[better]],
                    "score": scores[better],
                }
            )
        )
    return pa.concat_tables(found)
