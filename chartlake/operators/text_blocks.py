"""Vectorized similarity search over the texts within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from chartlake.functions.similarity import EncodedStrings

# Prevents floating-point error from tightening a bound.
TOLERANCE = 1e-9

# Blocks up to this size are batched together and searched exhaustively.
SMALL_BLOCK_SIZE = 64

_SKETCH_BATCH_SIZE = 1 << 17

# Parallel arrays of probe indices, matching text indices and longest common subsequence (LCS) lengths.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class TextBlocks:
    """``texts`` grouped into contiguous blocks of the given ``sizes``, each with its own similarity threshold."""

    def __init__(self, texts: Sequence[str], sizes: np.ndarray, thresholds: np.ndarray):
        self.spellings = EncodedStrings(texts)
        self.block_ends = np.repeat(np.cumsum(sizes), sizes)
        self.block_starts = self.block_ends - np.repeat(sizes, sizes)
        self.in_small_block = np.repeat(sizes <= SMALL_BLOCK_SIZE, sizes)
        # Edit budget per text: two texts match if their indel distance is at most the sum of their budgets.
        self._spare = (
            1 - np.repeat(thresholds, sizes)
        ) * self.spellings.sizes + TOLERANCE

    def compare(
        self, probes: np.ndarray, candidates: np.ndarray, mask: np.ndarray | bool = True
    ) -> Matches:
        """Return the matches between each probe and its row of ``candidates``, where ``mask`` is true."""
        sketches = self.spellings.sketches
        sizes = self.spellings.sizes
        min_edits = np.bitwise_count(sketches[probes, None] ^ sketches[candidates])
        rows, columns = np.nonzero(
            (min_edits <= self._spare[probes, None] + self._spare[candidates]) & mask
        )
        probes = probes[rows]
        candidates = candidates[rows, columns]
        lcs_lengths = self.spellings.common(probes, candidates)
        is_match = (
            sizes[probes] + sizes[candidates] - 2 * lcs_lengths
            <= self._spare[probes] + self._spare[candidates]
        )
        return probes[is_match], candidates[is_match], lcs_lengths[is_match]

    def search(
        self,
        probes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        stop_on_match: bool = False,
    ) -> Iterator[Matches]:
        """Yield each probe's matches in its ``[start, end)`` range; ``stop_on_match`` drops a probe once it matches."""
        step = 1
        while (active := starts < ends).any():
            probes = probes[active]
            starts = starts[active]
            ends = ends[active]
            step = min(
                2 * step, _SKETCH_BATCH_SIZE // len(probes) + 1, (ends - starts).max()
            )
            candidates = starts[:, None] + np.arange(step)
            matches = self.compare(
                probes,
                np.minimum(candidates, len(self._spare) - 1),
                candidates < ends[:, None],
            )
            if len(matches[0]):
                yield matches
            starts = (
                np.where(np.isin(probes, matches[0]), ends, starts + step)
                if stop_on_match
                else starts + step
            )

    def pairs(self, among: np.ndarray) -> Iterator[Matches]:
        """Yield matches between each text selected by the mask ``among`` and the later texts in its block."""
        probes = np.flatnonzero(among)
        return self.search(probes, probes + 1, self.block_ends[probes])

    def spanning_pairs(self) -> Iterator[Matches]:
        """Yield enough matches to preserve connected components, using flood fill to span large blocks."""
        yield from self.pairs(self.in_small_block)
        for start in np.unique(self.block_starts[~self.in_small_block]):
            unvisited = np.arange(start, self.block_ends[start])
            frontier = []
            while len(unvisited):
                if not frontier:
                    frontier = [unvisited[0]]
                    unvisited = unvisited[1:]
                matches = self.compare(np.array([frontier.pop()]), unvisited[None])
                if len(matches[1]):
                    yield matches
                    frontier.extend(matches[1])
                    unvisited = np.delete(
                        unvisited, np.searchsorted(unvisited, matches[1])
                    )
