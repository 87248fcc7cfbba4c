"""Per-task processing of a single :class:`~tastekin.operators.overlap.Overlap` tile.

A tile is processed in strips (batches of a few subjects). A strip's pairs are held only in small
numpy arrays and are reduced before the next strip starts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tastekin.functions.ratings import DECIMALS

PRODUCTS_PER_STRIP = 2**16

Selection = np.ndarray | slice
SELECT_ALL = slice(None)


def round_scores(values: np.ndarray) -> np.ndarray:
    """Round like :func:`~tastekin.functions.ratings.round_score`. Adding 0 normalizes -0 to 0."""
    return (
        np.trunc(values * 10**DECIMALS + np.copysign(0.5, values)) / 10**DECIMALS + 0.0
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative integers.

    Uses a plain sort when each key and its index can be packed into 63 bits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)


def rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each score within its group, highest first.

    ``groups`` must be sorted in ascending order. Ties are broken by input order.
    """
    int_scores = np.rint(scores * 10**DECIMALS).astype(np.int64)
    gap_to_max = int_scores.max(initial=0) - int_scores
    sizes = np.bincount(groups)
    ranks = np.empty(len(groups), np.int64)
    order = stable_argsort(groups * (gap_to_max.max(initial=0) + 1) + gap_to_max)
    ranks[order] = np.arange(1, len(groups) + 1) - np.repeat(
        sizes.cumsum() - sizes, sizes
    )
    return ranks


def top_indexes_per_group(
    groups: np.ndarray, scores: np.ndarray, n: int, eligible: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and ranks of the top ``n`` eligible scores in each group."""
    indexes = np.arange(len(groups)) if eligible is None else np.flatnonzero(eligible)
    ranks = rank_within_groups(groups[indexes], scores[indexes])
    top_idx = np.flatnonzero(ranks <= n)
    return indexes[top_idx], ranks[top_idx]


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Flatten a tile's list columns, and collect each link's id and list length on both sides.

    Values are copied out of each batch so it can be freed and the tile is never in memory twice.
    """
    chunks = defaultdict(list)
    for batch in batches:
        list_columns = (
            name for name in batch.column_names if name.startswith(("left_", "right_"))
        )
        columns = {name: batch[name].flatten() for name in list_columns} | {
            "link": batch["link"],
            "n_subjects": batch["left_subject"].value_lengths(),
            "length": batch["right_partner"].value_lengths(),
        }
        for name, values in columns.items():
            chunks[name].append(values.to_numpy(zero_copy_only=False).copy())
    return {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}


class Tile:
    """The subject and partner entries of one tile, unpacked into flat arrays."""

    def __init__(self, batches: Iterable[pa.RecordBatch], pair_rule: np.ufunc | None):
        flat = _unpack_batches(batches)

        def select_side(prefix: str) -> dict[str, np.ndarray]:
            return {
                name[len(prefix) :]: flat[name]
                for name in flat
                if name.startswith(prefix)
            }

        self._pair_rule = pair_rule
        self.left = select_side("left_")
        self.right = select_side("right_")
        # By default, pandas sizes the hash table by the entry count, not the distinct id count.
        self.row, _ = pd.factorize(self.left["subject"], size_hint=1)
        partners = pd.Index(pa.array(self.right["partner"]).unique().sort().to_numpy())
        self.column = partners.get_indexer(self.right["partner"])
        self.column_bits = len(partners).bit_length()
        lengths = flat["length"].astype(np.int64)
        n_subjects = flat["n_subjects"]
        self.left["link"] = np.repeat(flat["link"], n_subjects)
        self._length = np.repeat(lengths, n_subjects)
        self._start = np.repeat(lengths.cumsum() - lengths, n_subjects)

    def strips(self) -> Iterator["Strip"]:
        """Yield strips of consecutive subjects with about ``PRODUCTS_PER_STRIP`` products each."""
        entries = stable_argsort(self.row)
        row_starts = np.flatnonzero(np.diff(self.row[entries], prepend=-1))
        load_offsets = (self._length[entries].cumsum() - self._length[entries])[
            row_starts
        ]
        bounds = row_starts[
            np.flatnonzero(np.diff(load_offsets // PRODUCTS_PER_STRIP, prepend=-1))
        ]
        for start, stop in pairwise([*bounds, len(entries)]):
            yield Strip(self, entries[start:stop])

    def meet(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join entries to partners on link, returning indexes into ``entries`` and ``right``."""
        lengths = self._length[entries]
        entry_idx = np.repeat(np.arange(len(entries)), lengths)
        offsets = self._start[entries] - (lengths.cumsum() - lengths)
        right_idx = np.arange(len(entry_idx)) + offsets[entry_idx]
        if self._pair_rule is None:
            return entry_idx, right_idx
        mask = self._pair_rule(
            self.left["subject"][entries][entry_idx], self.right["partner"][right_idx]
        )
        return entry_idx[mask], right_idx[mask]


class Strip:
    """A batch of subjects, each paired with every partner it shares a link with.

    Arrays have one element per pair, sorted by ``row`` (the 0-based subject index) and then by
    partner id.
    """

    def __init__(self, tile: Tile, entries: np.ndarray):
        self.tile = tile
        self._first_row = tile.row[entries[0]]
        if "asked" in tile.left:
            is_query = tile.left["asked"][entries]
            self.questions = entries[is_query]
            entries = entries[~is_query]
        self._entries = entries
        self._which, self._right = tile.meet(entries)
        keys = self.pair_keys(entries, self._which, self._right)
        self._order = stable_argsort(keys)
        keys = keys[self._order]
        is_pair_start = np.diff(keys, prepend=-1) != 0
        self._pair = is_pair_start.cumsum() - 1
        self._first = np.flatnonzero(is_pair_start)
        self.keys = keys[self._first]
        self.row = self.keys >> tile.column_bits

    def pair_keys(
        self, entries: np.ndarray, entry_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Encode each :meth:`Tile.meet` match as an integer that sorts by subject, then partner."""
        rows = self.tile.row[entries] - self._first_row
        return (rows << self.tile.column_bits)[entry_idx] | self.tile.column[right_idx]

    def of_subject(self, name: str, pairs: Selection = SELECT_ALL) -> np.ndarray:
        """Return a subject column for the selected pairs. It must be constant per subject."""
        return self.tile.left[name][self._entries][
            self._which[self._order[self._first[pairs]]]
        ]

    def of_partner(self, name: str, pairs: Selection = SELECT_ALL) -> np.ndarray:
        """Return a partner column for the selected pairs. It must be constant per partner."""
        return self.tile.right[name][self._right[self._order[self._first[pairs]]]]

    def ids(self, pairs: Selection = SELECT_ALL) -> tuple[np.ndarray, np.ndarray]:
        """Return the subject and partner ids of the selected pairs."""
        return self.of_subject("subject", pairs), self.of_partner("partner", pairs)

    @cached_property
    def n_common(self) -> np.ndarray:
        return np.diff(self._first, append=len(self._pair))

    def total(self, combine=np.multiply) -> np.ndarray:
        """Sum ``combine(subject_weight, partner_weight)`` over each pair's common links."""
        subject_weights = self.tile.left["weight"][self._entries][self._which]
        terms = combine(subject_weights, self.tile.right["weight"][self._right])
        return np.bincount(self._pair, terms[self._order]).astype(float, copy=False)


class QueryMatches:
    """The partners that match each link queried by a strip's subjects.

    Arrays have one element per query and partner, sorted by ``question`` (the 0-based query
    index) and then by partner id.
    """

    def __init__(self, strip: Strip):
        self.tile = strip.tile
        self._questions = strip.questions
        self.question, right_idx = self.tile.meet(self._questions)
        sort_keys = self.question << self.tile.column_bits | self.tile.column[right_idx]
        self._right = right_idx[stable_argsort(sort_keys)]
        keys = strip.pair_keys(self._questions, self.question, self._right)
        positions = np.searchsorted(strip.keys, keys)
        self._pair = np.where(
            np.append(strip.keys, -1)[positions] == keys, positions, -1
        )

    def asked(self, queries: Selection = SELECT_ALL) -> tuple[np.ndarray, np.ndarray]:
        """Return the subject and link ids of the selected queries."""
        entries = self._questions[queries]
        return self.tile.left["subject"][entries], self.tile.left["link"][entries]

    def of_subject(self, name: str) -> np.ndarray:
        """Return a column of the query entry for each match."""
        return self.tile.left[name][self._questions][self.question]

    def of_partner(self, name: str, matches: Selection = SELECT_ALL) -> np.ndarray:
        """Return a column of the partner's entry for the queried link, per selected match."""
        return self.tile.right[name][self._right[matches]]

    def of_pair(self, values: np.ndarray) -> np.ndarray:
        """Map the strip's per-pair values to matches; 0 where subject and partner share no link."""
        return np.append(values, 0)[self._pair]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per query."""
        return np.bincount(self.question, values, len(self._questions)).astype(
            float, copy=False
        )
