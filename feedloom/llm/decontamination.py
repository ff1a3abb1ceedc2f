"""Detect exact and approximate matches of benchmark passages in documents using the q-gram lemma.

An edit changes at most q of a passage's q-grams, so a substring within k edits of a passage of
m characters shares at least m - q + 1 - k q of them, all on k + 1 adjacent diagonals. Hits are first
counted per item and diagonal band. In bands with enough hits, every passage around a hit is checked
against the same bound for half-size q-grams, and aligned if it passes. The filters have no false negatives.

Texts are normalised before comparison: they are lowercased, and every run of characters other than
letters, marks and digits is collapsed to a single space.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.tasks import WorkerSingleton, map_texts, materialise, select_texts
from feedloom.llm.words import to_code_points
from feedloom.operators.skew import with_preceding_aggregate

# The benchmark is sent to the tasks in blocks of about this many characters, with one document scan per block.
BLOCK_CHARS = 2_000_000
_CHUNK_BYTES = 512 << 10
_HITS_AT_ONCE = 1 << 21
_TILES_PER_BATCH = 1 << 10
_REGIONS_PER_BATCH = 1 << 14
# Hits on the same diagonal are grouped into tiles of this many item characters and processed together.
_TILE_SIZE = 16
_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, passage int, n_passages int, edits int, start bigint, end bigint"
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchConfig:
    """Contamination thresholds: a benchmark passage must match within `error_rate` edits per character.

    A passage starts at any offset of an item and has at least `passage_chars` characters; a shorter item is
    a single passage. Items under `min_chars` are skipped because they occur in clean texts by chance.
    """

    passage_chars: int = 50
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if (
            self.min_hits(
                np.arange(self.min_chars, 2 * self.passage_chars), self.q
            ).min()
            < 1
        ):
            raise ValueError(
                "q is too large for this error rate: a match could share no q-gram"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def min_hits(self, lengths: np.ndarray, q: int) -> np.ndarray:
        return lengths - q + 1 - q * self.budget(lengths)

    def deciding_lengths(self) -> np.ndarray:
        """Return the passage lengths to search for: the shortest per edit budget, below twice `passage_chars`.

        A longer match can be split into two passages, at least one of which is within its own budget.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        return lengths[arrays.run_start_mask(self.budget(lengths))]


def find_passage_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the verified matches as (doc_id, item_id, passage, n_passages, edits, start, end).

    Passages are numbered by their offset in the normalised item. There is one row per document and
    passage that matches at one of the `deciding_lengths`: the match with the fewest edits, or the earliest
    on a tie. Start and end are code point offsets in the document, accurate to within the edit distance.
    Null or blank texts never match, null item ids are preserved, and duplicate documents match separately.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct().withColumn("all", F.lit(0))
    with_offsets = with_preceding_aggregate(
        items, ["all"], ["item_id", "text"], "sum", F.length("text"), "before"
    )
    blocks = materialise(
        with_offsets.select(
            "item_id", "text", F.expr(f"before div {block_chars}").alias("block")
        )
    )

    def search_block(block_id: int) -> DataFrame:
        block = blocks.filter(F.col("block") == block_id).toArrow()
        index = WorkerSingleton(
            spark,
            _QGramIndex,
            block["item_id"].to_pylist(),
            block["text"].to_pylist(),
            vars(config),
        )
        return materialise(
            map_texts(
                select_texts(docs),
                lambda chunk: index.get().search(chunk),
                _MATCHES_SCHEMA,
                size=_CHUNK_BYTES,
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(search_block, range((blocks.agg(F.max("block")).first()[0] or 0) + 1)),
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matched benchmark item, omitting clean documents.

    Each row has the `share` of the item's passages that matched, their `min_edits`, and their overall span.
    """
    return (
        find_passage_matches(docs, benchmark, config)
        .groupBy("doc_id", "item_id")
        .agg(
            (F.count_distinct("passage") / F.max("n_passages")).alias("share"),
            F.min("edits").alias("min_edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table of normalised code points. Those beyond the first two Unicode planes are unchanged."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x20000] = [
        (
            ord(character.upper().lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )
        for character in map(chr, range(0x20000))
    ]
    return table


class _NormalisedTexts:
    """Normalised texts concatenated into one `points` array. Zero padding keeps matches from spanning texts."""

    def __init__(self, texts: list[str], table: np.ndarray, padding: int):
        raw_points, self.raw_offsets = to_code_points(texts, " " * padding)
        points = table.take(raw_points)
        is_word_char = points != _SPACE
        keep_mask = is_word_char.copy()
        keep_mask[1:] |= is_word_char[:-1]
        padding_indices = (
            self.raw_offsets[1:, None] - padding + np.arange(padding)
        ).ravel()
        points[padding_indices], keep_mask[padding_indices] = 0, True
        self.origins = np.flatnonzero(keep_mask)
        self.points = points[self.origins]
        self.offsets = np.searchsorted(self.origins, self.raw_offsets)
        self.lengths = np.diff(self.offsets) - padding
        self.lengths -= (self.lengths > 0) & (
            self.points[self.offsets[1:] - padding - 1] == _SPACE
        )


class _SlidingWindows:
    """Windows of `width` values starting at any position of an array, zero-padded beyond its bounds."""

    def __init__(self, values: np.ndarray, width: int):
        self.width = width
        self.view = sliding_window_view(np.pad(values, width), width)

    def at(self, starts: np.ndarray) -> np.ndarray:
        return self.view[np.clip(starts + self.width, 0, len(self.view) - 1)]


class _QGramIndex:
    """A q-gram hash index over a block of items. Passages are identified by their offset in the concatenated items."""

    def __init__(self, item_ids: list[int | None], texts: list[str], settings: dict):
        self.matching = config = MatchConfig(**settings)
        self.lengths = config.deciding_lengths()
        self.half_q = (config.q + 1) // 2
        self.longest, self.reach = int(self.lengths[-1]), int(
            config.budget(self.lengths[-1])
        )
        self.table = _build_normalisation_table()
        self.item_ids = pa.array(item_ids, pa.int64())
        items = _NormalisedTexts(texts, self.table, self.reach + 1)

        is_searchable = items.lengths >= config.min_chars
        self.starts = items.offsets[:-1]
        self.n_passages = np.where(
            is_searchable, np.maximum(items.lengths - config.passage_chars, 0) + 1, 0
        )
        passages = arrays.expand_ranges(self.starts, self.n_passages)
        # Maximum passage length to search for at each position, or 0 where no passage starts.
        self.room = np.zeros(len(items.points), np.int32)
        item_ends = np.repeat(self.starts + items.lengths, self.n_passages)
        self.room[passages] = np.minimum(item_ends - passages, self.longest)
        # An item's bands are filtered with the loosest bounds of any of its passages.
        lengths = np.minimum(
            np.maximum(items.lengths, config.min_chars), self.lengths[:, None]
        )
        self.budgets = config.budget(lengths[-1])
        self.min_hits = config.min_hits(lengths, config.q).min(axis=0)
        self.min_half_hits = config.min_hits(lengths, self.half_q).min(axis=0)
        self.fewest_hits = self.min_hits[is_searchable].min(initial=self.longest)

        # Passages with a hit in a tile start up to `lead` before it. From there, `span` covers them and their bands.
        self.lead = self.longest - config.q
        self.span = self.lead + _TILE_SIZE + self.longest + 2 * self.reach
        self.letters = _SlidingWindows(items.points, self.longest)
        self.half_grams = self._half_grams(items.points)

        qgram_counts = np.where(is_searchable, items.lengths - config.q + 1, 0)
        self.bits = min(max(math.ceil(math.log2(16 * qgram_counts.sum() + 1)), 8), 24)
        positions = arrays.expand_ranges(self.starts, qgram_counts)
        hashes = _hash_qgrams(items.points, config.q)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order]
        # Adding a document position to an entry gives the hit's packed (item, diagonal) key.
        self.entries = (
            (arrays.lengths_to_row_indices(qgram_counts)[order] << 32)
            + len(self.room)
            - self.places
        )
        slot_sizes = np.bincount(
            self.hashes >> (32 - self.bits), minlength=1 << self.bits
        ).astype(np.int32)
        self.taken = slot_sizes > 0
        self.slot_starts = np.cumulative_sum(
            slot_sizes, dtype=np.int32, include_initial=True
        )

    def search(self, chunk: pa.RecordBatch) -> tuple:
        """Search a chunk of documents and return the matches as a tuple of columns."""
        docs = _NormalisedTexts(chunk["text"].to_pylist(), self.table, self.reach + 1)
        doc_windows = _SlidingWindows(docs.points, self.longest + 2 * self.reach)
        matches = [np.zeros((5, 0), np.int64)]
        for regions in self._regions(docs.points):
            passages, edits, ends, lengths = self._align(doc_windows, regions)
            doc_indices = (
                np.searchsorted(docs.offsets, ends - lengths // 2, "right") - 1
            )
            matches.append(
                _select_best_matches(
                    np.stack([doc_indices, passages, edits, ends, lengths])
                )
            )

        doc_indices, passages, edits, ends, lengths = _select_best_matches(
            np.hstack(matches)
        )
        doc_starts = docs.offsets[doc_indices]
        raw_doc_starts = docs.raw_offsets[doc_indices]
        start = docs.origins[np.maximum(ends - lengths, doc_starts)] - raw_doc_starts
        end = (
            docs.origins[np.minimum(ends, doc_starts + docs.lengths[doc_indices]) - 1]
            + 1
            - raw_doc_starts
        )
        item_indices = self._item_of(passages)
        ids = chunk["doc_id"].take(doc_indices), self.item_ids.take(item_indices)
        return (
            *ids,
            passages - self.starts[item_indices],
            self.n_passages[item_indices],
            edits,
            start,
            end,
        )

    def _item_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _half_grams(self, points: np.ndarray) -> _SlidingWindows:
        return _SlidingWindows(
            (_hash_qgrams(points, self.half_q) >> 16).astype(np.uint16), self.span
        )

    def _positions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack (diagonal, item position) keys into item positions and band start offsets in the documents."""
        positions = keys & 0xFFFFFFFF
        return positions, positions + (keys >> 32) - len(self.room) - self.reach

    def _regions(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the (diagonal, passage) keys of alignment candidates in batches of bounded size."""
        half_grams = self._half_grams(points)
        tiles = self._filter(points)
        for tile_batch in np.array_split(tiles, len(tiles) // _TILES_PER_BATCH + 1):
            regions = self._passages_around(half_grams, tile_batch)
            yield from np.array_split(regions, len(regions) // _REGIONS_PER_BATCH + 1)

    def _filter(self, points: np.ndarray) -> np.ndarray:
        """Return the (diagonal, tile) keys where a band with enough hits starts. Every hit starts a band."""
        hashes = _hash_qgrams(points, self.matching.q)
        slots = hashes >> (32 - self.bits)
        positions = np.flatnonzero(self.taken.take(slots))
        slots = slots[positions].astype(np.int64)
        slot_starts = self.slot_starts[slots]
        counts = self.slot_starts[1:][slots] - slot_starts

        tiles = [np.zeros(0, np.int64)]
        batch_offsets = arrays.run_offsets(np.cumsum(counts) // _HITS_AT_ONCE)
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
            # Batches overlap by the maximum match length so that every match is fully contained in one.
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[end - 1] + self.longest + self.reach
                ),
            )
            entry_indices = arrays.expand_ranges(slot_starts[batch], counts[batch])
            hit_positions = np.repeat(positions[batch], counts[batch])
            hash_matches = np.flatnonzero(
                self.hashes[entry_indices] == hashes[hit_positions]
            )
            entry_indices = entry_indices[hash_matches]
            keys = self.entries[entry_indices] + hit_positions[hash_matches]
            order = np.argsort(keys)
            keys = keys[order]
            lookahead = self.fewest_hits - 1
            candidates = np.flatnonzero(
                keys[lookahead:] - keys[: max(len(keys) - lookahead, 0)] <= self.reach
            )
            item_indices = keys[candidates] >> 32
            last_hits = candidates + self.min_hits[item_indices] - 1
            candidates = candidates[
                (last_hits < len(keys))
                & (
                    keys.take(last_hits, mode="clip") - keys[candidates]
                    <= self.budgets[item_indices]
                )
            ]
            band_keys = keys[candidates]
            item_positions = self.places[entry_indices[order[candidates]]]
            tiles.append(
                _deduplicate_sorted(
                    ((band_keys & 0xFFFFFFFF) << 32)
                    + item_positions
                    - (item_positions - self.starts[band_keys >> 32]) % _TILE_SIZE
                )
            )
        return _deduplicate_sorted(np.concatenate(tiles))

    def _passages_around(
        self, half_grams: _SlidingWindows, tiles: np.ndarray
    ) -> np.ndarray:
        """Return the keys of passages that overlap the tiles and have enough half-size q-gram hits in their band."""
        positions, band_starts = self._positions(tiles)
        item_grams = self.half_grams.at(positions - self.lead).ravel()
        doc_grams = half_grams.at(band_starts - self.lead).ravel()
        hit_mask = np.zeros(len(item_grams), bool)
        size = max(len(item_grams) - 2 * self.reach, 0)
        for shift in range(2 * self.reach + 1):
            hit_mask[:size] |= item_grams[:size] == doc_grams[shift : shift + size]
        hit_mask = hit_mask.reshape(-1, self.span)[:, : self.span - 2 * self.reach]
        is_candidate = (
            hit_mask.sum(axis=1, dtype=np.int32)
            >= self.min_half_hits[self._item_of(positions)]
        )
        cumulative_hits = np.cumulative_sum(
            hit_mask[is_candidate], axis=1, include_initial=True
        )

        starts = positions[is_candidate, None] + np.arange(-self.lead, _TILE_SIZE)
        rows, columns = np.nonzero(
            (starts >= 0) & (self.room.take(starts, mode="clip") > 0)
        )
        passages = starts[rows, columns]
        lengths = np.minimum(self.room[passages], self.lengths[:, None])
        hit_counts = (
            cumulative_hits[rows, columns + lengths - self.half_q + 1]
            - cumulative_hits[rows, columns]
        )
        has_enough_hits = (
            hit_counts >= self.matching.min_hits(lengths, self.half_q)
        ).any(axis=0)
        return _deduplicate_sorted(
            ((tiles - positions)[is_candidate][rows] + passages)[has_enough_hits]
        )

    def _align(self, letters: _SlidingWindows, regions: np.ndarray) -> np.ndarray:
        """Return (passage, edit distance, end offset, length) at the shortest length within its edit budget.

        Computes banded edit distance, vectorised across regions, with one cost per diagonal of the band.
        """
        passages, band_starts = self._positions(regions)
        pattern = self.letters.at(passages).T.copy()
        text = letters.at(band_starts).T.copy()
        max_lengths = self.room[passages]
        min_lengths = np.minimum(max_lengths, self.matching.passage_chars)
        budgets = self.matching.budget(max_lengths)
        band = np.arange(2 * self.reach + 1, dtype=np.int16)[:, None]
        active = np.arange(len(regions))
        costs = np.zeros((len(band), len(regions)), np.int16)
        matches = [np.zeros((4, 0), np.int64)]
        row = 0
        while len(active):
            next_costs = costs + (text[row : row + len(band)] != pattern[row]).take(
                active, axis=1
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band) + band
            row = row + 1
            min_costs = costs.min(axis=0)
            if (
                matched := (min_costs <= self.matching.budget(row))
                & (min_lengths[active] <= row)
            ).any():
                ends = (
                    band_starts[active[matched]]
                    + row
                    + costs[:, matched].argmin(axis=0)
                )
                matches.append(
                    np.stack(
                        [
                            passages[active[matched]],
                            min_costs[matched],
                            ends,
                            np.full_like(ends, row),
                        ]
                    )
                )
            if not (
                still_active := ~matched
                & (min_costs <= budgets[active])
                & (row < max_lengths[active])
            ).all():
                active = active[still_active]
                costs = costs.compress(still_active, axis=1)
        return np.hstack(matches)


def _hash_qgrams(points: np.ndarray, q: int) -> np.ndarray:
    return arrays.window_hashes(points, q) * np.uint32(0x9E3779B1)


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[arrays.run_start_mask(keys)]


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the lexicographically smallest (document, passage, edits, end, length) column per document and passage."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, arrays.run_start_mask(*matches[:2])]
