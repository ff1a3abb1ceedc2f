"""CRF sequence tagger that detects secrets from token shape, context words and file type."""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from feedloom.llm import arrays
from feedloom.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf, viterbi
from feedloom.llm.words import to_code_points

# Character class bit flags. Letters are classified by case and by whether they are hexadecimal digits.
_LOWER_HEX, _LOWER, _UPPER_HEX, _UPPER, _DIGIT, _ACCENTED, _WIDE, _MARK = (
    1 << bit for bit in range(8)
)
_MIN_WIDE_CODE_POINT = 0x800
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 24, 32, 40, 64)
# Each feature template has one weight per hash bucket. A word needs _MIN_WORD_COUNT training occurrences to get its own.
_NUM_HASH_BUCKETS = 1 << 14
_MIN_WORD_COUNT = 5
_WORD_CONTEXT_OFFSETS = (-5, -4, -3, -2, -1, 0, 1)
_SHAPE_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)


class Example(NamedTuple):
    """A training example: the text, its file path (empty if unknown) and the half-open spans of its secrets."""

    text: str
    path: str
    spans: Sequence[tuple[int, int]]


def _build_char_class_table() -> np.ndarray:
    table = np.array(
        [
            _ACCENTED if chr(code_point).isalnum() else _MARK
            for code_point in range(_MIN_WIDE_CODE_POINT)
        ]
        + [_WIDE],
        np.uint8,
    )
    for characters, char_class in (
        (string.ascii_lowercase, _LOWER),
        ("abcdef", _LOWER_HEX),
        (string.ascii_uppercase, _UPPER),
        ("ABCDEF", _UPPER_HEX),
        (string.digits, _DIGIT),
        (string.whitespace + "\xa0", 0),
    ):
        table[list(map(ord, characters))] = char_class
    return table


_CHAR_CLASSES = _build_char_class_table()
_LENGTH_BINS = np.searchsorted(
    _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), "right"
).astype(np.uint32)


class _Tokens:
    """Tokenised texts and their features. A token is an alphanumeric run, a wide-character run or a punctuation mark."""

    def __init__(self, texts: list[str], paths: list[str]):
        code_points, self.text_starts = to_code_points(texts, "   ")
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        coarse_classes = np.where(char_classes < _WIDE, char_classes > 0, char_classes)
        boundaries = np.flatnonzero(
            arrays.run_start_mask(coarse_classes) | (char_classes == _MARK)
        )
        non_whitespace = np.flatnonzero(char_classes[boundaries])
        self.starts = boundaries[non_whitespace]
        self.ends = boundaries[non_whitespace + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        lengths = self.ends - self.starts

        def sum_per_token(values: np.ndarray, skip_last: int = 0) -> np.ndarray:
            prefix_sums = np.cumulative_sum(
                values, dtype=np.uint32, include_initial=True
            )
            return prefix_sums[self.ends - skip_last] - prefix_sums[self.starts]

        # Hash each word case-insensitively from its first character and its character bigrams.
        lowercased = np.where(
            char_classes & (_UPPER | _UPPER_HEX), code_points + 32, code_points
        )
        bigram_hashes = (lowercased[:-1] * 0x01000193 + lowercased[1:]) * 0x9E3779B1
        self.words = (
            sum_per_token(bigram_hashes ^ bigram_hashes >> 15, 1)
            + lowercased[self.starts] * 0x85EBCA6B
        )
        # Hash long tokens by their first three characters only, since the rest is unlikely to recur.
        long_starts = self.starts[lengths >= 16]
        self.words[lengths >= 16] = (
            code_points[long_starts] << 16
            ^ code_points[long_starts + 1] << 8
            ^ code_points[long_starts + 2]
        ) * 0x9E3779B1

        case_classes = (char_classes & _DIGIT) | (
            char_classes & (_UPPER | _UPPER_HEX) > 0
        )
        transition_counts = sum_per_token(case_classes[1:] != case_classes[:-1], 1)
        class_masks = np.bitwise_or.reduceat(char_classes, self.starts).astype(
            np.uint32
        )
        self.glued = np.append(False, self.starts[1:] == self.ends[:-1])[: len(lengths)]
        self.shapes = np.where(
            class_masks == _MARK,
            code_points[self.starts] << 16,
            _encode_shapes(class_masks, lengths, transition_counts),
        )
        self.shapes = 2 * self.shapes + self.glued

        segment_offsets = np.append(np.flatnonzero(~self.glued), len(lengths))
        segment_sums = (
            arrays.row_sums(values, segment_offsets)
            for values in (lengths, transition_counts)
        )
        self.stretches = np.repeat(
            _encode_shapes(
                np.bitwise_or.reduceat(class_masks, segment_offsets[:-1]), *segment_sums
            ),
            np.diff(segment_offsets),
        )

        token_counts = np.diff(self.offsets)
        punctuation_bins = (
            4
            * arrays.row_sums(class_masks == _MARK, self.offsets)
            // np.maximum(token_counts, 1)
        )
        extension_hashes = [
            zlib.crc32(path.rpartition("/")[2].rpartition(".")[2].lower().encode())
            for path in paths
        ]
        self.files = [
            np.repeat(np.array(feature, np.uint32), token_counts) << 8 | class_masks
            for feature in (extension_hashes, punctuation_bins)
        ]

    def features(self, lexicon: np.ndarray) -> np.ndarray:
        """Return a row of weight indices per template. Unknown words and neighbours in other texts map to bucket 0."""
        buckets = _slots(self.words)
        word_buckets = buckets * (lexicon[buckets] == self.words)
        shape_buckets = _slots(self.shapes)
        context = {
            offset: self._shifted(word_buckets, offset)
            for offset in _WORD_CONTEXT_OFFSETS
        }
        templates = [
            self.glued,
            *context.values(),
            *(
                self._shifted(shape_buckets, offset)
                for offset in _SHAPE_CONTEXT_OFFSETS
            ),
            _slots(context[-2] << 16 | context[-1]),
            _slots(context[-3] << 16 | context[-2]),
            _slots(context[0] << 16 | context[1]),
            _slots(2 * self.stretches + self.glued),
            *map(_slots, self.files),
        ]
        features = np.array(templates, np.int32)
        features += (
            _NUM_HASH_BUCKETS * np.arange(len(templates), dtype=np.int32)[:, None]
        )
        return features

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        pad_lengths = np.minimum(np.diff(self.offsets), abs(offset))
        shifted[
            arrays.expand_ranges(
                self.offsets[:-1] if offset < 0 else self.offsets[1:] - pad_lengths,
                pad_lengths,
            )
        ] = 0
        return shifted


def _encode_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, transition_counts: np.ndarray
) -> np.ndarray:
    """Bit-pack the character classes, binned length and binned count of case/digit transitions into shape codes."""
    transition_bins = _LENGTH_BINS.take(np.minimum(transition_counts, 12))
    return (
        class_masks
        | _LENGTH_BINS.take(lengths, mode="clip") << 8
        | transition_bins << 12
    )


def _slots(values: np.ndarray) -> np.ndarray:
    return np.maximum(values * 0x9E3779B1 // ((1 << 32) // _NUM_HASH_BUCKETS), 1)


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and a lexicon that stores the hash of the known word in each bucket."""

    crf: Crf
    lexicon: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Train on labelled examples. Any token that overlaps a span is tagged as part of that secret."""
        tokens = _Tokens(
            [example.text for example in examples],
            [example.path for example in examples],
        )
        tags = np.full(len(tokens.starts), OUTSIDE)
        for example, text_start in zip(examples, tokens.text_starts):
            for start, end in example.spans:
                first_token = np.searchsorted(tokens.ends, text_start + start, "right")
                span_tags = tags[
                    first_token : np.searchsorted(tokens.starts, text_start + end)
                ]
                span_tags[:1], span_tags[1:] = BEGIN, INSIDE

        words, counts = np.unique(tokens.words, return_counts=True)
        frequent_words = words[np.argsort(-counts, kind="stable")][
            : np.count_nonzero(counts >= _MIN_WORD_COUNT)
        ]
        buckets, most_frequent_indices = np.unique(
            _slots(frequent_words), return_index=True
        )
        lexicon = np.zeros(_NUM_HASH_BUCKETS, np.uint32)
        lexicon[buckets] = frequent_words[most_frequent_indices]
        features = tokens.features(lexicon)
        return cls(
            fit_crf(features, tags, tokens.offsets, _NUM_HASH_BUCKETS * len(features)),
            lexicon,
        )

    def spans(self, texts: list[str], paths: list[str]) -> list[tuple[int, int, int]]:
        """Return (text index, start, end) for each detected secret, with offsets in code points."""
        tokens = _Tokens(texts, paths)
        tags = viterbi(
            self.crf.emissions(tokens.features(self.lexicon)),
            self.crf.transitions,
            tokens.offsets,
        )
        secret_indices = np.flatnonzero(tags)
        text_indices = np.searchsorted(tokens.offsets, secret_indices, "right") - 1
        run_offsets = arrays.run_offsets(
            text_indices,
            secret_indices - np.arange(len(secret_indices)),
            np.cumsum(tags[secret_indices] == BEGIN),
        )
        text_indices = text_indices[run_offsets[:-1]]
        text_starts = tokens.text_starts[text_indices]
        starts = tokens.starts[secret_indices[run_offsets[:-1]]] - text_starts
        ends = tokens.ends[secret_indices[run_offsets[1:] - 1]] - text_starts
        return list(zip(text_indices.tolist(), starts.tolist(), ends.tolist()))
