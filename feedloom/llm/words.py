"""Flat word and character arrays for chunks of text, and corpus-wide word frequencies."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    expand_ranges,
)
from feedloom.llm.tasks import CHUNK_BYTES, map_texts, materialise

HASH_SEED = 42
# Limits on the vocabulary sent to tasks: number of words, and bytes per word.
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 64


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each row's words with single spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words), " "
    )


def to_code_points(texts: list[str], separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, with `separator` appended to each text."""
    joined = separator.join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + len(separator) for text in texts]
    )


class Words:
    """Dictionary-encoded words for a batch of texts: `ids` index into `dictionary`, and `offsets` delimit texts."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token, which stays unused in the dictionary.
        is_nonempty = ids != pc.index(encoded.dictionary, "").as_py()
        self.dictionary = encoded.dictionary
        self.ids = ids[is_nonempty]
        self.offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        self.lengths = np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in `ids` and the text index of each `width`-word sliding window within a text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), lengths_to_row_indices(counts)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent `words` in a corpus by descending `counts`, plus its total and distinct word counts."""

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int


def lookup_word_ranks(common_vocab: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return the index in `common_vocab` of each word in a chunk's dictionary, or -1 if absent."""
    dictionary_idx = (
        pc.index_in(common_vocab, value_set=dictionary)
        .fill_null(len(dictionary))
        .to_numpy()
    )
    ranks = np.full(len(dictionary) + 1, -1)
    ranks[dictionary_idx] = np.arange(len(common_vocab))
    return ranks[:-1]


def count_words(
    texts: DataFrame, max_words: int = MAX_COMMON_WORDS, lower: bool = False
) -> Vocabulary:
    """Count all words and collect those above the lowest frequency cutoff that keeps at most `max_words`."""

    def count_chunk(chunk: pa.RecordBatch):
        words = Words(pc.ascii_lower(chunk["text"]) if lower else chunk["text"])
        return words.dictionary, np.bincount(words.ids, minlength=len(words.dictionary))

    chunk_counts = map_texts(
        texts.select("text"), count_chunk, "word string, n bigint", size=4 * CHUNK_BYTES
    )
    counts = materialise(
        chunk_counts.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct frequencies.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    cutoff = int(frequencies[np.cumsum(n_words) > max_words].max(initial=0))
    top_words = counts.filter(
        (F.col("n") > cutoff) & (F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    return Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        int(frequencies @ n_words),
        int(n_words.sum()),
    )
