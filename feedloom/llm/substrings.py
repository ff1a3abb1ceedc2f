"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its short phrases (n-grams), so identical windows share one.
Consecutive windows usually do too. Each such run, a super-k-mer, is shuffled to its minimiser's bucket
as one packed string, which costs about three words per window instead of twenty. Each bucket sorts its
windows and reports every occurrence after the first. Packing is lossless, so the result is exact.

Two measures limit bucket skew from frequently repeated passages. Frequent phrases sort last, so they
are minimisers only for windows with no other phrases. Identical super-k-mers are also deduplicated within
each chunk: only the first one's payload is shuffled, since the rest are already known to be duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.tasks import (
    CHUNK_BYTES,
    batch_maker,
    compute_num_groups,
    map_texts,
    materialise,
    select_texts,
)
from feedloom.llm.words import (
    MAX_COMMON_WORDS,
    Words,
    count_words,
    hash_strings,
    join_words,
    lookup_word_ranks,
)

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
WINDOWS_PER_BUCKET = 300_000
# Minimum occurrences in a chunk for a phrase to be frequent, and the maximum number of such phrases sent to tasks.
CHUNK_FREQUENCY_THRESHOLD = 8
MAX_FREQUENT_PHRASES = 1 << 16
_FILTER_BITS = 22

# `codes` holds each word's 1-based rank among the common words, or 0 to read the next word from `spelled`.
# A row with empty `codes` marks a span that is already known to be a duplicate.
_RUNS_SCHEMA = "doc_id bigint, start int, end int, codes binary, spelled string"
_SPANS_SCHEMA = "doc_id bigint, start int, end int"


def find_duplicate_spans(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    common_words: int = MAX_COMMON_WORDS,
    bucket_windows: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return half-open word ranges (doc_id, start, end) covering every window with an earlier occurrence.

    Occurrences are ordered by document id, then by position. Ranges may overlap. Texts shorter than
    one window produce no ranges, and duplicate input rows do not match each other. `common_words`
    and `bucket_windows` affect only the physical layout, not which words are covered.
    """
    texts = select_texts(docs)
    phrase_size = min(MINIMISER_WORDS, window_size)
    vocabulary = count_words(texts, common_words)
    frequent_filter = _build_frequent_phrase_filter(texts, phrase_size)
    common_vocab = vocabulary.words
    n_buckets = compute_num_groups(docs.sparkSession, vocabulary.total, bucket_windows)
    n_common = len(common_vocab)
    make_runs = batch_maker(_RUNS_SCHEMA)
    make_spans = batch_maker(_SPANS_SCHEMA)

    def assign_buckets(chunk: pa.RecordBatch):
        minimisers, columns = _build_super_kmers(
            chunk, window_size, phrase_size, common_vocab, frequent_filter
        )
        runs = make_runs(columns)
        is_duplicate = _flag_duplicate_runs(runs)
        salt = arrays.mix(runs["doc_id"].to_numpy()) + runs["start"].to_numpy().astype(
            np.uint64
        )
        bucket = arrays.mix(np.where(is_duplicate, salt, minimisers)) % n_buckets
        payload = pc.if_else(is_duplicate, b"", runs["codes"]), pc.if_else(
            is_duplicate, "", runs["spelled"]
        )
        return *runs.columns[:3], *payload, bucket

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_limit = [], bucket_windows
        for batch in batches:
            is_known_duplicate = pc.equal(batch["codes"], b"")
            yield make_spans(batch.filter(is_known_duplicate).columns[:3])
            buffer.append(batch.filter(pc.invert(is_known_duplicate)))
            # Deduplicate runs across chunks whenever the buffer fills, so only distinct runs stay in memory.
            if sum(map(len, buffer)) > buffer_limit:
                runs = pa.concat_batches(buffer)
                is_duplicate = _flag_duplicate_runs(runs)
                yield make_spans(runs.filter(is_duplicate).columns[:3])
                buffer = [runs.filter(~is_duplicate)]
                buffer_limit = max(buffer_limit, 2 * len(buffer[0]))
        yield make_spans(
            _find_duplicate_window_spans(
                pa.concat_batches(buffer), window_size, n_common
            )
        )

    runs = map_texts(
        texts, assign_buckets, f"{_RUNS_SCHEMA}, bucket int", size=2 * CHUNK_BYTES
    )
    return materialise(
        runs.groupBy("bucket").applyInArrow(find_bucket_duplicates, _SPANS_SCHEMA)
    )


def remove_duplicate_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS, **layout_options: int
) -> DataFrame:
    """Remove duplicate spans, returning (doc_id, n_words, n_removed, text) for each input row.

    Words covered by `find_duplicate_spans` are dropped and the rest are joined with single spaces.
    Duplicates are detected on the original input, not on the remaining text. Null or blank text has
    no words and yields an empty string. Duplicate input rows produce identical results.
    """

    def remove_spans(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        spans = chunk["spans"].flatten()
        text_idx = arrays.lengths_to_row_indices(
            chunk["spans"].value_lengths().fill_null(0)
        )
        bounds = (
            np.minimum(spans.field(name).to_numpy(), words.lengths[text_idx])
            for name in ("start", "end")
        )
        keep_mask = ~arrays.coverage_mask(
            *(words.offsets[text_idx] + bound for bound in bounds), len(words.ids)
        )
        offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
        text = join_words(words.dictionary.take(words.ids[keep_mask]), offsets)
        return chunk["doc_id"], words.lengths, words.lengths - np.diff(offsets), text

    spans = find_duplicate_spans(docs, window_size, **layout_options)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return map_texts(
        select_texts(docs).join(spans_by_doc, "doc_id", "left"), remove_spans, schema
    )


def _hash_phrases(words: Words, phrase_size: int) -> np.ndarray:
    return arrays.window_hashes(hash_strings(words.dictionary)[words.ids], phrase_size)


def _build_frequent_phrase_filter(texts: DataFrame, phrase_size: int) -> np.ndarray:
    """Build a mask of the most frequent phrases, indexed by hash prefix. Used only to reduce bucket skew."""

    def count_phrases(chunk: pa.RecordBatch):
        hashes, counts = np.unique(
            _hash_phrases(Words(chunk["text"]), phrase_size), return_counts=True
        )
        return (
            hashes[counts >= CHUNK_FREQUENCY_THRESHOLD] >> (64 - _FILTER_BITS),
            counts[counts >= CHUNK_FREQUENCY_THRESHOLD],
        )

    chunk_counts = map_texts(
        texts.select("text"), count_phrases, "bits int, n bigint", size=2 * CHUNK_BYTES
    )
    top = (
        chunk_counts.groupBy("bits")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "bits")
        .limit(MAX_FREQUENT_PHRASES)
    )
    is_frequent = np.zeros(1 << _FILTER_BITS, bool)
    is_frequent[top.toArrow()["bits"].to_numpy()] = True
    return is_frequent


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_super_kmers(
    chunk: pa.RecordBatch,
    window_size: int,
    phrase_size: int,
    common_vocab: pa.Array,
    frequent_filter: np.ndarray,
):
    """Group a chunk's windows into super-k-mers and return their minimisers and `_RUNS_SCHEMA` columns."""
    words = Words(chunk["text"])
    hashes = _hash_phrases(words, phrase_size)
    sort_keys = (
        hashes >> 1
        | frequent_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)].astype(
            np.uint64
        )
        << 63
    )
    starts, text_idx = words.windows(window_size)
    minimisers = _window_minima(sort_keys, window_size - phrase_size + 1)[starts]
    run_bounds = arrays.run_offsets(minimisers, text_idx)
    run_starts = starts[run_bounds[:-1]]
    text_idx = text_idx[run_bounds[:-1]]
    lengths = np.diff(run_bounds) + window_size - 1

    ids = words.ids[arrays.expand_ranges(run_starts, lengths)]
    offsets = arrays.lengths_to_offsets(lengths)
    codes = (lookup_word_ranks(common_vocab, words.dictionary) + 1).astype(np.int32)[
        ids
    ]
    rare_idx = np.flatnonzero(codes == 0)
    rare_words = join_words(
        words.dictionary.take(ids[rare_idx]), np.searchsorted(rare_idx, offsets)
    )
    start = run_starts - words.offsets[text_idx]
    columns = (
        chunk["doc_id"].take(text_idx),
        start,
        start + lengths,
        arrays.pack_varints(codes, offsets),
        rare_words,
    )
    return minimisers[run_bounds[:-1]], columns


def _flag_later_occurrences(
    group_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag items positioned after the earliest (doc_id, start) in their group. Group ids are 0-based."""
    first_doc, first_start = np.full(
        (2, group_ids.max(initial=0) + 1), np.iinfo(np.int64).max
    )
    np.minimum.at(first_doc, group_ids, doc_ids)
    in_first_doc = doc_ids == first_doc[group_ids]
    np.minimum.at(
        first_start, group_ids[in_first_doc], starts[in_first_doc].astype(np.int64)
    )
    return ~in_first_doc | (starts > first_start[group_ids])


def _flag_duplicate_runs(runs: pa.RecordBatch) -> np.ndarray:
    """Flag runs that are exact duplicates of an earlier run."""
    code_keys, rare_word_keys = (
        runs[name].dictionary_encode().indices.to_numpy()
        for name in ("codes", "spelled")
    )
    _, group_ids = np.unique(
        code_keys.astype(np.int64) << 32 | rare_word_keys, return_inverse=True
    )
    return _flag_later_occurrences(
        group_ids, runs["doc_id"].to_numpy(), runs["start"].to_numpy()
    )


def _find_duplicate_window_spans(runs: pa.RecordBatch, window_size: int, n_common: int):
    """Return the spans of a bucket's windows that duplicate an earlier one, merging consecutive windows."""
    ids, offsets = arrays.unpack_varints(runs["codes"])
    ids = ids.astype(np.int32)
    ids[ids == 0] = Words(runs["spelled"]).ids + n_common + 1
    window_counts = np.diff(offsets) - window_size + 1
    starts = arrays.expand_ranges(offsets[:-1], window_counts)
    members, group_sizes = arrays.find_duplicate_windows(ids, starts, window_size)

    run_idx = arrays.lengths_to_row_indices(window_counts)
    doc_ids = runs["doc_id"].to_numpy()
    positions = starts + (runs["start"].to_numpy() - offsets[:-1])[run_idx]
    duplicates = np.sort(
        members[
            _flag_later_occurrences(
                arrays.lengths_to_row_indices(group_sizes),
                doc_ids[run_idx[members]],
                positions[members],
            )
        ]
    )
    span_offsets = arrays.run_offsets(
        run_idx[duplicates], duplicates - np.arange(len(duplicates))
    )
    first = duplicates[span_offsets[:-1]]
    last = duplicates[span_offsets[1:] - 1]
    return doc_ids[run_idx[first]], positions[first], positions[last] + window_size
