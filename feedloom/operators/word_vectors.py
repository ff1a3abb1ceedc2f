"""Per-channel word embeddings, trained for all channels at once in a few shuffles.

Skip-gram training implicitly factorises the matrix of pointwise mutual information between words
and their contexts (Levy and Goldberg, 2014). Here that matrix is built from co-occurrence counts and
reduced to dense vectors by iterated random projection (Chen et al., 2019). It is multiplied in bounded
blocks, so no machine has to hold a whole channel or its vocabulary, and the result is deterministic.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.vectors import to_lists, to_matrix, weighted_sums
from feedloom.operators.profiles import WORD_VECTOR_SIZE
from feedloom.operators.skew import lookup_join
from feedloom.session import shuffle_partitions
from feedloom.sources.scratch import materialize

CONTEXT_WINDOW = 5
MIN_COUNT = 5
# The first projection relates words that share contexts; the second relates words with related contexts.
PROJECTIONS = 2
# Pairs are counted per partition of a channel's texts, and each partition emits compressed partial counts per block.
WORDS_PER_PART = 400_000
ENTRIES_PER_BLOCK = 12_000_000
_CODEC = "zstd"

_WORD_KEY = ("channel_id", "word")
_BLOCK_KEY = ("channel_id", "block")


def learn_word_vectors(
    words: DataFrame,
    size: int = WORD_VECTOR_SIZE,
    window_size: int = CONTEXT_WINDOW,
    min_count: int = MIN_COUNT,
    block_entries: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Learn a unit vector for each word seen at least `min_count` times in a channel, from (channel_id, words) rows."""
    texts = words.select("channel_id", "words")
    vectors = vocabulary = _build_vocabulary(texts, window_size, min_count)
    matrix = _cooccurrence_blocks(texts, vocabulary, window_size, block_entries)
    for _ in range(PROJECTIONS):
        vectors = _project(matrix, vectors, size)
    return vectors.select(*_WORD_KEY, "occurrences", "word_vector")


def _build_vocabulary(texts: DataFrame, window_size: int, min_count: int) -> DataFrame:
    """Return the frequent words with their pair counts (`pairs`) and the channel total (`all_pairs`)."""
    word_counts = materialize(
        texts.select("channel_id", F.explode("words").alias("word"))
        .groupBy(*_WORD_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            (F.count("*") * 2 * window_size).alias("pairs"),
        )
        .filter(F.col("occurrences") >= min_count)
    )
    totals = word_counts.groupBy("channel_id").agg(F.sum("pairs").alias("all_pairs"))
    return materialize(lookup_join(word_counts, totals, ["channel_id"]))


def _cooccurrence_blocks(
    texts: DataFrame, vocabulary: DataFrame, window_size: int, block_entries: int
) -> DataFrame:
    """Count word co-occurrences, returning one row per text partition and vocabulary `block`.

    Many of a channel's vectors are replicated to every block, so only as many blocks are used as the counts require.
    """

    def count_partition(partition: pa.Table) -> pa.Table:
        return _count_cooccurrences(partition, window_size)

    partition_counts = texts.groupBy("channel_id").agg(
        F.ceil(F.sum(F.array_size("words")) / WORDS_PER_PART).alias("parts")
    )
    channel_stats = materialize(
        partition_counts.join(vocabulary.groupBy("channel_id").count(), "channel_id")
    )
    # However frequent a word is, a partition has at most one entry per word pair.
    max_entries = F.sum(F.least("pairs", F.col("count") * F.col("parts")))
    block_counts = (
        lookup_join(vocabulary, channel_stats, ["channel_id"])
        .groupBy("channel_id", "parts")
        .agg(F.ceil(max_entries / block_entries).alias("blocks"))
    )
    keyed_texts = lookup_join(
        texts.filter(F.array_size("words") > 0),
        materialize(block_counts),
        ["channel_id"],
    )
    keyed_texts = keyed_texts.withColumn("part", F.pmod(F.xxhash64("words"), "parts"))
    partitioned = keyed_texts.repartition(
        shuffle_partitions(texts.sparkSession), "channel_id", "part"
    )
    schema = "channel_id bigint, block bigint, words array<string>, entries bigint, packed binary"
    return materialize(
        partitioned.groupBy("channel_id", "part").applyInArrow(count_partition, schema)
    )


def _count_cooccurrences(texts: pa.Table, window_size: int) -> pa.Table:
    flat_tokens = pc.list_flatten(texts["words"])
    words = pc.unique(flat_tokens).drop_null()
    token_ids = (
        pc.index_in(flat_tokens, words).fill_null(-1).to_numpy().astype(np.int64)
    )
    text_idx = pc.list_parent_indices(texts["words"]).to_numpy()
    # Each word is also its own context, so one without associations still gets a vector.
    pair_keys = [np.arange(len(words)) * (len(words) + 1)]
    for offset in range(1, window_size + 1):
        is_pair = (
            (text_idx[:-offset] == text_idx[offset:])
            & (token_ids[:-offset] >= 0)
            & (token_ids[offset:] >= 0)
        )
        left = token_ids[:-offset][is_pair]
        right = token_ids[offset:][is_pair]
        pair_keys += [left * len(words) + right, right * len(words) + left]
    entries, pair_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    row, column = np.divmod(entries, len(words))

    word_hashes = np.array(
        [zlib.crc32(word) for word in words.cast(pa.binary()).to_pylist()],
        dtype=np.int64,
    )
    block_ids = (word_hashes % texts["blocks"][0].as_py())[row]
    blocks, block_sizes = np.unique(block_ids, return_counts=True)
    block_words, packed = [], []
    for entry_idx in np.split(
        np.argsort(block_ids, kind="stable"), np.cumsum(block_sizes)
    )[:-1]:
        is_used = np.bincount(column[entry_idx], minlength=len(words)) > 0
        local_idx = np.cumsum(is_used) - 1
        block_words.append(words.filter(is_used))
        packed.append(
            _compress_counts(
                local_idx[row[entry_idx]] * is_used.sum()
                + local_idx[column[entry_idx]],
                pair_counts[entry_idx],
            )
        )
    return pa.table(
        {
            "channel_id": pa.repeat(texts["channel_id"][0], len(blocks)),
            "block": blocks,
            "words": to_lists(
                pa.concat_arrays([words[:0], *block_words]), list(map(len, block_words))
            ),
            "entries": block_sizes,
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _compress_counts(entries: np.ndarray, pair_counts: np.ndarray) -> bytes:
    """Compress ascending matrix indices (as deltas) and counts. Both are small, so their high bytes compress well."""
    values = np.concatenate([np.diff(entries, prepend=0), pair_counts]).astype(np.int64)
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), _CODEC, asbytes=True
    )


def _decompress_counts(
    packed: pa.Buffer, entries: int
) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * entries, _CODEC), np.uint8
    ).reshape(8, -1)
    deltas, pair_counts = byte_planes.T.copy().view(np.int64).reshape(2, -1)
    return np.cumsum(deltas), pair_counts


def _project(matrix: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Update each word's vector to the L2-normalised weighted sum of its context vectors, which are initially random."""
    # Send each required vector once per block rather than once per entry. The aliases avoid
    # ambiguous column references between the two sides of the cogroup.
    block_words = matrix.selectExpr(
        "channel_id AS channel_id", "block AS block", "explode(words) AS word"
    ).distinct()
    num_partitions = shuffle_partitions(matrix.sparkSession)
    contexts = (
        lookup_join(block_words, vectors, _WORD_KEY)
        .repartition(num_partitions, *_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
    )
    if "word_vector" not in vectors.columns:
        # The initial random vector depends only on the word, so it is generated after the shuffle.
        random_vector = F.transform(
            F.sequence(F.lit(1), F.lit(size)),
            lambda position: F.xxhash64("word", position) / 2.0**63,
        )
        contexts = contexts.withColumn("word_vector", random_vector)
    blocks = (
        matrix.repartition(num_partitions, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .cogroup(contexts.groupBy(*_BLOCK_KEY))
    )
    count_fields = "occurrences bigint, pairs bigint, all_pairs bigint"
    return blocks.applyInArrow(
        _project_block,
        f"channel_id bigint, word string, {count_fields}, word_vector array<double>",
    )


def _compute_ppmi(counts: pa.Table, contexts: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's positive pointwise mutual information as (row, column, value), with indices into `contexts`."""
    context_idx = (
        pc.index_in(pc.list_flatten(counts["words"]), contexts["word"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    index_maps = np.split(
        context_idx, np.cumsum(pc.list_value_length(counts["words"]).to_numpy())[:-1]
    )
    pair_keys, partial_counts = [], []
    for index_map, packed, num_entries in zip(
        index_maps, counts["packed"], counts["entries"].to_pylist(), strict=True
    ):
        entries, pair_counts = _decompress_counts(packed.as_buffer(), num_entries)
        row, column = (
            index_map[local_idx] for local_idx in np.divmod(entries, len(index_map))
        )
        in_vocabulary = (row >= 0) & (column >= 0)
        pair_keys.append((row * len(contexts) + column)[in_vocabulary])
        partial_counts.append(pair_counts[in_vocabulary])
    pair_keys = np.concatenate(pair_keys)
    partial_counts = np.concatenate(partial_counts)
    order = np.argsort(pair_keys, kind="stable")
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    (row, column), pair_counts = np.divmod(
        pair_keys[order[starts]], len(contexts)
    ), np.add.reduceat(partial_counts[order], starts)
    del pair_keys, partial_counts, order

    marginal_counts = contexts["pairs"].to_numpy()
    expected_counts = (marginal_counts / contexts["all_pairs"].to_numpy())[
        row
    ] * marginal_counts[column]
    pmi = np.where(row == column, 1.0, np.log(pair_counts / expected_counts))
    return tuple(values[pmi > 0] for values in (row, column, pmi))


def _project_block(counts: pa.Table, contexts: pa.Table) -> pa.Table:
    """Compute the updated vectors for the words in one block."""
    contexts = contexts.sort_by("word")
    row, column, ppmi = _compute_ppmi(counts, contexts)
    word_idx, entries_per_word = np.unique(row, return_counts=True)
    vectors = (
        to_matrix(contexts["word_vector"]) if contexts.num_rows else np.zeros((0, 1))
    )
    sums = weighted_sums(
        np.repeat(np.arange(len(word_idx)), entries_per_word), column, ppmi, vectors
    )
    unit_vectors = to_lists(
        (sums / np.linalg.norm(sums, axis=1)[:, None]).ravel(),
        np.full(len(sums), sums.shape[1]),
    )
    words = contexts.select([*_WORD_KEY, "occurrences", "pairs", "all_pairs"]).take(
        word_idx
    )
    return words.append_column("word_vector", [unit_vectors])
