"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming search.

Two fingerprints are within Hamming distance r if and only if some variant is within r/2 bits of both. Each
distinct fingerprint is therefore exploded into its Hamming ball and shuffled by variant to find candidates.
Fingerprints are deduplicated first, which bounds each variant's group to the size of one Hamming ball.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.components import map_to_roots, find_connected_components
from feedloom.llm.tasks import map_texts, materialise, select_texts
from feedloom.llm.words import Words, hash_strings, join_words
from feedloom.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, fingerprint) per input row. The fingerprint is the bitwise majority of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, and every occurrence counts. Tied bits are 0.
    A text with fewer than `shingle_words` words is a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch):
        words = Words(pc.ascii_lower(chunk["text"]))
        shingle_sizes = np.minimum(words.lengths, shingle_words)
        shingle_counts = words.lengths - shingle_sizes + (shingle_sizes > 0)
        starts = arrays.expand_ranges(words.offsets[:-1], shingle_counts)
        text_indices = arrays.lengths_to_row_indices(shingle_counts)
        shingle_tokens = words.dictionary.take(
            words.ids[arrays.expand_ranges(starts, shingle_sizes[text_indices])]
        )
        hashes = hash_strings(
            join_words(
                shingle_tokens, arrays.lengths_to_offsets(shingle_sizes[text_indices])
            )
        )
        bit_counts = [
            np.bincount(256 * text_indices + byte, minlength=256 * len(chunk)).reshape(
                -1, 256
            )
            @ _BYTE_BITS
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        packed_bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        return chunk["doc_id"], packed_bits.view("<i8").ravel()

    return map_texts(
        select_texts(docs_df), fingerprint_chunk, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (a, b) between the `node` ids of distinct fingerprints, connecting all near duplicates.

    Fingerprints that collide on a variant are linked to the one closest to that variant, not pairwise.
    If the variant is the midpoint of a near-duplicate pair, the closest one is within range of both.
    """
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    hamming_ball = F.lit(np.array(flip_masks, np.uint64).view(np.int64))
    variants_df = nodes_df.select(
        "node", "fingerprint", F.explode(hamming_ball).alias("flip")
    ).select(
        "node", "flip", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("flip"), "node")
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates_df = variants_df.select(
        F.first("node").over(running_window).alias("a"),
        F.col("node").alias("b"),
        F.first("flip")
        .over(running_window)
        .bitwiseXOR(F.col("flip"))
        .alias("difference"),
    )
    return (
        candidates_df.filter("a != b")
        .distinct()
        .filter(F.bit_count("difference") <= max_distance)
        .select("a", "b")
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest id in the connected component) per input row.

    Documents are connected, directly or transitively, when their fingerprints differ in at most
    `max_distance` bits. Null and blank texts share a fingerprint, so they form one component. Duplicate
    rows get identical results.
    """
    fingerprints_df = materialise(compute_fingerprints(docs_df, shingle_words))
    nodes_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = map_to_roots(
        nodes_df,
        "node",
        find_connected_components(find_near_duplicate_edges(nodes_df, max_distance)),
    )
    joined_df = lookup_join(fingerprints_df, components_df, ["fingerprint"])
    return joined_df.select(
        "doc_id", "fingerprint", F.col("node").alias("component_id")
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
