"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.packing_plan import NUM_LENGTH_GROUPS, Placement, plan_packing
from feedloom.llm.subwords import TextTokenizer, read_vocabulary
from feedloom.llm.tasks import (
    WorkerSingleton,
    iter_chunks,
    map_texts,
    materialise,
    select_texts,
)
from feedloom.operators.skew import with_row_number
from feedloom.session import create_local_df

SEQUENCE_CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def tokenise_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = EOS_TOKEN_ID,
    varints: bool = False,
) -> DataFrame:
    """Tokenise documents into pieces: doc_id, piece, start, length, and ids as little-endian 32-bit integers.

    `end_id` is appended to every document, so a null or blank text yields a piece of length 1. Only documents
    longer than `capacity` are split, and their last piece may be shorter. Duplicate rows yield duplicate pieces.
    If `varints` is set, the ids are encoded as variable-length integers instead.
    """
    shared_tokenizer = WorkerSingleton(
        docs.sparkSession, TextTokenizer, read_vocabulary(tokenizer)
    )

    def tokenise_chunk(chunk: pa.RecordBatch):
        ids, offsets = shared_tokenizer.get().encode(chunk["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = arrays.lengths_to_row_indices(piece_counts)
        piece_indices = arrays.expand_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        encoded_ids = (arrays.pack_varints if varints else arrays.to_binary)(
            ids, arrays.lengths_to_offsets(piece_lengths)
        )
        return (
            chunk["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            piece_lengths,
            encoded_ids,
        )

    return map_texts(
        select_texts(docs),
        tokenise_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    groups: int = NUM_LENGTH_GROUPS,
) -> DataFrame:
    """Assign each piece (doc_id, piece, length, ...) a `sequence_id` and an `offset`, both zero-based and without gaps.

    Spark counts the pieces of each length and ranks them by doc_id and piece, using balanced range partitions.
    A plan built from the counts maps each rank to a position, so packing is global and independent of the input
    partitioning. Other columns, such as the ids, are shuffled at most once. Duplicate rows are placed
    separately, and pieces with a null length are dropped.
    """
    key_cols = "length", "doc_id", "piece"
    valid_pieces = pieces.filter(F.col("length").isNotNull()).select(
        *key_cols, F.struct("*").alias("whole")
    )
    valid_pieces = materialise(
        valid_pieces.withColumn("row", F.monotonically_increasing_id())
    )
    histogram = dict(
        valid_pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    placements_by_length = defaultdict(list)
    for placement in plan_packing(histogram, capacity, groups):
        placements_by_length[placement.length].append(placement._asdict())
    fields = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession,
        [
            {"length": length, "placements": placements}
            for length, placements in placements_by_length.items()
        ],
        f"length bigint, placements array<struct<{fields}>>",
    )

    ranked = with_row_number(
        valid_pieces.select(*key_cols, "row"),
        ["length"],
        ["doc_id", "piece", "row"],
        "number",
    )
    # The plan is safe to broadcast: it has at most one row per length, up to the capacity.
    candidate_placements = F.filter(
        "placements", lambda placement: placement.first_rank < F.col("number")
    )
    assigned = ranked.join(F.broadcast(plan), "length").withColumn(
        "to", F.element_at(candidate_placements, -1)
    )
    positions = assigned.select(
        "row",
        F.expr(
            "to.first_sequence + (number - 1 - to.first_rank) div to.per_sequence"
        ).alias("sequence_id"),
        F.expr(
            "to.offset + (number - 1 - to.first_rank) % to.per_sequence * length"
        ).alias("offset"),
    )
    input_cols = (
        F.col("whole")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    )
    return (
        valid_pieces.select("row", "whole")
        .join(positions, "row")
        .select(*input_cols, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = EOS_TOKEN_ID,
    groups: int = NUM_LENGTH_GROUPS,
) -> DataFrame:
    """Run `tokenise_into_pieces` and `pack_pieces`, storing and shuffling the ids as varints until packing is done."""

    def decode_chunk(chunk: pa.RecordBatch) -> pa.Array:
        ids, offsets = arrays.unpack_varints(chunk["ids"])
        return arrays.to_binary(ids.astype("<u4"), offsets)

    @F.arrow_udf("binary")
    def decode_varints(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_chunk(chunk)
                for chunk in iter_chunks([pa.record_batch({"ids": ids})], "ids")
            ]
        )

    packed_pieces = pack_pieces(
        tokenise_into_pieces(docs, capacity, tokenizer, end_id, varints=True),
        capacity,
        groups,
    )
    return packed_pieces.withColumn("ids", decode_varints("ids"))


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows: sequence_id, concatenated `ids`, and the pieces' doc_ids and offsets."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
