"""Score texts with a trigram model of the corpus, stored as a sharded Elias-Fano trie.

The model is unpruned, so it grows with the corpus and is never loaded in full. Trigrams are
partitioned into shards of bounded size, each a file that one task builds and later memory-maps. During
scoring, each block of documents sends its distinct trigrams to their shards and receives five bytes per trigram.

A trigram's partition key is its shortest prefix that can't be a hot key: the first word if it is rare,
otherwise the first two words, or all three if the first two are both among the most frequent. This splits a
bounded number of contexts across shards. Their counts and backoffs are stored in files that all tasks memory-map.

Only ASCII letters are lower-cased. Rare words are identified by 62 bits of their hash.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.mapped_files import memory_map_arrays, write_arrays
from feedloom.llm.tasks import (
    batch_maker,
    iter_chunks,
    compute_num_groups,
    map_texts,
    releasing_shuffles,
    materialise,
    select_texts,
)
from feedloom.llm.trigram_trie import (
    PROBABILITIES,
    RARE,
    AbsoluteDiscounting,
    PrefixTree,
    build_trie,
    search_trie,
)
from feedloom.llm.words import (
    MAX_COMMON_WORDS,
    Words,
    count_words,
    hash_strings,
    lookup_word_ranks,
)
from feedloom.sources import files
from feedloom.sources.scratch import new_folder

# Ids of the start and end tokens. Common words take the following ids, in descending frequency order.
START, END, FIRST_WORD = 0, 1, 2
# Two-word contexts with both ids below this threshold are split across shards by the third word.
SPLIT_PAIR_WORDS = 512
SHARD_TOKENS = 500_000
BLOCK_BYTES = 3 << 20
_PRIME = 0x100000001B3


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model stored in `folder`. Only the fields are serialised to tasks, which memory-map the rest.

    `counts` and `backoffs` cover the contexts split across shards: each common id, followed by each split pair.
    """

    folder: str
    smoothing: AbsoluteDiscounting
    shards: int
    tokens: int
    distinct: int
    # The number of ids that are not hashes.
    common: int

    @classmethod
    def load(cls, folder: str) -> "TrigramModel":
        """Load a model from a folder written by `fit`."""
        header = memory_map_arrays(f"{folder}/model.arrow")
        return cls(
            folder,
            AbsoluteDiscounting(*header["smoothing"].tolist()),
            *header["sizes"].tolist(),
        )

    def __reduce__(self):
        return type(self), tuple(getattr(self, field.name) for field in fields(self))

    @cached_property
    def words(self) -> pa.Array:
        """The common words, in descending frequency order."""
        common_arrays = memory_map_arrays(f"{self.folder}/common.arrow")
        offsets = pa.py_buffer(common_arrays["offsets"])
        word_bytes = pa.py_buffer(common_arrays["letters"])
        return pa.StringArray.from_buffers(
            self.common - FIRST_WORD, offsets, word_bytes
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return memory_map_arrays(f"{self.folder}/common.arrow")["counts"]

    @cached_property
    def backoffs(self) -> np.ndarray:
        return memory_map_arrays(f"{self.folder}/model.arrow")["backoffs"]

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/{shard // 1000}/shard-{shard}.arrow"

    def split_slots(
        self, first: np.ndarray, second: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index into `counts` of each one- or two-word context, or -1 if it isn't split across shards."""
        if second is None:
            return np.where(first < self.common, first, -1)
        n_split_ids = min(self.common, SPLIT_PAIR_WORDS)
        return np.where(
            (first < n_split_ids) & (second < n_split_ids),
            self.common + first * n_split_ids + second,
            -1,
        )


def fit(
    docs: DataFrame,
    folder: str | None = None,
    smoothing: AbsoluteDiscounting = AbsoluteDiscounting(),
    common_words: int = MAX_COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> TrigramModel:
    """Count all trigrams in the documents (doc_id, text) and write the model to a new shared folder.

    An empty or null text contributes one end token, and duplicate rows are counted each time. With no documents,
    every token has probability 1. `common_words` and `shard_tokens` affect only the storage layout, not the counts.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    folder = folder or new_folder(spark)
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    vocabulary = count_words(texts, common_words, lower=True)
    n_texts = texts.count()
    n_tokens = vocabulary.total + n_texts
    counts = np.concatenate(
        [
            [n_texts, n_texts],
            vocabulary.counts,
            _count_split_pairs(texts, vocabulary.words),
        ]
    )
    n_shards = compute_num_groups(spark, n_tokens, shard_tokens)
    n_distinct = vocabulary.distinct + bool(n_texts)
    sizes = n_shards, n_tokens, n_distinct, FIRST_WORD + len(vocabulary.words)
    model, (word_bytes, offsets) = TrigramModel(
        folder, smoothing, *sizes
    ), arrays.from_binary(vocabulary.words)
    write_arrays(
        f"{folder}/common.arrow",
        {"letters": word_bytes, "offsets": offsets.astype(np.int32), "counts": counts},
    )
    header = {
        "backoffs": smoothing.backoff(counts, _build_shards(texts, model)),
        "sizes": np.array(sizes),
    }
    # Write this file last, as it marks the folder as complete.
    write_arrays(
        f"{folder}/model.arrow",
        header | {"smoothing": np.array(astuple(smoothing), float)},
    )
    return model


def score(docs: DataFrame, model: TrigramModel, waves: int = 2) -> DataFrame:
    """Return one row per input row with doc_id, n_tokens, n_known, base_score and score.

    `n_tokens` counts the words plus an end token, so it is 1 for an empty or null text. `n_known` counts the
    tokens seen in training. `score` is the text's log10 probability under the model, and `base_score` is the
    same under its unigram fallback with add-0.5 smoothing. Duplicate rows get identical results. Documents
    are scored in `waves` sequential batches to reduce peak scratch disk usage.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = waves * compute_num_groups(
        docs.sparkSession, total_bytes, waves * BLOCK_BYTES
    )
    bucketed = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
    scored = [
        materialise(
            _score_blocks(bucketed.filter(F.col("block") % waves == wave), model)
        )
        for wave in range(waves)
    ]
    return reduce(DataFrame.unionByName, scored)


def _encode(
    texts: pa.Array, common_words: pa.Array, hashed: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids, with START and END around each text, and text offsets. Rare words share an id unless `hashed`."""
    words = Words(pc.ascii_lower(texts))
    ids = lookup_word_ranks(common_words, words.dictionary) + FIRST_WORD
    rare_indices = np.flatnonzero(ids < FIRST_WORD)
    ids[rare_indices] = (
        RARE | (hash_strings(words.dictionary.take(rare_indices)) >> 2).astype(np.int64)
        if hashed
        else RARE
    )
    offsets = arrays.lengths_to_offsets(words.lengths + 2)
    tokens = np.full(offsets[-1], END)
    tokens[offsets[:-1]] = START
    tokens[arrays.expand_ranges(offsets[:-1] + 1, words.lengths)] = ids[words.ids]
    return tokens, offsets


def _sum_by_slot(df: DataFrame, n_slots: int) -> np.ndarray:
    """Sum `n` by `slot` into a dense array of length `n_slots`."""
    with releasing_shuffles(df.sparkSession):
        sums = df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_slots, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _count_split_pairs(texts: DataFrame, common_words: pa.Array) -> np.ndarray:
    top_words = pa.concat_arrays([common_words[: SPLIT_PAIR_WORDS - FIRST_WORD]])
    n_split_ids = FIRST_WORD + len(top_words)

    def count_pairs(chunk: pa.RecordBatch):
        tokens, _ = _encode(chunk["text"], top_words, hashed=False)
        starts = np.flatnonzero(
            (tokens[:-1] < n_split_ids)
            & (tokens[1:] < n_split_ids)
            & (tokens[:-1] != END)
        )
        return np.unique(
            tokens[starts] * n_split_ids + tokens[starts + 1], return_counts=True
        )

    return _sum_by_slot(
        map_texts(texts, count_pairs, "slot bigint, n bigint", size=BLOCK_BYTES),
        n_split_ids * n_split_ids,
    )


class _ShardedTrigrams:
    """The trigrams of a batch of texts, sorted by shard, with adjacent duplicates merged.

    A trigram starts at every token except END, and `starts` holds these positions. The last trigram
    of each text is padded with START. Sorting by hash makes nearly all duplicates adjacent.
    """

    def __init__(self, tokens: np.ndarray, model: TrigramModel):
        self.starts = np.flatnonzero(tokens != END)
        self._tokens = np.append(tokens, START)
        first = self._tokens[:-2]
        second = self._tokens[1:-1]
        third = self._tokens[2:]
        is_split_pair = np.maximum(first, second) < min(model.common, SPLIT_PAIR_WORDS)
        prefix_hashes = arrays.mix(
            (third * is_split_pair * _PRIME + second * (first < RARE)) * _PRIME + first
        )
        # Each sort key packs 32 bits of the prefix hash, as many bits of the third word's hash as fit, and the position.
        hashes = prefix_hashes ^ (((third * _PRIME).view(np.uint64) >> 20) & 0xFFFFFFFF)
        position_bits = len(tokens).bit_length()
        sort_keys = np.sort(
            hashes[self.starts] >> position_bits << position_bits
            | self.starts.view(np.uint64)
        )
        self._order = (sort_keys & ((1 << position_bits) - 1)).view(np.int64)
        self._new = arrays.run_start_mask(
            first[self._order], second[self._order], third[self._order]
        )
        shard_ids = (sort_keys[self._new] >> 32) * model.shards >> 32
        self.offsets = arrays.run_offsets(shard_ids)
        self.shards = shard_ids[self.offsets[:-1]]

    def trigrams(self) -> pa.Array:
        """Return the varint-encoded token ids of each shard's trigrams."""
        n_tokens = len(self._tokens)
        starts = self._order[self._new]
        data, byte_offsets = arrays.from_binary(
            arrays.pack_varints(self._tokens, np.arange(n_tokens + 1))
        )
        # Slicing the packed texts every three tokens, starting at positions 0, 1 and 2, yields every trigram.
        slices = [arrays.to_binary(data, byte_offsets[phase::3]) for phase in range(3)]
        row_indices = (
            arrays.lengths_to_offsets(list(map(len, slices)))[starts % 3] + starts // 3
        )
        data, byte_offsets = arrays.from_binary(
            pa.concat_arrays(slices).take(row_indices)
        )
        return arrays.to_binary(data, byte_offsets[self.offsets])

    def counts(self) -> pa.Array:
        """Return the varint-encoded occurrence counts of each shard's trigrams."""
        return arrays.pack_varints(
            np.diff(np.flatnonzero(self._new), append=len(self._new)), self.offsets
        )

    def places(self) -> np.ndarray:
        """Return the index of the deduplicated trigram for each position in `starts`."""
        trigram_indices = np.empty(len(self._tokens), np.int64)
        trigram_indices[self._order] = np.cumsum(self._new) - 1
        return trigram_indices[self.starts]


def _build_shards(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Write every shard and return the number of distinct words that follow each split context."""
    schema = "slot bigint, n bigint"
    make_batch = batch_maker(schema)

    def count_trigrams(chunk: pa.RecordBatch):
        sharded = _ShardedTrigrams(_encode(chunk["text"], model.words)[0], model)
        return sharded.shards, sharded.trigrams(), sharded.counts()

    def get_global_counts(local_counts: np.ndarray, *context: np.ndarray) -> np.ndarray:
        slots = model.split_slots(*context)
        return np.where(slots >= 0, model.counts[slots], local_counts)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree, counts = None, np.zeros(0, np.int64)
        for chunk in iter_chunks(batches, "trigrams", 2 * BLOCK_BYTES):
            trigrams = arrays.unpack_varints(chunk["trigrams"])[0].reshape(-1, 3)
            tree = PrefixTree(
                (
                    np.vstack([np.column_stack(tree.columns()), trigrams])
                    if tree
                    else trigrams
                ),
                model.common,
            )
            counts = np.append(counts, arrays.unpack_varints(chunk["counts"])[0])
            counts = np.bincount(tree.leaves, counts).astype(np.int64)
        write_arrays(
            model.shard_path(key[0].as_py()),
            build_trie(tree, counts, model.smoothing, get_global_counts),
        )
        first = tree.words[0][tree.parents[1]]
        pair_slots = model.split_slots(first, tree.words[1])
        slots = np.append(
            model.split_slots(first[pair_slots < 0]), pair_slots[tree.parents[2]]
        )
        yield make_batch(np.unique(slots[slots >= 0], return_counts=True))

    trigram_counts = map_texts(
        texts,
        count_trigrams,
        "shard bigint, trigrams binary, counts binary",
        size=BLOCK_BYTES,
    )
    # Add a sentinel trigram that can't occur in any text, so that every shard gets a file.
    sentinels = texts.sparkSession.range(model.shards).select(
        "id", F.lit(bytes([END] * 3)), F.lit(bytes([1]))
    )
    successor_counts = _sum_by_slot(
        trigram_counts.union(sentinels)
        .groupBy("shard")
        .applyInArrow(build_shard, schema),
        len(model.counts),
    )
    n_split_ids = min(model.common, SPLIT_PAIR_WORDS)
    successor_counts[:n_split_ids] += np.count_nonzero(
        model.counts[model.common :].reshape(n_split_ids, n_split_ids), axis=1
    )
    return successor_counts


def _score_blocks(texts: DataFrame, model: TrigramModel) -> DataFrame:
    requests_schema = "block bigint, shard bigint, trigrams binary"
    responses_schema = "block bigint, shard bigint, counts binary, codes binary"
    scores_schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    make_requests, make_responses, make_scores = map(
        batch_maker, (requests_schema, responses_schema, scores_schema)
    )

    def encode_chunk(chunk: pa.RecordBatch):
        return (
            chunk["block"],
            chunk["doc_id"],
            arrays.pack_varints(*_encode(chunk["text"], model.words)),
        )

    def build_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        sharded = _ShardedTrigrams(
            arrays.unpack_varints(block.sort_by("tokens")["tokens"])[0], model
        )
        return pa.table(
            make_requests(
                [
                    np.full(len(sharded.shards), key[0].as_py()),
                    sharded.shards,
                    sharded.trigrams(),
                ]
            )
        )

    def lookup_trigrams(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trie = memory_map_arrays(model.shard_path(key[0].as_py()))
        for chunk in iter_chunks(batches, "trigrams", BLOCK_BYTES):
            ids, offsets = arrays.unpack_varints(chunk["trigrams"])
            counts, codes = search_trie(
                trie, PrefixTree(ids.reshape(-1, 3), model.common)
            )
            packed = arrays.pack_varints(counts, offsets // 3), arrays.to_binary(
                codes, offsets // 3
            )
            yield make_responses([chunk["block"], chunk["shard"], *packed])

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Sort as in `build_requests`, so that the sharded trigrams line up with the responses.
        block = block.sort_by("tokens")
        return pa.table(
            make_scores(
                [
                    block["doc_id"].to_numpy(),
                    *_compute_text_scores(block["tokens"], responses, model),
                ]
            )
        )

    encoded = map_texts(
        texts,
        encode_chunk,
        "block bigint, doc_id bigint, tokens binary",
        size=2 * BLOCK_BYTES,
    )
    blocks = encoded.groupBy("block")
    responses = (
        blocks.applyInArrow(build_requests, requests_schema)
        .groupBy("shard")
        .applyInArrow(lookup_trigrams, responses_schema)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, scores_schema
    )


def _compute_text_scores(
    packed_tokens: pa.ChunkedArray, responses: pa.Table, model: TrigramModel
) -> list[np.ndarray]:
    """Interpolate the shard responses into text scores. The trigram starting at a token helps score the next two."""
    tokens, offsets = arrays.unpack_varints(packed_tokens)
    sharded = _ShardedTrigrams(tokens, model)
    responses = responses.sort_by("shard")
    trigram_indices = sharded.places()
    prev_token = tokens[sharded.starts]
    token = tokens[sharded.starts + 1]
    codes = (
        arrays.from_binary(responses["codes"])[0]
        .reshape(-1, 4)
        .take(trigram_indices, axis=0)
    )
    word_backoff, discounted_bigram, pair_backoff, discounted_trigram = (
        PROBABILITIES[column] for column in codes.T
    )
    # A shard sees only part of a split context, or none of it, so override its values with the global ones.
    word_slots = model.split_slots(prev_token)
    pair_slots = model.split_slots(prev_token, token)
    np.copyto(word_backoff, model.backoffs[word_slots], where=word_slots >= 0)
    split_indices = np.flatnonzero(pair_slots >= 0)
    pair_backoff[split_indices] = model.backoffs[pair_slots[split_indices]]
    discounted_bigram[split_indices] = model.smoothing.own(
        model.counts[pair_slots[split_indices]], model.counts[word_slots[split_indices]]
    )

    rare_counts = np.roll(
        arrays.unpack_varints(responses["counts"])[0][trigram_indices], -1
    )
    counts = np.where(token < RARE, model.counts[model.split_slots(token)], rare_counts)
    unigram_probs = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    bigram_probs = discounted_bigram + word_backoff * unigram_probs
    trigram_probs = np.where(
        prev_token == START,
        bigram_probs,
        np.roll(discounted_trigram, 1) + np.roll(pair_backoff, 1) * bigram_probs,
    )

    offsets = offsets - np.arange(len(offsets))
    base_score, text_score = (
        np.add.reduceat(np.log10(probs), offsets[:-1])
        for probs in (unigram_probs, trigram_probs)
    )
    return [
        np.diff(offsets),
        arrays.row_sums(counts > 0, offsets),
        base_score,
        text_score,
    ]
