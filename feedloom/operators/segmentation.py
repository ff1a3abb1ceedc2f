"""Dictionary-based word segmentation for Han text, which is written without spaces.

A dictionary is a (word, frequency, tag) table of any size, with one row per word. Each distinct run
of Han characters is joined to it, then segmented into the most probable sequence of matching words.
Runs are deduplicated first, so each is segmented once however many articles contain it.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import STOP_WORDS, strip_tags
from feedloom.functions.vectors import to_lists
from feedloom.operators.skew import lookup_join
from feedloom.session import shuffle_partitions
from feedloom.sources.scratch import materialize

# Part-of-speech tags: those starting with "n" are nouns, "x" is a dictionary term with no other tag,
# and "eng" is a run of non-Han letters. Out-of-vocabulary text is tagged as a name or filtered out.
NOUN_TAG = "n"
TERM_TAG = "x"
FOREIGN_TAG = "eng"
NAME_TAG = "nz"
UNKNOWN_TAG = "un"
# Parts of speech included in the TextRank graph.
GRAPH_TAGS = ("n", "nr", "ns", "nt", "nw", "nz", "x", "c", "eng")
# Stop words are embedded in the query plan as literals, so the list size is capped.
MAX_STOP_WORDS = 100_000

_HAN_RUN_PATTERN = r"\p{IsHan}+"
_NON_HAN_RUN_PATTERN = r"[\p{L}&&[^\p{IsHan}]]+"


def _trim_to_null(col_name: str) -> Column:
    return F.nullif(
        F.regexp_replace(col_name, r"^[\s\p{Z}]++|[\s\p{Z}]++$", ""), F.lit("")
    ).alias(col_name)


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Deduplicate the lines of a dictionary file by word, keeping the one with the highest `entry_id`.

    Words and tags are trimmed and tags lower-cased. Blank tags and frequencies below 1 become null.
    """
    frequency = F.when(F.col("frequency") > 0, F.col("frequency")).alias("frequency")
    entry = F.struct(frequency, F.lower(_trim_to_null("tag")).alias("tag"))
    latest_entries = lines.groupBy(_trim_to_null("word")).agg(
        F.max_by(entry, "entry_id").alias("entry")
    )
    return latest_entries.filter(F.col("word").isNotNull()).select("word", "entry.*")


def collect_stop_words(lines: DataFrame) -> list[str]:
    """Collect the distinct `word` values to the driver, trimmed and lower-cased."""
    words = (
        lines.select(F.lower(_trim_to_null("word")))
        .dropna()
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"there may be at most {MAX_STOP_WORDS} stop words")
    return sorted(word for (word,) in words)


def mine_dictionary(
    articles: DataFrame, max_length: int, min_articles: int = 2
) -> DataFrame:
    """Build a fallback dictionary from whole Han runs up to `max_length` found in at least `min_articles` articles."""
    runs = F.array_distinct(
        F.regexp_extract_all(strip_tags(F.col("sentence")), F.lit(_HAN_RUN_PATTERN), 0)
    )
    return (
        articles.select(F.explode(runs).alias("word"))
        .filter(F.char_length("word") <= max_length)
        .groupBy("word")
        .agg(F.count("*").alias("frequency"), F.lit(TERM_TAG).alias("tag"))
        .filter(F.col("frequency") >= min_articles)
    )


def with_user_terms(dictionary: DataFrame, terms: DataFrame) -> DataFrame:
    """Merge site-specific terms into the dictionary, overriding existing entries.

    A missing frequency defaults to the dictionary's maximum, so the term is not split. A missing tag
    falls back to the word's tag in the base dictionary, if any.
    """
    max_frequency = dictionary.agg(F.max("frequency")).first()[0] or 1
    overrides = terms.select(
        "word", F.coalesce("frequency", F.lit(max_frequency)), "tag"
    ).toDF("word", "own_frequency", "own_tag")
    merged_cols = (
        F.coalesce(f"own_{name}", name).alias(name) for name in ("frequency", "tag")
    )
    return dictionary.join(overrides, "word", "full").select("word", *merged_cols)


def tag_segments(
    articles: DataFrame, dictionary: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Split each article into ordered (word, tag) `pieces`: segmented Han runs and runs of non-Han letters.

    An out-of-vocabulary span forms one segment, which is tagged as a name if `keep_unknown` is set.
    """
    all_runs = F.regexp_extract_all(
        strip_tags(F.col("sentence")),
        F.lit(f"{_HAN_RUN_PATTERN}|{_NON_HAN_RUN_PATTERN}"),
        0,
    )
    runs = materialize(
        articles.select(
            "article_id",
            "channel_id",
            F.posexplode_outer(all_runs).alias("place", "run"),
        )
    )
    han_runs = (
        runs.select("run").filter(F.col("run").rlike(_HAN_RUN_PATTERN)).distinct()
    )
    segmented_runs = _segment_runs(
        han_runs, dictionary, NAME_TAG if keep_unknown else UNKNOWN_TAG
    )

    foreign_pieces = F.array(
        F.struct(F.col("run").alias("word"), F.lit(FOREIGN_TAG).alias("tag"))
    )
    indexed_pieces = F.when(
        F.col("run").isNotNull(),
        F.struct("place", F.coalesce("pieces", foreign_pieces).alias("pieces")),
    )
    return (
        lookup_join(runs, segmented_runs, ["run"], "left")
        .groupBy("article_id", "channel_id")
        .agg(
            F.flatten(F.sort_array(F.collect_list(indexed_pieces))["pieces"]).alias(
                "pieces"
            )
        )
    )


def segment(
    articles: DataFrame,
    dictionary: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
    keep_unknown: bool = True,
) -> DataFrame:
    """Return each article's `tokens` and `graph_tokens`, with one element per segment and null where filtered out.

    Tokens are nouns, dictionary terms and foreign words; graph tokens, used by TextRank, have a tag in
    `GRAPH_TAGS`. Both exclude stop words, single characters and two-letter foreign words.
    """

    def word_or_null(piece: Column, has_allowed_tag: Column) -> Column:
        is_long_enough = F.char_length(piece["word"]) >= F.when(
            piece["tag"] == FOREIGN_TAG, 3
        ).otherwise(2)
        return F.when(
            has_allowed_tag
            & is_long_enough
            & ~F.lower(piece["word"]).isin(*stop_words),
            piece["word"],
        )

    def to_token(piece: Column) -> Column:
        return word_or_null(
            piece,
            piece["tag"].startswith(NOUN_TAG)
            | piece["tag"].isin(TERM_TAG, FOREIGN_TAG),
        )

    return tag_segments(articles, dictionary, keep_unknown).select(
        "article_id",
        "channel_id",
        F.transform("pieces", to_token).alias("tokens"),
        F.transform(
            "pieces", lambda piece: word_or_null(piece, piece["tag"].isin(*GRAPH_TAGS))
        ).alias("graph_tokens"),
    )


def _segment_runs(
    runs: DataFrame, dictionary: DataFrame, unknown_tag: str
) -> DataFrame:
    """Segment each distinct run into `pieces`."""
    valid_words = dictionary.filter(
        (F.col("frequency") > 0) & (F.char_length("word") > 0)
    )
    total_frequency, max_length = valid_words.agg(
        F.sum(F.col("frequency").cast("double")), F.max(F.char_length("word"))
    ).first()
    total_frequency, max_length = total_frequency or 1, max_length or 1
    entries = valid_words.select(
        F.left("word", F.lit(2)).alias("head"),
        "word",
        F.char_length("word").alias("length"),
        F.log(total_frequency / F.col("frequency")).alias("cost"),
        F.coalesce("tag", F.lit(TERM_TAG)).alias("tag"),
    )

    # Key by digest to avoid shuffling the full run once per character. Runs are small at shuffle time
    # and are exploded afterwards, so their partitions must not be coalesced.
    keyed_runs = runs.withColumn("digest", F.unhex(F.sha2("run", 256)))
    keyed_runs = keyed_runs.repartition(shuffle_partitions(runs.sparkSession), "digest")
    chars = F.col("letters")
    windows = F.transform(
        chars, lambda _, start: F.array_join(F.slice(chars, start + 1, max_length), "")
    )
    prefixes = F.array_distinct(
        F.array(F.left("window", F.lit(1)), F.left("window", F.lit(2)))
    )
    candidates = (
        keyed_runs.select(
            "digest", F.regexp_extract_all("run", F.lit("."), 0).alias("letters")
        )
        .select("digest", F.posexplode(windows).alias("start", "window"))
        .withColumn("head", F.explode(prefixes))
    )
    matches = (
        lookup_join(candidates, entries, ["head"])
        .filter(F.col("window").startswith(F.col("word")))
        .groupBy("digest")
        .agg(
            F.collect_list(F.struct("start", "length", "cost", "tag")).alias("matches")
        )
    )

    @F.arrow_udf("array<struct<word string, tag string>>")
    def segment_udf(run_batch: pa.Array, match_batch: pa.Array) -> pa.Array:
        return _segment_batch(
            run_batch, match_batch, math.log(2 * total_frequency), unknown_tag
        )

    return keyed_runs.join(matches, "digest", "left").select(
        "run", segment_udf("run", "matches").alias("pieces")
    )


def _segment_batch(
    runs: pa.Array, matches: pa.ListArray, unknown_cost: float, unknown_tag: str
) -> pa.ListArray:
    """Concatenate a batch of runs and segment them into dictionary words and out-of-vocabulary spans."""
    run_offsets = np.cumulative_sum(
        pc.utf8_length(runs).to_numpy(), include_initial=True
    )
    num_chars = run_offsets[-1]
    flat_matches = matches.flatten()
    base_offsets = np.repeat(run_offsets[:-1], matches.value_lengths().fill_null(0))
    starts = np.append(
        np.arange(num_chars), base_offsets + flat_matches.field("start").to_numpy()
    )
    ends = starts + np.append(np.ones(num_chars, int), flat_matches.field("length"))
    path = _shortest_path(
        starts,
        ends,
        np.append(np.full(num_chars, unknown_cost), flat_matches.field("cost")),
    )

    is_known = path >= num_chars
    path = path[
        is_known | np.append(True, is_known[:-1]) | np.isin(starts[path], run_offsets)
    ]
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), "")[
        0
    ].as_buffer()
    char_byte_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 != 2)
    word_offsets = np.append(char_byte_offsets[starts[path]], len(text)).astype(
        np.int32
    )
    words = pa.StringArray.from_buffers(len(path), pa.py_buffer(word_offsets), text)
    tags = pa.concat_arrays([pa.array([unknown_tag]), flat_matches.field("tag")]).take(
        np.maximum(path - num_chars + 1, 0)
    )
    pieces = pa.StructArray.from_arrays([words, tags], ["word", "tag"])
    return to_lists(pieces, np.diff(np.searchsorted(starts[path], run_offsets)))


def _shortest_path(
    starts: np.ndarray, ends: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the ordered edge indices of the minimum-cost path through the text. Ties go to the longer edge.

    Every path visits the cut points (positions no edge spans), so the subgraphs between them are solved in one batch.
    """
    num_positions = ends.max()
    crossing_counts = np.cumsum(
        np.bincount(starts + 1, minlength=num_positions + 1)
        - np.bincount(ends, minlength=num_positions + 1)
    )
    cut_points = np.flatnonzero(crossing_counts == 0)
    distance_to_cut = cut_points[np.searchsorted(cut_points, starts, "right")] - starts
    order = np.argsort(distance_to_cut, kind="stable")
    cost_from = np.zeros(num_positions + 1)
    best_edge = np.zeros(num_positions, np.int64)
    for lo, hi in pairwise(
        np.searchsorted(distance_to_cut[order], np.arange(1, distance_to_cut.max() + 2))
    ):
        edges = order[lo:hi]
        path_costs = costs[edges] + np.where(
            crossing_counts[ends[edges]] > 0, cost_from[ends[edges]], 0
        )
        ranked = np.lexsort((-ends[edges], path_costs, starts[edges]))
        positions, best_idx = np.unique(starts[edges[ranked]], return_index=True)
        cost_from[positions], best_edge[positions] = (
            path_costs[ranked[best_idx]],
            edges[ranked[best_idx]],
        )

    visited = np.zeros(num_positions, bool)
    positions = cut_points[:-1]
    while len(positions):
        visited[positions] = True
        positions = ends[best_edge[positions]]
        positions = positions[crossing_counts[positions] > 0]
    return best_edge[visited]
