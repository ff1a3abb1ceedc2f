"""Document quality filters based on symbol and repetition counts and on tokeniser fertility.

Low-quality text tokenises differently from prose in the same language: it yields shorter or longer
tokens, more byte fallback, or lower token entropy. Each metric gets an acceptance band around its median
over all documents of the same language and script, and a document outside any band is rejected.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.subwords import WordCache, open_vocabulary, read_vocabulary
from feedloom.llm.tasks import (
    WorkerSingleton,
    batch_maker,
    iter_chunks,
    optional_text,
    materialise,
    sanitise_text,
)
from feedloom.llm.words import Words, to_code_points, hash_strings
from feedloom.operators.skew import lookup_join

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)
# Entropy is computed over segments of up to this many tokens, so it is comparable across text lengths.
ENTROPY_TOKENS = 64
# Minimum half-width of each band. MAX_DEVIATIONS times the sampling spread for the document's length
# is added to it, so shorter documents get wider bands.
TOLERANCES = {"chars_per_token": 0.2, "fallback_share": 0.05, "token_entropy": 0.02}
MAX_DEVIATIONS = 3.5
# Minimum number of documents needed to fit bands for a language or script.
MIN_DOCUMENTS = 20
_SIGNATURE_WORDS = 5
# Values are capped at this and rounded to three decimals before taking medians, to bound histogram size.
_LARGEST_VALUE = 32

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_quality_metrics(
    docs_df: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    with_rows: bool = False,
) -> DataFrame:
    """Compute quality metrics for each input row (doc_id, text, optional lang). Null or blank text yields zeros.

    - n_words, word_chars, n_symbols: counts of words, their code points, and characters in `SYMBOLS`.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words covered by 8-grams that occur more than once in the text.
    - base_failed: whether the text has too few words or too many repeated words.
    - signature: MinHash of the five-word shingles, shared by exact duplicates and most near duplicates.
    - script: the most common script among the letters, or "Other" if none. Ties follow `SCRIPTS` order.
    - n_tokens, chars_per_token, fallback_share, token_entropy: means across the vocabularies. Each word is
      tokenised as if preceded by a space. Entropy is normalised by its maximum possible value.
    - row: the original input row, if `with_rows` is set. It is not serialised to Python.
    """
    shared_scorer = WorkerSingleton(
        docs_df.sparkSession,
        _FertilityScorer,
        [(name, read_vocabulary(name)) for name in vocabularies],
    )
    columns = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in ("n_tokens", *TOLERANCES)),
    ]
    schema = f"script string, signature bigint, {', '.join(columns)}"
    make_batch = batch_maker(schema)

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> pa.StructArray:
        words = Words(chunk["text"])
        scorer = shared_scorer.get()
        script = scorer.scripts(chunk["text"])
        counts = _compute_basic_counts(chunk["text"], words)
        return make_batch(
            [script, _compute_signatures(words), *counts, *scorer.measures(words)]
        ).to_struct_array()

    @F.arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_chunk_metrics(chunk)
                for chunk in iter_chunks([pa.record_batch({"text": texts})], "text")
            ]
        )

    metrics_df = docs_df.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        optional_text(docs_df, "lang").alias("lang"),
        metrics_udf(sanitise_text(F.col("text"))).alias("measures"),
        F.struct("*").alias("row"),
    )
    metrics_df = metrics_df.select(
        "doc_id", "lang", "measures.*", *(["row"] if with_rows else [])
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def fit_bands(metrics_df: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Compute each metric's median and spread (`bands`) per script and per script/language pair (`peers`).

    Uses all documents that pass the basic count checks, deduplicated by signature so that a heavily
    duplicated document cannot narrow the bands around itself. The spread is the median absolute
    deviation scaled to a standard deviation, which is robust to a minority of low-quality documents.
    """
    metric_names = ("n_tokens", *TOLERANCES)
    metric_map = F.create_map(
        *(part for name in metric_names for part in (F.lit(name), _scale_metric(name)))
    )
    signature_groups = metrics_df.filter("NOT base_failed").groupBy(
        "lang", "script", "signature"
    )
    deduplicated_df = signature_groups.agg(
        *(F.min(name).alias(name) for name in metric_names)
    )
    peers_df = deduplicated_df.select(
        F.explode(F.array(*_peer_group_keys())).alias("peers"), *metric_names
    )
    unpivoted_df = peers_df.filter("peers IS NOT NULL").select(
        "peers", F.explode(metric_map).alias("measure", "value")
    )
    rounded_value = F.round(F.least("value", F.lit(_LARGEST_VALUE)), 3).alias("value")
    histogram_df = unpivoted_df.groupBy("peers", "measure", rounded_value).count()
    median = F.percentile("value", 0.5, F.col("count")).over(
        Window.partitionBy("peers", "measure")
    )
    stats_df = (
        histogram_df.withColumn("median", median)
        .groupBy("peers", "measure", "median")
        .agg(
            (
                1.4826
                * F.percentile(
                    F.abs(F.col("value") - F.col("median")), 0.5, F.col("count")
                )
            ).alias("spread"),
            F.sum("count").alias("documents"),
        )
    )
    entries = F.collect_list(F.struct("measure", F.struct("median", "spread")))
    eligible_df = stats_df.filter(F.col("documents") >= min_documents)
    return eligible_df.groupBy("peers").agg(F.map_from_entries(entries).alias("bands"))


def apply_quality_bands(
    metrics_df: DataFrame,
    bands_df: DataFrame,
    max_deviations: float = MAX_DEVIATIONS,
    tolerances: Mapping[str, float] = TOLERANCES,
) -> DataFrame:
    """Add `outside` (the metrics outside their band) and `kept` (no such metrics, and the basic checks pass).

    If a document's language is null or has no bands, fall back to the bands for its script. If those are
    also missing, only the basic count checks apply. Band boundaries are inclusive.
    """
    joined_df = metrics_df
    for name, peer_key in zip(("of_language", "of_script"), _peer_group_keys()):
        joined_df = lookup_join(
            joined_df.withColumn("peers", peer_key),
            bands_df.withColumnRenamed("bands", name),
            ["peers"],
            "left",
        )
    bands = F.coalesce("of_language", "of_script")
    length_factor = F.sqrt(
        F.pow(2, bands["n_tokens"]["median"] - _scale_metric("n_tokens"))
    )

    def flag_outlier(name: str) -> Column:
        half_width = (
            tolerances[name] + max_deviations * length_factor * bands[name]["spread"]
        )
        return F.when(
            F.abs(F.col(name) - bands[name]["median"]) > half_width, F.lit(name)
        )

    flagged_df = joined_df.select(
        *metrics_df.columns,
        F.array_compact(F.array(*map(flag_outlier, tolerances))).alias("outside"),
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outside") == 0)
    )


def apply_quality_rules(
    docs_df: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Check each row's metrics against bands fitted on the same corpus. Duplicate rows get identical results."""
    metrics_df = materialise(compute_quality_metrics(docs_df, vocabularies))
    return apply_quality_bands(metrics_df, materialise(fit_bands(metrics_df)))


def drop_low_quality(
    docs_df: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Return the rows with a non-null id that pass `apply_quality_rules`, preserving all columns.

    Each row is materialised with its metrics while the bands are fitted. This avoids shuffling text to join
    the results back, however many rows are rejected, and rows that share an id are filtered independently.
    """
    metrics_df = materialise(
        compute_quality_metrics(docs_df, vocabularies, with_rows=True)
    )
    return (
        apply_quality_bands(metrics_df, materialise(fit_bands(metrics_df)))
        .filter("kept")
        .select("row.*")
    )


def _peer_group_keys() -> tuple[Column, Column]:
    language_key = F.when(F.col("lang") != "", F.concat_ws("/", "script", "lang"))
    return language_key, F.col("script")


def _scale_metric(name: str) -> Column:
    return F.log2(F.col(name) + 1) if name == "n_tokens" else F.col(name)


def _compute_basic_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    word_chars = arrays.row_sums(
        pc.utf8_length(words.dictionary).to_numpy()[words.ids], words.offsets
    )
    word_bytes, byte_offsets = arrays.from_binary(words.dictionary)
    symbol_counts = arrays.row_sums(
        np.isin(word_bytes, list(SYMBOLS.encode()), kind="table"), byte_offsets
    )

    lines = pc.split_pattern(texts, "\n")
    encoded_lines = lines.values.dictionary_encode()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    keys = np.sort(
        (
            arrays.lengths_to_row_indices(lines.value_lengths()) << 32
            | encoded_lines.indices.to_numpy()
        )[has_word]
    )
    n_dup_lines = np.bincount(
        keys[~arrays.run_start_mask(keys)] >> 32, minlength=len(texts)
    )

    starts, _ = words.windows(REPEAT_WINDOW)
    duplicate_windows, _ = arrays.find_duplicate_windows(
        arrays.lengths_to_row_indices(words.lengths) << 32 | words.ids,
        starts,
        REPEAT_WINDOW,
    )
    is_repeated = arrays.coverage_mask(
        starts[duplicate_windows],
        starts[duplicate_windows] + REPEAT_WINDOW,
        len(words.ids),
    )
    n_symbols, n_repeated = (
        arrays.row_sums(values, words.offsets)
        for values in (symbol_counts[words.ids], is_repeated)
    )
    return [words.lengths, word_chars, n_symbols, n_dup_lines, n_repeated]


def _compute_signatures(words: Words) -> np.ndarray:
    starts, text_indices = words.windows(_SIGNATURE_WORDS)
    hashes = arrays.window_hashes(
        hash_strings(words.dictionary)[words.ids], _SIGNATURE_WORDS
    )
    min_hashes = np.full(len(words.lengths), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64)[starts])
    return min_hashes


class _FertilityScorer:
    """Computes fertility metrics and detects scripts using per-worker vocabularies and a script lookup table."""

    def __init__(self, vocabulary_files: Sequence[tuple[str, bytes]]):
        self._vocabularies = [open_vocabulary(*file) for file in vocabulary_files]
        self._cache = WordCache(
            [vocabulary.encode for vocabulary in self._vocabularies]
        )
        characters = "".join(map(chr, range(0x40000)))
        self._script_of = np.full(len(characters), len(SCRIPTS) + 1, np.uint8)
        for index, name in reversed(list(enumerate((*SCRIPTS, "Letter")))):
            for match in regex.finditer(rf"\p{{{name}}}+", characters):
                self._script_of[match.start() : match.end()] = index

    def scripts(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(texts.to_pylist(), " ")
        script_ids = self._script_of.take(code_points, mode="clip")
        letter_counts = np.zeros((len(SCRIPTS) + 1, len(texts)), np.int64)
        for index in range(len(letter_counts)):
            if (in_script := script_ids == index).any():
                letter_counts[index] = np.add.reduceat(
                    in_script, offsets[:-1], dtype=np.int64
                )
        return pa.array((*SCRIPTS, "Other")).take(
            np.where(
                letter_counts.any(axis=0), letter_counts.argmax(axis=0), len(SCRIPTS)
            )
        )

    def measures(self, words: Words) -> np.ndarray:
        char_counts = arrays.row_sums(
            pc.utf8_length(words.dictionary).to_numpy()[words.ids], words.offsets
        )
        metrics = []
        for vocabulary, (tokens, offsets) in zip(
            self._vocabularies, self._cache.encode(words)
        ):
            token_counts = np.diff(offsets)
            fallback_counts = arrays.row_sums(vocabulary.fallback[tokens], offsets)
            per_token = 1 / np.maximum(token_counts, 1)
            metrics.append(
                [
                    token_counts,
                    char_counts * per_token,
                    fallback_counts * per_token,
                    _compute_token_entropy(tokens, token_counts),
                ]
            )
        return np.mean(metrics, axis=0)


def _compute_token_entropy(tokens: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Compute each text's token entropy over evenly sized segments, normalised so all-distinct tokens score 1."""
    n_segments = -(-token_counts // ENTROPY_TOKENS)
    text_indices = arrays.lengths_to_row_indices(n_segments)
    segment_indices = arrays.expand_ranges(np.zeros_like(token_counts), n_segments)
    segment_sizes = (token_counts[text_indices] + segment_indices) // n_segments[
        text_indices
    ]
    keys = np.sort(arrays.lengths_to_row_indices(segment_sizes) << 32 | tokens)
    run_offsets = arrays.run_offsets(keys)
    repeated_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    frequencies = run_offsets[repeated_runs + 1] - run_offsets[repeated_runs]
    max_entropy = np.bincount(
        text_indices, segment_sizes * np.log2(segment_sizes), len(token_counts)
    )
    redundancy = np.bincount(
        text_indices[keys[run_offsets[repeated_runs]] >> 32],
        frequencies * np.log2(frequencies),
        len(token_counts),
    )
    return (max_entropy - redundancy) / np.maximum(max_entropy, 1)
