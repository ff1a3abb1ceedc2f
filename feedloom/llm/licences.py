"""Detect licences by the digest of their normalised text, using only Spark SQL.

Normalisation removes differences that don't change a licence: case, punctuation, line breaks,
list numbers, copyright lines and regional spellings. Any other change produces a different digest, so a
licence with an added or altered clause never matches the full original text.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.known_licences import (
    FAMILIES,
    NOTICE_TEMPLATES,
    iter_full_texts,
    iter_licence_names,
    iter_licence_texts,
)
from feedloom.llm.tasks import select_texts
from feedloom.operators.skew import lookup_join
from feedloom.sources.scratch import materialize

SCOPES = ("text", "paragraph", "line")
# Broadcast up to this many known digests. Larger tables use a join whose skewed partitions Spark can split.
MAX_BROADCAST_DIGESTS = 200_000
# Maps variant spellings or stems to their canonical equivalent in licence text.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}
# No spelling replacement changes the count of this letter, so texts with the same digest have the same count.
SPELLING_INVARIANT_LETTER = "i"
# Matches any comment markers, then a copyright notice (optionally followed by "all rights reserved") or a list number.
_LINE_NOISE = (
    r"(?m)^[^\p{L}\p{N}©(\n]*+(?:(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\) *+[0-9]{4}|©).*+"
    r"(?:\r?\n[^\p{L}\n]*+all rights reserved\.?)?|\(?(?:[0-9]{1,2}|[a-h])[.)](?= ))"
)


def normalise_lines(text: Column) -> Column:
    """Lower-case the text, remove copyright lines and list numbers, and replace punctuation with spaces."""
    cleaned = F.regexp_replace(
        F.replace(F.lower(text), F.lit(" & "), F.lit(" and ")), _LINE_NOISE, ""
    )
    return F.regexp_replace(cleaned, r"[^a-z \n\p{L}\p{N}]++", " ")


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 of `normalise_lines` output after collapsing whitespace and normalising spelling."""
    text = F.trim(F.regexp_replace(lines, r"\n[ \n]*+| [ \n]++", " "))
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return (licence, text) rows for common licences, file headers and one-line notices."""
    templates = _create_licence_df(spark, iter_licence_names()).select(
        "*", F.explode(F.lit(list(NOTICE_TEMPLATES))).alias("notice")
    )
    notices = templates.select(
        "licence", F.replace("notice", F.lit("{}"), "text").alias("text")
    )
    return _create_licence_df(
        spark, [*iter_licence_texts(), *iter_full_texts()]
    ).unionByName(notices)


def read_licence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read (licence, text) rows from a folder with one file per licence, named by its identifier (`.txt` is optional)."""
    licence_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        licence_id.alias("licence"), F.col("value").alias("text")
    )


def find_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return a (doc_id, licence, scope, digest) row for each full text, paragraph or line matching a known licence.

    `known_licences` has columns (licence, text) and defaults to the built-in table. Rows with a null or no words
    are ignored. Document parts that can't match are filtered out before hashing: those far longer than every
    known text, and those whose `SPELLING_INVARIANT_LETTER` count differs from that of every known text.
    """
    known_licences = (
        load_builtin_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    normalised = known_licences.select(
        "licence", normalise_lines(F.col("text")).alias("part")
    )
    valid_licences = normalised.filter(
        F.col("licence").isNotNull() & (_count_non_whitespace_bytes() > 0)
    )
    digests = valid_licences.groupBy(
        "licence", canonical_digest(F.col("part")).alias("digest")
    )
    digests = materialize(
        digests.agg(
            F.max(_count_non_whitespace_bytes()).alias("letters"),
            F.max(_count_invariant_letter()).alias("tally"),
        )
    )
    n_digests, max_bytes, letter_counts = digests.agg(
        F.count("*"), F.zeroifnull(F.max("letters")), F.collect_set("tally")
    ).first()
    digests = F.broadcast(digests) if n_digests <= MAX_BROADCAST_DIGESTS else digests

    lines = select_texts(docs).select(
        "doc_id", normalise_lines(F.col("text")).alias("lines")
    )
    paragraphs = F.split("lines", r"\n *+\n")
    parts_by_scope = F.array(
        F.array("lines"),
        F.array_remove(paragraphs, F.col("lines")),
        F.split("lines", "\n"),
    )
    scopes = lines.select(
        "doc_id", F.posexplode(parts_by_scope).alias("scope", "parts")
    )
    scope = F.get(F.lit(list(SCOPES)), "scope").alias("scope")
    parts = scopes.select("doc_id", scope, F.explode("parts").alias("part"))
    candidates = parts.filter(
        _count_invariant_letter().isin(letter_counts)
        & _count_non_whitespace_bytes().between(1, 2 * max_bytes)
    )
    hashed = candidates.withColumn("digest", canonical_digest(F.col("part")))
    matches = lookup_join(
        hashed.drop("part"), digests.drop("letters", "tally"), ["digest"]
    )
    return matches.select("doc_id", "licence", "scope", "digest")


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return one row per input row with doc_id, sorted `licences`, their strictest `family`, and `is_licence_text`.

    `is_licence_text` is true if the whole document matches a known text. If nothing matches, as with a null or
    blank text, `licences` is empty and `family` is null. Licences not listed in `FAMILIES` also have a null
    family. Duplicate rows get identical results.
    """
    matches = (
        find_licences(docs, known_licences)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.bool_or(F.col("scope") == "text").alias("whole"),
        )
    )
    family_exprs = [
        F.when(F.arrays_overlap("licences", F.lit(list(licence_ids))), family)
        for family, licence_ids in FAMILIES.items()
    ]
    return (
        select_texts(docs)
        .select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
            F.coalesce(*reversed(family_exprs)).alias("family"),
            F.coalesce("whole", F.lit(False)).alias("is_licence_text"),
        )
    )


def _count_non_whitespace_bytes() -> Column:
    """Count the non-whitespace bytes in `part`. Spelling variants never halve or double this count."""
    return F.octet_length(F.replace(F.replace("part", F.lit(" ")), F.lit("\n")))


def _count_invariant_letter() -> Column:
    """Count the occurrences of `SPELLING_INVARIANT_LETTER` in `part`."""
    return F.octet_length("part") - F.octet_length(
        F.replace("part", F.lit(SPELLING_INVARIANT_LETTER))
    )


def _create_licence_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    licences, texts = map(list, zip(*pairs))
    return (
        spark.range(1)
        .select(F.inline(F.arrays_zip(F.lit(licences), F.lit(texts))))
        .toDF("licence", "text")
    )
