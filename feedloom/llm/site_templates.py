"""Extract the main text of web pages by removing boilerplate that repeats across a site.

Each block element is hashed together with its descendants. Spark counts how many of a site's pages contain
each hash, and frequent subtrees are removed. A page belongs to two sites: its host, and the section of that
host sharing its first path segment. Boilerplate that repeats in neither, such as a comment or the menu of a
single-page host, is handled by markup heuristics.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.html_tree import Block, Page, signed_hash
from feedloom.llm.mapped_files import memory_map_arrays, write_arrays
from feedloom.llm.tasks import (
    WorkerSingleton,
    map_texts,
    releasing_shuffles,
    materialise,
)
from feedloom.llm.urls import extract_host, extract_path
from feedloom.operators.skew import lookup_join
from feedloom.sources.scratch import new_folder


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a site's pages a subtree must appear on to be a template.

    Once it appears on `enough` pages, the fraction no longer applies, regardless of site size.
    """

    pages: int
    share: float
    enough: float = math.inf


LAYOUT_THRESHOLD = TemplateThreshold(3, 0.01, enough=100)
# Articles share stock phrases, so paragraphs and marked content are removed only if nearly every page has them.
CONTENT_THRESHOLD = TemplateThreshold(8, 0.8)
# Template sets up to this size are broadcast. Larger ones are written to shared files that tasks memory-map.
BROADCAST_BYTES = 8 << 20
# Estimated peak memory per template during collect and broadcast.
_TEMPLATE_BYTES = 128
TEMPLATES_PER_FILE = 2_000_000
_TEMPLATE_COLUMNS = ["site", "digest", "like_content"]

# Returns the sorted template keys for a shard.
_ShardLoader = Callable[[int], np.ndarray]


def find_templates(
    pages: DataFrame,
    layout: TemplateThreshold = LAYOUT_THRESHOLD,
    content: TemplateThreshold = CONTENT_THRESHOLD,
) -> DataFrame:
    """Return one (site, digest, like_content) row per subtree for each threshold it meets, `layout` or `content`.

    `site` is the hash of a host or section. Pages are deduplicated by their longest block, so copies of an
    article don't turn it into a template. Pages without a host belong to no site. All counts are partially
    aggregated before the shuffle.
    """

    def hash_subtrees(chunk: pa.RecordBatch):
        article_hashes, digests = [], []
        for page in map(Page, chunk["html"].to_pylist()):
            article_hashes.append(
                signed_hash(
                    max(
                        (block.text for block in _select_article_blocks(page.blocks)),
                        key=len,
                        default="",
                    )
                )
            )
            digests.append([None, *{subtree.digest for subtree in page.subtrees}])
        return chunk["sites"].to_pylist(), article_hashes, digests

    with_host_df = (
        _prepare_pages(pages)
        .filter(extract_host(F.col("url")) != "")
        .select("sites", "html")
    )
    parsed_df = map_texts(
        with_host_df,
        hash_subtrees,
        "sites array<bigint>, article bigint, digests array<bigint>",
        "html",
    )
    # Every page emits a null sentinel digest, so its count is the site's total page count.
    occurrences_df = parsed_df.withColumn("site", F.explode("sites")).select(
        "site", "article", F.explode("digests").alias("digest")
    )
    counts_df = occurrences_df.groupBy("site", "digest").agg(
        F.count_distinct("article").alias("n")
    )
    counts_df = materialise(
        counts_df.filter(F.col("n") >= min(layout.pages, content.pages))
    )
    site_totals_df = counts_df.filter("digest IS NULL").select(
        "site", F.col("n").alias("total")
    )

    is_layout_template, is_content_template = (
        (F.col("n") >= threshold.pages)
        & (
            F.col("n")
            >= F.least(threshold.share * F.col("total"), F.lit(threshold.enough))
        )
        for threshold in (layout, content)
    )
    candidates_df = lookup_join(
        counts_df.filter("digest IS NOT NULL"), site_totals_df, ["site"]
    )
    candidates_df = candidates_df.withColumn(
        "like_content", F.explode(F.lit([False, True]))
    )
    return candidates_df.filter(
        F.when(F.col("like_content"), is_content_template).otherwise(is_layout_template)
    ).select(_TEMPLATE_COLUMNS)


def extract_main_text(
    pages: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url, text and n_template_blocks (the number removed) for each input row (page_id, url, html).

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. It is empty if the HTML is null or has no article. Templates are detected from
    `pages` unless `templates_df` is given. Duplicate rows get identical results. Templates are distributed
    to the tasks, so the pages are never shuffled.
    """
    templates_df = (
        materialise(find_templates(pages))
        if templates_df is None
        else templates_df.select(_TEMPLATE_COLUMNS)
    )
    n_templates = templates_df.count()
    if n_templates * _TEMPLATE_BYTES <= BROADCAST_BYTES:
        shards, shared_loader = 1, WorkerSingleton(
            pages.sparkSession,
            _make_in_memory_loader,
            _sorted_template_keys(templates_df.toArrow()),
        )
    else:
        shards = math.ceil(n_templates / TEMPLATES_PER_FILE)
        shared_loader = WorkerSingleton(
            pages.sparkSession, _make_file_loader, _write_shards(templates_df, shards)
        )

    def extract_chunk_text(chunk: pa.RecordBatch):
        texts, removed_counts = [], []
        for page, sites in zip(
            map(Page, chunk["html"].to_pylist()), chunk["sites"].to_pylist()
        ):
            remaining_blocks = _drop_template_blocks(
                page, _flag_template_subtrees(page, sites, shared_loader.get(), shards)
            )
            texts.append(
                "\n".join(
                    block.text for block in _select_article_blocks(remaining_blocks)
                )
            )
            removed_counts.append(len(page.blocks) - len(remaining_blocks))
        return chunk["page_id"], chunk["url"], texts, removed_counts

    schema = "page_id bigint, url string, text string, n_template_blocks bigint"
    return map_texts(_prepare_pages(pages), extract_chunk_text, schema, "html")


def _prepare_pages(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = extract_host(url)
    section = F.regexp_extract(extract_path(url), "^/([^/]*)", 1)
    sites = F.when(
        host != "",
        F.array(F.xxhash64(host), F.xxhash64(F.concat(host, F.lit("/"), section))),
    )
    return pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"),
        url,
        sites.otherwise(F.array()).alias("sites"),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
    )


def _hash_templates(
    sites: np.ndarray, digests: np.ndarray, like_content: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit lookup key for each template."""
    return sites ^ digests ^ like_content


def _sorted_template_keys(templates: pa.Table) -> np.ndarray:
    return np.sort(
        _hash_templates(*(templates[name].to_numpy() for name in _TEMPLATE_COLUMNS))
    )


def _write_shards(templates_df: DataFrame, shards: int) -> dict[int, str]:
    """Partition keys modulo `shards`, write one file per non-empty shard on the executors, and return the paths."""
    folder = new_folder(templates_df.sparkSession)

    def write_shard(table: pa.Table) -> pa.Table:
        path = f"{folder}/{table['shard'][0].as_py()}.arrow"
        write_arrays(path, {"keys": _sorted_template_keys(table)})
        return pa.table({"shard": table["shard"][:1], "path": [path]})

    sharded_df = templates_df.withColumn(
        "shard", F.expr(f"pmod(site ^ digest ^ bigint(like_content), {shards})")
    )
    with releasing_shuffles(templates_df.sparkSession):
        return dict(
            sharded_df.groupBy("shard")
            .applyInArrow(write_shard, "shard bigint, path string")
            .collect()
        )


def _make_in_memory_loader(keys: np.ndarray) -> _ShardLoader:
    return lambda shard: keys


def _make_file_loader(paths: dict[int, str]) -> _ShardLoader:
    return cache(
        lambda shard: (
            memory_map_arrays(paths[shard])["keys"]
            if shard in paths
            else np.empty(0, np.int64)
        )
    )


def _flag_template_subtrees(
    page: Page, sites: Sequence[int], load_shard: _ShardLoader, shards: int
) -> list[bool]:
    """Return whether each subtree matches a template on any of the page's sites."""
    digests = np.array([subtree.digest for subtree in page.subtrees], np.int64)
    like_content = np.array([subtree.like_content for subtree in page.subtrees], bool)
    keys = _hash_templates(np.array(sites, np.int64)[:, None], digests, like_content)
    is_match = np.zeros(keys.shape, bool)
    shard_ids = keys % shards
    for shard in set(shard_ids.ravel().tolist()):
        if len(shard_keys := load_shard(shard)):
            in_shard = shard_ids == shard
            is_match[in_shard] = (
                shard_keys[np.searchsorted(shard_keys, keys[in_shard], "right") - 1]
                == keys[in_shard]
            )
    return is_match.any(axis=0).tolist()


def _drop_template_blocks(page: Page, template_flags: Sequence[bool]) -> list[Block]:
    removed_indices = set()
    min_removed_index = len(page.blocks)
    # Iterating in reverse visits a subtree before its descendants, which can be skipped once it is removed.
    for (_, block_range, _), is_template in zip(
        reversed(page.subtrees), reversed(template_flags)
    ):
        if block_range.start < min_removed_index and is_template:
            removed_indices.update(block_range)
            min_removed_index = block_range.start
    return [
        block for index, block in enumerate(page.blocks) if index not in removed_indices
    ]


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select marked content, falling back to non-link plain text, then to marked content in one wrapper such as a form."""
    return (
        [block for block in blocks if block.marked and not block.furniture]
        or [block for block in blocks if not block.furniture and not block.linked]
        or [block for block in blocks if block.marked and block.furniture == 1]
    )
