"""Merge recall sources into the candidates for each feed (one user in one channel).

Three sources are per-user lists. The other two, new and hot articles, are shared by all users of
a channel; those that an arm uses form its shared candidate pool (`shelf`). Pools are split into blocks,
which spreads a large channel over many tasks and lets a feed prune blocks that cannot reach its top k.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import lists, popularity, recall
from feedloom.operators.experiments import (
    ARMS,
    RECALL_SOURCE_IDS,
    Arm,
    assign_arm,
    get_arm_ranker,
    uses_source,
)
from feedloom.operators.lists import FEED_KEY
from feedloom.operators.ranking import MARGIN_DECIMALS, Scores, margin_sort_key
from feedloom.operators.recall import CANDIDATE_KEY
from feedloom.operators.skew import (
    collect_smallest_distinct,
    lookup_join,
    with_row_number,
)
from feedloom.session import run_concurrently, shuffle_partitions
from feedloom.sources.scratch import materialize

ARTICLES_PER_BLOCK = 128
FEEDS_PER_COPY = 1000
_POOL_KEY = ("algo", "channel_id")


def get_shared_candidates(new: DataFrame, hot_scores: DataFrame) -> DataFrame:
    """Return (channel_id, article_id, source) rows for all new articles and each channel's hot list."""
    new, hot = (
        articles.select(
            "channel_id", "article_id", F.lit(RECALL_SOURCE_IDS[source]).alias("source")
        )
        for source, articles in (
            ("new", new),
            ("hot", popularity.rank_hot_articles(hot_scores)),
        )
    )
    return new.unionByName(hot)


def merge_candidates(
    feeds: DataFrame, store: DataFrame, shared: DataFrame, arms: Sequence[Arm] = ARMS
) -> DataFrame:
    """Return each feed's unserved candidates, with the `sources` in its arm that recalled them.

    Joining feeds to shared articles produces by far the most rows, so it runs last and its output is never shuffled.
    Each feed gets its shared pool minus served articles and personal candidates; the latter are merged separately.
    """
    # Encode sources as a bitmask to keep the aggregation on fixed-width rows.
    min_source_id = min(RECALL_SOURCE_IDS.values())
    source_mask = F.bit_or(F.expr(f"shiftleft(1, source - {min_source_id})")).alias(
        "bits"
    )
    sources = F.filter(
        F.lit(sorted(RECALL_SOURCE_IDS.values())),
        lambda source: F.bit_get("bits", source - min_source_id) == 1,
    )
    pool_article_key = [*_POOL_KEY, "article_id"]
    audience, arm_candidates, served = run_concurrently(
        feeds.sparkSession,
        lambda: materialize(
            feeds.select(
                *FEED_KEY, assign_arm(F.col("user_id"), arms).alias("algo")
            ).distinct()
        ),
        lambda: materialize(
            _expand_per_arm(shared, arms).groupBy(pool_article_key).agg(source_mask)
        ),
        lambda: materialize(recall.served_articles(store)),
    )
    pool = materialize(
        _assign_blocks_unordered(arm_candidates, ARTICLES_PER_BLOCK).withColumn(
            "sources", sources
        )
    )

    personal = (
        _join_personal_candidates(audience, store, arms)
        .groupBy(*CANDIDATE_KEY, "algo")
        .agg(source_mask)
    )
    personal = lookup_join(
        personal,
        pool.select(*pool_article_key, "block", F.col("bits").alias("shared_bits")),
        pool_article_key,
        "left",
    )
    personal = materialize(
        personal.withColumn(
            "bits", F.col("bits").bitwiseOR(F.zeroifnull("shared_bits"))
        )
    )

    served_shared = served.withColumnRenamed("channel_id", "served_in").withColumn(
        "algo", assign_arm(F.col("user_id"), arms)
    )
    served_shared = lookup_join(served_shared, pool, ["algo", "article_id"])
    served_shared = served_shared.filter(
        F.col("served_in").isin(F.col("channel_id"), lists.FRONT_PAGE_CHANNEL)
    )
    skipped = (
        personal.filter("block IS NOT NULL")
        .select(*CANDIDATE_KEY, "block")
        .union(served_shared.select(*CANDIDATE_KEY, "block"))
    )
    skipped = skipped.groupBy(*FEED_KEY, "block").agg(
        F.collect_set("article_id").alias("skipped")
    )

    joined = _join_candidate_blocks(
        audience.withColumn("last_wanted", F.lit(None).cast("bigint")), pool, skipped
    )
    remaining_shared = joined.filter(
        ~F.array_contains("skipped", F.col("article_id")).eqNullSafe(True)
    )
    unserved_personal = recall.exclude_served(personal, served).select(
        *CANDIDATE_KEY, sources.alias("sources")
    )
    return unserved_personal.union(remaining_shared.select(*CANDIDATE_KEY, "sources"))


@dataclass(frozen=True)
class Recommender:
    """Builds ranked feeds from a list store, using shared articles, experiment arms and rankers keyed by name."""

    shared: DataFrame
    rankers: Mapping[str, Scores]
    arms: Sequence[Arm] = ARMS
    block_articles: int = ARTICLES_PER_BLOCK

    def rank(self, feeds: DataFrame, store: DataFrame) -> DataFrame:
        """Return each feed's top `depth` unserved candidates as `ranked`. Feeds must be distinct.

        If the user has no features, `scored` is false and candidates are sorted by id. All of them are
        returned unless `feeds` has an `unscored_depth` column. Feeds without candidates are omitted.
        """
        ranker = get_arm_ranker(assign_arm(F.col("user_id"), self.arms), self.arms)
        ranker_names = {arm.ranker for arm in self.arms}
        jobs = (
            partial(self._rank_by, name, feeds.filter(ranker == name), store)
            for name in sorted(ranker_names)
        )
        return reduce(
            DataFrame.unionByName, run_concurrently(feeds.sparkSession, *jobs)
        )

    def _rank_by(self, ranker: str, feeds: DataFrame, store: DataFrame) -> DataFrame:
        scores = self.rankers[ranker]
        arms = [arm for arm in self.arms if arm.ranker == ranker]
        arm_candidates = scores.with_article_score(
            _expand_per_arm(self.shared, arms).drop("source").distinct()
        )
        (audience, served), pools = run_concurrently(
            feeds.sparkSession,
            lambda: self._audience(feeds, store, scores),
            lambda: self._shelves(
                materialize(arm_candidates), scores, "unscored_depth" in feeds.columns
            ),
        )
        candidate_dfs = [
            scores.with_article_score(_join_personal_candidates(audience, store, arms)),
            *(
                _join_candidate_blocks(audience.filter(predicate), pool)
                for predicate, pool in pools.items()
            ),
        ]
        columns = [*CANDIDATE_KEY, "scored", "wanted", "margin"]
        candidates = reduce(
            DataFrame.unionByName,
            (scores.combine(df).select(columns) for df in candidate_dfs),
        )
        top_candidates = collect_smallest_distinct(
            recall.exclude_served(candidates, served),
            [*FEED_KEY, "scored"],
            F.struct(margin_sort_key(F.col("margin")).alias("key"), "article_id"),
            "wanted",
        )
        return top_candidates.select(
            *FEED_KEY, "scored", F.col("items.article_id").alias("ranked")
        )

    def _audience(
        self, feeds: DataFrame, store: DataFrame, scores: Scores
    ) -> tuple[DataFrame, DataFrame]:
        """Return the feeds enriched with arm, user score and candidate limits, and their users' served articles."""
        served = materialize(
            recall.served_articles(lists.filter_by_users(store, feeds))
        )
        served_counts = served.groupBy("user_id").agg(F.count("*").alias("seen"))
        is_scored = F.col("user_score").isNotNull()
        limit = F.when(is_scored, F.col("depth"))
        limit = (
            limit.otherwise(F.col("unscored_depth"))
            if "unscored_depth" in feeds.columns
            else limit
        )
        # When shared articles sort the same way for all users, a feed needs only its limit plus its served count.
        max_block = F.floor((limit + F.zeroifnull("seen")) / self.block_articles)
        audience = lookup_join(
            feeds.join(scores.users, list(FEED_KEY), "left"),
            served_counts,
            ["user_id"],
            "left",
        ).select(
            *FEED_KEY,
            assign_arm(F.col("user_id"), self.arms).alias("algo"),
            "user_score",
            is_scored.alias("scored"),
            limit.alias("wanted"),
            F.when(~is_scored | F.lit(scores.one_order), max_block).alias(
                "last_wanted"
            ),
        )
        return materialize(audience), served

    def _shelves(
        self, shelf: DataFrame, scores: Scores, include_id_order: bool
    ) -> dict[str, DataFrame]:
        """Split the scored pool into blocks per sort order, keyed by the SQL predicate for feeds using that order."""
        if (
            shelf.groupBy(*_POOL_KEY)
            .count()
            .filter(F.col("count") > self.block_articles)
            .isEmpty()
        ):
            return {"true": shelf.withColumn("block", F.lit(0).cast("bigint"))}
        with_blocks = (
            _assign_blocks_by_score if scores.one_order else _assign_blocks_unordered
        )(shelf, self.block_articles)
        if include_id_order:
            return {
                "scored": with_blocks,
                "NOT scored": _assign_blocks_by_id(shelf, self.block_articles),
            }
        return {"true": with_blocks}


def _assign_blocks_unordered(shelf: DataFrame, block_articles: int) -> DataFrame:
    block_counts = shelf.groupBy(*_POOL_KEY).agg(
        F.ceil(F.count("*") / block_articles).alias("blocks")
    )
    block = F.pmod(F.hash("article_id"), "blocks").alias("block")
    return lookup_join(shelf, block_counts, _POOL_KEY).select(*shelf.columns, block)


def _assign_blocks_by_id(shelf: DataFrame, block_articles: int) -> DataFrame:
    ranked = with_row_number(shelf, _POOL_KEY, ["article_id"], "place")
    return ranked.select(
        *shelf.columns, F.floor((F.col("place") - 1) / block_articles).alias("block")
    )


def _assign_blocks_by_score(shelf: DataFrame, block_articles: int) -> DataFrame:
    ranked = with_row_number(
        shelf, _POOL_KEY, [F.desc("article_score"), "article_id"], "place"
    )
    best_possible_rank = F.greatest(
        F.col("place") - 1 - F.zeroifnull("leeway"), F.lit(0)
    )
    return lookup_join(ranked, _compute_max_rank_gain(shelf), _POOL_KEY, "left").select(
        *shelf.columns, F.floor(best_possible_rank / block_articles).alias("block")
    )


def _join_personal_candidates(
    audience: DataFrame, store: DataFrame, arms: Sequence[Arm]
) -> DataFrame:
    """Join each feed to the entries of its personal recall lists, keeping only sources that its arm uses."""
    source_ids = F.create_map(
        *(
            F.lit(item)
            for kind in lists.RECALL_KINDS
            for item in (kind, RECALL_SOURCE_IDS[kind])
        )
    )
    candidates = lists.explode_articles(store, *lists.RECALL_KINDS).select(
        *CANDIDATE_KEY, source_ids[F.col("list_kind")].alias("source")
    )
    return lookup_join(candidates, audience, FEED_KEY).filter(
        uses_source(F.col("algo"), F.col("source"), arms)
    )


def _expand_per_arm(shared: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Replicate each shared article for every arm that uses its source."""
    arm_candidates = shared.withColumn(
        "algo", F.explode(F.lit([arm.name for arm in arms]))
    )
    return arm_candidates.filter(uses_source(F.col("algo"), F.col("source"), arms))


def _join_candidate_blocks(
    audience: DataFrame, shelf: DataFrame, block_metadata: DataFrame | None = None
) -> DataFrame:
    """Join each feed to the blocks for its arm and channel, up to `last_wanted` (all blocks if null).

    Spark can't predict the join's fan-out from its input size. The join is therefore salted: pools are
    replicated for channels with many feeds, and both sides are repartitioned to a fixed partition count.
    `block_metadata`, if given, is left-joined and must have at most one row per feed and block.
    """
    replica_counts = audience.groupBy(*_POOL_KEY).agg(
        F.ceil(F.count("*") / FEEDS_PER_COPY).alias("copies")
    )
    last_blocks = shelf.groupBy(*_POOL_KEY).agg(F.max("block").alias("last_block"))
    pool_stats = replica_counts.join(last_blocks, list(_POOL_KEY))
    salted_feeds = lookup_join(audience, pool_stats, _POOL_KEY).select(
        *audience.columns,
        F.pmod(F.xxhash64("user_id"), "copies").alias("copy"),
        F.explode(F.sequence(F.lit(0), F.least("last_wanted", "last_block"))).alias(
            "block"
        ),
    )
    if block_metadata is not None:
        salted_feeds = lookup_join(
            salted_feeds, block_metadata, [*FEED_KEY, "block"], "left"
        )
    replicated_pool = lookup_join(shelf, pool_stats, _POOL_KEY).select(
        *shelf.columns,
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    join_key = [*_POOL_KEY, "block", "copy"]
    num_partitions = shuffle_partitions(shelf.sparkSession)
    return salted_feeds.repartition(num_partitions, *join_key).join(
        replicated_pool.repartition(num_partitions, *join_key).hint("merge"), join_key
    )


def _compute_max_rank_gain(shelf: DataFrame) -> DataFrame:
    """Bound how many ranks an article can gain for any user by tying with slightly higher-scored articles.

    Such scores differ by less than the rounding precision, so they share a bucket four times
    that wide on at least one of two grids offset by half a bucket.
    """
    score = F.col("article_score")
    bucket = F.floor(score * (10.0**MARGIN_DECIMALS / 4) + F.col("shift"))
    bucket_stats = (
        shelf.withColumn("shift", F.explode(F.lit([0.0, 0.5])))
        .groupBy(*_POOL_KEY, "shift", bucket)
        .agg(
            F.count("*").alias("articles"), (F.min(score) < F.max(score)).alias("mixed")
        )
    )
    return (
        bucket_stats.filter("mixed")
        .groupBy(*_POOL_KEY)
        .agg(F.max("articles").alias("leeway"))
    )
