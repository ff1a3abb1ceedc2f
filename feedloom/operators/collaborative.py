"""Collaborative filtering with alternating least squares (ALS) on user-article clicks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.vectors import dot, norm, to_lists, to_matrix, vector_literal
from feedloom.operators.centroids import compute_centroids
from feedloom.operators.skew import lookup_join, with_row_number
from feedloom.operators.tiles import compare_in_tiles
from feedloom.session import create_local_df
from feedloom.sources.scratch import materialize

NUM_FACTORS = 10
ITERATIONS = 10
REGULARISATION = 0.1
SEED = 7
CANDIDATES_PER_USER = 200

# Number of ALS user blocks and item blocks. A large log needs about one per five million ratings.
NUM_BLOCKS = 4
# A user or article with more ratings than this is a hot key and is fitted in parts.
RATINGS_PER_PART = 100_000
ARTICLES_PER_SHARD = 16_384
USERS_PER_TILE = 2048
# A task scores this many users against this many articles at a time.
_USERS_PER_STRIP = 64
_STRIP_ARTICLES = 2048


def build_id_index(behaviour: DataFrame) -> DataFrame:
    """Map 64-bit user and article ids to dense 32-bit indices, in descending order of frequency."""
    id_cols = [F.col("user_id").alias("user"), F.col("article_id").alias("article")]
    id_counts = (
        behaviour.unpivot([], id_cols, "id_kind", "original_id")
        .groupBy("id_kind", "original_id")
        .agg(F.count("*").alias("pairs"))
    )
    order_by = [F.desc("pairs"), F.col("original_id").cast("string")]
    indexed = with_row_number(id_counts, ["id_kind"], order_by, "dense_index")
    return indexed.withColumn("dense_index", (F.col("dense_index") - 1).cast("int"))


@dataclass(frozen=True)
class ALSFactors:
    """Fitted user and article factors, as (id, vector) rows keyed by the original ids."""

    users: DataFrame
    articles: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted rating as `score`, which is null for users or articles not seen in training."""
        with_user = lookup_join(
            pairs, self.users.toDF("user_id", "taste"), ["user_id"], "left"
        )
        joined = lookup_join(
            with_user,
            self.articles.toDF("article_id", "traits"),
            ["article_id"],
            "left",
        )
        return joined.select(
            *pairs.columns, dot(F.col("taste"), F.col("traits")).alias("score")
        )

    def best_articles(
        self, k: int = CANDIDATES_PER_USER, shard_size: int = ARTICLES_PER_SHARD
    ) -> DataFrame:
        """Return each user's exact top `k` articles without scoring every user-article pair.

        A score is bounded by the product of the two vector norms. Articles are sharded by descending
        norm. The first shard sets a score threshold for each user, and later shards are pruned unless
        their largest norm could produce a score above it. Each user's candidates stay in an array
        and are exploded into rows only at the end.
        """
        shard_size = max(shard_size, k)
        users = self.users.withColumns({"shard": F.lit(0), "to_beat": F.lit(-math.inf)})
        if self.articles.count() <= shard_size:
            single_shard = self.articles.withColumn("shard", F.lit(0))
            return _explode_with_rank(
                materialize(_top_articles_per_shard(users, single_shard, k, shard_size))
            )

        with_norm = self.articles.withColumn("length", norm(F.col("vector")))
        ranked_by_norm = with_row_number(
            with_norm, [], [F.desc("length"), "id"], "place"
        )
        sharded = materialize(
            ranked_by_norm.withColumn(
                "shard", F.floor((F.col("place") - 1) / shard_size).cast("int")
            )
        )
        first_shard_top_k = materialize(
            _top_articles_per_shard(users, sharded, k, shard_size)
        )

        # Collects one value per shard; 32-bit indices limit this to 2^31 / shard_size rows.
        max_norms = (
            sharded.groupBy("shard").agg(F.max("length")).orderBy("shard").collect()
        )
        eligible_shard_norms = F.filter(
            vector_literal([max_norm for _, max_norm in max_norms[1:]]),
            lambda max_norm: max_norm * F.col("length") > F.col("to_beat"),
        )
        thresholds = first_shard_top_k.select(
            F.col("user_id").alias("id"),
            (-F.get(F.col("best.loss"), k - 1)).alias("to_beat"),
        )
        remaining_users = materialize(
            self.users.withColumn("length", norm(F.col("vector")))
            .join(thresholds, "id")
            .select(
                "id", "vector", "to_beat", F.size(eligible_shard_norms).alias("shards")
            )
            .filter("shards > 0")
        )
        user_shards = remaining_users.withColumn(
            "shard", F.explode(F.sequence(F.lit(1), "shards"))
        ).drop("shards")
        candidates_by_user = _top_articles_per_shard(
            user_shards, sharded, k, shard_size
        ).groupBy("user_id")
        later_shards_top_k = materialize(
            candidates_by_user.agg(
                F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
                    "more"
                )
            )
        )
        merged = F.coalesce(
            F.slice(F.sort_array(F.concat("best", "more")), 1, k), "best"
        )
        return _explode_with_rank(
            first_shard_top_k.join(later_shards_top_k, "user_id", "left").withColumn(
                "best", merged
            )
        )


def fit_als(
    behaviour: DataFrame,
    id_index: DataFrame | None = None,
    blocks: int = NUM_BLOCKS,
    part_ratings: int = RATINGS_PER_PART,
) -> ALSFactors:
    """Fit explicit-feedback ALS to stored behaviour, with a rating of 1 for a click and 0 otherwise.

    ALS solves each user and article in a single task, so hot ids are salted: their ratings are hashed into
    parts that are fitted separately. Each hot id's final vector is then solved from all of its ratings, with
    the normal equations aggregated map-side. Random initialisation depends on `blocks`, not on the cluster.
    Pass the output of `build_id_index` as `id_index` if it is already stored.
    """
    id_index = materialize(build_id_index(behaviour)) if id_index is None else id_index
    max_rating_count = id_index.agg(F.max("pairs")).first()[0]
    if not max_rating_count:
        empty_factors = create_local_df(
            behaviour.sparkSession, [], "id bigint, vector array<double>"
        )
        return ALSFactors(empty_factors, empty_factors)

    salted_index = (
        _split_hot_ids(id_index, part_ratings)
        if max_rating_count > part_ratings
        else id_index.withColumn("parts", F.lit(1))
    )
    raw_ratings = ratings = behaviour.select(
        "user_id", "article_id", F.col("clicked").cast("float").alias("rating")
    )
    for kind in ("user", "article"):
        indices = salted_index.filter(F.col("id_kind") == kind).select(
            "original_id", "dense_index", "parts"
        )
        salted_id = F.col(kind) + F.pmod(F.hash("user_id", "article_id"), "parts")
        ratings = lookup_join(
            ratings, indices.toDF(f"{kind}_id", kind, "parts"), [f"{kind}_id"]
        )
        ratings = ratings.withColumn(kind, salted_id).drop("parts")

    model = ALS(
        rank=NUM_FACTORS,
        maxIter=ITERATIONS,
        regParam=REGULARISATION,
        seed=SEED,
        itemCol="article",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    ).fit(materialize(ratings.select("user", "article", "rating")))

    model_factors = model.userFactors.withColumn("id_kind", F.lit("user")).unionByName(
        model.itemFactors.withColumn("id_kind", F.lit("article"))
    )
    id_mapping = salted_index.withColumn(
        "id", F.explode(F.expr("sequence(dense_index, dense_index + parts - 1)"))
    )
    factors = model_factors.join(id_mapping, ["id_kind", "id"]).selectExpr(
        "id_kind", "original_id", "features::array<double>"
    )
    factors = factors.toDF("id_kind", "id", "vector")
    if max_rating_count > part_ratings:
        factors = (
            compute_centroids(factors, ["id_kind", "id"], "vector", NUM_FACTORS)
            .drop("members")
            .toDF(*factors.columns)
        )
    factors = materialize(factors)
    users, articles = (
        factors.filter(F.col("id_kind") == kind).drop("id_kind")
        for kind in ("user", "article")
    )
    if max_rating_count > part_ratings:
        hot_ids = materialize(
            id_index.filter(F.col("pairs") > part_ratings).selectExpr(
                "id_kind", "original_id AS id"
            )
        )
        article_ratings = raw_ratings.toDF("other", "id", "rating")
        user_ratings = raw_ratings.toDF("id", "other", "rating")
        articles = _refit_factors(
            articles, hot_ids.filter("id_kind = 'article'"), article_ratings, users
        )
        users = _refit_factors(
            users, hot_ids.filter("id_kind = 'user'"), user_ratings, articles
        )
    return ALSFactors(users, articles)


def _refit_factors(
    factors: DataFrame,
    refit_ids: DataFrame,
    ratings: DataFrame,
    fixed_factors: DataFrame,
) -> DataFrame:
    """Update the factors of `refit_ids` with one ALS step over all of their (id, other, rating) rows."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            augmented = to_matrix(batch["centroid"]).reshape(
                -1, NUM_FACTORS, NUM_FACTORS + 1
            )
            vectors = np.linalg.solve(
                augmented[..., :-1] + REGULARISATION * np.eye(NUM_FACTORS),
                augmented[..., -1:],
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": to_lists(vectors.ravel(), [NUM_FACTORS] * len(batch)),
                }
            )

    refit_ratings = lookup_join(
        lookup_join(ratings, refit_ids, ["id"], "left_semi"),
        fixed_factors.toDF("other", "vector"),
        ["other"],
    )
    terms = F.expr(
        "flatten(transform(vector, x -> transform(array_append(vector, double(rating)), y -> x * y)))"
    )
    # ALS scales regularisation by the number of ratings, so the normal equations can use means instead of sums.
    equations = compute_centroids(
        refit_ratings.withColumn("terms", terms),
        ["id"],
        "terms",
        NUM_FACTORS * (NUM_FACTORS + 1),
    )
    updated_factors = equations.mapInArrow(solve, "id bigint, vector array<double>")
    return materialize(
        factors.join(refit_ids, "id", "left_anti").unionByName(updated_factors)
    )


def _split_hot_ids(id_index: DataFrame, part_ratings: int) -> DataFrame:
    """Add a `parts` count to the index and give each hot id a contiguous range of negative indices."""
    with_parts = id_index.withColumn(
        "parts", F.ceil(F.col("pairs") / part_ratings).cast("int")
    )
    # This window processes at most one row per `part_ratings` ratings.
    cumulative_parts = (
        F.sum("parts")
        .over(Window.partitionBy("id_kind").orderBy("dense_index"))
        .cast("int")
    )
    return with_parts.filter("parts = 1").unionByName(
        with_parts.filter("parts > 1").withColumn("dense_index", -cumulative_parts)
    )


def _top_articles_per_shard(
    users: DataFrame, articles: DataFrame, k: int, shard_size: int
) -> DataFrame:
    """For each user and shard, return up to `k` top articles scoring above the user's threshold as `best`.

    Entries store the negated score as `loss`, so they sort by descending score, then by ascending id.
    """

    def score_tile(user_tile: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        user_factors = to_matrix(user_tile["vector"])
        article_factors = to_matrix(shard["vector"])
        thresholds = user_tile["to_beat"].to_numpy()
        scores, top_indices = _top_scores(
            user_factors, article_factors, thresholds, min(k, shard.num_rows)
        )
        score_order = np.lexsort((top_indices, -scores))
        scores, top_indices = (
            np.take_along_axis(values, score_order, axis=1)
            for values in (scores, top_indices)
        )
        above_threshold = scores > thresholds[:, None]
        fields = [
            -scores[above_threshold],
            shard["id"].combine_chunks().take(top_indices[above_threshold]),
        ]
        top_articles = to_lists(
            pa.StructArray.from_arrays(fields, ["loss", "article_id"]),
            above_threshold.sum(axis=1),
        )
        return pa.table({"user_id": user_tile["id"], "best": top_articles}).filter(
            above_threshold.any(axis=1)
        )

    schema = "user_id bigint, best array<struct<loss double, article_id bigint>>"
    article_vectors = articles.select("id", "vector", "shard")
    return compare_in_tiles(
        users,
        article_vectors,
        ["shard"],
        score_tile,
        schema,
        USERS_PER_TILE,
        shard_size,
    )


def _top_scores(
    user_factors: np.ndarray,
    article_factors: np.ndarray,
    thresholds: np.ndarray,
    keep: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `keep` scores and article indices per user, including the top scores above the user's threshold.

    Articles are scored by descending norm, and a user is pruned once no remaining article could qualify.
    """
    user_norms = np.linalg.norm(user_factors, axis=1)
    article_norms = np.linalg.norm(article_factors, axis=1)
    norm_order = np.argsort(-article_norms, kind="stable")
    block_size = max(keep, _STRIP_ARTICLES)
    top_scores = np.full((len(user_factors), keep), -np.inf)
    top_indices = np.zeros((len(user_factors), keep), dtype=np.intp)
    for article_offset in range(0, len(article_factors), block_size):
        block_indices = np.sort(
            norm_order[article_offset : article_offset + block_size]
        )
        block = article_factors[block_indices].T.copy()
        thresholds = np.maximum(thresholds, top_scores.min(axis=1))
        remaining_users = np.flatnonzero(
            user_norms * article_norms[norm_order[article_offset]] > thresholds
        )
        for user_offset in range(0, len(remaining_users), _USERS_PER_STRIP):
            user_indices = remaining_users[user_offset : user_offset + _USERS_PER_STRIP]
            scores = user_factors[user_indices] @ block
            above_threshold = scores.max(axis=1) > thresholds[user_indices]
            user_indices, scores = (
                user_indices[above_threshold],
                scores[above_threshold],
            )
            article_indices = np.broadcast_to(block_indices, scores.shape)
            if article_offset:
                scores, article_indices = np.hstack(
                    [top_scores[user_indices], scores]
                ), np.hstack([top_indices[user_indices], article_indices])
            selected = np.argpartition(scores, -keep, axis=1)[:, -keep:]
            top_scores[user_indices], top_indices[user_indices] = (
                np.take_along_axis(values, selected, axis=1)
                for values in (scores, article_indices)
            )
    return top_scores, top_indices


def _explode_with_rank(top_articles: DataFrame) -> DataFrame:
    entries = top_articles.select(
        "user_id", F.posexplode("best").alias("place", "entry")
    )
    return entries.selectExpr(
        "user_id", "entry.article_id", "-entry.loss AS score", "place + 1 AS rank"
    )
