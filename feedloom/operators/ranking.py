"""Candidate ranking by predicted click probability."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.vectors import rounded_sort_key, dot, vector_literal
from feedloom.operators import features
from feedloom.operators.click_model import ALL_FEATURES, LinearModel, probability
from feedloom.operators.lists import FEED_KEY
from feedloom.operators.recall import CANDIDATE_KEY
from feedloom.operators.skew import lookup_join, with_row_number, top_k
from feedloom.operators.wide_deep import WideDeepModel
from feedloom.sources.scratch import materialize

RANKED_PER_FEED = 100
# Margins are compared to this many decimal places; ties are broken by ascending article id.
MARGIN_DECIMALS = 8

ClickModel = LinearModel | WideDeepModel


@dataclass(frozen=True)
class Scores:
    """Partial scores of a linear model, computed separately for each feature store.

    A candidate's margin is the sum of its user and article scores, so each feature vector needs
    only one dot product, and candidates are joined with two values instead of 121 features.
    """

    users: DataFrame
    articles: DataFrame
    # Whether the relative order of articles is the same for all users.
    one_order: ClassVar[bool] = True

    @classmethod
    def of(
        cls, model: LinearModel, user_store: DataFrame, article_store: DataFrame
    ) -> "Scores":
        """Decompose a model trained on all features into `user_score` (including the intercept) and `article_score`."""
        if model.inputs != ALL_FEATURES:
            raise ValueError(
                "only a model on all features splits into two scores; see scores_of"
            )
        weights = {
            group: model.weights[span]
            for group, span in features.FEATURE_GROUPS.items()
        }
        article_weights = vector_literal(
            [model.weights[0], *weights["article"], *weights["vector"]]
        )
        user_score = model.intercept + dot(
            F.col("user_features"), vector_literal(weights["user"])
        )
        article_score = dot(F.col("article_features"), article_weights)
        return cls(
            features.valid_user_features(user_store).select(
                *FEED_KEY, user_score.alias("user_score")
            ),
            features.valid_article_features(article_store).select(
                "article_id", article_score.alias("article_score")
            ),
        )

    def with_article_score(self, df: DataFrame) -> DataFrame:
        """Add `article_score`, treating missing article features as zeros."""
        joined = lookup_join(df, self.articles, ["article_id"], "left")
        return joined.withColumn("article_score", F.zeroifnull("article_score"))

    def combine(self, df: DataFrame) -> DataFrame:
        """Combine `user_score` and `article_score` into `margin`, which is null if `user_score` is null."""
        return df.withColumn("margin", F.col("user_score") + F.col("article_score"))

    def with_margin(
        self, candidates: DataFrame, keep_unscored: bool = True
    ) -> DataFrame:
        """Add `margin`. Rows without user features for the channel get null if `keep_unscored`, else are dropped."""
        joined = lookup_join(
            self.with_article_score(candidates),
            self.users,
            FEED_KEY,
            "left" if keep_unscored else "inner",
        )
        return self.combine(joined).select(*candidates.columns, "margin")


@dataclass(frozen=True)
class GroupScores(Scores):
    """Scores for a feature group model: structs of aggregated features that the model combines per candidate."""

    model: ClickModel
    one_order: ClassVar[bool] = False

    @classmethod
    def of(
        cls, model: ClickModel, user_store: DataFrame, article_store: DataFrame
    ) -> "GroupScores":
        users = features.aggregate_user_features(user_store)
        articles = features.aggregate_article_features(article_store)
        user_score = F.struct(*users.drop(*FEED_KEY).columns).alias("user_score")
        return cls(users.select(*FEED_KEY, user_score), articles, model)

    def with_article_score(self, df: DataFrame) -> DataFrame:
        feature_cols = self.articles.drop("article_id").columns
        joined = lookup_join(df, self.articles, ["article_id"], "left").fillna(
            0, feature_cols
        )
        return joined.select(
            *df.columns, F.struct(*feature_cols).alias("article_score")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        flattened = df.select("*", "user_score.*", "article_score.*").fillna(
            0, ["user_sum", "user_mean"]
        )
        margin = F.when(F.col("user_score").isNotNull(), self.model.margin())
        return flattened.select(*df.columns, margin.alias("margin"))


def build_scores(
    model: ClickModel, user_store: DataFrame, article_store: DataFrame
) -> Scores:
    """Build the `Scores` or `GroupScores` used to rank with the given click model."""
    is_decomposable = isinstance(model, LinearModel) and model.inputs == ALL_FEATURES
    return (Scores if is_decomposable else GroupScores).of(
        model, user_store, article_store
    )


def margin_sort_key(margin: Column) -> Column:
    """Return an ascending sort key that puts the highest margin first."""
    return 0 - rounded_sort_key(margin, MARGIN_DECIMALS)


def rank_candidates(
    candidates: DataFrame, scores: Scores, keep: int = RANKED_PER_FEED
) -> DataFrame:
    """Return the top `keep` candidates per user and channel. Unscored candidates are all kept, ranked by id."""
    margin = F.col("margin")
    scored = materialize(scores.with_margin(candidates))
    top_candidates = top_k(
        scored.filter(margin.isNotNull()),
        FEED_KEY,
        [margin_sort_key(margin), "article_id"],
        keep,
    )
    unscored = with_row_number(
        scored.filter(margin.isNull()), FEED_KEY, ["article_id"], "rank"
    )
    return top_candidates.unionByName(unscored).select(
        *CANDIDATE_KEY,
        F.col("rank").cast("int"),
        probability(margin).alias("probability")
    )


def top_candidates_by_margin(
    scored: DataFrame, keep: int = RANKED_PER_FEED
) -> DataFrame:
    """Return the top `keep` candidates per user and channel by any model's `margin`, without rounding."""
    predictions = scored.withColumn("probability", probability(F.col("margin")))
    top_candidates = top_k(
        predictions, FEED_KEY, [F.desc("probability"), "article_id"], keep
    )
    return top_candidates.select(*CANDIDATE_KEY, "rank", "probability")
