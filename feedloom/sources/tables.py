"""Schemas, keys and partitioning for all warehouse tables except the action log."""

from feedloom.sources.inputs import SCHEMAS
from feedloom.sources.warehouse import TableSpec

# Articles

ARTICLE_DATA = TableSpec(
    "article_data",
    "article_id bigint, channel_id bigint, channel_name string, title string, content string, "
    "sentence string, review_time timestamp_ntz",
)
# TF-IDF model used for scoring by the hourly job. Models imported from Spark ML have no counts.
VOCABULARY = TableSpec(
    "vocabulary",
    "keyword string, word_index int, occurrences bigint, doc_freq bigint, idf double",
    optional=("occurrences", "doc_freq"),
)
IDF_KEYWORDS = TableSpec(
    "idf_keywords_values", "keyword string, idf double, word_index int"
)
TFIDF_KEYWORDS = TableSpec(
    "tfidf_keywords_values",
    "article_id bigint, keyword string, channel_id bigint, rank int, tfidf double",
)
TEXTRANK_KEYWORDS = TableSpec(
    "textrank_keywords_values",
    "article_id bigint, keyword string, channel_id bigint, rank int, textrank double",
)
ARTICLE_PROFILE = TableSpec(
    "article_profile",
    "article_id bigint, channel_id bigint, keywords map<string, double>, topics array<string>",
)
# Hours whose articles have been written to all of the tables above.
FINISHED_HOURS = TableSpec("finished_article_hours", "hour_start timestamp_ntz")

# Similarity

WORD_VECTORS = TableSpec(
    "word_vectors",
    "channel_id bigint, word string, occurrences bigint, word_vector array<double>",
    partition_by=("channel_id",),
    optional=("occurrences",),
)
# Pivot vectors of each channel's index cells. Each vector is assigned to the cell with the nearest pivot.
CHANNEL_CELLS = TableSpec(
    "channel_cells", "group bigint, id bigint, vector array<double>"
)
ARTICLE_VECTOR = TableSpec(
    "article_vector",
    "article_id bigint, channel_id bigint, keywords_used int, article_vector array<double>, cell bigint",
    cluster_by=("channel_id", "cell"),
)
# Output pairs and completed hours of the hourly similarity job.
HOURLY_PAIRS = TableSpec(
    "hourly_similar_pairs",
    "article_id bigint, similar_id bigint, hour_start timestamp_ntz, channel_id bigint, distance double",
    key=("article_id", "similar_id", "hour_start"),
)
FINISHED_SIMILAR_HOURS = TableSpec("finished_similar_hours", FINISHED_HOURS.schema)
# All pairs below a distance threshold (used for recall), and the top-k neighbours of each article.
ARTICLE_SIMILAR = TableSpec(
    "article_similar",
    SCHEMAS["article_similar"],
    key=("article_id", "similar_id"),
    cluster_by=("article_id",),
)
RELATED_ARTICLES = TableSpec(
    "related_articles",
    "article_id bigint, similar_id bigint, channel_id bigint, rank int, distance double",
)

# Behaviour and users

# Quarantine tables for invalid log rows, non-JSON messages and invalid stream events.
REJECTED_ACTIONS = TableSpec(
    "rejected_actions", f"{SCHEMAS['user_action']}, verdict string"
)
UNPARSED_MESSAGES = TableSpec(
    "unparsed_messages",
    "message_id bigint, dt date, payload string",
    optional=("message_id",),
)
REJECTED_EVENTS = TableSpec(
    "rejected_events", "message_id bigint, dt date, payload string, verdict string"
)

UNIQUE_CLICKS = TableSpec(
    "unique_clicks", "payload string, message_id bigint, arrived_at timestamp_ntz"
)
BEHAVIOUR = TableSpec(
    "user_article_basic",
    "user_id bigint, article_id bigint, action_time timestamp_ntz, channel_id bigint, "
    "shared boolean, clicked boolean, collected boolean, exposure boolean, read_time bigint",
    key=("user_id", "article_id"),
    on_conflict="max",
)
USER_LABELS = TableSpec(
    "user_labels",
    "user_id bigint, channel_id bigint, topic string, article_id bigint, weight double",
    key=("user_id", "channel_id", "topic"),
)
USER_INFO = TableSpec(
    "user_info", "user_id bigint, gender int, age int", key=("user_id",)
)

# Recall

LIST_STORE = TableSpec(
    "list_store",
    f"{SCHEMAS['list_store']}, signed_ids array<bigint>",
    key=("user_id", "channel_id", "list_kind", "version_ts"),
    cluster_by=("list_kind", "user_id"),
    optional=("signed_ids",),
)
ID_INDEX = TableSpec(
    "id_index", "id_kind string, original_id bigint, pairs bigint, dense_index int"
)
# ALS candidates from the latest run with their scores, which the list store doesn't keep.
ALS_CANDIDATES = TableSpec(
    "als_candidates",
    "user_id bigint, article_id bigint, channel_id bigint, rank int, score double",
)
ALS_METRICS = TableSpec("als_metrics", "scored bigint, unscored bigint, auc double")
HOT_SCORES = TableSpec(
    "hot_scores",
    "channel_id bigint, article_id bigint, score bigint",
    key=("channel_id", "article_id"),
)
HOURLY_HOT_SCORES = TableSpec(
    "hourly_hot_scores",
    "hour_start timestamp_ntz, channel_id bigint, article_id bigint, score bigint",
    key=("hour_start", "channel_id", "article_id"),
    on_conflict="sum",
)
NEW_ARTICLES = TableSpec(
    "new_articles",
    "channel_id bigint, article_id bigint, announced_at timestamp_ntz",
    key=("channel_id", "article_id"),
)

# Ranking

_SAMPLE_SCHEMA = (
    "user_id bigint, article_id bigint, sample_day date, label int, held_out boolean"
)
_LINEAR_MODEL_SCHEMA = "inputs string, intercept double, weights array<double>"

# `refreshed` is true for features computed by this pipeline and null for imported ones.
USER_FEATURES = TableSpec(
    "ctr_feature_user",
    f"{SCHEMAS['ctr_feature_user']}, refreshed boolean",
    key=("user_id", "channel_id"),
    cluster_by=("user_id",),
    optional=("refreshed",),
)
ARTICLE_FEATURES = TableSpec(
    "ctr_feature_article",
    f"{SCHEMAS['ctr_feature_article']}, refreshed boolean",
    key=("article_id",),
    optional=("refreshed",),
)
SAMPLES = TableSpec("ctr_samples", f"{_SAMPLE_SCHEMA}, features array<double>")
COMPACT_SAMPLES = TableSpec(
    "ctr_compact_samples",
    f"{_SAMPLE_SCHEMA}, article_channel bigint, vector_sum double, vector_mean double, "
    "user_sum double, user_mean double, article_sum double, article_mean double",
)
CLICK_MODEL = TableSpec("click_model", _LINEAR_MODEL_SCHEMA)
GROUPED_MODEL = TableSpec("grouped_click_model", _LINEAR_MODEL_SCHEMA)
WIDE_DEEP_MODEL = TableSpec(
    "wide_deep_click_model",
    "hidden_units array<int>, centres array<double>, spreads array<double>, parameters array<double>",
)
# One model snapshot per day with samples, trained on all samples through the end of that day.
ONLINE_MODELS = TableSpec(
    "online_click_models",
    f"learned_day date, {_LINEAR_MODEL_SCHEMA}, curvature array<double>",
    key=("learned_day",),
)
ONLINE_PREDICTIONS = TableSpec(
    "online_click_predictions", f"{_SAMPLE_SCHEMA}, probability double"
)
CANDIDATE_SCORES = TableSpec(
    "candidate_scores",
    "user_id bigint, channel_id bigint, article_id bigint, margin double, probability double",
)
MODEL_METRICS = TableSpec(
    "click_model_metrics",
    "model string, held_out boolean, samples bigint, positives bigint, accuracy double, log_loss double, auc double",
    key=("model", "held_out"),
)

# Serving

INVALID_REQUESTS = TableSpec("invalid_requests", SCHEMAS["serve_requests"])
FEED_RESPONSES = TableSpec(
    "feed_responses",
    "request_id bigint, received_at timestamp_ntz, user_id bigint, channel_id bigint, time_stamp bigint, "
    "algo string, ranker string, source string, article_ids array<bigint>, next_stamp bigint, exposure string, "
    "recommends array<struct<article_id bigint, "
    "click_param string, collect_param string, share_param string, read_param string>>, "
    "cache_left array<bigint>, waiting_left array<bigint>",
)
SIMILAR_RESPONSES = TableSpec(
    "similar_responses",
    "request_id bigint, article_id bigint, similar_ids array<bigint>",
)
