"""Jobs for index sizing, ranking evaluation and relevance tuning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from termloom.functions.text import Analyzer
from termloom.index import Index
from termloom.jobs.common import (
    TERM_COUNT_OPTIONS,
    FIELD_COUNT_OPTIONS,
    PRESENCE_ONLY_OPTIONS,
    Output,
    analyzer,
    build_articles_index,
    articles_spec,
    select_with_search_id,
    saved_searches,
)
from termloom.operators import estimates, feedback, relevance
from termloom.operators.matching import ResolvedQueries
from termloom.operators.relevance import LinearModel
from termloom.operators.scoring import Hit
from termloom.operators.vocabulary import prefix_completions
from termloom.sources.dataset import Dataset
from termloom.sources.scratch import local_table, materialize, repartition_small_input

_TITLE_AND_BODY_MATCHES = relevance.field_match_features("title", "body")


def extract_ranking_features(hit: Hit) -> dict[str, Column]:
    """Return the learned scorer's features: title matches, body matches and query term coverage."""
    return {**_TITLE_AND_BODY_MATCHES(hit), "coverage": hit.coverage}


def suggest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the five most frequent completions for each prefix of two to four characters."""
    return prefix_completions(
        build_articles_index(Dataset(spark, data_dir), **PRESENCE_ONLY_OPTIONS)
    )


def index_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document count, token count and estimated vocabulary size per publisher without building an index."""
    data = Dataset(spark, data_dir)
    articles = repartition_small_input(data["articles"], "doc_key").fillna(
        {"publisher": ""}
    )
    return estimates.estimate_index_sizes(
        articles, "publisher", _article_terms(analyzer(data))
    )


def stop_word_candidates(
    spark: SparkSession, data_dir: str, share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find stop word candidates: terms that account for a large share of a language's tokens."""
    data = Dataset(spark, data_dir)
    text_analyzer = analyzer(data, stemming=True)
    language = coalesce(text_analyzer.language_name(col("lang")), lit("english"))
    articles = repartition_small_input(data["articles"], "doc_key").withColumn(
        "lang", language
    )
    return estimates.estimate_frequent_terms(
        articles, "lang", _article_terms(text_analyzer), share, tolerance
    )


def learn_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a query expansion table for the ``custom_expander`` job from term co-occurrence in the articles."""
    data = Dataset(spark, data_dir)
    return feedback.find_cooccurring_terms(
        data["articles"], concat_ws(" ", "title", "body"), analyzer(data)
    )


def search_feedback_rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand each saved query over three feedback rounds, each adding the highest-weighted new term of its top ten hits."""
    data = Dataset(spark, data_dir)
    spec = articles_spec(data, content=False, **TERM_COUNT_OPTIONS)
    index = Output(spark, out_dir).catalog.create(spec, data["articles"], rebuild=True)
    return select_with_search_id(
        feedback.select_feedback_terms(index, saved_searches(data)),
        "round_no",
        "added_term",
        "weight",
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the TF-IDF ranking of each saved search's labelled articles."""
    index, queries, labels = _load_labelled_data(
        Dataset(spark, data_dir), TERM_COUNT_OPTIONS
    )
    return select_with_search_id(
        relevance.ndcg(index, queries, labels), "n_judged", "ndcg"
    )


def learn_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress relevance grades on title and body matches. Coefficients are null if there is no unique solution."""
    model = LinearModel.fit(
        *_load_labelled_data(Dataset(spark, data_dir), FIELD_COUNT_OPTIONS),
        _TITLE_AND_BODY_MATCHES
    )
    coefficients = (
        (model.intercept, model.weights["title"], model.weights["body"])
        if model.unique
        else (None,) * 3
    )
    schema = (
        "n_examples bigint, intercept double, title_weight double, body_weight double"
    )
    return local_table(spark, [(model.n_examples, *coefficients)], schema)


def learn_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-03-25T00:00:00Z",
) -> DataFrame:
    """Train a scorer on labels judged before ``train_before``, save it as ``model``, and predict the held-out grades."""
    index, queries, labels = _load_labelled_data(
        Dataset(spark, data_dir), FIELD_COUNT_OPTIONS
    )
    is_train = col("judged_at") < lit(train_before).cast("timestamp")
    model_table = Output(spark, out_dir).table("model")
    LinearModel.fit(
        index, queries, labels.filter(is_train), extract_ranking_features
    ).save(model_table)

    scorer = LinearModel.load(model_table).scorer(extract_ranking_features)
    return relevance.score_labels(
        index, queries, labels.filter(~is_train), scorer
    ).selectExpr(
        "label_id AS judgment_id",
        "query_id AS search_id",
        "doc_key",
        "grade",
        "score AS predicted_grade",
    )


def _article_terms(text_analyzer: Analyzer) -> Column:
    return text_analyzer.terms(concat_ws(" ", "title", "body"))


def _load_labelled_data(
    data: Dataset, index_options: dict[str, bool]
) -> tuple[Index, ResolvedQueries, DataFrame]:
    """Return the articles index, the resolved saved searches and the valid relevance labels."""
    index = build_articles_index(data, **index_options)
    searches = saved_searches(data)
    queries = ResolvedQueries.of(index, searches)
    labels = data["judgments"].withColumnsRenamed(
        {"judgment_id": "label_id", "search_id": "query_id"}
    )
    return (
        index.pinned(queries.terms),
        queries,
        materialize(relevance.filter_valid_labels(labels, searches, index)),
    )
