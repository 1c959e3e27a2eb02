"""Keyed document tables, inverted indexes and ranked search as PySpark jobs."""

from termloom.functions.snippets import Highlight, Summarize
from termloom.functions.text import Analyzer, Language
from termloom.index import Index, ScanIndex
from termloom.operators.reranking import predicted_by
from termloom.operators.scoring import Hit, bm25, hamming, tfidf
from termloom.plans.all_options import run_searches
from termloom.plans.conditions import (
    Condition,
    Everything,
    Fuzzy,
    HasTag,
    InRange,
    Near,
    Phrase,
    Prefix,
    Words,
)
from termloom.plans.history import answers_on_arrival
from termloom.plans.keyword_log import KeywordLog
from termloom.plans.radius_log import Places, pages_by_relevance
from termloom.plans.search import SearchRequest, SortBy, count, find, search
from termloom.plans.styled import styled_pages
from termloom.plans.tag_log import tag_pages
from termloom.pool import IndexPool
from termloom.session import get_spark
from termloom.sources.catalog import Catalog
from termloom.sources.tables import Table
from termloom.spec import Geo, IndexSpec, Numeric, Tag, Text
from termloom.store import DocumentStore

__all__ = [
    "Analyzer",
    "Catalog",
    "Condition",
    "DocumentStore",
    "Everything",
    "Fuzzy",
    "Geo",
    "HasTag",
    "Highlight",
    "Hit",
    "InRange",
    "Index",
    "IndexPool",
    "IndexSpec",
    "KeywordLog",
    "Language",
    "Near",
    "Numeric",
    "Phrase",
    "Places",
    "Prefix",
    "ScanIndex",
    "SearchRequest",
    "SortBy",
    "Summarize",
    "Table",
    "Tag",
    "Text",
    "Words",
    "answers_on_arrival",
    "bm25",
    "count",
    "find",
    "get_spark",
    "hamming",
    "pages_by_relevance",
    "predicted_by",
    "run_searches",
    "search",
    "styled_pages",
    "tag_pages",
    "tfidf",
]
