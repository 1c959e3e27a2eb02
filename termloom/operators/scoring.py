"""Relevance scoring. A scorer is any function from a ``Hit`` to a column, so it runs inside Spark's query plan::

def score_by_recency(hit):
    return hit.sum(F.sqrt(hit.tf)) * hit.field("pub_year")
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, log2, when

from termloom.functions.values import hamming_distance
from termloom.index import Index
from termloom.spec import Text


class Hit:
    """Exposes a matched document's statistics and fields to a scorer.

    Accesses are tracked so that a search only computes the statistics and fetches the fields its scorer uses.
    Index-wide statistics cover the whole index, regardless of search filters.
    """

    def __init__(self, index: Index):
        self._index = index
        self._sums: list[Column] = []
        self._document_figures: set[str] = set()
        self._term_figures: set[str] = set()
        self.doc_columns: dict[str, Column] = {}

    @property
    def uses_df(self) -> bool:
        return "df" in self._term_figures

    def for_later_phase(self) -> Hit:
        """Return a copy that shares this hit's statistics but fetches its document fields separately."""
        hit_copy = copy(self)
        hit_copy.doc_columns = {}
        return hit_copy

    def sum(self, term_expr: Column) -> Column:
        """Sum an expression over the document's distinct matching terms, or return 0 if there are none."""
        self._sums.append(term_expr)
        return F.expr(f"coalesce(_sum_{len(self._sums) - 1}, 0d)")

    @property
    def tf(self) -> Column:
        """The term frequency across the searched fields. Use inside ``sum``."""
        return col("tf")

    def field_tf(self, name: str) -> Column:
        """Return the term frequency in a single text field. Use inside ``sum``."""
        spec = self._index.spec
        spec.require("field_identity")
        return F.expr(
            f"field_tf[{spec.searchable(Text).index(spec.field(name, Text))}]"
        )

    @property
    def weighted_tf(self) -> Column:
        """The sum of per-field term frequencies, each multiplied by its field weight. Use inside ``sum``."""
        weights = [field.weight for field in self._index.spec.searchable(Text)]
        if all(weight == 1 for weight in weights):
            return self.tf
        return F.expr(
            " + ".join(
                f"{float(weight)!r}d * field_tf[{i}]"
                for i, weight in enumerate(weights)
            )
        )

    @property
    def df(self) -> Column:
        """The document frequency: the number of documents containing the term. Use inside ``sum``."""
        self._term_figures.add("df")
        return col("df")

    @property
    def max_tf(self) -> Column:
        """The maximum term frequency in the document."""
        return self._from_postings("max_tf")

    @property
    def n_tokens(self) -> Column:
        """The number of term occurrences in the document."""
        return self._from_postings("n_tokens")

    @property
    def doc_rank(self) -> Column:
        """The document's query-independent rank, from 0 to 1."""
        return self._from_postings("doc_rank")

    @property
    def n_words(self) -> Column:
        """The number of distinct words in the query."""
        return col("n_words")

    @property
    def coverage(self) -> Column:
        """The fraction of query words that the document matches."""
        return F.expr("coalesce(try_divide(n_matched, n_words), 0d)")

    @property
    def n_docs(self) -> int:
        return self._index.n_docs

    @property
    def mean_tokens(self) -> float:
        """The mean of ``n_tokens`` over all documents, including those without text."""
        self._index.spec.require("frequencies")
        return self._index.n_tokens / max(self._index.n_docs, 1)

    def field(self, name: str) -> Column:
        """Return a stored field of the document. Use outside ``sum``."""
        return self._from_docs(self._index.stored(name))

    @property
    def payload(self) -> Column:
        """The document's raw payload bytes. Use outside ``sum``."""
        return self._from_docs(col("_payload"))

    @property
    def query_payload(self) -> Column:
        """The request's raw payload bytes. Use outside ``sum``."""
        return col("query_payload")

    def aggregates(self, condition: Column | None = None) -> list[Column]:
        """Return the per-hit aggregates the score needs. Sums include only matches satisfying ``condition``, if given."""
        term_exprs = (
            self._sums
            if condition is None
            else [when(condition, expr) for expr in self._sums]
        )
        sums = [F.sum(expr).alias(f"_sum_{i}") for i, expr in enumerate(term_exprs)]
        return [
            *sums,
            *(
                F.expr(f"max({name}) AS {name}")
                for name in sorted(self._document_figures)
            ),
        ]

    def without_matches(self) -> dict[str, Column]:
        """Return null placeholders for the aggregate columns, for documents that match no query word."""
        names = [
            *(f"_sum_{i}" for i in range(len(self._sums))),
            *self._document_figures,
        ]
        return {
            name: lit(None).cast("double") for name in (*names, "n_matched", "n_words")
        }

    def _from_postings(self, name: str) -> Column:
        self._document_figures.add(name)
        return col(name)

    def _from_docs(self, column: Column) -> Column:
        name = f"_scored_{len(self.doc_columns)}"
        self.doc_columns[name] = column
        return col(name)


Scorer = Callable[[Hit], Column]


def inverse_document_frequency(n_docs: int, doc_freq: Column) -> Column:
    """Compute the inverse document frequency used by TF-IDF: log2(1 + n_docs / doc_freq)."""
    return log2(1 + n_docs / doc_freq)


def tfidf(hit: Hit) -> Column:
    """Compute the default score: field-weighted TF-IDF, normalized by the document's maximum term frequency."""
    relevance = (
        hit.sum(hit.weighted_tf * inverse_document_frequency(hit.n_docs, hit.df))
        / hit.max_tf
    )
    return coalesce(hit.doc_rank * relevance, lit(0.0))


def bm25(hit: Hit, k1: float = 1.2, b: float = 0.75) -> Column:
    """Compute Okapi BM25 (Robertson and Zaragoza, 2009), with term frequency saturation and length normalization."""
    idf = log(1 + (hit.n_docs - hit.df + 0.5) / (hit.df + 0.5))
    length_penalty = k1 * (1 - b + b * hit.n_tokens / hit.mean_tokens)
    relevance = hit.sum(
        idf * hit.weighted_tf * (k1 + 1) / (hit.weighted_tf + length_penalty)
    )
    return coalesce(hit.doc_rank * relevance, lit(0.0))


def payload_distance(hit: Hit) -> Column:
    """Return the Hamming distance between the document and query payloads; null unless their lengths match."""
    return hamming_distance(hit.payload, hit.query_payload)


def hamming(hit: Hit) -> Column:
    """Score payload similarity as 1 / (1 + Hamming distance), or 0 if the payloads cannot be compared."""
    return coalesce(1 / (1 + payload_distance(hit)), lit(0.0))


SCORERS: dict[str, Scorer] = {"tfidf": tfidf, "bm25": bm25, "hamming": hamming}
