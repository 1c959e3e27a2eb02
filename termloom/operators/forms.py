"""Term *forms*: the join keys used for fuzzy and phonetic matching of query words to terms.

The ``forms`` table has ``form, term`` and, for phonetic forms, the Double Metaphone code in ``sound``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from termloom.functions.phonetic import double_metaphone
from termloom.operators.edit_distance import build_term_keys
from termloom.operators.indexing import INDEX_NUMBER
from termloom.operators.joins import union_by_name
from termloom.sources.scratch import materialize, measure, repartition_for_output
from termloom.spec import IndexSpec, Text


def has_forms(spec: IndexSpec) -> bool:
    return spec.typos > 0 or any(field.phonetic for field in spec.searchable(Text))


def build_forms(vocabulary: DataFrame, specs: Sequence[IndexSpec]) -> DataFrame:
    """Build the ``forms`` table. For a vocabulary delta, only terms whose frequency increased are included."""
    index_cols = [name for name in vocabulary.columns if name == INDEX_NUMBER]
    form_dfs = []
    if specs[0].typos:
        term_keys = build_term_keys(
            vocabulary.filter("df > 0").select(*index_cols, "term"), specs[0].typos
        )
        form_dfs.append(
            term_keys.selectExpr(
                *index_cols, "term", "string(NULL) AS sound", "key AS form"
            )
        )
    if any(field.phonetic for spec in specs for field in spec.searchable(Text)):
        form_dfs.append(build_phonetic_forms(vocabulary, specs, *index_cols))
    return union_by_name(form_dfs)


def build_phonetic_forms(
    vocabulary: DataFrame, specs: Sequence[IndexSpec], *passthrough_cols: str
) -> DataFrame:
    """Return ``term, sound, form`` for the terms that occur in a phonetic field."""
    field_numbers = sorted(
        {
            n
            for spec in specs
            for n, field in enumerate(spec.searchable(Text))
            if field.phonetic
        }
    )
    in_phonetic_field = (
        " OR ".join(f"field_tf[{number}] > 0" for number in field_numbers) or "false"
    )
    # Materialize first, or Spark pushes the phonetic encoding below the vocabulary aggregation and runs it per posting.
    terms = measure(
        vocabulary.filter(in_phonetic_field).select(*passthrough_cols, "term")
    )
    return with_phonetic_codes(
        repartition_for_output(terms.frame, "term", terms.n_rows), "term"
    )


def with_phonetic_codes(df: DataFrame, word_col: str) -> DataFrame:
    """Add the phonetic code of ``word_col`` as ``sound`` and its hash as ``form``, dropping rows without a code."""
    encoded = materialize(df.withColumn("sound", double_metaphone(word_col)))
    return encoded.filter("sound IS NOT NULL").withColumn(
        "form", xxhash64(lit("sound"), "sound")
    )
