import hashlib
import random
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import asc_nulls_last, avg, expr, length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from termloom.llm import jobs, jobs_sql
from termloom.llm.storage import save
from termloom.llm.word_cache import resolve_tokenizer_path
from termloom.sources.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.llm.test_classifiers import make_labelled_texts
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(jobs_sql) if not name.startswith("_")]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(jobs, name)(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (jobs.quality_scores, "labels", "predicted = quality", 0.98),
        (jobs.language_id, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_accuracy_on_held_out_documents(spark, sample_dir, job, table, is_right, least):
    data_dir = f"{sample_dir.removesuffix('sf0.01')}sf0.1"
    held_out_df = (
        job(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = list(make_labelled_texts(2, 80))
    results = []
    for flip in (False, True):
        relabelled_rows = [
            (doc_id, text, label ^ (flip and zlib.crc32(b"%d" % doc_id) % 4 == 2))
            for doc_id, text, label in rows
        ]
        labelled_df = local_table(
            spark, relabelled_rows, "doc_id long, text string, quality int"
        ).coalesce(1)
        data_dir = f"{tmp_path}/{flip}"
        labelled_df.selectExpr(
            "doc_id", "text", "string(quality) AS lang"
        ).write.parquet(f"{data_dir}/documents.parquet")
        labelled_df.drop("text").write.parquet(f"{data_dir}/labels.parquet")
        results.append(
            [
                collect_sorted_rows(job(spark, data_dir))
                for job in (jobs.quality_scores, jobs.language_id)
            ]
        )
    assert results[0] == results[1]


def test_sentence_piece_ids_match_reference_tokenizer(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCE_PIECE_FILE)
    )
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded_rows = jobs.sentence_piece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in encoded_rows} == {
        doc_id: tokenizer.encode(text or "") for doc_id, text in texts.items()
    }
    assert all(row.decodes_back for row in encoded_rows)


def test_suffix_dedup_matches_brute_force(spark, sample_dir):
    data_dir = f"{sample_dir.removesuffix('sf0.01')}sf0.001"
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            deduped.decode(errors="replace"),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 400)
    ]
    assert any(row[2] for row in expected) and collect_sorted_rows(
        jobs.suffix_dedup(spark, data_dir)
    ) == sorted(expected, key=repr)


def test_packing_places_every_token_once_without_gaps(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_PAIR_FILE))
    expected = []
    for doc_id, text in (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        checksums = {
            start: zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            for start, piece in pieces.items()
        }
        expected += [
            (doc_id, start, len(piece), checksums[start], len(ids))
            for start, piece in pieces.items()
        ]
    packed_pieces = jobs.packing(spark, sample_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert sorted(piece[:5] for piece in packed_pieces) == sorted(expected)
    for piece in packed_pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) <= 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def write_labels(spark, data_dir, rows):
    labels_df = local_table(
        spark,
        [(doc_id, label) for doc_id, _, label in rows],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    labelled_rows = list(make_labelled_texts(3, 200))
    write_labels(spark, tmp_path, labelled_rows)
    base_words = random_words(rng, 300)
    unique_words = random_words(rng, 100)
    injected_texts = {
        1000: " ".join(base_words),
        1001: " ".join(base_words).replace(" ", "\n", 3),
        1002: " ".join([*base_words, "more"]),
        1003: " ".join(unique_words + base_words[100:160]),
        1004: " ".join(base_words[:70]),
    }
    rows = [
        *(row[:2] for row in labelled_rows),
        *injected_texts.items(),
        (1000, injected_texts[1000]),
    ]
    docs = documents(
        spark,
        [
            *rows,
            *enumerate(EDGE_CASE_TEXTS, start=2000),
            (None, " ".join(random_words(rng, 99))),
        ],
    )
    docs = input_df = docs.withColumn("n_chars", length("text").cast("long"))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(
                row.doc_id - 1000
                for row in docs.filter("doc_id BETWEEN 1000 AND 1999").collect()
            )
        )
    assert ids_by_stage == [[0, 0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 3, 4], [0, 3]]
    assert dict(
        collect_sorted_rows(docs.filter("doc_id < 1000"), "doc_id", "text")
    ) == {doc_id: text for doc_id, text, label in labelled_rows if label}
    remaining_text = " ".join(unique_words) + " "
    assert collect_sorted_rows(
        docs.filter("doc_id = 1003"), "text", "n_chars", "n_words"
    ) == [(remaining_text, len(remaining_text), "n_words")]

    pieces_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces_df.collect()
    )


@pytest.fixture(scope="module")
def odd_rows():
    """Return edge-case rows: nulls, empty and very long texts, identical texts with different ids, and duplicates."""
    rng = random.Random(5)
    short, long = (" ".join(random_words(rng, n_words)) for n_words in (80, 40_000))
    return [
        (1, None),
        (2, ""),
        (3, long),
        (4, short),
        (4, short),
        (5, short),
        (None, short),
        (6, f"{long} more"),
    ]


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.deduplicate_exact, [1, 3, 4, 6]),
        (corpus_pipeline.deduplicate_near, [1, 2, 3, 4, 4, None]),
        (corpus_pipeline.remove_duplicate_passages, [1, 2, 3, 4, 4, 6]),
    ],
)
def test_dedup_stage_handles_edge_case_rows(spark, odd_rows, stage, survivors):
    docs = documents(spark, odd_rows)
    deduped_rows = stage(spark, docs, "").orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.doc_id for row in deduped_rows] == survivors
    assert all(list(row[2:]) == docs.columns[2:] for row in deduped_rows)
    assert {row[:2] for row in deduped_rows} <= {*odd_rows, (6, "more"), (6, " more")}


def test_quality_filter_and_packing_handle_edge_case_rows(spark, odd_rows, tmp_path):
    labelled_rows = [
        (100 + doc_id, text, label)
        for doc_id, text, label in make_labelled_texts(3, 120)
    ]
    write_labels(spark, tmp_path, labelled_rows)
    docs = documents(
        spark, [*odd_rows, (7, "### " * 50_000), *(row[:2] for row in labelled_rows)]
    )
    filtered_df = corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path)).filter(
        "doc_id IS NULL OR doc_id < 100"
    )
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.dtypes == docs.dtypes and id_counts.pop(1, 0) == id_counts.pop(
        2, 0
    )
    assert id_counts == {3: 1, 4: 2, 5: 1, None: 1, 6: 1}

    first_pieces = (
        corpus_pipeline.pack_sequences(spark, documents(spark, odd_rows), "")
        .filter("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in odd_rows
    )
    assert {piece.doc_id for piece in first_pieces if piece.doc_tokens == 1} == {1, 2}


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
