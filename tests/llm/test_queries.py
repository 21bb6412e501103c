"""Tests for the report queries on the sample corpus."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loopwatch.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_docs_from_texts
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def docs(sample_folder):
    """Return the sample documents joined with their labels, keyed by doc_id."""
    documents, labels = (
        pq.read_table(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return {row["doc_id"]: row for row in documents.join(labels, "doc_id").to_pylist()}


def assert_folds(rows, docs, fold, n_folds):
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in docs
    }


def test_nearest_embeddings_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_folder}/embeddings.parquet'"
        )
        expected = pa.table(conn.sql(queries_sql.NEAREST_EMBEDDINGS))
    assert expected.num_rows
    assert_same_rows(queries.nearest_embeddings(spark, sample_folder), expected)


def test_fingerprints_are_unsigned_hexadecimal(spark, sample_folder, docs):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.simhash_groups(spark, sample_folder).collect()
    }
    assert actual == {
        doc_id: f"{reference_fingerprint(doc['text']):016x}"
        for doc_id, doc in docs.items()
    }


def test_only_plain_pii_spans_are_counted_and_hashed(spark, tmp_path):
    # The email and IP addresses are synthetic.
    create_docs_from_texts(spark, ["a at b dot org 192.0.2.1", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (0, 0, 1, 0, 0, hashlib.sha256(b"ip:15:24").hexdigest(), "email:0:14,ip:15:24"),
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_token_round_trip_is_lossless(spark, sample_folder, docs):
    actual = {
        row.doc_id: row.decoded_sha256
        for row in queries.token_round_trip(spark, sample_folder).collect()
    }
    assert actual == {
        doc_id: hashlib.sha256(doc["text"].encode()).hexdigest()
        for doc_id, doc in docs.items()
    }


def test_predicts_toxicity_on_held_out_documents(spark, sample_folder, docs):
    rows = queries.toxicity_scores(spark, sample_folder).collect()
    assert_folds(rows, docs, 1, 3)
    outcomes = [
        (row.predicted, docs[row.doc_id]["toxic"]) for row in rows if row.held_out
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count(
        (0, 0)
    ) > 10 * outcomes.count((1, 0))


def test_predicts_language_on_held_out_documents(spark, sample_folder, docs):
    rows = queries.language_predictions(spark, sample_folder).collect()
    assert_folds(rows, docs, 2, 4)
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        > 0.95
    )


def test_quality_predictions_agree_with_labels(spark, sample_folder, docs):
    rows = queries.quality_verdicts(spark, sample_folder).collect()
    outcomes = [(row.kept, docs[row.doc_id]["quality"]) for row in rows]
    assert (
        np.mean(
            [prediction == label for prediction, label in outcomes if label is not None]
        )
        > 0.9
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder, docs
):
    rows = queries.language_model_scores(spark, sample_folder).collect()
    assert_folds(rows, docs, 2, 7)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
