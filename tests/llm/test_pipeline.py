"""End-to-end corpus pipeline tests. The injected insult, email address and duplicates are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from loopwatch.llm.queries import packing_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(100, 30)
ONE_LINE = generate_text(101, 3000, line_words=3000)
INJECTED_ROWS = [
    (100, f"{generate_text(102)}\nYou are an idiot. You stupid moron."),
    (101, f"{generate_text(103)}\n{PASSAGE}"),
    (102, f"{PASSAGE}\n{generate_text(104)}"),
    (103, ONE_LINE),
    (104, f"{ONE_LINE} again"),
    (105, f"{generate_text(105)} Write to jane [at] example [dot] org today."),
]


def write_corpus(spark, corpus_dir, rows):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows, "lang", "source")
    ).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = write_corpus(spark, corpus_dir, [*EDGE_CASE_ROWS, *INJECTED_ROWS])
    corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")
    return [
        docs_df,
        *(
            spark.read.parquet(f"{corpus_dir}/out/{name}.parquet")
            for name, _ in corpus_pipeline.STAGES
        ),
    ]


def test_each_stage_drops_expected_rows_and_preserves_columns(results):
    dropped_dfs = [
        before.select("doc_id").exceptAll(after.select("doc_id"))
        for before, after in zip(results, results[1:5])
    ]
    assert [{row.doc_id for row in df.collect()} for df in dropped_dfs] == [
        {100},
        {7},
        {2, 3, None, 6, 104},
        set(),
    ]
    for stage_df in results[1:5]:
        assert stage_df.schema == results[0].schema
        assert (
            stage_df.filter(
                "NOT n_chars <=> length(text) OR toxicity <> 'mine' OR removed <> 'mine'"
            ).count()
            == 0
        )


def test_packed_sequences_decode_to_cleaned_texts(results):
    tokenizer = Tokenizer.from_str(packing_vocabulary().definition)
    chunks = results[-1].orderBy("start").collect()

    def decode_document(doc_id):
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        return tokenizer.decode(token_ids[:-1].tolist())

    assert (decode_document(101), decode_document(102)) == (
        INJECTED_ROWS[1][1],
        generate_text(104),
    )
    assert decode_document(105) == f"{generate_text(105)} Write to <EMAIL> today."


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
