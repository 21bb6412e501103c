"""Tests that sum-of-squares bin selection matches a brute-force search and that packing is lossless."""

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from loopwatch.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from loopwatch.llm.queries import packing_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
)

ROWS = [(doc_id, generate_text(doc_id, 1 + doc_id * 37 % 150)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def vocabulary():
    return packing_vocabulary()


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_packed(chunks, rows, vocabulary, max_length):
    """Assert that every token is in exactly one chunk and sequences have no gaps. Return the sequence lengths."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    actual = Counter()
    seq_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(decode_token_ids(chunk), chunk.start)
        )
        assert (
            chunk.offset == seq_lengths[chunk.sequence_id]
            and chunk.length == len(decode_token_ids(chunk)) > 0
        )
        seq_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected and max(seq_lengths.values()) <= max_length
    return list(seq_lengths.values())


def test_best_level_minimizes_sum_of_squares():
    packer = SumOfSquaresPacker(12, count())
    levels = defaultdict(int)

    def compute_cost(level, length):
        counts = Counter(levels.values())
        counts.update({level: -1, level + length: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 12))

    for length in np.random.default_rng(0).integers(1, 13, 500).tolist():
        candidates = [level for level in {0, *levels.values()} if level + length <= 12]
        best_level = min(
            candidates, key=lambda level: (compute_cost(level, length), -level)
        )
        assert packer.best_level(length) == best_level
        sequence_id = packer.add(best_level, length)
        assert levels[sequence_id] == best_level
        levels[sequence_id] += length


def test_packing_is_dense_and_independent_of_partitioning_and_row_order(
    spark, vocabulary
):
    baseline, reordered = (
        sorted(
            pack_documents(docs, vocabulary, 128, shard_docs=100, min_gap=4).collect()
        )
        for docs in (
            create_docs_df(spark, ROWS, partitions=1),
            create_docs_df(spark, ROWS[::-1], partitions=5),
        )
    )
    assert (
        baseline == reordered
        and np.mean(assert_packed(baseline, ROWS, vocabulary, 128)) > 0.99 * 128
    )


def test_only_long_documents_are_split_without_gap_filling(spark, vocabulary):
    chunks = pack_documents(
        create_docs_df(spark, ROWS), vocabulary, 128, min_gap=128
    ).collect()
    assert np.mean(assert_packed(chunks, ROWS, vocabulary, 128)) > 0.95 * 128
    assert all(chunk.start % 128 == 0 for chunk in chunks)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, vocabulary):
    chunks = pack_documents(
        create_docs_df(spark, [(1, "a b c")] * 400, partitions=8),
        vocabulary,
        16,
        shard_docs=100,
    ).collect()
    assert_packed(chunks, [(1, "a b c")] * 400, vocabulary, 16)
    assert len({chunk.sequence_id % 4 for chunk in chunks}) > 2


def test_packs_all_edge_case_rows(odd_docs, no_docs, vocabulary):
    assert_packed(
        pack_documents(odd_docs, vocabulary).collect(), EDGE_CASE_ROWS, vocabulary, 1024
    )
    assert pack_documents(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("texts, length", [(["a b", ""], 4), (["a b", "c"], 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, vocabulary, texts, length
):
    chunks_df = pack_documents(create_docs_from_texts(spark, texts), vocabulary, 16)
    (sequence,) = assemble_sequences(chunks_df, 16, pad_id=7).collect()
    ids = [
        token
        for chunk in chunks_df.orderBy("offset").collect()
        for token in decode_token_ids(chunk)
    ]
    assert (
        decode_token_ids(sequence) == ids + [7] * (length - len(ids))
        and len(sequence.offsets) == 2
    )
