"""Perplexity scoring with a hierarchical Pitman-Yor bigram model trained on the corpus being scored.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the tokens that follow it.
Each table adds one customer to a shared parent restaurant with a uniform base (Teh, "A Hierarchical Bayesian Language
Model based on Pitman-Yor Processes", 2006). The model is never pruned, collected or broadcast:

1. Bigrams are counted per *block* of documents and shuffled to *shards* of the context restaurants. A frequent
   context is split across shards in proportion to its share of the corpus.
2. Shards send their table counts to *sections* of the parent, which is range-partitioned by word hash. Each
   section resamples its seating arrangement and returns the parent counts.
3. Shards resample their seating arrangements, holding the parent and the other shards' table counts fixed (Newman
   et al., "Distributed Algorithms for Topic Models", 2009), and step 2 is repeated. All counts are synchronized
   after each iteration, so it yields one sample whose probabilities sum to exactly 1.
4. Each bigram's predictive probability is averaged over the final samples, and the logs are summed per document.

Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.pandas.types import from_arrow_schema

from loopwatch.functions.hashing import mix64
from loopwatch.llm import packets
from loopwatch.llm.batches import (
    take_segments,
    get_python_parallelism,
    slice_text_batches,
    sanitized_text,
)
from loopwatch.llm.seating import PitmanYor
from loopwatch.llm.words import Words, run_starts

# The empty string serves as both the start-of-text context and the end-of-text token.
_BOUNDARY_HASH = np.uint64(xxhash.xxh64_intdigest(b""))
_LISTED_CONTEXTS = 16_384
_MIN_SHARDS, _SHARDS_PER_SECTION = 6, 3
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "training": pa.bool_(),
        **dict.fromkeys(["n_tokens", "n_known", "train_tokens"], pa.int64()),
        **dict.fromkeys(["base_score", "score"], pa.float64()),
    }
)


@dataclass(frozen=True)
class SamplingConfig:
    """Priors for both model levels and the sampling schedule.

    Each iteration resamples the contexts and then the parent, with `sweeps` sweeps each. After `burn_in`
    iterations, predictions are averaged over the next `samples` iterations.
    """

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=5.0)
    parent: PitmanYor = PitmanYor(discount=0.5, strength=1.0)
    sweeps: int = 4
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


def score_with_language_model(
    docs: DataFrame,
    training: Column,
    sampling: SamplingConfig = SamplingConfig(),
    shard_tokens: int = 2_000_000,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Score every row of `docs` with a model trained on the rows where `training` is true.

    Text is split on ASCII whitespace, with A to Z lowercased and an end token appended; null or empty text has
    only the end token. The result has the integer ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score`` (log10
    probability under the model) and ``perplexity``. All out-of-vocabulary words share one vocabulary entry, so
    both scores are 0 if there are no training rows. Rows are not deduplicated for training or scoring.

    A task holds one block of `block_bytes` of text, or one shard with the bigrams of about `shard_tokens` tokens.
    Every shard exchanges a row with every section per iteration, so that row count is quadratic in the shard count.
    For terabytes of text, raise both sizes as far as task memory allows.
    """
    training = coalesce(training, lit(False)).alias("training")
    rows = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), training
    )
    router = _Router.for_corpus(rows, shard_tokens)
    num_partitions = min(router.shards, 4 * get_python_parallelism(docs.sparkSession))

    def group_by_recipient(df: DataFrame) -> GroupedData:
        # Both sides of a cogroup share lineage here, so re-alias the columns to avoid ambiguous references.
        return (
            df.toDF(*df.columns)
            .repartitionById(num_partitions, "recipient")
            .groupBy("recipient")
        )

    def apply_step(func, *inputs: GroupedData) -> DataFrame:
        if len(inputs) == 1:
            return inputs[0].applyInArrow(
                lambda key, rows: func(key[0].as_py(), rows), packets.SCHEMA
            )
        cogrouped = inputs[0].cogroup(inputs[1])
        return cogrouped.applyInArrow(
            lambda key, rows, other_rows: func(key[0].as_py(), rows, other_rows),
            packets.SCHEMA,
        )

    # Sort so that task retries produce the same blocks. Bigrams and vocabularies are shuffled once and then reused.
    sorted_docs = rows.sortWithinPartitions("doc_id", "text", "training")
    bigrams = group_by_recipient(
        sorted_docs.mapInArrow(
            partial(_count_bigrams, router, block_bytes), packets.SCHEMA
        )
    )
    vocabularies = group_by_recipient(
        apply_step(partial(_send_shard_vocabulary, router), bigrams)
    )
    states = [apply_step(partial(_resample_parent, sampling, 0), vocabularies)]
    for turn in range(1, sampling.burn_in + sampling.samples + 1):
        table_counts = apply_step(
            partial(_resample_contexts, router, sampling, turn),
            vocabularies,
            group_by_recipient(states[-1]),
        )
        states.append(
            apply_step(
                partial(_resample_parent, sampling, turn),
                vocabularies,
                group_by_recipient(table_counts),
            )
        )
    samples = group_by_recipient(reduce(DataFrame.union, states[-sampling.samples :]))
    predictions = group_by_recipient(
        apply_step(partial(_predict, router, sampling), bigrams, samples)
    )
    scores = bigrams.cogroup(predictions).applyInArrow(
        _sum_by_document, from_arrow_schema(_SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


@dataclass(frozen=True)
class _Router:
    """Assigns bigrams to context shards and words to parent sections."""

    shards: int
    frequent: dict[int, int]
    usual_width: int

    @classmethod
    def for_corpus(cls, rows: DataFrame, shard_tokens: int) -> "_Router":
        """Choose the shard count and a fanout per context so that no context fills more than a quarter of a shard.

        Each batch reports only words above a small frequency threshold, and only the top totals are collected.
        Either step can undercount by at most that fraction of the corpus, which the fanout accounts for.
        """
        counts = rows.select("text").mapInArrow(
            _count_frequent_words, "word long, n long"
        )
        counts = (
            counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(desc("n"), "word")
        )
        top_counts = dict(counts.limit(_LISTED_CONTEXTS + 1).collect())
        total_tokens = top_counts.pop(None, 0)
        num_shards = max(_MIN_SHARDS, math.ceil(total_tokens / shard_tokens))

        def get_fanout(count: float) -> int:
            return min(
                num_shards,
                max(
                    1,
                    math.ceil(
                        4 * (count + total_tokens / _LISTED_CONTEXTS) / shard_tokens
                    ),
                ),
            )

        default_fanout = get_fanout(total_tokens / _LISTED_CONTEXTS)
        return cls(
            num_shards,
            {
                word: get_fanout(count)
                for word, count in top_counts.items()
                if get_fanout(count) > default_fanout
            },
            default_fanout,
        )

    @property
    def sections(self) -> int:
        return math.ceil(self.shards / _SHARDS_PER_SECTION)

    def shard_of(
        self, hashes: np.ndarray, context: np.ndarray, next_word: np.ndarray
    ) -> np.ndarray:
        """Return the shard of each bigram. `context` and `next_word` are indices into `hashes`."""
        signed_hashes = hashes.view(np.int64)
        fanouts = np.full(len(hashes), self.usual_width, np.uint64)
        is_frequent = np.isin(signed_hashes, list(self.frequent))
        fanouts[is_frequent] = [
            self.frequent[word] for word in signed_hashes[is_frequent].tolist()
        ]
        return (
            (
                (hashes % self.shards)[context]
                + mix64(hashes)[next_word] % fanouts[context]
            )
            % self.shards
        ).astype(np.int32)

    def keeper_of(self, block_id: int) -> int:
        """Return the shard that stores a block's layout and aggregates its document scores."""
        return xxhash.xxh64_intdigest(b"%d" % block_id) % self.shards

    def section_cuts(self, sorted_words: np.ndarray) -> np.ndarray:
        """Return the start offset in `sorted_words` of each section except the first."""
        return np.searchsorted(
            (sorted_words >> 32) * self.sections >> 32,
            np.arange(1, self.sections, dtype=np.uint64),
        )


def _split_columns(
    split_points: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    return zip(*(np.split(column, split_points) for column in columns))


def _count_frequent_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch slice's frequent token counts, plus its total token count under a null word."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], lower=True)
        counts = np.append(np.bincount(words.codes), len(batch))
        is_frequent = counts * _LISTED_CONTEXTS >= counts.sum()
        hashes = np.append(words.hashes, _BOUNDARY_HASH)[is_frequent].view(np.int64)
        yield pa.record_batch(
            {
                "word": pa.array([*hashes.tolist(), None], pa.int64()),
                "n": np.append(counts[is_frequent], counts.sum()),
            }
        )


def _count_bigrams(
    router: _Router, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(slice_text_batches(batches, block_bytes)):
        yield from _build_block_packets(
            router, TaskContext.get().partitionId() << 32 | block_index, batch
        ).to_batches()


def _build_block_packets(
    router: _Router, block_id: int, batch: pa.RecordBatch
) -> pa.Table:
    """Encode a block's distinct bigrams with their training counts, and its layout (a bigram-to-document index).

    Storing the layout avoids reading and tokenizing the texts a second time.
    """
    training = batch["training"].to_numpy(zero_copy_only=False)
    hashes, bigrams, doc_indices, offsets = _distinct_bigrams(batch["text"])
    counts = np.add.reduceat(training[doc_indices], offsets[:-1], dtype=np.int32)
    shards = router.shard_of(hashes, *np.divmod(bigrams, len(hashes)))
    order = np.argsort(shards, kind="stable")
    payloads = (
        (
            shards[indices[0]],
            (
                hashes[bigrams[indices] // len(hashes)],
                hashes[bigrams[indices] % len(hashes)],
                counts[indices],
            ),
        )
        for indices in np.split(order, run_starts(shards[order])[1:])
    )
    bigram_packets = packets.encode_packets("pairs", block_id, payloads)
    doc_indices, offsets = take_segments(doc_indices, offsets, order)
    doc_ids = batch["doc_id"]
    layout = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(False),
        training,
        doc_indices,
        np.diff(offsets),
    )
    return pa.concat_tables(
        [
            bigram_packets,
            packets.encode_packets(
                "layout", block_id, [(router.keeper_of(block_id), layout)]
            ),
        ]
    )


def _distinct_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, distinct bigrams, document indices grouped by bigram, and the offsets of those groups.

    A bigram is encoded as ``context_index * len(hashes) + next_word_index``.
    """
    words = Words.of(texts, lower=True)
    hashes = np.append(words.hashes, _BOUNDARY_HASH)
    boundary_code = len(words.hashes)
    bigrams = np.insert(words.codes, words.borders[:-1], boundary_code).astype(
        np.int64
    ) * len(hashes)
    bigrams += np.insert(words.codes, words.borders[1:], boundary_code)
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.borders) + 1
    )[np.argsort(bigrams)]
    bigrams.sort()
    starts = run_starts(bigrams)
    return hashes, bigrams[starts], doc_indices, np.append(starts, len(bigrams))


class _ContextShard:
    """One shard of the context restaurants: bigram counts merged across blocks and sorted by word hash."""

    def __init__(self, rows: pa.Table):
        received = packets.decode_packets(rows, "pairs")
        self.senders = list(received)
        self.cuts = np.cumsum([len(arrays[0]) for arrays in received.values()])[:-1]
        contexts, next_words, counts = packets.concat_payloads(received) or np.empty(
            (3, 0), np.uint64
        )
        del received
        encoded = (
            pa.chunked_array([contexts, next_words])
            .dictionary_encode()
            .combine_chunks()
        )
        self.words, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        contexts, next_words = np.split(encoded.indices.to_numpy(), 2)
        bigrams, self.pair_of_entry = np.unique(
            ranks[contexts] * len(ranks) + ranks[next_words], return_inverse=True
        )
        self.context, self.dish = np.divmod(bigrams, max(len(ranks), 1))
        self.customers = _sum_by_group(self.pair_of_entry, counts, len(bigrams))


class _SeatingState:
    """A shard's view of the model after an iteration: its own table counts and the parent's per-word counts."""

    def __init__(
        self,
        customer_counts: np.ndarray,
        rows: pa.Table,
        turn: int,
        sampling: SamplingConfig,
    ):
        self.served, self.hosted, parent_customers, parent_tables, totals = (
            packets.concat_payloads(packets.decode_packets(rows, f"parent {turn}"))
        )
        self.tokens, self.words, total_customers, total_tables = (
            totals.reshape(-1, 4).sum(axis=0, dtype=np.int64).tolist()
        )
        self.parent = sampling.parent.predict(
            parent_customers,
            parent_tables,
            total_customers,
            total_tables,
            1 / (self.words + 1),
        )
        self.tables = np.minimum(customer_counts, 1)
        for (sampled_tables,) in packets.decode_packets(
            rows, f"seating {turn}"
        ).values():
            self.tables[customer_counts > 1] = sampled_tables


def _send_shard_vocabulary(router: _Router, number: int, rows: pa.Table) -> pa.Table:
    """Send a shard's vocabulary to the parent sections, with each word's table counts as context and as next word.

    Every training bigram starts with one table. Only repeated bigrams can gain more, so the shard sends those to
    itself; the sampling iterations need no other bigrams.
    """
    shard = _ContextShard(rows)
    vocab_size = len(shard.words)
    split_points = router.section_cuts(shard.words)
    table_counts = np.minimum(shard.customers, 1)
    is_context = np.bincount(shard.context, minlength=vocab_size) > 0
    context_counts = _sum_by_group(shard.context, shard.customers, vocab_size)
    context_tables = _sum_by_group(shard.context, table_counts, vocab_size)
    next_word_tables = _sum_by_group(shard.dish, table_counts, vocab_size)
    vocab_packets = packets.encode_packets(
        "menu",
        number,
        enumerate(
            _split_columns(
                split_points,
                shard.words,
                is_context,
                context_counts,
                context_tables,
                next_word_tables,
            )
        ),
    )
    repeated_bigrams = [
        column[shard.customers > 1]
        for column in (shard.context, shard.dish, shard.customers)
    ]
    return pa.concat_tables(
        [
            vocab_packets,
            packets.encode_packets(
                "repeated", number, [(number, [*repeated_bigrams, split_points])]
            ),
        ]
    )


def _resample_parent(
    sampling: SamplingConfig,
    turn: int,
    number: int,
    menus: pa.Table,
    reports: pa.Table = packets.EMPTY_PACKETS,
) -> pa.Table:
    """Resample one parent section and send each shard the counts for its vocabulary in `menus`.

    A section is a random subset of the vocabulary, so its tables per word approximate those of the whole parent.
    """
    received = packets.decode_packets(menus, "menu")
    if not received:
        return packets.EMPTY_PACKETS
    hashes, is_context, context_counts, *initial_tables = packets.concat_payloads(
        received
    )
    context_tables, next_word_tables = np.add(
        initial_tables,
        packets.concat_payloads(packets.decode_packets(reports, "further")) or 0,
        dtype=np.int64,
    )
    words, word_indices = np.unique(hashes, return_inverse=True)
    counts, total_context_tables, customer_counts = (
        _sum_by_group(word_indices, values, len(words))
        for values in (context_counts, context_tables, next_word_tables)
    )

    vocab_size = np.count_nonzero(customer_counts)
    rng = np.random.default_rng([sampling.seed, 0, turn, number])
    initial_parent_tables = np.minimum(customer_counts, 1)
    base_probs = np.full(len(words), 1 / (vocab_size + 1))
    table_counts = sampling.parent.reseat(
        customer_counts,
        initial_parent_tables,
        0 * initial_parent_tables,
        base_probs,
        np.array([vocab_size]),
        sampling.sweeps,
        rng,
    )

    split_points = np.cumsum([len(arrays[0]) for arrays in received.values()])[:-1]
    responses = _split_columns(
        split_points,
        counts[word_indices] * is_context,
        total_context_tables[word_indices] * is_context,
        customer_counts[word_indices],
        table_counts[word_indices],
    )
    totals = np.array(
        [counts.sum(), vocab_size, customer_counts.sum(), table_counts.sum()]
    )
    payloads = (
        (shard, (*arrays, totals)) for shard, arrays in zip(received, responses)
    )
    state_packets = packets.encode_packets(
        f"seating {turn}", number, packets.decode_packets(reports, "seating").items()
    )
    return pa.concat_tables(
        [packets.encode_packets(f"parent {turn}", number, payloads), state_packets]
    )


def _resample_contexts(
    router: _Router,
    sampling: SamplingConfig,
    turn: int,
    number: int,
    menus: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Resample a shard's table counts. Tasks are stateless, so the new state round-trips through a parent section."""
    if not len(answers):
        return packets.EMPTY_PACKETS
    context, next_word, customer_counts, split_points = (
        array.astype(np.int64)
        for array in packets.decode_packets(menus, "repeated")[number]
    )
    previous_state = _SeatingState(customer_counts, answers, turn - 1, sampling)
    rng = np.random.default_rng([sampling.seed, 1, turn, number])
    table_counts = sampling.contexts.reseat(
        customer_counts,
        previous_state.tables,
        context,
        previous_state.parent[next_word],
        previous_state.hosted,
        sampling.sweeps,
        rng,
    )
    extra_tables = (
        _sum_by_group(word_indices, table_counts - 1, len(previous_state.parent))
        for word_indices in (context, next_word)
    )
    update_packets = packets.encode_packets(
        "further", number, enumerate(_split_columns(split_points, *extra_tables))
    )
    return pa.concat_tables(
        [
            update_packets,
            packets.encode_packets(
                "seating", number, [(number % router.sections, [table_counts])]
            ),
        ]
    )


def _predict(
    router: _Router,
    sampling: SamplingConfig,
    number: int,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Return each block's bigram log10 probabilities and context word counts."""
    shard = _ContextShard(rows)
    prob_sums = np.zeros(len(shard.customers))
    for sample in range(1, sampling.samples + 1):
        state = _SeatingState(
            shard.customers, answers, sampling.burn_in + sample, sampling
        )
        context_counts, context_tables = (
            state.served[shard.context],
            state.hosted[shard.context],
        )
        prob_sums += sampling.contexts.predict(
            shard.customers,
            state.tables,
            context_counts,
            context_tables,
            state.parent[shard.dish],
        )
    log_probs = np.log10(prob_sums / sampling.samples).astype(np.float32)

    totals = np.array([state.tokens, state.words])
    prediction_packets = [
        packets.encode_packets(
            f"logs {block_id}",
            number,
            [(router.keeper_of(block_id), (*arrays, totals))],
        )
        for block_id, arrays in zip(
            shard.senders,
            _split_columns(
                shard.cuts,
                log_probs[shard.pair_of_entry],
                context_counts[shard.pair_of_entry],
            ),
        )
    ]
    return pa.concat_tables([packets.EMPTY_PACKETS, *prediction_packets])


def _sum_by_document(rows: pa.Table, predictions: pa.Table) -> pa.Table:
    block_scores = [
        _score_block(
            *layout,
            *packets.concat_payloads(
                packets.decode_packets(predictions, f"logs {block_id}")
            ),
        )
        for block_id, layout in packets.decode_packets(rows, "layout").items()
    ]
    return pa.Table.from_batches(block_scores, _SCORES_SCHEMA)


def _score_block(
    doc_ids,
    is_null_id,
    training,
    doc_indices,
    occurrences,
    log_probs,
    context_counts,
    totals,
) -> pa.RecordBatch:
    """Score a block's documents.

    A text's contexts are a permutation of its tokens, so the context counts also give the unigram score.
    """
    train_tokens, vocab_size = totals[:2].tolist()

    def sum_per_doc(bigram_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices, np.repeat(bigram_values, occurrences), len(doc_ids)
        )

    columns = {
        "doc_id": pa.array(doc_ids.astype(np.int64), mask=is_null_id),
        "training": training,
        "n_tokens": np.bincount(doc_indices),
        "n_known": sum_per_doc(context_counts > 0).astype(np.int64),
        "train_tokens": np.full(len(doc_ids), train_tokens),
        "base_score": sum_per_doc(
            np.log10((context_counts + 1.0) / (train_tokens + vocab_size + 1))
        ),
        "score": sum_per_doc(log_probs),
    }
    return pa.record_batch(columns, schema=_SCORES_SCHEMA)


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(groups, values, num_groups).astype(np.int64)
