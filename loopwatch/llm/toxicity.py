"""Toxicity scoring of clauses matched by the attack grammar, with a lexicon and weights learned from labels."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    log,
    split,
    when,
    xxhash64,
)

from loopwatch.llm import grammar
from loopwatch.llm.batches import (
    Annotator,
    annotate,
    slice_text_batches,
    sanitized_text,
)
from loopwatch.llm.grammar import CONTEXT_WEIGHTS, ClauseMatcher
from loopwatch.runtime import materialize

_KNOWN_WEIGHT, _BIAS = 3.0, -3.0
# Minimum toxic-to-clean frequency ratio and minimum G statistic for a new lexicon entry.
_MIN_RATIO, _MIN_EVIDENCE = 8.0, 18.0
_MIN_LINES = 3
_ALL_WORDS = ""
_STEPS = 600


def _known_weights() -> dict[str, float]:
    return dict.fromkeys(
        [*grammar.KNOWN_INSULTS, *map(grammar.harm_weight, grammar.HARM_VERBS)],
        _KNOWN_WEIGHT,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for scoring grammar matches. The defaults work without any labels.

    A clause's weight is the sum of its path weights, each the product of a lexicon weight and context weights. A
    text's log-odds are ``bias + per_length * log(1 + characters)`` plus the weights of its clauses.
    """

    lexicon: Mapping[str, float] = field(default_factory=_known_weights)
    contexts: Mapping[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    bias: float = _BIAS
    per_length: float = 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the matched ``clauses``, each with ``start``, ``end`` and ``weight``.

    A null or empty text has no clauses, so its score depends only on the bias.
    """
    weights = {**model.lexicon, **model.contexts}

    def create_annotator() -> Annotator:
        matcher = ClauseMatcher(model.lexicon)

        def score_clauses(text: str) -> list[tuple[int, int, float]]:
            return [
                (
                    start,
                    end,
                    math.fsum(math.prod(map(weights.get, path)) for path in paths),
                )
                for start, end, paths in matcher.matches(text)
            ]

        def score_batch(batch: pa.Array) -> dict:
            texts = batch.to_pylist()
            clauses = [score_clauses(text) for text in texts]
            logits = model.bias + model.per_length * np.log1p(
                [len(text) for text in texts]
            )
            logits += [
                sum(weight for _, _, weight in text_clauses) for text_clauses in clauses
            ]
            return {"toxicity": _logistic(logits), "clauses": clauses}

        return score_batch

    schema = (
        "toxicity double, clauses array<struct<start: int, end: int, weight: double>>"
    )
    return annotate(docs, sanitized_text(), create_annotator, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 5_000,
    toxic_weight: float = 4.0,
) -> ToxicityModel:
    """Learn new lexicon entries and fit all weights on the `docs` with a ``toxic`` label of 0 or 1 in `labels`.

    Training uses at most `max_examples` labelled ids, sampled by hash, and considers the `max_entries` most
    discriminative words and stems. Every path of an example is counted, grouped by entry and contexts.
    Toxic examples are rare and costly to miss, so they get a class weight of `toxic_weight`. Null labels are
    ignored, and an id with conflicting labels is treated as toxic. Without labels, the default model is returned.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = materialize(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select("doc_id", "toxic", sanitized_text().alias("text"))

    default_lexicon = _known_weights()
    lexicon = default_lexicon | {
        entry: 0.0
        for entry in _select_discriminative_entries(examples, max_entries)
        if entry not in default_lexicon
    }
    featurized_examples = materialize(_with_paths(examples, list(lexicon)))
    # Documents can have duplicate ids, so apply the limit again after the join.
    sample = featurized_examples.orderBy("turn").limit(max_examples).toArrow()
    return (
        _fit_weights(sample, lexicon, toxic_weight) if len(sample) else ToxicityModel()
    )


def _select_discriminative_entries(examples: DataFrame, limit: int) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, by descending G statistic.

    Lines are deduplicated before counting, so that copies and boilerplate do not inflate the statistic.
    """
    lines = examples.select(
        "toxic", explode(split("text", "\n")).alias("text")
    ).distinct()
    counts = lines.mapInArrow(_count_entries, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), (F.sum("clean") + 0.5).alias("clean")
    )
    counts = materialize(counts.filter(col("toxic") >= _MIN_LINES))
    totals = counts.filter(col("entry") == _ALL_WORDS).first()
    if totals is None:
        return []
    toxic = col("toxic")
    clean = col("clean")
    base_rate = totals.toxic / (totals.toxic + totals.clean)
    toxic_rate = toxic / (toxic + clean)
    g_statistic = 2 * (
        toxic * log(toxic_rate / base_rate)
        + clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    is_discriminative = (toxic / totals.toxic >= _MIN_RATIO * clean / totals.clean) & (
        g_statistic >= _MIN_EVIDENCE
    )
    discriminative_entries = _drop_redundant_stems(counts).filter(is_discriminative)
    return [
        row.entry
        for row in discriminative_entries.orderBy(g_statistic.desc(), "entry")
        .limit(limit)
        .collect()
    ]


def _drop_redundant_stems(counts: DataFrame) -> DataFrame:
    """Drop stems that have effectively only one continuation in toxic lines.

    Such a stem fits the examples as well as its continuation and would share its weight, so weight learned from
    "trash" would also penalize "train".
    """
    entry = col("entry")
    parent_stem_length = when(entry.endswith("*"), length(entry) - 2).otherwise(
        max(grammar.STEM_LENGTHS)
    )
    by_parent_stem = counts.groupBy(
        concat(left(entry, parent_stem_length), lit("*")).alias("entry")
    )
    with_max_child_count = counts.join(
        by_parent_stem.agg(F.max("toxic").alias("commonest")), "entry", "left"
    )
    return with_max_child_count.filter(
        col("toxic") - coalesce("commonest", lit(0)) >= _MIN_LINES
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each word, and roll the counts up to its stems."""
    for batch in slice_text_batches(batches, 8 << 20):
        word_counts_by_label = Counter(), Counter()
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            word_counts_by_label[toxic].update(
                set(grammar.WORD.findall(grammar.normalize_text(text)))
            )
        for toxic, word_counts in enumerate(word_counts_by_label):
            entry_counts = Counter({_ALL_WORDS: word_counts.total()})
            for word, count in word_counts.items():
                for entry in grammar.candidate_lexicon_entries(word):
                    entry_counts[entry] += count
            counts = np.fromiter(entry_counts.values(), np.int64)
            yield pa.record_batch(
                {
                    "entry": list(entry_counts),
                    "toxic": counts * toxic,
                    "clean": counts * (1 - toxic),
                }
            )


def _with_paths(examples: DataFrame, entries: Sequence[str]) -> DataFrame:
    """Featurize each example as its text length and its path counts by entry index and context bitmask."""
    entry_indices = {entry: index for index, entry in enumerate(entries)}
    context_bits = {name: 1 << bit for bit, name in enumerate(CONTEXT_WEIGHTS)}

    def create_annotator() -> Annotator:
        matcher = ClauseMatcher(entries)

        def count_paths(text: str) -> list[tuple[int, int, int]]:
            path_counts = Counter(
                (
                    sum(entry_indices.get(name, 0) for name in path),
                    sum(context_bits.get(name, 0) for name in path),
                )
                for _, _, paths in matcher.matches(text)
                for path in paths
            )
            return [(*path, count) for path, count in sorted(path_counts.items())]

        return lambda texts: {
            "paths": [count_paths(text) for text in texts.to_pylist()]
        }

    annotated_examples = annotate(
        examples,
        col("text"),
        create_annotator,
        "paths array<struct<entry: int, contexts: int, clauses: int>>",
    )
    return annotated_examples.selectExpr(
        "xxhash64(doc_id, text) AS turn", "toxic", "length(text) AS length", "paths"
    )


def _fit_weights(
    sample: pa.Table, lexicon: Mapping[str, float], toxic_weight: float
) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights to the sample with projected Adam.

    Each parameter has a normal prior centred on its default. Lexicon weights are non-negative, and new entries also
    get an L1 penalty. This prunes words that merely co-occur with insults, as in duplicates of one toxic text.
    """
    paths = sample["paths"].combine_chunks()
    example_indices = paths.value_parent_indices().to_numpy()
    entry_indices, context_masks, clause_counts = (
        column.to_numpy() for column in paths.flatten().flatten()
    )
    context_indicators = (
        np.arange(1 << len(CONTEXT_WEIGHTS))[:, None] >> np.arange(len(CONTEXT_WEIGHTS))
        & 1
    )
    toxic = sample["toxic"].to_numpy()
    log_length = np.log1p(sample["length"].to_numpy())
    mean_log_length = log_length.mean()
    log_length = log_length - mean_log_length

    num_entries = len(lexicon)
    prior = np.array(
        [*lexicon.values(), *np.log(list(CONTEXT_WEIGHTS.values())), _BIAS, 0.0]
    )
    precision = np.array(
        [0.05] * num_entries + [1.0] * len(CONTEXT_WEIGHTS) + [0.25, 10.0]
    )
    l1_penalty = np.array(
        [0.5 * (weight == 0) for weight in lexicon.values()]
        + [0.0] * (len(prior) - num_entries)
    )
    params = prior.copy()
    first_moment = np.zeros_like(prior)
    second_moment = np.zeros_like(prior)
    for step in range(1, _STEPS + 1):
        scale = (
            clause_counts
            * np.exp(context_indicators @ params[num_entries:-2])[context_masks]
        )
        logits = (
            params[-2]
            + params[-1] * log_length
            + np.bincount(example_indices, scale * params[entry_indices], len(toxic))
        )
        error = (_logistic(logits) - toxic) * np.where(toxic, toxic_weight, 1)
        path_gradient = error[example_indices] * scale
        context_gradient = (
            np.bincount(
                context_masks,
                path_gradient * params[entry_indices],
                len(context_indicators),
            )
            @ context_indicators
        )
        gradient = np.concatenate(
            [
                np.bincount(entry_indices, path_gradient, num_entries),
                context_gradient,
                [error.sum(), error @ log_length],
            ]
        )
        gradient += precision * (params - prior) + l1_penalty
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.1 * (1 - step / _STEPS) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        params[:num_entries] = np.maximum(params[:num_entries], 0)

    weights = params.tolist()
    return ToxicityModel(
        lexicon={
            entry: weight
            for entry, weight in zip(lexicon, weights)
            if weight > 0.01 or lexicon[entry]
        },
        contexts=dict(zip(CONTEXT_WEIGHTS, map(math.exp, weights[num_entries:-2]))),
        bias=weights[-2] - weights[-1] * float(mean_log_length),
        per_length=weights[-1],
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
