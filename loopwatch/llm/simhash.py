"""Near-duplicate detection with SimHash fingerprints and a meet-in-the-middle Hamming search.

Two fingerprints are within Hamming distance ``r`` if and only if some value lies within ``r / 2`` of both. Each
distinct fingerprint therefore emits its variants within half the radius, the variants are shuffled, and fingerprints
that share a variant are verified and linked. Unlike an LSH band, a variant cannot become a hot key: only the
fingerprints in its own small Hamming ball emit it.

An odd radius ``2h + 1`` does not split evenly: one side flips ``h`` bits and the other ``h + 1``. One of the two
fingerprints has at least ``h + 1`` of the differing bits set, so variants at distance ``h + 1`` are emitted only if
every flip clears a bit. This loses no links, and at radius 3 cuts the variants from 2,081 to about 570.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    isnull,
    spark_partition_id,
    struct,
    xxhash64,
)

from loopwatch.functions.hashing import mix64
from loopwatch.llm.batches import (
    annotate,
    binary_array_from_buffers,
    get_python_parallelism,
    to_utf8_buffers,
    sanitized_text,
)
from loopwatch.llm.components import connected_components, salted_left_join
from loopwatch.llm.words import run_starts
from loopwatch.runtime import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_VARIANTS_AT_ONCE = 4_000_000
_VARIANTS_WORTH_A_TASK = 1_000_000
# Each variant is stored with the index of its flip mask, so the source fingerprint can be recovered.
_VARIANT_DTYPE = np.dtype([("variant", "<u8"), ("flip", "<u2")])
_MAX_DISTANCE = 6


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the text's word shingles, as a long.

    Text is split on ASCII whitespace and A to Z are lowercased. Repeated shingles count each time, and a text
    shorter than a shingle is treated as one shingle. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, so a tie gives 0. A text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words)
                for text in binary_array_from_buffers(
                    *to_utf8_buffers(texts)
                ).to_pylist()
            ]
        }

    return annotate(
        docs, sanitized_text(), lambda: fingerprint_batch, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words and rows with a null id are linked like any others;
    a component with only null ids has a null ``component_id``. Rows that share an id are matched independently.
    """
    return _with_component(_compute_signatures(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest id in each group of `near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by a hash of the text; if both are equal, an arbitrary one of those
    rows is kept.
    """
    signatures = _compute_signatures(docs, shingle_words)
    sort_key = struct(
        isnull("doc_id").alias("nameless"), _document_key().alias("identity")
    )
    signatures = signatures.withColumn("first", sort_key)
    distinct_fingerprints = materialize(
        signatures.groupBy("fingerprint").agg(F.min("first").alias("first"))
    )
    canonical_keys = (
        _with_root(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first")["identity"].alias("identity"))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    keyed_docs = keyed_docs.select(
        "row", _document_key().alias("identity")
    ).dropDuplicates(["identity"])
    return keyed_docs.join(canonical_keys, "identity", "left_semi").select("row.*")


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, bucket_variants: int = 500_000
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct `fingerprints` that are within `max_distance` of each other.

    Not every such pair is returned, but the edges yield the same connected components as all pairs would.
    Variants are hash-partitioned into buckets of about `bucket_variants` each. A batch's variants for the same
    bucket are packed into one row for the shuffle.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    ball = _HalfRadiusHammingBall(max_distance)
    estimated_variants = fingerprints.count() * ball.usual_size
    num_partitions = min(
        estimated_variants // _VARIANTS_WORTH_A_TASK + 1,
        get_python_parallelism(fingerprints.sparkSession),
    )
    num_buckets = num_partitions * max(
        1, math.ceil(estimated_variants / bucket_variants / num_partitions)
    )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _VARIANTS_AT_ONCE // len(ball.flips)
        for batch in batches:
            batch_fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(batch_fingerprints), chunk_size):
                yield _group_by_bucket(
                    ball.variants(batch_fingerprints[start : start + chunk_size]),
                    num_buckets,
                )

    def find_candidate_pairs(bucket: pa.Table) -> pa.Table:
        variants = np.concatenate(
            [to_utf8_buffers(chunk)[0] for chunk in bucket["variants"].chunks]
        ).view(_VARIANT_DTYPE)
        return pa.table(
            [endpoints.view(np.int64) for endpoints in ball.collisions(variants)],
            ["a", "b"],
        )

    variants_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    variants_df = variants_df.mapInArrow(emit_variants, "bucket int, variants binary")
    candidate_pairs = (
        variants_df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_candidate_pairs, "a long, b long")
    )
    return candidate_pairs.distinct().filter(
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )


class _HalfRadiusHammingBall:
    """Bit-flip masks that generate a fingerprint's variants within half of a Hamming radius."""

    def __init__(self, radius: int):
        flip_counts = range((radius + 1) // 2 + 1)
        masks = (
            sum(1 << bit for bit in bits)
            for flip_count in flip_counts
            for bits in combinations(range(64), flip_count)
        )
        self.flips = np.fromiter(masks, np.uint64)
        self.inner = sum(
            math.comb(64, flip_count) for flip_count in range(radius // 2 + 1)
        )
        self.usual_size = (
            self.inner + (len(self.flips) - self.inner) // 2 ** flip_counts[-1]
        )

    def variants(self, fingerprints: np.ndarray) -> np.ndarray:
        should_emit = fingerprints[:, None] & self.flips == self.flips
        should_emit[:, : self.inner] = True
        fingerprint_indices, flip_indices = np.nonzero(should_emit)
        records = np.empty(len(flip_indices), _VARIANT_DTYPE)
        records["variant"], records["flip"] = (
            fingerprints[fingerprint_indices] ^ self.flips[flip_indices],
            flip_indices,
        )
        return records

    def collisions(self, variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair the fingerprints that share a variant with the one closest to that variant.

        If any two of them reach the variant in at most ``radius`` flips combined, the closest is within the radius
        of all of them, so a star graph is sufficient.
        """
        order = np.argsort(variants["variant"])
        group_sizes = np.diff(run_starts(variants["variant"][order]), append=len(order))
        colliding = variants[order[np.repeat(group_sizes > 1, group_sizes)]]
        colliding = colliding[np.lexsort([colliding["flip"], colliding["variant"]])]
        fingerprints = colliding["variant"] ^ self.flips[colliding["flip"]]
        group_starts = run_starts(colliding["variant"])
        closest = np.repeat(
            fingerprints[group_starts], np.diff(group_starts, append=len(fingerprints))
        )
        return fingerprints[fingerprints != closest], closest[fingerprints != closest]


def _group_by_bucket(variants: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = (mix64(variants["variant"]) % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids)
    starts = run_starts(bucket_ids[order])
    packed = binary_array_from_buffers(
        variants[order].view(np.uint8),
        np.append(starts, len(order)) * _VARIANT_DTYPE.itemsize,
    )
    return pa.record_batch(
        [bucket_ids[order[starts]], packed.cast(pa.binary())], ["bucket", "variants"]
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _document_key() -> Column:
    return struct("doc_id", "text_hash")


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize a compact signature per document, so the search reads each text once and never shuffles it."""
    fingerprinted_docs = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    partition_id = spark_partition_id().alias("origin")
    return materialize(
        fingerprinted_docs.select(
            "doc_id", "fingerprint", xxhash64("text").alias("text_hash"), partition_id
        )
    )


def _with_root(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the connected component's representative fingerprint. Expects one row per fingerprint."""
    roots = connected_components(
        fingerprint_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _with_component(signatures: DataFrame, max_distance: int) -> DataFrame:
    distinct_fingerprints = materialize(
        signatures.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    fingerprint_roots = materialize(_with_root(distinct_fingerprints, max_distance))
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_components = salted_left_join(
        fingerprint_roots, component_ids, "root", col("fingerprint")
    ).select("fingerprint", "component_id")
    doc_components = salted_left_join(
        signatures, fingerprint_components, "fingerprint", struct("doc_id", "origin")
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")
