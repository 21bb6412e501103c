"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm balances the number of open
sequences across fill levels, so the next piece is likely to fill one exactly, whatever its length.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loopwatch.llm.batches import (
    get_python_parallelism,
    slice_text_batches,
    sanitized_text,
)
from loopwatch.llm.bpe import Codec, Vocabulary
from loopwatch.operators.lookup import Lookup

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_SIZE, _REMEMBERED_BYTES = 4 << 20, 6 << 20
_PIECES_SCHEMA = "doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    shard: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    eos_id: int = 0,
    shard_docs: int = 8192,
    min_gap: int = 32,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens and return one row per document piece.

    Each document is tokenized and terminated with `eos_id`, so null or empty text yields only that token. Documents
    longer than `window` are split into full windows and a remainder. The output columns are ``doc_id``, ``doc_tokens``,
    the piece's ``start`` in the document, its ``length``, its ``ids`` as little-endian 32-bit integers, ``sequence_id``
    and the piece's ``offset`` in that sequence. All rows are packed, including duplicates and rows with a null id.

    Documents are hash-partitioned into shards of about `shard_docs` rows and sorted by hash, so sequences mix all
    sources and the result is independent of task retries and input partitioning. The exception is hot ids with more
    than `shard_docs` rows, which are salted by input partition. Each shard is packed in one streaming pass. Its last
    pieces are split to fill remaining gaps of at least `min_gap` tokens; set `min_gap` to `window` to pad instead.
    """
    num_shards = max(1, math.ceil(docs.count() / shard_docs))
    id_counts = docs.groupBy(xxhash64("doc_id").alias("id_hash")).count()
    hot_ids = Lookup.of(id_counts.filter(col("count") > shard_docs))
    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _iter_pieces(
            batches, Codec(vocabulary, _REMEMBERED_BYTES), window, eos_id
        )
        packed_rows = (
            (
                piece.doc_id,
                piece.doc_tokens,
                piece.start,
                len(piece.ids),
                piece.ids.tobytes(),
                seq_id,
                offset,
            )
            for shard, group in groupby(pieces, lambda piece: piece.shard)
            for piece, seq_id, offset in _pack_shard(
                group, SumOfSquaresPacker(window, count(shard, num_shards)), min_gap
            )
        )
        for rows in batched(packed_rows, 1024):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    df = docs.select(
        "doc_id", sanitized_text().alias("text"), xxhash64("doc_id").alias("id_hash")
    )
    shuffle_key = xxhash64(
        "doc_id", "text", when(col("count").isNotNull(), spark_partition_id())
    )
    df = hot_ids.join(df, "id_hash", "left").select(
        "doc_id", "text", shuffle_key.alias("turn")
    )
    df = df.withColumn("shard", pmod("turn", lit(num_shards)).cast("int"))
    df = df.repartitionById(
        min(num_shards, get_python_parallelism(docs.sparkSession)), "shard"
    )
    return df.sortWithinPartitions("shard", "turn").mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into sequences: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A sequence is padded to `window` unless its length is a power of two, which a trainer can batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        lit(window * _TOKEN_ID_DTYPE.itemsize),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


class SumOfSquaresPacker:
    """Online bin packing that minimises the sum, over fill levels, of the squared number of open sequences."""

    def __init__(self, window: int, sequence_ids: Iterator[int]):
        self.window, self.free_tokens = window, 0
        self.counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window)]
        self._new_ids = sequence_ids

    def best_level(self, length: int) -> int:
        """Return the fill level where adding `length` tokens minimises the sum of squares. Ties go to the highest."""
        source_counts = self.counts[: self.window - length + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self.counts[length:] + 1
        # Empty and full sequences do not contribute to the sum.
        source_delta[0], target_delta[-1] = 0, 0
        return (
            self.window - length - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def add(self, level: int, length: int) -> int:
        """Add a piece to a sequence at `level`, opening a new one if `level` is 0, and return the sequence id."""
        if level:
            seq_id = self._open[level].pop()
            self.counts[level] -= 1
        else:
            seq_id = next(self._new_ids)
            self.free_tokens += self.window
        if level + length < self.window:
            self._open[level + length].append(seq_id)
            self.counts[level + length] += 1
        self.free_tokens -= length
        return seq_id


def _pack_shard(
    pieces: Iterable[Piece], packer: SumOfSquaresPacker, min_gap: int
) -> Iterator[tuple[Piece, int, int]]:
    """Yield (piece, sequence id, offset) tuples, buffering just enough tokens to fill the remaining gaps at the end."""

    def place_piece(piece: Piece, level: int | None = None) -> tuple[Piece, int, int]:
        level = packer.best_level(len(piece.ids)) if level is None else level
        return piece, packer.add(level, len(piece.ids)), level

    buffer, buffered_tokens = deque(), 0
    for piece in pieces:
        buffer.append(piece)
        buffered_tokens += len(piece.ids)
        while buffered_tokens > packer.free_tokens + packer.window:
            buffered_tokens -= len(buffer[0].ids)
            yield place_piece(buffer.popleft())
    while buffer:
        piece, lowest_level = buffer.popleft(), int(np.argmax(packer.counts > 0))
        gap = packer.window - lowest_level
        if gap < min_gap:
            yield place_piece(piece)
            continue
        yield place_piece(piece._replace(ids=piece.ids[:gap]), lowest_level)
        if len(piece.ids) > gap:
            buffer.appendleft(
                piece._replace(start=piece.start + gap, ids=piece.ids[gap:])
            )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], codec: Codec, window: int, eos_id: int
) -> Iterator[Piece]:
    for batch in slice_text_batches(batches, _SLICE_SIZE):
        ids, offsets = codec.encode(batch["text"])
        encoded_docs = np.split(
            np.insert(ids, offsets[1:], eos_id).astype(_TOKEN_ID_DTYPE),
            offsets[1:-1] + np.arange(1, len(batch)),
        )
        for shard, doc_id, token_ids in zip(
            batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), encoded_docs
        ):
            for start in range(0, len(token_ids), window):
                yield Piece(
                    shard,
                    doc_id,
                    len(token_ids),
                    start,
                    token_ids[start : start + window],
                )
