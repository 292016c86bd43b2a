"""Sequence packing with a target source mixture.

Uses deficit round-robin (Shreedhar and Varghese, 1996) over one token queue per source.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from clicktide.functions.literals import array_literal, as_struct_type
from clicktide.llm.tokens import make_tokenizer_udf
from clicktide.llm.workers import (
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    run_bounds,
    ship_package,
)
from clicktide.session import (
    broadcast_if_small,
    materialize,
    settings,
    get_shuffle_partitions,
)

# Credit is fixed-point with this many fractional bits, so that every task computes exactly the same deficits.
_CREDIT_BITS = 12
_TOKENS_PER_STEP = 1 << 19
_TOKENS_PER_BLOCK = 1 << 24
# Limit memory use: the JVM and worker each hold several copies of a batch, plus the worker's vocabulary and word cache.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(5 << 20)}
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class DeficitRoundRobin:
    """Schedule that interleaves tokens from multiple queues into one stream.

    Each round covers one window and adds each queue's quantum (its share of the window) to that queue's deficit. The
    queue emits as many whole tokens as its deficit allows and carries the remainder into the next window. When a queue
    is exhausted, its quantum is redistributed proportionally among the others, which starts a new phase.

    Within a phase, a queue's credit grows linearly and its emitted token count is the floor of its credit. Any task can
    therefore compute a window's deficits from the state at the start of its phase, without replaying earlier windows.
    """

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self._totals = np.array(totals, np.int64)
        required = self._totals << _CREDIT_BITS
        credit = np.zeros(len(totals), np.int64)
        first_round = 0
        phases = []
        while (active := credit < required).any():
            shares = np.where(active, weights, 0.0)
            quanta = np.maximum(
                np.rint(shares / shares.sum() * (window << _CREDIT_BITS)).astype(
                    np.int64
                ),
                active,
            )
            phases.append((first_round, credit, quanta))
            num_rounds = int((-((credit - required)[active] // quanta[active])).min())
            credit = credit + num_rounds * quanta
            first_round = first_round + num_rounds
        self._first_rounds, self._credits, self._quanta = (
            np.array([phase[i] for phase in phases]) for i in range(3)
        )

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by each queue (columns) before each of the given rounds (rows)."""
        phase = np.searchsorted(self._first_rounds, rounds, side="right") - 1
        credit = (
            self._credits[phase]
            + (rounds - self._first_rounds[phase])[:, None] * self._quanta[phase]
        )
        return np.minimum(credit >> _CREDIT_BITS, self._totals)

    def round_of(self, queue: int, token_index: int) -> int:
        """Return the round in which a queue emits the token at ``token_index``."""
        threshold = ((token_index + 1) << _CREDIT_BITS) - 1
        phase = np.searchsorted(self._credits[:, queue], threshold, side="right") - 1
        return (
            self._first_rounds[phase]
            + (threshold - self._credits[phase, queue]) // self._quanta[phase, queue]
        )

    def turns(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and stream position of each turn overlapping a queue's tokens ``start:stop``."""
        first = self.round_of(queue, start)
        last = self.round_of(queue, stop - 1)
        skips_rounds = last - first > stop - start
        rounds = (
            np.unique(self.round_of(queue, np.arange(start, stop)))
            if skips_rounds
            else np.arange(first, last + 1)
        )
        turn_starts, positions = [], []
        for chunk in np.array_split(
            rounds, len(rounds) * len(self._totals) // _TOKENS_PER_STEP + 1
        ):
            before = self.sent_before(chunk)
            after = self.sent_before(chunk + 1)
            emits_tokens = after[:, queue] > before[:, queue]
            turn_starts.append(before[emits_tokens, queue])
            positions.append(
                after[emits_tokens, :queue].sum(axis=1)
                + before[emits_tokens, queue:].sum(axis=1)
            )
        return np.concatenate(turn_starts), np.concatenate(positions)


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    sequences_per_window: int = 1,
    end_id: int = 0,
    max_queues: int = 64,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces and pack them into sequences with the target mixture. Only the last may be partial.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens
    (ending in ``end_id``), its ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as little-endian uint32.

    ``weights`` gives the target token proportions by source; the ``None`` key covers all unlisted sources. By default,
    each source's target is its share of the corpus, and all but the ``max_queues`` largest sources share one queue.
    Every window of ``sequences_per_window`` sequences meets the targets to within a few tokens until a queue is
    exhausted. Longer windows split documents less often. Each queue is shuffled by a hash of id and text, independently
    of the partitioning.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. A null source counts as
    unlisted. Rows with null or duplicate ids are all packed, other columns are ignored, and empty input returns no
    pieces.
    """
    if min(sequence_length, sequences_per_window, *(weights or {}).values()) <= 0:
        raise ValueError("Lengths and weights must be positive")
    encode, id_type = make_tokenizer_udf(tokenizer_file, end_id)
    rows = documents.select(
        id_column, col(source).cast("string"), xxhash64(id_column, text), encode(text)
    )
    rows = rows.toDF("doc_id", "source", "hash", "ids")
    with settings(documents.sparkSession, _SMALL_BATCH_CONF):
        encoded = materialize(
            rows.withColumn(
                "doc_tokens", (octet_length("ids") / id_type.itemsize).cast("long")
            )
        )

    sources = (
        sorted(name for name in weights if name is not None)
        if weights
        else _largest_sources(encoded, max_queues)
    )
    queue_index = array_position(array_literal(sources, StringType()), col("source"))
    queued = encoded.withColumn("queue", coalesce(queue_index, lit(0)))
    queue_sizes = dict(queued.groupBy("queue").sum("doc_tokens").collect())
    totals = [queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)]
    if weights and totals[0] and None not in weights:
        raise ValueError(
            "Some sources have no weight; give them one under the key None"
        )
    queue_weights = (
        [weights.get(name, 0.0) for name in (None, *sources)] if weights else totals
    )
    schedule = DeficitRoundRobin(
        totals, queue_weights, sequence_length * sequences_per_window
    )

    schema = StructType(
        [*encoded.select("doc_id", "source").schema, *as_struct_type(_PIECE_SCHEMA)]
    )
    with_offsets = _with_queue_offsets(queued, sum(totals))
    return map_batches(
        with_offsets,
        _split_batches,
        schema,
        schedule=schedule,
        length=sequence_length,
        id_type=id_type,
    )


def _largest_sources(encoded: DataFrame, limit: int) -> list[str]:
    sizes = (
        encoded.where(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return [row.source for row in sizes.orderBy(desc("tokens"), "source").take(limit)]


def _with_queue_offsets(queued: DataFrame, total_tokens: int) -> DataFrame:
    """Add ``ahead``, each document's token offset in its queue. Queues are partitioned into blocks by hash range."""
    num_blocks = max(
        4 * get_shuffle_partitions(queued.sparkSession),
        total_tokens // _TOKENS_PER_BLOCK,
    )
    with_blocks = queued.withColumn(
        "block", shiftright("hash", 64 - num_blocks.bit_length())
    )

    def exclusive_cumsum(
        column: str, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    sizes = with_blocks.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    starts = materialize(
        sizes.select(
            "queue",
            "block",
            exclusive_cumsum("tokens", ["queue"], ["block"]).alias("block_start"),
        )
    )
    queue_offset = col("block_start") + exclusive_cumsum(
        "doc_tokens", ["queue", "block"], ["hash", "doc_id", "ids", "source"]
    )
    return with_blocks.join(broadcast_if_small(starts), ["queue", "block"]).select(
        "doc_id", "source", "queue", "ids", queue_offset.alias("ahead")
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    schedule: DeficitRoundRobin,
    length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = to_bytes_and_offsets(batch["ids"])[1][:-1] // id_type.itemsize
        # Queue offset minus batch offset is constant across consecutive documents in the same queue.
        keys = [
            batch["queue"].to_numpy(),
            batch["ahead"].to_numpy() - offsets,
            offsets // _TOKENS_PER_STEP,
        ]
        for start, stop in pairwise(
            np.unique(np.concatenate([run_bounds(key) for key in keys]))
        ):
            yield _split_into_pieces(batch[start:stop], schedule, length, id_type)


def _split_into_pieces(
    documents: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    length: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split consecutive documents from one queue at document, turn and sequence boundaries."""
    content, byte_offsets = to_bytes_and_offsets(documents["ids"])
    bounds = documents["ahead"][0].as_py() + byte_offsets // id_type.itemsize
    turn_starts, turn_positions = schedule.turns(
        documents["queue"][0].as_py(), bounds[0], bounds[-1]
    )

    def to_stream_positions(token_indices: np.ndarray) -> np.ndarray:
        turn = np.searchsorted(turn_starts, token_indices, side="right") - 1
        return turn_positions[turn] + token_indices - turn_starts[turn]

    splits = np.union1d(bounds, turn_starts[1:])
    offsets = to_stream_positions(splits[:-1]) % length
    crossings = (offsets + np.diff(splits) - 1) // length
    splits = np.union1d(
        splits,
        np.repeat(splits[:-1] - offsets, crossings)
        + length * concat_ranges(1, crossings),
    )

    doc_indices = np.searchsorted(bounds, splits[:-1], side="right") - 1
    sequence_ids, offsets = np.divmod(to_stream_positions(splits[:-1]), length)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "source": documents["source"].take(doc_indices),
            "start": splits[:-1] - bounds[doc_indices],
            "length": np.diff(splits),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary_array(
                content.view(id_type).astype("<u4"), splits - bounds[0]
            ),
        }
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``input_ids``, and ``piece_lengths`` for attention masks."""
    ship_package(pieces.sparkSession)
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))

    def concat_and_pad(piece_lists: pa.Array) -> pa.Array:
        content, offsets = to_bytes_and_offsets(piece_lists.flatten())
        token_counts = (
            np.diff(offsets[lengths_to_offsets(piece_lists.value_lengths().to_numpy())])
            // 4
        )
        ids = np.full((len(piece_lists), sequence_length), pad_id, np.int32)
        ids[np.arange(sequence_length) < token_counts[:, None]] = content.view("<u4")
        return pa.FixedSizeListArray.from_arrays(ids.ravel(), sequence_length).cast(
            pa.list_(pa.int32())
        )

    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    input_ids = arrow_udf(concat_and_pad, "array<int>")("pieces.ids")
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )
