"""Pack documents, in input order, into training sequences that end at document or sentence boundaries.

Dynamic programming selects the cuts that minimise padding plus penalties for splitting documents. Each input
partition is packed independently, so no tokens are shuffled and a failed task recomputes only its own partition.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthlake.llm.arrays import iter_chunk_slices, concat_ranges, sanitize_utf8
from birthlake.llm.tokens import TOKEN_TYPE, Encoder, Tokens
from birthlake.llm.workers import WorkerBroadcast
from birthlake.session import limit_arrow_batch_size

_PIECE_SCHEMA = "row_id long, doc_tokens long, start long, length long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties. Penalties are in padding tokens, and cuts between documents have none.

    A sentence longer than `forced_cut_step` tokens may also be cut at every multiple of that step, so any text fits.
    Packing is solved exactly for each run of whole documents totalling about `run_tokens` tokens, which bounds task
    memory at the cost of one partially filled sequence per run.
    """

    sequence_tokens: int = 2048
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 64
    forced_cut_step: int = 64
    run_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.forced_cut_step <= self.sequence_tokens:
            raise ValueError("forced_cut_step must be between 1 and sequence_tokens")
        if min(self.sentence_cut_penalty, self.forced_cut_penalty) < 0:
            raise ValueError("penalties cannot be negative")


def pack_documents(
    docs: DataFrame,
    tokenizer: Path | str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    A piece has the document's id and `doc_tokens` (including `eos_id`), its `start` and `length` in the document, its
    `sequence_id` and `offset` in that sequence, and its `token_ids` as little-endian unsigned 32-bit integers.
    Sequence ids increase in input order, with gaps between partitions.

    Null or empty text is encoded as just `eos_id`. Every row is packed, even if its id is null or duplicated, and
    `row_id` distinguishes such rows. Other columns are ignored, and empty input returns no pieces.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = WorkerBroadcast(docs.sparkSession, Encoder(tokenizer, eos_id))
    rows = docs.select(
        id_column,
        F.monotonically_increasing_id().alias("row_id"),
        sanitize_utf8(text).alias("text"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = None
        for keys, tokens in _runs(batches, encoder.get(), config.run_tokens):
            if next_sequence_id is None:
                next_sequence_id = keys["row_id"][0].as_py()
            cuts = find_optimal_cuts(
                *find_candidate_cuts(tokens, config), config.sequence_tokens
            )
            yield from _build_pieces_table(
                keys, tokens, cuts, next_sequence_id
            ).to_batches()
            next_sequence_id += len(cuts)

    return rows.mapInArrow(
        pack_partition, StructType([rows.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into `(sequence_id, length, token_ids)`, padded unless the length is a power of two."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(sorted_pieces, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padding = np.array(padding_id, TOKEN_TYPE).tobytes()
    padded = F.rpad("ids", sequence_tokens * TOKEN_TYPE.itemsize, F.lit(padding))
    token_ids = F.when(F.bit_count("length") == 1, F.col("ids")).otherwise(padded)
    return sequences.select("sequence_id", "length", token_ids.alias("token_ids"))


def find_candidate_cuts(
    tokens: Tokens, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end, in ascending order, and their penalties."""
    penalties = np.full(len(tokens.ids) + 1, -1, np.int32)
    penalties[tokens.sentence_ends] = config.sentence_cut_penalty
    penalties[tokens.document_ends] = 0
    ends = np.flatnonzero(penalties >= 0)
    lengths = np.diff(ends, prepend=0)
    forced_counts = (lengths - 1) // config.forced_cut_step
    forced_cuts = np.repeat(
        ends - lengths, forced_counts
    ) + config.forced_cut_step * concat_ranges(np.ones_like(ends), forced_counts)
    penalties[forced_cuts] = config.forced_cut_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, sequence_tokens: int
) -> np.ndarray:
    """Return the cuts that minimise padding plus penalties, ending at the last position. Ties prefer the later cut.

    Padding is total sequence capacity minus a fixed token count, so each sequence costs `sequence_tokens` plus the
    penalty of its end position. The best predecessor is then the lowest-cost cut within one sequence length: a
    sliding-window minimum, read from the head of a monotonic queue ordered by position and cost.
    """
    queue, predecessors = deque([(0, 0, -1)]), []
    for index, (position, sequence_cost) in enumerate(
        zip(positions.tolist(), (penalties + sequence_tokens).tolist())
    ):
        while queue[0][1] < position - sequence_tokens:
            queue.popleft()
        cost, _, best_index = queue[0]
        predecessors.append(best_index)
        cost += sequence_cost
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(predecessors) - 1]
    while predecessors[cut_indices[-1]] >= 0:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _runs(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, run_tokens: int
) -> Iterator[tuple[pa.Table, Tokens]]:
    """Yield the keys and tokens of consecutive documents in runs of about `run_tokens` tokens."""
    key_batches, token_chunks = [], []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], run_tokens):
            key_batches.append(
                batch.drop_columns("text").take(np.arange(chunk.start, chunk.stop))
            )
            token_chunks.append(encoder.encode(batch["text"][chunk]))
            if sum(len(tokens.ids) for tokens in token_chunks) >= run_tokens:
                yield pa.Table.from_batches(key_batches), Tokens.concatenate(
                    token_chunks
                )
                key_batches, token_chunks = [], []
    if token_chunks:
        yield pa.Table.from_batches(key_batches), Tokens.concatenate(token_chunks)


def _build_pieces_table(
    keys: pa.Table, tokens: Tokens, cuts: np.ndarray, first_sequence_id: int
) -> pa.Table:
    doc_offsets = np.r_[0, tokens.document_ends]
    sequence_offsets = np.r_[0, cuts]
    piece_offsets = np.union1d(doc_offsets, sequence_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(tokens.document_ends, starts, "right")
    sequence_indices = np.searchsorted(cuts, starts, "right")
    buffers = [
        None,
        pa.py_buffer(piece_offsets * TOKEN_TYPE.itemsize),
        pa.py_buffer(tokens.ids),
    ]
    columns = {
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - sequence_offsets[sequence_indices],
        "token_ids": pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(pa.binary()),
    }
    return pa.table(
        dict(zip(keys.column_names, keys.take(doc_indices).columns)) | columns
    )
