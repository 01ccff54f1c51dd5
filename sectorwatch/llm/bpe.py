"""Distributed byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Each task splits blocks of texts into pre-tokens, or *words*. A block's *layout* maps each position
   to one of the block's distinct words.
2. The distinct words are hash-partitioned into *shards*. A shard encodes each word once, caches the
   result, and emits the token ids (the *answers*) for every block that contains the word.
3. The answers are joined to the layouts, and the token ids are reassembled by position.

Words are deduplicated per block before the shuffle, so frequent words do not create hot keys. Words
and ids are shuffled in compressed batches (*packs*), because one row each would be mostly overhead.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from sectorwatch.llm.expressions import null_to_empty
from sectorwatch.llm.frames import with_struct_fields
from sectorwatch.llm.pretokens import SPLIT_PATTERN, Pretokenizer
from sectorwatch.llm.shipping import ship_package

Ranks = Mapping[bytes, int]

BLOCK_CHARS = 8_000_000
# Per-row overhead added to a block's size, so that blocks of empty texts are also bounded.
ROW_CHARS = 100
DECODE_ROWS = 256

# `route` is the shuffle key: the non-negative block id for a layout, or -1 - shard for a pack of words.
_PACK_SCHEMA = "route bigint, block bigint, content binary"
_TOKEN_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    fields = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    shards: int | None = None,
    block_chars: int = BLOCK_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text`` and return its ``doc_id`` and token ``ids``, without special tokens.

    A task holds one block of about ``block_chars`` characters, or the distinct words of one shard.
    ``shards`` defaults to the number of shuffle partitions. Only ``ranks`` is broadcast. ``round_trip``
    adds a ``decoded`` column like ``decode_documents`` does, but without a second Python worker per task.

    Null or empty text yields no ids, and text longer than a block is not split across blocks. Rows with
    a null or duplicate ``doc_id`` each get their own result. Other columns are dropped, and empty input
    returns an empty DataFrame.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    spark = docs.sparkSession
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    # Sort so that a retried task produces the same blocks as the original attempt.
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    pretokenize = partial(
        _pretokenize_blocks,
        split=Pretokenizer(pattern),
        shards=shards or num_partitions,
        block_chars=block_chars,
    )
    packs = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pretokenize, _PACK_SCHEMA
    )

    # Separate layouts from words only after the shuffle, so Spark reuses one exchange for both.
    shuffled = with_struct_fields(
        packs.repartition(num_partitions, "route"),
        struct((col("route") >= 0).alias("layout")),
    )
    layouts = shuffled.filter("layout").drop("layout")
    words = shuffled.filter("NOT layout").drop("layout").sortWithinPartitions("route")
    answers = words.mapInArrow(
        lambda batches: _encode_shards(batches, broadcast_ranks.value), _PACK_SCHEMA
    )
    cogrouped = layouts.groupBy("route").cogroup(answers.groupBy("block"))
    if not round_trip:
        return cogrouped.applyInArrow(
            _reassemble_block, "doc_id bigint, ids array<int>"
        )
    broadcast_token_bytes = spark.sparkContext.broadcast(_build_token_byte_table(ranks))

    def reassemble_and_decode(layout: pa.Table, block_answers: pa.Table) -> pa.Table:
        tokens = _reassemble_block(layout, block_answers)
        return tokens.append_column(
            "decoded",
            _concat_token_bytes(
                tokens["ids"].combine_chunks(), broadcast_token_bytes.value
            ),
        )

    return cogrouped.applyInArrow(
        reassemble_and_decode, "doc_id bigint, ids array<int>, decoded binary"
    )


def decode_documents(tokens: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column.

    No shuffle is needed: the lookup table has only one entry per vocabulary token, so it is broadcast
    and indexed by token id. Empty ``ids`` decode to empty bytes. The result is null if ``ids`` is null
    or contains a null or unknown id.
    """
    ship_package(tokens.sparkSession)
    broadcast_token_bytes = tokens.sparkSession.sparkContext.broadcast(
        _build_token_byte_table(ranks)
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _concat_token_bytes(ids, broadcast_token_bytes.value)

    return tokens.withColumn("decoded", decode("ids"))


def encode_word(word: bytes, ranks: Ranks) -> tuple[int, ...]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Candidate merges are kept in a heap, so even very long words take O(n log n) time.
    """
    if word in ranks:
        return (ranks[word],)
    size = len(word)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    merges = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_start[start], start, end))
        if end < size and (rank := ranks.get(word[start : token_end[end]])) is not None:
            heapq.heappush(merges, (rank, start, end, token_end[end]))
    return tuple(ranks[word[start:end]] for start, end in enumerate(token_end) if end)


def _pretokenize_blocks(
    batches: Iterable[pa.RecordBatch],
    split: Pretokenizer,
    shards: int,
    block_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize each block of texts, yielding its layout and one pack of distinct words per shard."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, rows in enumerate(
        _blocks(_rows(batches), block_chars), first_block_id
    ):
        word_to_index = defaultdict(itertools.count().__next__)
        word_indices = [
            np.fromiter(map(word_to_index.__getitem__, split(text)), np.int32)
            for _, text in rows
        ]
        words = np.array([word.encode() for word in word_to_index], object)
        shard_ids = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64) % shards
        layout_arrays = (
            [len(indices) for indices in word_indices],
            np.concatenate(word_indices),
            shard_ids,
        )
        payloads = {
            block_id: _serialize(
                [doc_id for doc_id, _ in rows], *map(_to_byte_planes, layout_arrays)
            )
        }
        order = np.argsort(shard_ids, kind="stable")
        unique_shards, starts = np.unique(shard_ids[order], return_index=True)
        for shard, shard_words in zip(
            unique_shards.tolist(), np.split(words[order], starts[1:])
        ):
            payloads[-1 - shard] = _serialize(
                b"".join(shard_words),
                _to_byte_planes([len(word) for word in shard_words]),
            )
        yield _build_pack_batch(block_id, payloads)


def _encode_shards(
    batches: Iterable[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode each pack of words into token ids. Packs of the same shard must be consecutive."""
    for route, packs in itertools.groupby(_rows(batches), key=lambda row: row[0]):
        encode_cached = cache(lambda word: encode_word(word, ranks))
        for _, block_id, content in packs:
            word_bytes, lengths = _deserialize(content)
            bounds = itertools.pairwise(
                _lengths_to_offsets(_from_byte_planes(lengths)).tolist()
            )
            encoded = [encode_cached(word_bytes[start:end]) for start, end in bounds]
            ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
            yield _build_pack_batch(
                block_id,
                {
                    route: _serialize(
                        _to_byte_planes([len(word_ids) for word_ids in encoded]),
                        _to_byte_planes(ids),
                    )
                },
            )


def _reassemble_block(layout: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild each text's token ids from the block's layout and encoded words."""
    doc_ids, *layout_planes = _deserialize(layout["content"][0].as_py())
    words_per_text, word_indices, shard_ids = map(_from_byte_planes, layout_planes)
    if not len(word_indices):
        return pa.table([doc_ids, [[]] * len(doc_ids)], _TOKEN_SCHEMA)
    packs = map(
        _deserialize, answers.sort_by([("route", "descending")])["content"].to_pylist()
    )
    lengths, ids = (
        np.concatenate([_from_byte_planes(part) for part in parts])
        for parts in zip(*packs)
    )
    answer_indices = np.argsort(np.argsort(shard_ids, kind="stable"))
    ids_by_position = pa.ListArray.from_arrays(_lengths_to_offsets(lengths), ids).take(
        answer_indices[word_indices]
    )
    ids_by_text = pa.ListArray.from_arrays(
        ids_by_position.offsets.take(_lengths_to_offsets(words_per_text)),
        ids_by_position.values,
    )
    return pa.table([doc_ids, ids_by_text], _TOKEN_SCHEMA)


def _build_token_byte_table(ranks: Ranks) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _concat_token_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    decoded = []
    for start in range(0, max(len(id_lists), 1), DECODE_ROWS):
        rows = id_lists.slice(start, DECODE_ROWS)
        ids = rows.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
        tokens = token_bytes.take(pc.if_else(in_range, ids, None))
        offsets = _lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        decoded.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens, mask=rows.is_null()), b""
            )
        )
    return pa.concat_arrays(decoded)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _blocks(rows: Iterable[tuple], block_chars: int) -> Iterator[list[tuple]]:
    block, num_chars = [], 0
    for doc_id, text in rows:
        block.append((doc_id, text))
        num_chars += len(text) + ROW_CHARS
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def _build_pack_batch(block_id: int, payloads: dict[int, bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "route": list(payloads),
            "block": [block_id] * len(payloads),
            "content": list(payloads.values()),
        }
    )


def _serialize(*parts: object) -> bytes:
    return zstandard.compress(pickle.dumps(parts), 1)


def _deserialize(content: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(content))


def _to_byte_planes(numbers: Iterable[int]) -> bytes:
    """Byte-shuffle int32 values (all lowest bytes, then all second bytes, etc.) for better compression."""
    return np.asarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
