"""A corpus of token ids in compressed files that answer questions without unpacking.

Documents are encoded in ascending order of their ids and cut into shards.  A shard is
one row in a file of its own: which documents it holds, and a wavelet matrix of their
token ids.  The matrix keeps one plane of bits for each bit of an id.  Each plane is
ordered by the bits above it, with a directory of how many ones stand before each block,
so a token at a position, the number of times that a token occurs and its occurrences
are found with a few steps for each plane.
"""
from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltlake.llm.batches import slices
from voltlake.llm.bpe import TokenTable, Vocabulary

#: A shard is closed once it holds this many tokens; a document is never cut.
SHARD_TOKENS = 2_000_000
#: Bits between two entries of a plane's directory.
BLOCK = 512

_HEAD = struct.Struct("<QB")  # tokens, planes
_SHARD = "shard_group int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, planes binary"


class WaveletMatrix:
    """Token ids as planes of bits, the highest bit first."""

    def __init__(self, size: int, planes: list[np.ndarray], before: list[np.ndarray]):
        self.size, self.planes, self.before = size, planes, before
        self.zeros = [size - int(b[-1]) for b in before]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        left = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes, before = [], []
        for bit in reversed(range(depth)):
            ones = (left >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % (BLOCK // 8), np.uint8)])
            planes.append(packed)
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            before.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            left = np.concatenate([left[~ones], left[ones]])
        return cls(len(ids), planes, before)

    def to_bytes(self) -> bytes:
        parts = [_HEAD.pack(self.size, len(self.planes))]
        for plane, before in zip(self.planes, self.before):
            parts += [before.tobytes(), plane.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, depth = _HEAD.unpack_from(data)
        blocks = -(-size // BLOCK)
        at, planes, before = _HEAD.size, [], []
        for _ in range(depth):
            before.append(np.frombuffer(data, np.uint32, blocks + 1, at))
            at += 4 * (blocks + 1)
            planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at))
            at += blocks * BLOCK // 8
        return cls(size, planes, before)

    def _ones(self, plane: int, end: int) -> int:
        """How many ones a plane has before a position."""
        end = int(end)
        block = end // BLOCK
        rest = int.from_bytes(self.planes[plane][block * BLOCK // 8:end // 8 + 1].tobytes(), "little")
        return int(self.before[plane][block]) + (rest & (1 << end % BLOCK) - 1).bit_count()

    def _position(self, plane: int, bit: int, nth: int) -> int:
        """Where a plane has its nth one or zero, counted from 0."""
        ones = self.before[plane].astype(np.int64)
        counts = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(counts, nth, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(counts[block])])

    def token(self, position: int) -> int:
        """The token at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, position)
            bit = self._ones(plane, position + 1) - ones
            value = value << 1 | bit
            position = zeros + ones if bit else position - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand after the last plane."""
        depth, start = len(self.planes), 0
        if token < 0 or token >> depth:
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            first, last = self._ones(plane, start), self._ones(plane, end)
            start, end = (zeros + first, zeros + last) if token >> depth - 1 - plane & 1 else (start - first, end - last)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, or occurs before a position."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def locate(self, token: int, nth: int) -> int:
        """The position of a token's nth occurrence, counted from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        position = start + nth
        for plane in reversed(range(len(self.planes))):
            bit = token >> len(self.planes) - 1 - plane & 1
            position = self._position(plane, bit, position - self.zeros[plane] if bit else position)
        return position

    def tokens(self) -> np.ndarray:
        """All tokens in order: each plane, from the last one up, says how to merge what lies below it."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            merged = np.empty_like(found)
            merged[~ones] = found[:zeros]
            merged[ones] = found[zeros:] | found.dtype.type(1 << bit)
            found = merged
        return found


class LibraryEncoder:
    """Ids as the tokenizers library gives them, by way of tiktoken, which is several times faster.

    tiktoken refuses texts with very long runs of white space; those go to the library itself.
    """

    def __init__(self, path: str):
        vocabulary, table = Vocabulary(path), TokenTable(path)
        data, ends = table.bytes.tobytes(), table.offsets.tolist()
        ranks = {data[ends[i]:ends[i + 1]]: i for t, i in vocabulary.ids.items() if t not in vocabulary.added}
        made = [r for r in vocabulary.rank if r >= 0]
        if made != sorted(made):
            raise ValueError(f"{path} doesn't number its tokens in the order of their merges")
        self.fast = tiktoken.Encoding("from-file", pat_str=Vocabulary.PATTERN, mergeable_ranks=ranks,
                                      special_tokens=vocabulary.added)
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Writes the token ids of all texts to shard files in a new folder, in ascending order of ``doc_id``.

    Each document's ids are followed by ``end_id``, also if its text is null or empty.
    Rows without an id come first; rows that share an id are ordered by their text.
    """
    def shards(batches) -> Iterator[pa.RecordBatch]:
        group, shard = TaskContext.get().partitionId(), 0
        names = ["shard_group", "shard", "n_tokens", "doc_ids", "doc_tokens", "planes"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        doc_ids: list = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [group, shard, len(ids), doc_ids, list(map(len, held)), WaveletMatrix.build(ids).to_bytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        total = 0
        encode = library_encoder(vocabulary).encode
        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], np.uint32)
                    doc_ids.append(doc_id)
                    held.append(ids)
                    total += len(ids)
                    if total >= SHARD_TOKENS:
                        yield close()
                        doc_ids, held, total, shard = [], [], 0, shard + 1
        if held:
            yield close()

    order = ["doc_id", "text"]
    (docs.select(*order).repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(shards, _SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard: how many tokens stand before it.  Only lengths are read."""
    earlier = Window.orderBy("shard_group", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(path).select(
        "shard_group", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("shard_start"))


def read_tokens(spark: SparkSession, path: str, schema: str, of_shard) -> DataFrame:
    """Reads documents back from shard files.

    ``of_shard`` gets a shard's document ids, their lengths in tokens and all tokens of the
    shard in order, and returns the columns of ``schema``, one entry per document.  The result
    also has ``doc_id``, ``start`` (tokens of all documents before it) and ``n_tokens``.
    """
    fixed = "shard_group int, shard int, doc_id bigint, offset bigint, n_tokens bigint"
    names = [f.split()[0] for f in fixed.split(", ")]

    def documents(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group, shard, _, doc_ids, lengths, planes = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(lengths)
                more = of_shard(doc_ids, lengths, WaveletMatrix.from_bytes(planes).tokens())
                columns = [pa.array([group] * len(doc_ids), pa.int32()), pa.array([shard] * len(doc_ids), pa.int32()),
                           pa.array(doc_ids, pa.int64()), pa.array(ends - lengths, pa.int64()),
                           pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, more.values())], names=[*names, *more])

    shards = spark.read.parquet(path).select("shard_group", "shard", "n_tokens", "doc_ids", "doc_tokens", "planes")
    docs = shards.mapInArrow(documents, f"{fixed}, {schema}")
    return (docs.join(shard_starts(spark, path), ["shard_group", "shard"])
            .withColumn("start", F.col("shard_start") + F.col("offset"))
            .drop("shard_group", "shard", "shard_start", "offset"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the crc32 of a document's ids as 32-bit integers."""
    def checksums(doc_ids: list, lengths: list[int], tokens: np.ndarray) -> dict:
        data, at, found = memoryview(tokens.astype("<u4").tobytes()), 0, []
        for n in lengths:
            found.append(zlib.crc32(data[4 * at:4 * (at + n)]))
            at += n
        return {"ids_crc32": found}

    return read_tokens(spark, path, "ids_crc32 bigint", checksums)


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Documents that hold a token, with the number of times; counted on the bit planes without unpacking them."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, planes in zip(*(c.to_pylist() for c in batch.columns)):
                matrix, ends = WaveletMatrix.from_bytes(planes), np.cumsum([0, *lengths]).tolist()
                if matrix.count(token):
                    before = [matrix.count(token, end) for end in ends]
                    found = [(d, b - a) for d, a, b in zip(doc_ids, before, before[1:]) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "times"])

    shards = spark.read.parquet(path).select("doc_ids", "doc_tokens", "planes")
    return shards.mapInArrow(count, "doc_id bigint, times bigint")
