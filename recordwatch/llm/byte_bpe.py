"""Byte-level BPE with two tiers of lookup.

A minimal perfect hash answers at once for pre-tokens that are in the vocabulary as a whole.
The others are merged from their bytes: a heap holds the ranks of neighbouring pairs, and the
bytes are linked so that a merge touches its two neighbours only. Texts repeat their words, so
each worker remembers the words that it met last.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of the vocabulary's tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_000_000

SHORT = 64
_LINKS = list(range(-1, SHORT + 1))
_PRE_TOKENS = regex.compile(PATTERN)
_CROWDED = re.compile(r"\s ")
_PIECES = re.compile(r"\s*\S+|\s+")


class PerfectHash:
    """Ranks of byte strings, by a minimal perfect hash: as many slots as tokens.

    Tokens are dealt into buckets. A bucket of several tokens has a seed that sends them to
    free slots of their own; a bucket of one names its slot.
    """

    def __init__(self, tokens: dict[bytes, int]):
        n = max(1, len(tokens))
        self.seeds = array("i", [0]) * (n // 2 + 1)
        self.slots: list[bytes | None] = [None] * n
        self.ranks = array("I", [0]) * n
        buckets: dict[int, list[bytes]] = {}
        for token in tokens:
            buckets.setdefault(xxhash.xxh3_64_intdigest(token) % len(self.seeds), []).append(token)
        free = n - 1
        for bucket, held in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(held) > 1:
                seed = 1
                while True:
                    slots = {xxhash.xxh3_64_intdigest(t, seed) % n for t in held}
                    if len(slots) == len(held) and all(self.slots[s] is None for s in slots):
                        break
                    seed += 1
                places = [xxhash.xxh3_64_intdigest(t, seed) % n for t in held]
            else:
                while self.slots[free] is not None:
                    free -= 1
                seed, places = -1 - free, [free]
            self.seeds[bucket] = seed
            for token, slot in zip(held, places):
                self.slots[slot], self.ranks[slot] = token, tokens[token]

    def get(self, token: bytes) -> int:
        """Rank of the token, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % len(self.seeds)]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % len(self.slots)
        return self.ranks[slot] if self.slots[slot] == token else -1


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Known(dict):
    """Remembers what a function returns; forgets all when full, so that memory is bounded."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


class ByteBpe:
    """Encoder and decoder for a vocabulary given as {bytes: rank}."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = PerfectHash(ranks)
        self._start()

    def _start(self) -> None:
        self.single = [self.vocabulary.get(bytes([b])) for b in range(256)]
        self.by_rank = dict(zip(self.vocabulary.ranks, self.vocabulary.slots))
        self.pairs = _Known(self._joined)
        self.tokens = _Known(self._pre_token)
        self.pieces = _Known(self._piece)
        self.after_space = _Known(lambda word: self._piece(" " + word))

    def __getstate__(self):
        return self.vocabulary

    def __setstate__(self, vocabulary):
        self.vocabulary = vocabulary
        self._start()

    def encode(self, text: str) -> bytes:
        """Ids of a text as unsigned 32-bit integers, low byte first."""
        if _CROWDED.search(text):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))
        # No pre-token reaches across a single space, so the text splits there.
        first, *rest = text.split(" ")
        return self.pieces[first] + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.by_rank.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _joined(self, pair: int) -> int:
        """Rank of two tokens side by side, given as one number, or -1."""
        return self.vocabulary.get(self.by_rank[pair >> 32] + self.by_rank[pair & 0xFFFFFFFF])

    def _piece(self, text: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, _PRE_TOKENS.findall(text)))

    def _pre_token(self, text: str) -> bytes:
        token = text.encode()
        rank = self.vocabulary.get(token)
        return _packed([rank] if rank >= 0 else self._merge(token))

    def _merge(self, token: bytes) -> list[int]:
        """Join the pair of least rank, leftmost first, until no pair is in the vocabulary."""
        n = len(token)
        pairs = self.pairs
        ids = [self.single[b] for b in token]
        links = _LINKS if n < SHORT else list(range(-1, n + 1))
        after, before = links[2 : n + 2], links[:n]
        joined = [pairs[a << 32 | b] for a, b in zip(ids, ids[1:])]
        joined.append(-1)
        heap = [r << 32 | i for i, r in enumerate(joined) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            if joined[i] != rank:
                continue
            right = after[i]
            to = after[right]
            ids[i], ids[right], joined[right] = rank, -1, -1
            after[i] = to
            if to < n:
                before[to] = i
                joined[i] = r = pairs[rank << 32 | ids[to]]
                if r >= 0:
                    heappush(heap, r << 32 | i)
            else:
                joined[i] = -1
            back = before[i]
            if back >= 0:
                joined[back] = r = pairs[ids[back] << 32 | rank]
                if r >= 0:
                    heappush(heap, r << 32 | back)
        return [x for x in ids if x >= 0]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(docs: DataFrame, vocabulary: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, ids) of every text; ``ids`` are unsigned 32-bit integers, low byte first.

    Null and empty texts have no ids. Every row is encoded for itself, whatever its id.
    The vocabulary is broadcast; its size does not depend on the texts.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [bpe.value.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "n_tokens", "ids"],
                )

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    bpe = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [bpe.value.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = ByteBpe(read_ranks(ranks_path or default_ranks()))
    coded = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
