"""Token files: ids of documents in order, compressed in blocks by an adaptive range coder.

Predictions of three orders are mixed. Order 2 and order 1 each name the id that last followed the
last two ids and the last one; order 0 gives every id its share of the whole file. How well the
first two did when they were as sure as now sets what part of the code range each order gets.

Blocks of up to BLOCK ids start with fresh models and carry a checksum, so each can be read
alone. Many blocks are coded side by side, one id of each at a time, as numpy vectors.

A file is: MAGIC; the number of documents, of blocks and of different ids (three unsigned 64-bit
integers); the different ids and their shares (32-bit); the document ids (64-bit) and their token
counts (64-bit); for each block its number of ids, number of 32-bit code words and CRC-32 of its
ids (three unsigned 32-bit integers); the code words. All integers have their low byte first.
Token ids are below 65,536.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.words import slices, text_bytes
from recordwatch.sources.stages import new_folder, remove_at_exit, stored

MAGIC = b"RWTOKEN2"
BLOCK = 4096
# So many blocks are coded side by side.
LANES = 1024
# A file takes documents until it has about this many ids.
FILE_IDS = BLOCK * LANES
# Texts are looked at together up to this many bytes.
TEXT_BYTES = 8 << 20
# Words given to the tokenizer together.
NEW_WORDS = 1000
# Small letters that normalizing leaves alone, and marks that part from a letter before them. An
# apostrophe does not: it may belong to what follows.
LETTERS = "a-zß-öø-ÿа-я"
MARKS = r"!-&(-/:-@\[-`{-~"
# Each worker remembers the ids of words up to about this many bytes.
REMEMBERED = 128 << 20

_SLOTS = 1024
_SHARES = 20
_TOP = 65024
_U = np.uint64
_WORD, _HALF, _LOW = _U(32), _U(16), _U(0xFFFFFFFF)


class _Shares:
    """The part of the code range that each id of a file has at order 0, in 2**-20ths."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        if int(shares.sum()) != (1 << _SHARES if len(ids) else 0):
            raise ValueError("the shares of the ids are damaged")
        size = np.zeros(65536, _U)
        size[ids] = shares
        # Where each id's share begins, and its size in the low half.
        self.ranges = (np.cumsum(size) - size) << _WORD | size
        self.id_at = np.repeat(ids, shares).astype(np.uint16)


def _count_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ids and their shares: at least one each, the rest by frequency."""
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)
    if not len(found):
        return found, found
    shares = 1 + counts[found] * ((1 << _SHARES) - len(found)) // len(ids)
    shares[np.argmax(shares)] += (1 << _SHARES) - shares.sum()
    return found, shares


def _followers(contexts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each block (a row): whether it is the one that last followed its context, and
    how often in a row that was so before, up to 3. At first, id 0 counts as the last one."""
    order = np.argsort(contexts, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    order = order.ravel()
    context, own = contexts.ravel().take(order), ids.ravel().take(order)
    known = np.zeros(len(own), bool)
    np.equal(context[1:], context[:-1], out=known[1:])
    known[:: ids.shape[1]] = False
    hit = own == 0
    hit[1:] = np.where(known[1:], own[1:] == own[:-1], hit[1:])
    again = known.copy()
    again[1:] &= hit[:-1]
    twice = again.copy()
    twice[1:] &= again[:-1]
    thrice = twice.copy()
    thrice[2:] &= again[:-2]
    hits, sure = np.empty(len(own), bool), np.empty(len(own), np.uint8)
    hits[order] = hit
    sure[order] = again.view(np.uint8) + twice + thrice
    return hits.reshape(ids.shape), sure.reshape(ids.shape)


def _foresee(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each block (a row): how sure orders 2 and 1 were, as one number below 16, and
    which was right: 2, 1 or, if neither was, 0."""
    sure, right = np.empty(table.shape, np.uint8), np.empty(table.shape, np.uint8)
    for at in range(0, len(table), 32):
        ids = table[at : at + 32]
        last, before = np.zeros_like(ids), np.zeros_like(ids)
        last[:, 1:], before[:, 2:] = ids[:, :-1], ids[:, :-2]
        by_two, sure_two = _followers(((last * 3 + before * 10) & (_SLOTS - 1)).astype(np.uint16), ids)
        by_one, sure_one = _followers((last & (_SLOTS - 1)).astype(np.uint16), ids)
        sure[at : at + 32] = sure_two << 2 | sure_one
        right[at : at + 32] = (by_two | by_one).view(np.uint8) + by_two
    return sure, right


class _Odds:
    """What part of the code range orders 2 and 1 get in each block, in 65,536ths, by how sure they are."""

    # What the odds of both move towards when neither, order 1 or order 2 was right.
    GOALS = np.array([[8, 8], [8, _TOP + 8], [_TOP + 8, 8]], np.int32).view(np.int64).ravel()

    def __init__(self, lanes: int):
        # Two 32-bit integers, order 2 first, are looked up as one.
        self.odds = np.full(lanes * 32, _TOP // 16 + 8, np.int32).view(np.int64)
        self.records = np.arange(lanes) * 16

    def of(self, sure: np.ndarray) -> np.ndarray:
        self.row = self.records + sure
        self.now = self.odds.take(self.row, mode="clip")
        return self.now.view(_U)

    def learn(self, right: np.ndarray) -> None:
        change = self.GOALS.take(right, mode="clip").view(np.int32)
        now = self.now.view(np.int32)
        change -= now
        change >>= 5
        change += now
        self.odds[self.row] = change.view(np.int64)


def encode_blocks(ids: np.ndarray, shares: _Shares) -> list[np.ndarray]:
    """Code words (unsigned 32-bit) of each block of BLOCK ids; the last block may be shorter."""
    step = BLOCK * LANES
    return [code for at in range(0, len(ids), step) for code in _encode(ids[at : at + step], shares)]


def _encode(ids: np.ndarray, shares: _Shares) -> list[np.ndarray]:
    lanes = -(-len(ids) // BLOCK)
    short = len(ids) - (lanes - 1) * BLOCK
    steps = BLOCK if lanes > 1 else short
    table = np.zeros(lanes * steps, np.int32)
    table[: len(ids)] = ids
    table = table.reshape(lanes, steps)
    sure, right = (np.ascontiguousarray(part.T) for part in _foresee(table))
    table = np.ascontiguousarray(table.T)
    odds = _Odds(lanes)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    # After each id: the upper half of the range's begin, whether it is settled, and whether it carried.
    tops, settled, carried = np.empty((steps, lanes), np.uint32), np.empty((steps, lanes), bool), np.empty((steps, lanes), bool)
    for first in range(0, steps, 32):
        own = slice(first, first + 32)
        parts = np.empty(table[own].shape, _U)
        for row, part in enumerate(parts, first):
            part[:] = odds.of(sure[row])
            odds.learn(right[row])
        two, one = parts & _LOW, parts >> _WORD
        by_two, missed = right[own] == 2, right[own] == 0
        begins = np.where(by_two, _U(0), two)
        sizes = np.where(by_two, two, one)
        np.add(two, one, out=begins, where=missed)
        np.subtract(_U(65536), begins, out=sizes, where=missed)
        # Ids that neither order named go on to their share of what is left.
        ranges = shares.ranges.take(table[own], mode="clip")
        ranges *= missed
        for row, begin, size, missing, start, share in zip(range(first, steps), begins, sizes, missed, ranges >> _WORD, ranges & _LOW):
            width >>= _HALF
            begin *= width
            size *= width
            unit = size >> _U(_SHARES)
            start *= unit
            start += begin
            share *= unit
            width = np.where(missing, share, size)
            low += start
            np.less(low, start, out=carried[row])
            done = np.less_equal(width, _LOW, out=settled[row])
            tops[row] = low >> _WORD
            move = done * _WORD
            low <<= move
            width <<= move
            if row == short - 1:
                end = low[-1]
    # What came after the end of the last block does not count.
    low[-1], settled[short:, -1], carried[short:, -1] = end, False, False
    settled = np.ascontiguousarray(settled.T)
    upto = np.cumsum(settled, axis=1, dtype=np.int32)
    ends = np.cumsum(upto[:, -1] + 2)
    starts = ends - upto[:, -1] - 2
    words, early = np.empty(int(ends[-1]), _U), np.ones(int(ends[-1]), bool)
    early[ends - 2] = early[ends - 1] = False
    words[early] = np.ascontiguousarray(tops.T)[settled]
    words[ends - 2], words[ends - 1] = low >> _WORD, low & _LOW
    times, owners = np.nonzero(carried)
    np.add.at(words, starts[owners] + upto[owners, times - 1] - 1, _U(1))
    while len(over := np.flatnonzero(words > _LOW)):
        words[over] &= _LOW
        words[over - 1] += _U(1)
    return np.split(words.astype(np.uint32), ends[:-1])


def decode_blocks(codes: list[np.ndarray], sizes: np.ndarray, shares: _Shares) -> list[np.ndarray]:
    """The ids of blocks that :func:`encode_blocks` coded; ``sizes`` must not grow."""
    return [ids for at in range(0, len(codes), LANES) for ids in _decode(codes[at : at + LANES], sizes[at : at + LANES], shares)]


@np.errstate(divide="ignore")
def _decode(codes: list[np.ndarray], sizes: np.ndarray, shares: _Shares) -> list[np.ndarray]:
    lanes, steps = len(codes), int(sizes[0])
    lengths = np.array([len(c) for c in codes])
    stream = np.concatenate([*codes, np.zeros(2, np.uint32)]).astype(_U)
    at = np.cumsum(lengths) - lengths
    value, width = stream[at] << _WORD | stream[at + 1], np.full(lanes, (1 << 64) - 1, _U)
    at += 2
    odds = _Odds(lanes)
    # What last followed each context in each block, as id * 4 + 3 - confidence: order 2, then order 1.
    after, lane = np.full(2 * lanes * _SLOTS, 3, np.uint32), np.arange(2 * lanes).reshape(2, lanes)
    place, last, before = np.empty_like(lane), np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    ids = np.empty((steps, lanes), np.uint16)
    for row in ids:
        np.multiply(last, 3, out=place[0])
        place[0] += before
        place[1] = last
        place &= _SLOTS - 1
        place *= 2 * lanes
        place += lane
        held = after.take(place, mode="clip")
        doubt = held & 3
        parts = odds.of(doubt[0] << 2 | doubt[1])
        two, one = parts & _LOW, parts >> _WORD
        width >>= _HALF
        two *= width
        one *= width
        both = two + one
        by_two, named = value < two, value < both
        # Ids that neither order named: their share of what is left.
        width <<= _HALF
        width -= both
        width >>= _U(_SHARES)
        rest = value - both
        # Only damaged blocks, which the checksum tells, and what follows the end of a block lead to
        # empty ranges or places beyond the last share.
        share = (rest // width).view(np.int64)
        now = np.where(named, np.where(by_two, *(held >> 2)), shares.id_at.take(share, mode="clip")).astype(np.int64)
        size = shares.ranges.take(now, mode="clip")
        rest -= (size >> _WORD) * width
        size &= _LOW
        size *= width
        value = np.where(named, np.where(by_two, value, value - two), rest)
        width = np.where(named, np.where(by_two, two, one), size)
        done = width <= _LOW
        move = done * _WORD
        value <<= move
        width <<= move
        value |= stream.take(at, mode="clip") * done
        at += done
        odds.learn(named.view(np.uint8) + by_two)
        fresh = (now << 2).astype(np.uint32)
        # One doubt less if the id was held already, else three.
        held -= fresh
        np.minimum(held, 4, out=held)
        np.maximum(held, 1, out=held)
        fresh -= 1
        held += fresh
        after[place] = held
        row[:] = now
        before, last = last * 10, now
    return [own[:size] for own, size in zip(np.ascontiguousarray(ids.T).astype(np.int32), sizes)]


def write_file(out, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
    """Write one token file to an open binary stream."""
    found, shares = _count_shares(ids)
    codes = encode_blocks(ids, _Shares(found, shares))
    blocks = [ids[i : i + BLOCK].astype("<u4") for i in range(0, len(ids), BLOCK)]
    index = np.array([(len(b), len(c), zlib.crc32(b)) for b, c in zip(blocks, codes)], "<u4")
    out.write(MAGIC + np.array([len(doc_ids), len(blocks), len(found)], "<u8").tobytes())
    out.write(found.astype("<u4").tobytes() + shares.astype("<u4").tobytes())
    out.write(doc_ids.astype("<i8").tobytes() + counts.astype("<i8").tobytes() + index.tobytes())
    for code in codes:
        out.write(code.astype("<u4").tobytes())


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, token counts, ids) of a token file; a wrong checksum raises ValueError."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_blocks, n_ids = (int(x) for x in np.frombuffer(data, "<u8", 3, 8))
    found, shares = np.frombuffer(data, "<u4", 2 * n_ids, 32).reshape(2, n_ids)
    at = 32 + 8 * n_ids
    doc_ids, counts = np.frombuffer(data, "<i8", 2 * n_docs, at).reshape(2, n_docs)
    at += 16 * n_docs
    index = np.frombuffer(data, "<u4", 3 * n_blocks, at).reshape(n_blocks, 3).astype(np.int64)
    stream = np.frombuffer(data, "<u4", int(index[:, 1].sum()), at + 12 * n_blocks)
    codes = np.split(stream, np.cumsum(index[:, 1])[:-1]) if n_blocks else []
    blocks = decode_blocks(codes, index[:, 0], _Shares(found, shares))
    for i, block in enumerate(blocks):
        if zlib.crc32(block.astype("<u4")) != index[i, 2]:
            raise ValueError(f"block {i} is damaged")
    return doc_ids, counts, np.concatenate(blocks) if blocks else np.zeros(0, np.int32)


_whole = re.compile(f"[{LETTERS}]+").fullmatch


def _runs(words: list[str]) -> list[list[str]]:
    return [words[at : at + NEW_WORDS] for at in range(0, len(words), NEW_WORDS)]


class WordIds:
    """Ids of words that white space parts; the tokenizer never joins two of them.

    Each word is shown to the tokenizer once and then remembered, up to REMEMBERED bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        # Spark already keeps every core busy with a task of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Normalizing and splitting leave words of LETTERS as they are, and take most of the time.
        # Its own cache would only hold words that are never asked for again.
        model = json.loads(self.tokenizer.to_str())["model"]
        merges = [tuple(m) for m in model["merges"]]
        merging = models.BPE(model["vocab"], merges, cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"])
        by_space, by_bytes = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.of_ascii, self.of_letters = Tokenizer(merging), Tokenizer(merging)
        self.of_ascii.pre_tokenizer = by_space
        self.of_letters.pre_tokenizer = pre_tokenizers.Sequence([by_space, by_bytes])
        # Whether an id ends a word.
        self.closes = np.zeros(65536, bool)
        self.closes[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.held = 0
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def _learn(self, words: list[str]) -> None:
        kinds: tuple[list[str], ...] = ([], [], [])
        for word in words:
            kinds[0 if not _whole(word) else 1 if word.isascii() else 2].append(word)
        sizes, ids = [self.sizes], [self.ids]
        for part in _runs(kinds[0]):
            coded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(coded.ids, np.uint16))
            sizes.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(part)))
        for tokenizer, own in zip((self.of_ascii, self.of_letters), kinds[1:]):
            for coded in tokenizer.encode_batch_fast([" ".join(part) for part in _runs(own)], add_special_tokens=False):
                ids.append(np.array(coded.ids, np.uint16))
                sizes.append(np.diff(np.flatnonzero(self.closes[ids[-1]]), prepend=-1))
        self.place.update(zip(chain(*kinds), count(len(self.place))))
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        # An entry takes some 150 bytes besides its letters.
        self.held += sum(map(len, words)) + 150 * len(words)

    @staticmethod
    def _plain(texts: pa.Array) -> pa.Array:
        """Texts in a form that shares more words: the tokenizer takes A-Z for small letters, and
        marks at the end of a word for themselves. Special tokens hold only as written."""
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            return texts
        return pc.replace_substring_regex(pc.ascii_lower(texts), rf"([{LETTERS}])([{MARKS}]+)(\s|\z)", r"\1 \2\3")

    def of(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all their ids), with ``end`` after each text."""
        split = pc.ascii_split_whitespace(self._plain(texts))
        words = pc.list_flatten(split).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > REMEMBERED:
            self._forget()
        self._learn([w for w in different if w not in self.place])
        # The end of a text counts as one more word.
        place = np.array([*map(self.place.__getitem__, different), len(self.sizes)], np.int64)
        ids, sizes = np.append(self.ids, np.uint16(end)), np.append(self.sizes, 1)
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(pc.list_value_length(split).to_numpy().astype(np.int64))
        order = place[np.insert(words.indices.to_numpy().astype(np.int64), ends, len(different))]
        lengths = sizes[order]
        upto = np.cumsum(lengths)
        from_place = np.repeat(starts[order] - upto + lengths, lengths)
        return np.diff(upto[ends + np.arange(len(ends))], prepend=0), ids[from_place + np.arange(len(from_place))]


_tokenizers: dict[str, WordIds] = {}


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids to token files below ``folder``, in ascending id order.

    Returns (path, first_doc, last_doc, n_tokens), one row per file. ``end_id`` closes each document.
    Null texts have that id alone; rows without a document id are left out; rows that share an
    id follow each other. ``folder`` is a URI that all executors reach.
    """
    names = (id_col, text_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizers.get(tokenizer_path) or _tokenizers.setdefault(tokenizer_path, WordIds(tokenizer_path))
        held, total = [], 0

        def flush() -> pa.RecordBatch:
            docs, counts, ids = (np.concatenate(part) for part in zip(*held))
            held.clear()
            target, base = fs.FileSystem.from_uri(folder)
            path = f"{base}/{uuid.uuid4().hex}.tokens"
            with target.open_output_stream(path) as out:
                write_file(out, docs, counts, ids)
            return pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "first_doc": [int(docs[0])], "last_doc": [int(docs[-1])], "n_tokens": [len(ids)]}
            )

        for batch in batches:
            texts = batch.column(1).fill_null("")
            for at, to in slices(text_bytes(texts)[1], TEXT_BYTES):
                counts, ids = words.of(texts[at:to], end_id)
                held.append((batch.column(0)[at:to].to_numpy(), counts, ids))
                total += len(ids)
                if total >= FILE_IDS:
                    yield flush()
                    total = 0
        if held:
            yield flush()

    target, base = fs.FileSystem.from_uri(folder)
    target.create_dir(base, recursive=True)
    source = docs.select(F.col(names[0]).cast("long").alias("id"), F.col(names[1]).cast("string").alias("text")).filter("id is not null")
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, "path string, first_doc long, last_doc long, n_tokens long"), "token-files")


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents of token files: (id_col, start, n_tokens, ids), ``ids`` as unsigned 32-bit
    integers, low byte first. ``start`` counts the ids of all documents before."""
    # One short row for each file, however many documents there are.
    listed = files.orderBy("first_doc", "last_doc", "path").collect()
    starts = np.cumsum([0] + [f["n_tokens"] for f in listed]).tolist()
    spark = files.sparkSession
    todo = spark.createDataFrame([(f["path"], s) for f, s in zip(listed, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_stream(name) as data:
                    doc_ids, counts, ids = read_file(data.read())
                ends = np.cumsum(counts)
                for at in range(0, len(doc_ids), 2000):
                    own = slice(at, at + 2000)
                    first = ends[own] - counts[own]
                    held = [ids[a:b].astype("<u4").tobytes() for a, b in zip(first, ends[own])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[own]), pa.array(start + first), pa.array(counts[own]), pa.array(held, pa.binary())],
                        ["id", "start", "n_tokens", "ids"],
                    )

    spread = todo.repartition(max(1, len(listed)), "path")
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def token_files(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back and sum them up."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark, "tokens")
    files = write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, folder)
    remove_at_exit(spark, folder)
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
