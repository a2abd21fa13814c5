"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the weighted set of its five-word shingles, weighted by how often they occur.
Darts are thrown at the plane of (weight, rank) of every possible shingle; the hash of the
shingle fixes where they land, so all documents see the same darts. A document catches the
darts below its shingles' weights. Each dart belongs to one coordinate of the signature, and
the caught dart of least rank decides it. Two signatures agree in a coordinate with a
probability equal to the weighted Jaccard similarity of the documents. Only the darts of low
rank are generated, so a signature of k coordinates costs about n + k log k steps, not n * k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.components import connected_components
from recordwatch.llm.words import (
    Words,
    mix,
    slices,
    split_words,
    text_bytes,
    window_hashes,
    windows_within,
    word_hashes,
)
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 10
# A pair meets in a band by its first five coordinates; all ten tell close pairs apart in crowds.
BAND_DEPTHS = (5, 10)
# Leaders are drawn by this many orders, so that one odd document cannot lead every band.
LEADER_ORDERS = 5
# Signatures settle a pair whose estimate is further than this from the limit, four standard
# deviations; the texts of the others are compared.
UNSURE = 0.11
# Documents of a crowd are compared in blocks of about this many, or of so many shingles.
BLOCK = 512
BLOCK_ELEMENTS = 1 << 20

_SHINGLE_FACTOR = 0xD6E8FEB86659FD93
_ONE = np.uint64(1)
_ELEMENT_BITS = 44


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of each distinct shingle; a text of fewer words is one shingle."""
    hashes = word_hashes(words)
    at = windows_within(words, size)
    texts = words.text_of()
    owner, held = texts[at], window_hashes(hashes, size, _SHINGLE_FACTOR)[at]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(hashes[words.first[t] : words.first[t + 1]] + np.arange(1, counts[t] + 1, dtype=np.uint64)).sum() for t in short]
        owner, held = np.concatenate([owner, short]), np.concatenate([held, np.array(whole, np.uint64)])
    order = np.lexsort((held, owner))
    owner, held = owner[order], held[order]
    new = np.ones(len(held), bool)
    new[1:] = (held[1:] != held[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], held[first], np.diff(np.append(first, len(held)))


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures, n x k, of n weighted sets given as (set, element hash, whole weight) rows.

    Rows of sets without elements are zero. Coordinates that catch no dart make the set's
    darts be thrown again up to twice the rank.
    """
    out = np.zeros((n, k), np.uint32)
    totals = np.bincount(owner, weights=weight, minlength=n)
    darts = k * np.log(k) + 2.0 * k
    todo = np.flatnonzero(totals > 0)
    while len(todo):
        place = np.full(n, -1)
        place[todo] = np.arange(len(todo))
        own = place[owner] >= 0
        best = _earliest(place[owner[own]], element[own], weight[own], darts / totals[todo], k)
        full = (best != np.iinfo(np.uint64).max).all(axis=1)
        out[todo[full]] = (best[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        todo, darts = todo[~full], 2 * darts
    return out


def _earliest(owner, element, weight, limit, k: int) -> np.ndarray:
    """Per set and coordinate the least (rank, dart) below the set's rank limit, as one number."""
    best = np.full(len(limit) * k, np.iinfo(np.uint64).max, np.uint64)
    level = 0
    while len(owner):
        # Strip 0 holds the weights 0 to 1, strip i those from 2^(i-1) to 2^i.
        low, width = (0.0, 1.0) if level == 0 else (2.0 ** (level - 1), 2.0 ** (level - 1))
        seed = mix(element + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        who, rank, top, caught = owner, np.zeros(len(owner)), limit[owner], weight
        step = 0
        while len(who):
            # Darts of a strip come in order of rank; few open strips take many at a time.
            many = int(np.clip(40_000 // len(who), 1, 64))
            number = np.arange(step + 1, step + many + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
            dart = mix(seed[:, None] + number)
            gap = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
            gap[:, 0] += rank
            ranks = np.cumsum(gap, axis=1)
            hit = ranks < top[:, None]
            second = mix(dart ^ np.uint64(0x5851F42D4C957F2D))
            if level:
                height = low + width * ((second >> np.uint64(40)).astype(np.float64) * 2.0**-24)
                caught_now = hit & (height < caught[:, None])
            else:
                caught_now = hit
            row, col = np.nonzero(caught_now)
            dart_id = second[row, col]
            cell = who[row] * k + (mix(dart_id) % np.uint64(k)).astype(np.int64)
            order = (ranks[row, col] / top[row] * (2.0**32 - 1)).astype(np.uint64)
            np.minimum.at(best, cell, (order << np.uint64(32)) | (dart_id & np.uint64(0xFFFFFFFF)))
            on = hit[:, -1]
            who, seed, rank, top, caught = who[on], seed[on], ranks[on, -1], top[on], caught[on]
            step += many
        level += 1
        deeper = weight > (1.0 if level == 1 else 2.0 ** (level - 1))
        owner, element, weight = owner[deeper], element[deeper], weight[deeper]
    return best.reshape(len(limit), k)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Join keys of each signature: one per band and depth; the low three bits name the order
    that picks the leader."""
    n = len(signatures)
    bands = signatures.reshape(n, BANDS, BAND_ROWS).astype(np.uint64)
    out = []
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40), (n, BANDS))
    for row in range(BAND_ROWS):
        key = mix(key + bands[:, :, row] + _ONE)
        if row + 1 in BAND_DEPTHS:
            order = np.arange(BANDS, dtype=np.uint64) % np.uint64(LEADER_ORDERS)
            out.append((key & ~np.uint64(7)) | order)
    return np.concatenate(out, axis=1).view(np.int64)


_SKETCH_SCHEMA = "id long, content binary, bands array<long>, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = BANDS * BAND_ROWS
    for batch in batches:
        ids = batch.column(0)
        for words in split_words(batch.column(1)):
            n = len(words)
            hashes = word_hashes(words)
            owner, element, count = shingles(words)
            signatures = dart_signatures(owner, element, count, n, k)
            place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts())
            content = [_sum_by_text(mix(hashes + mix(place.astype(np.uint64) + np.uint64(s))), words) for s in (11, 12)]
            content = np.stack(content, axis=1)
            keys = band_keys(signatures)
            some = words.counts() > 0
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(words.at, n).filter(pa.array(some)),
                    pa.array([x.tobytes() for x in content[some]], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(0, keys.shape[1] * int(some.sum()) + 1, keys.shape[1], dtype=np.int32), keys[some].ravel()
                    ),
                    pa.array([x.tobytes() for x in signatures[some].astype(np.uint8)], pa.binary()),
                ],
                ["id", "content", "bands", "signature"],
            )


def _sum_by_text(values: np.ndarray, words: Words) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity that two rows of signature bytes estimate: 1 in 256 of the others agree by chance."""
    return ((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of each pair as its signatures estimate it; clearly different pairs go."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in (2, 3)
        )
        agree = _agree(left, right)
        near = pa.array(agree >= SIMILARITY - UNSURE)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(near), batch.column(1).filter(near), pa.array(agree).filter(near)], ["a", "b", "agree"]
        )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as sets of 44-bit numbers: one for each shingle and each time it occurs again."""
    for batch in batches:
        for words in split_words(batch.column(1)):
            owner, element, count = shingles(words)
            again = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            held = mix(np.repeat(element, count) + again.astype(np.uint64)) >> np.uint64(64 - _ELEMENT_BITS)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, weights=count, minlength=len(words)).astype(np.int64))])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), held.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.at, len(words)), lists], ["id", "elements"])


@dataclass
class _Block:
    """Documents of one side of several comparisons; comparison i has those from ``at[i]`` on."""

    n: np.ndarray
    at: np.ndarray
    ids: np.ndarray
    classes: np.ndarray
    apart: np.ndarray
    signatures: np.ndarray
    keys: np.ndarray
    elements: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> _Block:
        held, n = column.flatten(), np.diff(column.offsets.to_numpy())
        plain = {c: held.field(c).to_numpy(zero_copy_only=False) for c in ("id", "class", "apart")}
        signatures = np.frombuffer(b"".join(held.field("signature").to_pylist()), np.uint8).reshape(len(held), -1)
        keys = held.field("keys").flatten().to_numpy().reshape(len(held), -1)
        elements = held.field("elements")
        lengths = elements.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return cls(n, np.cumsum(n) - n, plain["id"], plain["class"], plain["apart"], signatures, keys, elements.flatten().to_numpy(), ends)

    def of_pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``rows``, element) of all elements of these documents."""
        n = self.ends[rows + 1] - self.ends[rows]
        place = np.repeat(np.arange(len(rows)), n)
        return place, self.elements[np.arange(int(n.sum())) + np.repeat(self.ends[rows] - np.cumsum(n) + n, n)]


def _alike(left: _Block, right: _Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the weighted Jaccard similarity of each pair of documents is high enough."""
    out, total = np.zeros(len(a), bool), left.ends[a + 1] - left.ends[a] + right.ends[b + 1] - right.ends[b]
    for at, to in slices(np.concatenate([[0], np.cumsum(total)]), 1 << 22):
        to = min(to, at + (1 << (63 - _ELEMENT_BITS)))
        while at < to:
            sides = [side.of_pairs(rows[at:to]) for side, rows in ((left, a), (right, b))]
            marked = np.sort(np.concatenate([(place << _ELEMENT_BITS) | held for place, held in sides]))
            shared = np.bincount(marked[1:][marked[1:] == marked[:-1]] >> _ELEMENT_BITS, minlength=to - at)
            out[at:to] = shared >= SIMILARITY * (total[at:to] - shared)
            at = to
    return out


def _merging(a_class: np.ndarray, b_class: np.ndarray, agree: np.ndarray, alike) -> list[int]:
    """The pairs that join classes, given ``alike`` to test pairs by their positions.

    In turn each class offers its likeliest pairs with other classes, twice as many each time. Pairs
    within a class that has grown meanwhile need no test, so a crowd of near copies takes few.
    """
    names, both = np.unique(np.concatenate([a_class, b_class]), return_inverse=True)
    a, b = both[: len(agree)], both[len(agree) :]
    root, out, many, todo = np.arange(len(names)), [], 1, np.argsort(-agree, kind="stable")
    while True:
        todo = todo[root[a[todo]] != root[b[todo]]]
        if not len(todo):
            return out
        offered = np.zeros(len(todo), bool)
        for side in (a, b):
            own = root[side[todo]]
            order = np.argsort(own, kind="stable")
            first = np.searchsorted(own[order], own[order])
            offered[order[np.arange(len(order)) - first < many]] = True
        tested = todo[offered]
        for pair in tested[alike(tested)]:
            low, high = sorted((root[a[pair]], root[b[pair]]))
            if low != high:
                root[root == high] = low
                out.append(int(pair))
        todo, many = todo[~offered], 2 * many


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes, from rows of (key, apart, others): blocks of documents that share the key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shared_key, left, right = batch.column(0).to_numpy(), _Block.of(batch.column(1)), _Block.of(batch.column(2))
        pairs = np.concatenate([[0], np.cumsum(left.n.astype(np.int64) * right.n)])
        near = []
        for row in range(batch.num_rows):
            for at in range(int(pairs[row]), int(pairs[row + 1]), 1 << 17):
                k = np.arange(at, min(at + (1 << 17), int(pairs[row + 1]))) - pairs[row]
                a, b = left.at[row] + k // right.n[row], right.at[row] + k % right.n[row]
                # Two documents that are both apart from the leader meet twice; once is enough.
                new = (left.classes[a] != right.classes[b]) & (~right.apart[b] | (left.ids[a] < right.ids[b]))
                a, b = a[new], b[new]
                agree = _agree(left.signatures[a], right.signatures[b])
                likely = np.flatnonzero(agree >= SIMILARITY - UNSURE)
                a, b, agree = a[likely], b[likely], agree[likely]
                # A pair that shares several keys is compared under the first of them.
                own = left.keys[a, (left.keys[a] == right.keys[b]).argmax(axis=1)] == shared_key[row]
                near.append((a[own], b[own], agree[own]))
        a, b, agree = (np.concatenate(part) for part in zip(*near, strict=True)) if near else (np.zeros(0, int),) * 3
        test = lambda some: (agree[some] >= SIMILARITY + UNSURE) | _alike(left, right, a[some], b[some])
        found = _merging(left.classes[a], right.classes[b], agree, test)
        yield pa.RecordBatch.from_arrays([pa.array(left.ids[a[found]]), pa.array(right.ids[b[found]])], ["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of texts whose exact weighted Jaccard similarity is high enough."""
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        sizes = np.cumsum(np.diff(text_bytes(left)[1]) + np.diff(text_bytes(right)[1]))
        for at, to in slices(np.concatenate([[0], sizes])):
            n = to - at
            both = pa.concat_arrays([left.slice(at, n), right.slice(at, n)])
            (words,) = split_words(both, limit=1 << 62)
            owner, element, count = shingles(words)
            pair = owner % n
            total = np.bincount(pair, weights=count, minlength=n)
            order = np.lexsort((element, pair))
            pair, element, count = pair[order], element[order], count[order]
            same = np.flatnonzero((pair[1:] == pair[:-1]) & (element[1:] == element[:-1]))
            shared = np.bincount(pair[same], weights=np.minimum(count[same], count[same + 1]), minlength=n)
            close = pa.array(shared >= SIMILARITY * (total - shared))
            yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, n).filter(close) for c in (0, 1)], ["a", "b"])


def _links(likely: DataFrame, source: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``likely`` (a, b, agree) that are similar; unsure ones by their texts."""
    unsure = likely.filter(F.col("agree") < SIMILARITY + UNSURE).select("a", "b")
    asked = unsure.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = stored(source.join(asked, "id", "left_semi"), "texts")
    settled = (
        unsure.join(held.toDF("a", "ta"), "a")
        .join(held.toDF("b", "tb"), "b")
        .select("a", "b", "ta", "tb")
        .mapInArrow(_similar, "a long, b long")
    )
    return stored(likely.filter(F.col("agree") >= SIMILARITY + UNSURE).select("a", "b").union(settled).distinct(), "links")


def _with_class(rows: DataFrame, classes: DataFrame, id_col: str, name: str) -> DataFrame:
    """``rows`` with the class of ``id_col``; a document without links is its own class."""
    return rows.join(classes.toDF(id_col, "_class"), id_col, "left").withColumn(name, F.coalesce("_class", id_col)).drop("_class")


def _links_across(met: DataFrame, classes: DataFrame, texts: DataFrame, source: DataFrame) -> DataFrame:
    """Links (a, b) that join classes of documents which share a key, leaders aside.

    Within a key every document outside the leader's class is compared with all others. They
    are compared as blocks, and a crowd gives no more links than it has documents.
    """
    classes = broadcast_if_small(classes)
    crowd = met.filter("wide and n > 2 and id <> leader").select("key", "id", "leader")
    crowd = _with_class(_with_class(crowd, classes, "id", "class"), classes, "leader", "led_class")
    crowd = stored(crowd.select("key", "id", "class", (F.col("class") != F.col("led_class")).alias("apart")), "crowds")
    split = crowd.groupBy("key").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).filter("n > 1 and n_apart > 0")
    crowd = stored(crowd.join(split.select("key"), "key"), "crowds")
    asked = broadcast_if_small(stored(crowd.select("id").distinct(), "asked"))
    elements = source.join(asked, "id", "left_semi").mapInArrow(_elements, "id long, elements array<long>")
    held = stored(texts.select("id", "signature", F.slice("bands", 1, BANDS).alias("keys")).join(elements, "id"), "elements")
    crowd = crowd.join(held, "id")

    size = F.greatest(F.count("*") / BLOCK, F.sum(F.size("elements")) / BLOCK_ELEMENTS)
    own_size = F.greatest(F.count_if("apart") / BLOCK, F.sum(F.when(F.col("apart"), F.size("elements"))) / BLOCK_ELEMENTS)
    blocks = stored(crowd.groupBy("key").agg(F.ceil(size).alias("blocks"), F.ceil(own_size).alias("own_blocks")), "blocks")
    crowd = crowd.join(broadcast_if_small(blocks), "key")
    turn, document = F.xxhash64("id"), F.collect_list(F.struct("id", "class", "apart", "signature", "keys", "elements"))
    others = crowd.groupBy("key", F.pmod(turn, F.col("blocks")).alias("block")).agg(document.alias("others"))
    apart = (
        crowd.filter("apart")
        .groupBy("key", F.pmod(turn, F.col("own_blocks")).alias("own"), "blocks")
        .agg(document.alias("apart"))
        .select("key", "apart", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    )
    return apart.join(others, ["key", "block"]).select("key", "apart", "others").mapInArrow(_across, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of every document: (id_col, class_id, copy_of, n_links).

    ``class_id`` is the smallest id that is connected to the document by links of a weighted
    Jaccard similarity of at least 0.8 over five-word shingles. ``copy_of`` is the smallest id
    with exactly the same words, and ``n_links`` counts the links found for that text. Pairs that
    earlier links have already put into one class are not compared, so it can be less than the
    number of similar texts.

    Documents without words (null or blank texts) are alone in their class. Rows that share an
    id share a class. Rows without an id get a null class. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(source.filter("id is not null").mapInArrow(_sketch, _SKETCH_SCHEMA), "sketches")

    # Exact copies share every key; one of them stands for all from here on. Only contents with
    # copies are joined back, from a stored table, so that a crowd of copies can be split.
    copies = stored(
        sketches.groupBy("content").agg(F.min("id").alias("copy_of"), F.count("*").alias("n")).filter("n > 1").drop("n"), "copied"
    )
    member = stored(
        sketches.select("id", "content")
        .join(broadcast_if_small(copies), "content", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("copy_of", "id")).alias("copy_of")),
        "copies",
    )
    texts = sketches.join(member.filter("id = copy_of").select("id"), "id", "left_semi")

    # Each key links its documents to one leader: as many pairs as rows, whatever the crowd.
    keys = texts.select("id", F.posexplode("bands").alias("place", "key")).select("id", "key", (F.col("place") < BANDS).alias("wide"))
    turn = F.xxhash64("id", F.col("key").bitwiseAND(F.lit(7)))
    led = keys.groupBy("key").agg(F.min(F.struct(turn.alias("turn"), "id")).alias("lead"), F.count("*").alias("n"))
    met = stored(keys.join(led.filter("n > 1").select("key", F.col("lead.id").alias("leader"), "n"), "key"), "met")
    pairs = met.filter("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    signature = sketches.select("id", "signature")
    likely = stored(
        pairs.join(signature.toDF("a", "sa"), "a")
        .join(signature.toDF("b", "sb"), "b")
        .select("a", "b", "sa", "sb")
        .mapInArrow(_agreement, "a long, b long, agree double"),
        "likely",
    )
    links = _links(likely, source)
    classes = connected_components(links)

    # Two documents can be similar though neither is similar to a leader. Whatever shares a key
    # but no class yet is compared too.
    more = stored(_links_across(met, classes, texts, source), "across")
    if not more.isEmpty():
        links = links.union(more)
        classes = connected_components(classes.toDF("a", "b").union(more))
    ends = links.select(F.explode(F.array("a", "b")).alias("copy_of")).groupBy("copy_of").agg(F.count("*").alias("n_links"))
    named = (
        member.join(classes.select(F.col("node").alias("copy_of"), "component"), "copy_of", "left")
        .join(ends, "copy_of", "left")
        .select("id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    return (
        source.select("id")
        .join(named, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("copy_of", "id").alias("copy_of"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the document of the smallest id stays.

    Rows that share an id stay or go together; rows without an id and documents without words stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    gone = classes.filter(F.col("class_id") < F.col(id_col)).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))
