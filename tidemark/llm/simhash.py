"""Near-duplicate documents: 64-bit SimHash fingerprints linked through vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a
chosen point: those nearer than a limit and those beyond. By the triangle
inequality two fingerprints within ``radius`` bits of each other lie on the
same side or both near the limit, so every side also receives the other
side's fingerprints near the limit as guests, and no pair is lost.

To deal fingerprints to shards without guests, their 64 bits are cut into one
part more than ``radius``. Two fingerprints within the radius agree fully in
at least one part, so a tree over each part, with radius zero, brings them
together, and every fingerprint is sent once a part whatever the table's size.
Fingerprints that crowd one value of a part are dealt by the parts of their
other bits instead. Each shard goes on splitting in memory over all 64 bits and
compares what is left directly. Copies share a fingerprint and count once, and
a dense group hands on a few links a member, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.frames import as_bytes, bound_batches, without
from tidemark.llm.groups import connected
from tidemark.operators.ordinal import materialize

SEED = 42
SHARD_ROWS = 4096
SAMPLE_ROWS = 1 << 16
# A value that this many fingerprints share in one part is dealt by their other bits.
CROWDED_ROWS = 1 << 15
COMPARED_AT_ONCE = 1 << 20
LEAF_ROWS = 256
TRIED_POINTS = 6


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: 1 - shingle_words or None].tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row; a null text has no words."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("print", LongType())]))


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point).astype(np.int16)


def choose_split(prints: np.ndarray, radius: int, random: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and limit that leave the smallest sides, guests included; None if no split pays."""
    best, least = None, 0.9 * len(prints)
    for point in random.choice(prints, min(TRIED_POINTS, len(prints)), replace=False):
        far = distances(prints, point)
        for limit in {int(np.median(far)), int(far.mean())}:
            largest = max((far <= limit + radius).sum(), (far > limit - radius).sum())
            if largest < least and (far > limit).any():
                best, least = (point, limit), largest
    return best


def split(prints: np.ndarray, own: np.ndarray, guests: np.ndarray, at: tuple[np.uint64, int], radius: int):
    """Both sides as (own, guests), as places in ``prints``. A pair across the limit meets on the near side only."""
    (point, limit), every = at, np.concatenate([own, guests])
    far_own, far = distances(prints[own], point), distances(prints[every], point)
    near_guests = far[len(own) :] <= limit + radius
    crossing = own[(far_own > limit) & (far_own <= limit + radius)]
    yield own[far_own <= limit], np.concatenate([guests[near_guests], crossing])
    yield own[far_own > limit], guests[far[len(own) :] > limit - radius]


def build_tree(sample: np.ndarray, total: int, radius: int, shard_rows: int = SHARD_ROWS):
    """A tree of ``(split, near, far)`` with shard numbers as leaves, for ``total`` fingerprints like the sample."""
    random, shards = np.random.default_rng(SEED), iter(range(1 << 62))

    def grow(prints: np.ndarray):
        if len(prints) * total > shard_rows * max(1, len(sample)) and len(prints) > 32:
            at = choose_split(prints, radius, random)
            if at:
                far = distances(prints, at[0])
                return at, grow(prints[far <= at[1]]), grow(prints[far > at[1]])
        return next(shards)

    return grow(sample)


def shards_of(tree, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shard the places of its own fingerprints and of its guests."""
    waiting = [(tree, np.arange(len(prints)), np.arange(0))]
    while waiting:
        node, own, guests = waiting.pop()
        if isinstance(node, int):
            yield node, own, guests
        elif len(own) + len(guests):
            sides = split(prints, own, guests, node[0], radius)
            waiting.extend((child, *side) for child, side in zip(node[1:], sides))


def bit_parts(bits: int, count: int) -> list[np.uint64]:
    """The set bits of ``bits`` in ``count`` parts of about equal size."""
    places = [place for place in range(64) if bits >> place & 1]
    return [np.uint64(sum(1 << place for place in places[i * len(places) // count : (i + 1) * len(places) // count])) for i in range(count)]


@dataclass
class Dealer:
    """Deals fingerprints to groups so that those equal in the bits of ``mask`` meet."""

    mask: np.uint64
    tree: object
    groups: dict[int, int]  # over how many groups each shard is dealt
    crowded: np.ndarray
    inner: list[Dealer]

    @classmethod
    def learn(cls, sample: np.ndarray, total: int, mask: int, radius: int, shard_rows: int, crowded_rows: int) -> Dealer:
        """A dealer for ``total`` fingerprints like the sample."""
        values, scale = sample & np.uint64(mask), total / max(1, len(sample))
        distinct, counts = np.unique(values, return_counts=True)
        others = ~mask & ((1 << 64) - 1)
        crowded = distinct[counts * scale > crowded_rows] if others.bit_count() > 4 * (radius + 1) else distinct[:0]
        inside = np.isin(values, crowded)
        rest = int(round((~inside).sum() * scale))
        tree = build_tree(values[~inside], rest, 0, shard_rows)
        sizes = {shard: len(own) * scale for shard, own, _ in shards_of(tree, values[~inside], 0)}
        inner = []
        if len(crowded):
            part = sample[inside], int(round(inside.sum() * scale))
            inner = [cls.learn(*part, mask | int(bits), radius, shard_rows, crowded_rows) for bits in bit_parts(others, radius + 1)]
        return cls(np.uint64(mask), tree, {shard: math.ceil(size / shard_rows) for shard, size in sizes.items()}, crowded, inner)

    def deal(self, prints: np.ndarray, places: np.ndarray) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
        """Groups by name, with the places of their fingerprints; each of ``places`` falls into one, or one an inner dealer."""
        values = prints[places] & self.mask
        inside = np.isin(values, self.crowded)
        for number, dealer in enumerate(self.inner if inside.any() else []):
            for name, found in dealer.deal(prints, places[inside]):
                yield (number, *name), found
        places, values = places[~inside], values[~inside]
        spread = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        for shard, own, _ in shards_of(self.tree, values, 0):
            group = spread[own] % np.uint64(max(1, self.groups.get(shard, 1)))
            for number in np.unique(group).tolist():
                yield (shard, number), places[own[group == number]]


def _links(prints: np.ndarray, own: np.ndarray, every: np.ndarray, radius: int) -> np.ndarray:
    """Links that join whatever pairs within the radius join, as rows of two places; few for a dense group."""
    near = np.bitwise_count(prints[own][:, None] ^ prints[every][None, :]) <= radius
    rows, columns = np.nonzero(near)
    if len(rows) <= 4 * len(every):
        return np.stack([own[rows], every[columns]], axis=1)
    # Spread the smallest place through each connected group, then link members to it.
    top = len(prints)
    own_root, root = own.copy(), every.copy()
    while True:
        new_own = np.minimum(own_root, np.where(near, root[None, :], top).min(axis=1))
        new_root = np.minimum(root, np.where(near, new_own[:, None], top).min(axis=0))
        if (new_own == own_root).all() and (new_root == root).all():
            break
        own_root, root = new_own, new_root
    return np.concatenate([np.stack([own, own_root], axis=1), np.stack([every, root], axis=1)])


def close_links(prints: np.ndarray, own: np.ndarray, guests: np.ndarray, radius: int) -> np.ndarray:
    """Links between ``own`` fingerprints and with ``guests`` that connect all pairs within ``radius`` bits."""
    random = np.random.default_rng(SEED)
    waiting, found = [(own, guests)], [np.zeros((0, 2), np.int64)]
    while waiting:
        own, guests = waiting.pop()
        if not len(own):
            continue
        every = np.concatenate([own, guests])
        at = choose_split(prints[every], radius, random) if len(own) > LEAF_ROWS else None
        if at:
            waiting.extend(split(prints, own, guests, at, radius))
            continue
        step = max(1, COMPARED_AT_ONCE // len(every))
        for start in range(0, len(own), step):
            links = _links(prints, own[start : start + step], every, radius)
            found.append(links[links[:, 0] != links[:, 1]])
    return np.concatenate(found)


def near_links(prints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``src`` and ``dst`` ids of linked fingerprints. ``prints`` has one row a fingerprint: ``id``, ``print``."""
    total = prints.count()
    sample = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(SAMPLE_ROWS).toPandas()["print"]
    sample = sample.to_numpy(np.int64).view(np.uint64)
    every = (1 << 64) - 1
    dealers = [Dealer.learn(sample, total, int(part), radius, shard_rows, CROWDED_ROWS) for part in bit_parts(every, radius + 1)]
    id_field = prints.schema["id"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for part, dealer in enumerate(dealers):
                found = [(xxhash.xxh3_64_intdigest(repr((part, *name))), places) for name, places in dealer.deal(values, np.arange(len(values)))]
                group = np.repeat(np.array([name for name, _ in found], np.uint64), [len(places) for _, places in found])
                rows = batch.take(pa.array(np.concatenate([np.arange(0), *(places for _, places in found)])))
                yield pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), rows.column("id"), rows.column("print")], ["group", "id", "print"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy().view(np.uint64)
        links = close_links(values, np.arange(len(values)), np.arange(0), radius)
        links = np.unique(np.sort(links, axis=1), axis=0)
        ids = table.column("id")
        return pa.table({"src": ids.take(pa.array(links[:, 0])), "dst": ids.take(pa.array(links[:, 1]))})

    dealt_schema = StructType([StructField("group", LongType()), id_field, prints.schema["print"]])
    dealt = prints.select("id", "print").mapInArrow(deal, dealt_schema)
    ends = StructType([StructField("src", id_field.dataType), StructField("dst", id_field.dataType)])
    return dealt.groupBy("group").applyInArrow(link, ends).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component``, the smallest id reachable over links.

    Two rows link if their fingerprints differ in ``max_bits`` bits or fewer.
    Rows without words have fingerprint zero. A component whose ids are all
    null has a null component.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialize(marked.groupBy("print").agg(F.min("id").alias("id")).where(F.col("id").isNotNull()), "distinct-fingerprints")
    links = materialize(near_links(distinct, max_bits), "fingerprint-links")
    labels = connected(links)
    reached = distinct.join(labels, distinct["id"] == labels["node"], "left").select(
        "print", F.coalesce("label", "id").alias("component")
    )
    marked = marked.join(reached, "print", "left")
    return marked.select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows with a null id stay; rows that share an id stay or go together.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    removed = materialize(found.where(F.col("component") != F.col("id")).select(F.col("id").alias(id_col)), "near-duplicates")
    return without(docs, removed, id_col)
