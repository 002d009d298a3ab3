"""Word sequences that occur together more often than their parts suggest, counted in partitioned suffix trees.

Counting every phrase of up to ``longest`` words takes a suffix tree over all
words, which no task could hold. The tree is partitioned vertically: a subtree
holds the suffixes that start with one prefix, a single word as a rule. A
prefix with more occurrences than the memory budget allows is extended by the
next word until its parts fit, and prefixes are dealt to groups of about the
budget's size. Each group builds its subtrees on its own, cut at ``longest``
words, by sorting its suffixes; a phrase's count is the total of its leaves.

Tasks merge equal suffixes before the shuffle and send them in compressed
blocks, so a sequence that fills a third of the corpus costs one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import bound_batches
from tidemark.operators.ordinal import materialize

GROUP_SUFFIXES = 1 << 22
UNKNOWN_LANG = "und"
PIECE_END = "[.,;:!?\n\x0b\x0c\r]+"
END = 0  # the code of a piece's end; words count from 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The texts' words in order as codes from 1 into the returned words, with ``END`` behind every piece."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    marked = pc.replace_substring_regex(lowered, pattern=PIECE_END, replacement=" \n ")
    closed = pc.binary_join_element_wise(marked, "\n", " ")
    found = pc.split_pattern_regex(closed, pattern="[ \t]+").flatten().dictionary_encode()
    words = found.dictionary
    real = pc.and_(pc.not_equal(words, ""), pc.not_equal(words, "\n")).to_numpy(zero_copy_only=False)
    codes = np.where(real, np.cumsum(real), END)[found.indices.to_numpy()]
    blank = pc.index(words, "").as_py()
    return codes[found.indices.to_numpy() != blank] if blank >= 0 else codes, words.filter(pa.array(real))


def batches_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    for batch in batches:
        langs = pc.fill_null(batch.column("lang"), UNKNOWN_LANG)
        for lang in langs.unique().to_pylist():
            codes, words = word_codes(batch.column("text").filter(pc.equal(langs, lang)))
            if len(words):
                yield lang, codes, words


def suffixes(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes, cut at ``longest`` words and at piece ends, one a row, and how often each occurs."""
    padded = np.concatenate([codes, np.full(longest, END, codes.dtype)])
    columns = [codes]
    for step in range(1, longest):
        columns.append(np.where(columns[-1] == END, END, padded[step : step + len(codes)]))
    keys, size = np.zeros(len(codes), np.int64), int(codes.max(initial=0)) + 1
    for column in columns:
        if keys.max(initial=0) > (1 << 62) // size:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * size + column
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    rows = np.stack([column[first] for column in columns], axis=1).astype(np.int32)
    return rows[rows[:, 0] != END], counts[rows[:, 0] != END]


def prefix_hashes(rows: np.ndarray, lang: str, words: pa.Array) -> np.ndarray:
    """A hash of the language and the first one, two, ... words of every row, one column a length."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.array([0, *(xxhash.xxh3_64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist())], np.uint64)
    out, so_far = np.zeros(rows.shape, np.uint64), np.zeros(len(rows), np.uint64)
    for step in range(rows.shape[1]):
        so_far = (so_far ^ (so_far >> np.uint64(31))) * MIX + hashes[rows[:, step]]
        out[:, step] = so_far
    return out.view(np.int64)


def prefix_lengths(hashes: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """How many words the prefix has that each row's subtree belongs to: one more than its crowded prefixes."""
    inside = np.logical_and.accumulate(np.isin(hashes[:, :-1], crowded), axis=1)
    return 1 + inside.sum(axis=1)


def count_prefixes(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """Phrases of ``length`` words behind a crowded shorter prefix (any, for one word): ``lang, phrase, hash, f``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in batches_by_lang(batches):
            rows, counts = suffixes(codes, length)
            hashes = prefix_hashes(rows, lang, words)
            keep = (rows[:, -1] != END) & (prefix_lengths(hashes, crowded) == length)
            rows = rows[keep]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(rows), pa.string()), "phrase": phrases(rows, words), "hash": hashes[keep, -1], "f": counts[keep]}
            )

    found = docs.mapInArrow(run, "lang string, phrase string, hash long, f long")
    return found.groupBy("lang", "phrase", "hash").agg(F.sum("f").alias("f"))


def phrases(rows: np.ndarray, words: pa.Array) -> pa.Array:
    """The words of every row, joined by spaces."""
    columns = [words.take(pa.array(column - 1)) for column in rows.T]
    return pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0]


def leaf_totals(rows: np.ndarray, counts: np.ndarray, lengths: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every node that its subtree holds whole and that occurs ``least`` times: its words and total, depth by depth."""
    order = np.lexsort(rows.T[::-1])
    rows, counts, lengths = rows[order], counts[order], lengths[order]
    starts = np.zeros(len(rows), bool)
    starts[:1] = True
    for depth in range(1, rows.shape[1] + 1):
        starts[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
        nodes = np.flatnonzero(starts)
        totals = np.add.reduceat(counts, nodes)
        keep = (totals >= least) & (rows[nodes, depth - 1] != END) & (lengths[nodes] <= depth) & (depth > 1)
        yield rows[nodes[keep], :depth], totals[keep]


def frequent_phrases(docs: DataFrame, longest: int, least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times, and all words per language.

    ``docs`` has the columns ``lang`` and ``text``. Returns ``lang, phrase,
    size, f`` and ``lang, n``.
    """
    spark = docs.sparkSession
    whole, crowded = [], np.zeros(0, np.int64)
    for length in range(1, longest):
        counted = materialize(count_prefixes(docs, length, crowded), f"prefixes-{length}")
        if length == 1:
            totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
            groups = 1 + 2 * (counted.agg(F.sum("f")).first()[0] or 0) // group_suffixes
            whole.append(counted.where(F.col("f") >= least).select("lang", "phrase", F.lit(1).alias("size"), "f"))
        # Fewer prefixes than words / group_suffixes can be crowded, whatever the corpus.
        heavy = counted.groupBy("hash").agg(F.sum("f").alias("f")).where(F.col("f") > group_suffixes)
        heavy = heavy.select("hash").toPandas()["hash"].to_numpy(np.int64)
        if not len(heavy):
            break
        crowded = np.sort(np.concatenate([crowded, heavy]))
        if length > 1:
            within = counted.join(F.broadcast(spark.createDataFrame([(int(h),) for h in heavy], "hash long")), "hash", "left_semi")
            whole.append(within.where(F.col("f") >= least).select("lang", "phrase", F.lit(length).alias("size"), "f"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in batches_by_lang(batches):
            rows, counts = suffixes(codes, longest)
            hashes = prefix_hashes(rows, lang, words)
            lengths = prefix_lengths(hashes, crowded)
            at = np.arange(len(rows)), lengths - 1
            group = hashes[at].view(np.uint64) % np.uint64(groups)
            group[rows[at] == END] = groups  # shorter than its prefix: counted with the prefixes
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(groups + 1, dtype=np.uint64))
            for number in np.flatnonzero(np.diff(edges)).tolist():
                part = order[edges[number] : edges[number + 1]]
                used, local = np.unique(rows[part], return_inverse=True)
                used, shift = used[used != END], int(used[0] != END)
                yield pa.RecordBatch.from_pydict({
                    "part": [number],
                    "lang": [lang],
                    "words": [packed("\n".join(words.take(pa.array(used - 1)).to_pylist()).encode())],
                    "rows": [packed((local.reshape(len(part), longest) + shift).astype(np.int32).tobytes("F"))],
                    "counts": [packed(counts[part].astype(np.int64).tobytes())],
                    "lengths": [packed(lengths[part].astype(np.int8).tobytes())],
                })

    def build(table: pa.Table) -> pa.Table:
        found = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "size": pa.array([], pa.int32()), "f": pa.array([], pa.int64())})]
        for lang in table.column("lang").unique().to_pylist():
            blocks = table.filter(pc.equal(table.column("lang"), lang)).to_pylist()
            listed = [pa.array(unpacked(b["words"]).decode().split("\n"), pa.string()) for b in blocks]
            joined = pa.concat_arrays(listed).dictionary_encode()
            places, start, rows = joined.indices.to_numpy() + 1, 0, []
            for block, words in zip(blocks, listed):
                local = np.frombuffer(unpacked(block["rows"]), np.int32).reshape(longest, -1).T
                rows.append(np.concatenate([[END], places[start : start + len(words)]]).astype(np.int32)[local])
                start += len(words)
            column = lambda name, kind: np.concatenate([np.frombuffer(unpacked(b[name]), kind) for b in blocks])
            for nodes, totals in leaf_totals(np.concatenate(rows), column("counts", np.int64), column("lengths", np.int8), least):
                if len(nodes):
                    size = pa.array(np.full(len(nodes), nodes.shape[1], np.int32))
                    names = pa.array([lang] * len(nodes), pa.string())
                    found.append(pa.table({"lang": names, "phrase": phrases(nodes, joined.dictionary), "size": size, "f": pa.array(totals)}))
        return pa.concat_tables(found)

    blocks = docs.mapInArrow(deal, "part long, lang string, words binary, rows binary, counts binary, lengths binary")
    nodes = blocks.groupBy("part").applyInArrow(build, "lang string, phrase string, size int, f long")
    for more in whole:
        nodes = nodes.unionByName(more)
    return materialize(nodes, "frequent-phrases"), totals


def packed(data: bytes) -> bytes:
    """The data's length and the data, compressed."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(block: bytes) -> bytes:
    return pa.decompress(block[8:], int.from_bytes(block[:8], "little"), "zstd", asbytes=True) if block[:8].strip(b"\0") else b""


def collocations(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    inside_percent: int = 80,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``top`` phrases of every language by how well their words hold together.

    Texts count in pieces that end at punctuation or a line break, A-Z in
    lower case. A phrase of two to ``longest`` words that occurs ``least``
    times (``a``, overlaps included) is a candidate. Cutting it in two gives
    ``floor(2000000 * a / (l + r))`` with the counts of both parts; the lowest
    value of all cuts is its ``score``, ties to the earliest cut. A candidate
    goes if a longer one contains it and has ``inside_percent`` of its count.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of
    the language. Null languages count as 'und', null texts as empty.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = frequent_phrases(texts, longest, least, group_suffixes)
    words = F.split("phrase", " ")
    slices = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    candidates = counts.where("size > 1")

    cuts = candidates.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", slices(F.lit(1), F.col("k")).alias("first"), slices(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(cast(a as decimal(30, 0)) * 2000000) div (l + r)").alias("score")
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))

    parts = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> struct(i, s))))")
    inner = candidates.where("size > 2").select("lang", "phrase", "f", F.explode(parts).alias("part"))
    inner = inner.select("lang", slices(F.col("part.i"), F.col("part.s")).alias("phrase"), "f")
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = F.col("longer").cast("decimal(30, 0)") * 100 >= F.col("a").cast("decimal(30, 0)") * inside_percent
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
