"""Scoring texts with a Katz backoff model of the corpus.

P(w | h) is the discounted count of hw over the count of h if hw was seen, and
otherwise a(h) P(w | h'), where h' drops the first word of h and a(h) makes the
sum over all words exactly one. Counts up to five are discounted by Good-Turing
estimates from smoothed counts of counts. All words that were never seen share
one unknown word.

Counting and looking up take one shuffle. Texts are packed into blocks. A block
asks for each of its n-grams once and says how often its training texts use it;
the n-grams are dealt over parts by their hash, each part adds up the counts
and answers every block. So a frequent n-gram is one row for each block,
however often it occurs. To weigh backoffs, every n-gram is owned by one of the
blocks that use it, and the owners' sums for each context go the same way. The
tables of blocks, counts and weights are written to the shared folder, the
latter two partitioned by n-gram length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.words import mix, pieces, split
from lakeworks.session import scratch_dir

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Counts above this one are taken as they are.
RELIABLE = 5
BLOCK_BYTES = 12 << 20
#: About so many n-grams are added up by one part.
PART = 2 << 20

_ASKED = "block long, size int, part long, keys binary, first binary, second binary"
_TOLD = "block long, size int, part long, first binary, second binary, stats map<long,long>"


def pack(values: np.ndarray) -> bytes:
    """Values with their bytes sorted by place and compressed."""
    wide = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(wide.view(np.uint8).reshape(len(wide), wide.itemsize).T)
    return len(wide).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(wide) else b"")


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, text, train) as blocks of word hashes."""
    made, ids, train, sizes, hashes, held = 0, [], [], [], [], 0

    def block() -> pa.RecordBatch:
        known, at = np.unique(np.concatenate(hashes), return_inverse=True)
        name = (TaskContext.get().partitionId() << 24) + made
        return pa.record_batch([pa.array([name]), pa.array([ids], pa.list_(pa.int64())), pa.array([train], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int64())),
                                pa.array([sum(sizes) + len(sizes)]), pa.array([_pack_sorted(known)]), pa.array([pack(at.astype(np.uint32))])], ["block", "ids", "train", "sizes", "tokens", "known", "words"])

    for batch in pieces(batches):
        words = split(batch.column("text"))
        ids += batch.column("doc_id").to_pylist()
        train += batch.column("train").to_pylist()
        sizes += np.diff(words.first).tolist()
        hashes.append(words.hashes)
        held += len(words.data)
        if held >= BLOCK_BYTES:
            yield block()
            made, ids, train, sizes, hashes, held = made + 1, [], [], [], [], 0
    if ids:
        yield block()


class Block:
    """A block's texts as one stream of tokens, each text from START to END,
    and the distinct n-grams of each length."""

    def __init__(self, row: dict, order: int) -> None:
        self.name, self.ids, self.train = row["block"], row["ids"], np.array(row["train"], bool)
        sizes = np.array(row["sizes"], np.int64)
        self.begin = np.append(0, np.cumsum(sizes + 2))
        stream = np.zeros(self.begin[-1], np.uint64)
        self.place = np.arange(len(stream)) - np.repeat(self.begin[:-1], sizes + 2)
        inner = self.place > 0
        inner[self.begin[1:] - 1] = False
        stream[inner] = _unpack_sorted(row["known"])[unpack(row["words"], np.uint32)]
        stream[self.begin[:-1]], stream[self.begin[1:] - 1] = START, END
        self.learn = np.repeat(self.train, sizes + 2)
        self.grams: list[np.ndarray] = []  # by length less one: distinct n-grams in order
        self.at: list[np.ndarray] = []  # and the number of the one that ends at each place
        self.ends: list[np.ndarray] = []  # places where an n-gram of this length ends
        key = mix(stream)
        for size in range(1, order + 1):
            if size > 1:
                key = mix(np.append(np.uint64(0), key[:-1]) * np.uint64(0x9E3779B97F4A7C15) + stream)
            ends = np.flatnonzero(self.place >= size - 1)
            grams, at = np.unique(key[ends], return_inverse=True)
            whole = np.zeros(len(stream), np.int32)
            whole[ends] = at
            self.grams.append(grams)
            self.at.append(whole)
            self.ends.append(ends)

    def ask(self, size: int, grams_of: int, parts: int, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Values for all n-grams of a length, a row for each part."""
        keys = self.grams[grams_of - 1]
        shift = np.uint64(64 - (parts.bit_length() - 1))
        part = (keys >> shift).astype(np.int64) if parts > 1 else np.zeros(len(keys), np.int64)
        names, begin = np.unique(part, return_index=True)
        cuts = list(zip(begin, np.append(begin[1:], len(keys)), strict=True))
        n = len(names)
        return pa.record_batch([pa.array([self.name] * n, pa.int64()), pa.array([size] * n, pa.int32()), pa.array(names), pa.array([_pack_sorted(keys[a:b]) for a, b in cuts], pa.binary()),
                                pa.array([pack(first[a:b]) for a, b in cuts], pa.binary()), pa.array([pack(second[a:b]) for a, b in cuts], pa.binary())],
                               ["block", "size", "part", "keys", "first", "second"])


_EMPTY = np.zeros(0, np.uint64)
_START_KEY = mix(np.array([START]))[0]


def _add_counts(group: pa.Table) -> pa.Table:
    """Answers a part's questions: how often all blocks use each n-gram, and
    whether the asking block owns it. Adds how many n-grams occur how often."""
    rows = group.sort_by("block").to_pylist()
    keys = [_unpack_sorted(r["keys"]) for r in rows]
    uses = np.concatenate([unpack(r["first"], np.uint32) for r in rows]).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, at, uses)
    owner = np.zeros(len(uses), np.int64)
    used = np.flatnonzero(uses)
    owner[used[np.unique(at[used], return_index=True)[1]]] = 1
    told = np.split((total[at] * 2 + owner).astype(np.uint64), ends[:-1])
    counts, many = np.unique(total[(total > 0) & (known != _START_KEY)], return_counts=True)
    return _answers(rows, told, [_EMPTY] * len(rows), list(zip(counts.tolist(), many.tolist(), strict=True)))


def _add_weights(group: pa.Table) -> pa.Table:
    """Answers with the sums of both values over all blocks."""
    rows = group.sort_by("block").to_pylist()
    keys = [_unpack_sorted(r["keys"]) for r in rows]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([unpack(r[c], np.float64) for r in rows]), len(known))[at] for c in ("first", "second")]
    return _answers(rows, np.split(sums[0], ends), np.split(sums[1], ends), None)


def _answers(rows: list[dict], first: list[np.ndarray], second: list[np.ndarray], stats: list[tuple[int, int]] | None) -> pa.Table:
    column = lambda name, kind: pa.array([r[name] for r in rows], kind)
    return pa.table([column("block", pa.int64()), column("size", pa.int32()), column("part", pa.int64()), pa.array(map(pack, first), pa.binary()), pa.array(map(pack, second), pa.binary()),
                     pa.array([stats] + [None] * (len(rows) - 1), pa.map_(pa.int64(), pa.int64()))], ["block", "size", "part", "first", "second", "stats"])


class Discounts:
    """Good-Turing discounts of one n-gram length, from how many n-grams occur
    how often.

    The counts of counts are smoothed first (Simple Good-Turing): each is spread
    over the gap to its neighbours, and a power of the count is fitted to them.
    So texts with a few copies, which make some counts far too common, change
    the discounts little.
    """

    def __init__(self, stats: dict[int, int]) -> None:
        r = np.array(sorted(stats), np.float64)
        n = np.array([stats[int(x)] for x in r], np.float64)
        self.types, self.uses = int(n.sum()), sum(k * v for k, v in stats.items())
        counts = np.arange(RELIABLE + 1, dtype=np.float64)
        power = self._power(r, n) + 1
        above = (RELIABLE + 1) ** power
        self.keep = counts.copy()
        self.keep[1:] *= ((1 + 1 / counts[1:]) ** power - above) / (1 - above)
        few = r <= RELIABLE
        self.missing = float((n[few] * (r[few] - self.keep[r[few].astype(int)])).sum())

    @staticmethod
    def _power(r: np.ndarray, n: np.ndarray) -> float:
        """The fitted power; that of Zipf's law if there are no two counts. The
        discounts have a limit at -1 and no value there, so it stays below."""
        if len(r) < 2:
            return -2.0
        before = np.append(0, r[:-1])
        after = np.append(r[1:], 2 * r[-1] - before[-1])
        slope = np.polyfit(np.log(r), np.log(2 * n / (after - before)), 1)[0]
        return min(float(slope), -1.001)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= RELIABLE, self.keep[np.minimum(counts, RELIABLE)], counts)


class Model:
    """What a block has been told about its n-grams and contexts."""

    def __init__(self, block: Block, told: list[dict], discounts: list[Discounts]) -> None:
        self.block, self.discounts = block, discounts
        gather = lambda size, column, kind: np.concatenate([unpack(r[column], kind) for r in sorted(told, key=lambda r: r["part"]) if r["size"] == size] or [np.zeros(0, kind)])
        totals = [gather(size + 1, "first", np.uint64).astype(np.int64) for size in range(len(block.grams))]
        self.counts, self.owned = [t >> 1 for t in totals], [(t & 1) == 1 for t in totals]
        self.weights = {size: (gather(-size, "first", np.float64), gather(-size, "second", np.float64)) for size in range(2, len(block.grams) + 1)}

    def probability(self, size: int) -> np.ndarray:
        """P of the token at each place after up to size - 1 words."""
        block = self.block
        count = self.counts[size - 1][block.at[size - 1]]
        kept = self.discounts[size - 1](count)
        if size == 1:
            d = self.discounts[0]
            all_uses, missing = (d.uses, d.missing) if d.missing > 0 else (d.uses + 1, 1)
            return np.where(count > 0, kept, missing) / all_uses
        shorter = self.probability(size - 1)
        before = np.append(0, block.at[size - 2][:-1])
        missing, seen = self.weights[size]
        context = self.counts[size - 2].astype(np.float64)
        # without any discount in a context, one more use leaves room for unseen words
        full = missing <= 1e-9
        context, missing = context + full, np.where(full, 1, missing)
        with np.errstate(divide="ignore", invalid="ignore"):
            back = missing / context / np.maximum(1 - seen, 1e-12)
        longer = np.where(count > 0, kept / context[before], back[before] * shorter)
        return np.where((block.place >= size - 1) & (self.counts[size - 2][before] > 0), longer, shorter)

    def sums(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each context before n-grams of a length, over the n-grams that
        this block owns: what discounts took off, and P without the first word."""
        block, at = self.block, self.block.at[size - 1]
        grams, some = np.unique(at[block.ends[size - 1]], return_index=True)
        some = block.ends[size - 1][some][self.owned[size - 1][grams]]
        count = self.counts[size - 1][at[some]]
        context, n = block.at[size - 2][some - 1], len(block.grams[size - 2])
        off = count - self.discounts[size - 1](count)
        return np.bincount(context, off, n), np.bincount(context, self.probability(size - 1)[some], n)


def _with_told(order: int, use: Callable[[Block, list[dict]], Iterator[pa.RecordBatch]]):
    def run(blocks: pa.Table, told: pa.Table) -> pa.Table:
        told = told.to_pylist()
        return pa.Table.from_batches([x for row in blocks.to_pylist() for x in use(Block(row, order), told)])

    return run


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """Scores documents (doc_id, text, train) by a model of those with train.

    Returns doc_id, train, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (log10 of smoothed word frequencies)
    and score (log10 of the model's probability), with histories of
    ``order`` - 1 words. A null text is empty, a null train is false. Without
    training texts every score is 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "backoff")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.partitionBy(*["size"] * ("size" in frame.columns)).parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("train", F.lit(False)).alias("train"))
    blocks = written(docs.mapInArrow(_to_blocks, "block long, ids array<long>, train array<boolean>, sizes array<long>, tokens long, known binary, words binary"), "blocks")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    parts = 1 << max(0, (tokens // PART).bit_length())

    def counts_of(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row, order)
        for size in range(1, order + 1):
            ends, n = block.ends[size - 1], len(block.grams[size - 1])
            uses = np.bincount(block.at[size - 1][ends][block.learn[ends]], minlength=n).astype(np.uint32)
            yield block.ask(size, size, parts, uses, np.zeros(n, np.uint8))

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a block is freed before the next one is made
                yield from counts_of(batch.slice(i, 1).to_pylist()[0])

    told = written(blocks.mapInArrow(ask_counts, _ASKED).groupBy("size", "part").applyInArrow(_add_counts, _TOLD), "counts")
    stats: dict[int, dict[int, int]] = {size: {} for size in range(1, order + 1)}
    for size, count, many in told.select("size", F.explode("stats")).groupBy("size", "key").agg(F.sum("value")).collect():
        stats[size][count] = many
    discounts = [Discounts(stats[size]) for size in range(1, order + 1)]
    by_block = blocks.groupBy("block")
    for size in range(2, order + 1):
        def ask_weights(block: Block, answers: list[dict], size: int = size) -> Iterator[pa.RecordBatch]:
            yield block.ask(-size, size - 1, parts, *Model(block, answers, discounts).sums(size))

        asked = by_block.cogroup(told.drop("stats").groupBy("block")).applyInArrow(_with_told(order, ask_weights), _ASKED)
        told = told.unionByName(written(asked.groupBy("size", "part").applyInArrow(_add_weights, _TOLD), f"weights{size}"))

    def finish(block: Block, answers: list[dict]) -> Iterator[pa.RecordBatch]:
        model, first = Model(block, answers, discounts), block.begin[:-1]
        words, d, n = block.place > 0, discounts[0], len(block.ids)
        count = model.counts[0][block.at[0]]
        chance = model.probability(order) if d.uses else np.ones(len(words))
        base = np.log10((count + 0.5) / (d.uses + 0.5 * (d.types + 1)))
        add = lambda values: pa.array(np.add.reduceat(np.where(words, values, 0), first))
        yield pa.record_batch([pa.array(block.ids, pa.int64()), pa.array(block.train), add(words.astype(np.int64)), add((count > 0).astype(np.int64)), pa.array([d.uses] * n, pa.int64()), add(base), add(np.log10(chance))],
                              ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return by_block.cogroup(told.drop("stats").groupBy("block")).applyInArrow(
        _with_told(order, finish), "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a word pair model of four fifths of
    the corpus; the rest, by crc32 of doc_id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs.select("doc_id", "text", (~held_out).alias("train"))).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
