"""Importance resampling: documents that read like a target collection are
likelier to be drawn.

Both collections are described by how often their runs of one to three words
fall into each hash bucket. A bucket's gain is the scaled log of how much more
frequent it is in the target; a document weighs the sum of its features' gains.
Adding Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the exponential of the weights.

The hash is the CRC-32 of a feature's bytes. A CRC is linear: every byte adds a
term that depends only on its value and on its distance from the end, and the
length adds a constant. So the terms are looked up in a table for all bytes of a
batch at once and joined by XOR over each feature's span. Spans longer than the
table are cut into blocks from their end, and every block's value is moved on by
the number of bytes that follow it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.packing import pack
from lakeworks.llm.words import LETTERS_DIGITS, Words, pieces, split
from lakeworks.session import checkpoint_root

WIDTH = 3
BUCKETS = 10_000
#: Fewest words of a document that can be drawn, and the drawn share in percent.
LEAST_WORDS, PERCENT = 20, 5
#: Features that one step hashes.
CHUNK = 1 << 18

BLOCK = 256
_ONE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _follow(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The values after the zero bytes that the table stands for."""
    return table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """PLACE: what a byte adds if the end is 1 to BLOCK bytes from its start (0:
    outside of spans, nothing). ZEROS: how 1, 2, 4... zero bytes change a value."""
    place = np.zeros((BLOCK + 1, 256), np.uint32)
    place[1] = _ONE
    for i in range(2, BLOCK + 1):
        place[i] = place[i - 1] >> 8 ^ _ONE[place[i - 1] & 255]
    lanes = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    zeros = [lanes >> 8 ^ _ONE[lanes & 255]]
    for _ in range(39):
        zeros.append(_follow(zeros[-1], zeros[-1]))
    return place.ravel(), np.array(zeros)


PLACE, ZEROS = _tables()


def _advance(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each value after its number of zero bytes."""
    values = values.copy()
    for i in range(int(count.max(initial=0)).bit_length()):
        some = (count >> i & 1).astype(bool)
        values[some] = _follow(values[some], ZEROS[i])
    return values


_LENGTH = ~_advance(np.full(BLOCK + 1, 0xFFFFFFFF, np.uint32), np.arange(BLOCK + 1))


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of data[starts[i]:ends[i]], for filled spans in order that don't overlap."""
    first, length = int(starts[0]), ends - starts
    left = np.repeat(ends, np.diff(np.append(starts, ends[-1]))) - np.arange(first, ends[-1])
    np.maximum(left, 0, out=left)
    if length.max() <= BLOCK:
        terms = PLACE[left << 8 | data[first:ends[-1]]]
        return np.bitwise_xor.reduceat(terms, starts - first) ^ _LENGTH[length]
    terms = PLACE[np.where(left > 0, (left - 1) % BLOCK + 1, 0) << 8 | data[first:ends[-1]]]
    cuts = np.union1d(starts - first, np.flatnonzero((left > 0) & (left % BLOCK == 0)))
    blocks = _advance(np.bitwise_xor.reduceat(terms, cuts), np.maximum(left[cuts] - 1, 0) // BLOCK * BLOCK)
    return np.bitwise_xor.reduceat(blocks, np.searchsorted(cuts, starts - first)) ^ ~_advance(np.full(len(starts), 0xFFFFFFFF, np.uint32), length)


def features(words: Words, width: int = WIDTH, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, bucket) of every run of up to ``width`` words within a text."""
    data, n = np.frombuffer(words.data, np.uint8), len(words.starts)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for a in range(0, n, CHUNK):
        last = min(n, a + CHUNK + width - 1)
        packed, starts, ends = pack(data, words.starts[a:last], words.ends[a:last])
        for k in range(1, width + 1):
            many = min(CHUNK, last - a - k + 1)
            if many <= 0:
                break
            crc = np.empty(many, np.uint32)
            for j in range(min(k, many)):  # every k-th run: these don't overlap
                crc[j::k] = span_crcs(packed, starts[j:many:k], ends[j + k - 1:many + k - 1:k])
            whole = np.flatnonzero(text[a:a + many] == text[a + k - 1:a + k - 1 + many])
            yield a + whole, crc[whole] % buckets


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches, size=1 << 20):
            for _, bucket in features(split(batch.column("text"), LETTERS_DIGITS, hashed=False)):
                total += np.bincount(bucket, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its smoothed share in the target
    over that in the documents, rounded down."""
    s, t = _bucket_counts(docs).astype(float), _bucket_counts(target).astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=1 << 20):
            words = split(batch.column("text"), LETTERS_DIGITS, hashed=False)
            number, weight = np.zeros(len(words.starts) + 1, np.int64), np.zeros(len(words.starts) + 1, np.int64)
            for at, bucket in features(words):  # no word starts two runs of one length
                number[at + 1] += 1
                weight[at + 1] += gains[bucket]
            number, weight = np.cumsum(number)[words.first], np.cumsum(weight)[words.first]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (np.diff(words.first), np.diff(number), np.diff(weight)))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    kept = docs.select("doc_id", F.col("text").cast("string"))
    numbers = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]
    return kept.mapInArrow(run, T.StructType([kept.schema["doc_id"], *numbers]))


def _noise(seed: int) -> F.Column:
    """Gumbel noise in thousandths, from a hash of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) that have at least
    ``least_words`` words, led by their likeness to the target (text).

    Returns for every document doc_id, n_words, n_features, weight, score and
    rank: 1, 2, 3... for drawn ones in the order of their scores, null for the
    others. Null and empty texts have no features and weigh 0; a missing doc_id
    counts as an empty one. Equal scores go by doc_id; equal rows each have a rank
    of their own. Without any documents there are no rows, and with an empty target
    common features weigh least. Other columns are ignored.

    Ranks need no task that sees all rows: the sorted parts are numbered each for
    itself, and the sizes of the parts before are added."""
    checkpoint_root(docs.sparkSession)
    scored = weigh(docs, bucket_gains(docs, target)).withColumn("score", F.col("weight") + _noise(seed)).checkpoint()
    able = F.col("n_words") >= least_words
    in_order = scored.orderBy(able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    placed = in_order.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(able).alias("able")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("able").over(Window.partitionBy()).alias("able"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = rank <= F.floor(F.col("able") * percent / 100)
    ranked = placed.join(F.broadcast(parts), "part")  # one row for each part
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all documents that is drawn for its likeness to the
    benchmark texts, and the scores of all."""
    found = resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
