"""Phrase collocations: word sequences that occur together more often than their
parts would suggest.

Counting the text of every phrase would shuffle many times the corpus, though most
phrases occur once. So phrases are first counted by fingerprint. Prefix sums of a
polynomial over the bytes (Rabin-Karp) give the fingerprint of any span from two of
its entries, for all phrases of a batch at once. A phrase is only counted if both
phrases that are one word shorter may be frequent, as it can't be more frequent
than these.

Frequent fingerprints are kept in a bitmap of fixed size, with two bits for each. A
last pass looks up the phrases whose bits are set. Each batch keeps a pointer to one
occurrence of each fingerprint, compares the others with it byte by byte, and hands on
the text that pointers show with its count. So no two phrases are ever counted as one:
shared fingerprints or bits only let some rare phrases through, which their exact
counts then drop.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.packing import pack, strings
from lakeworks.llm.words import Words, mix, pieces, split
from lakeworks.session import checkpoint_root

LONGEST, LEAST, TOP = 3, 10, 2000
#: Share of a phrase's occurrences, in percent, that a longer one must hold to replace it.
COVERED = 50
UNKNOWN = "und"

#: Bytes between the pieces of a text that phrases don't cross, and all that are not part of words.
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))

#: Bits of the bitmap (8 MB). More frequent phrases than that only make it let rare ones through.
BITS = 1 << 26
#: The part of a fingerprint that is shuffled. Shorter ones take less room, and shared ones do no harm.
_MARK = np.uint64((1 << 40) - 1)
#: A fingerprint's bits are named by its last digits and by those this far before them. With one bit
#: each, the rare phrases let through would grow with the square of the corpus.
SECOND = 14
#: Words that one step hashes, and fingerprints that a task gathers before it counts them.
CHUNK, GATHERED = 1 << 19, 1 << 22
#: Parts in which a language's phrases are ranked before the best of each are ranked together.
RANK_PARTS = 32

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, x, np.uint64))) for x in (_BASE, _INVERSE))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """Of every run of ``n`` words in packed ``data``; ``salt`` of its first word sets languages apart."""
    up, down = _powers(1 << int(len(data)).bit_length())
    prefix = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[:len(data)]))
    a, b = starts[:len(starts) - n + 1], ends[n - 1:]
    return mix((prefix[b] - prefix[a]) * down[a] ^ salt[:len(a)])


class Chunk:
    """Some words of a batch, packed, with the language of each."""

    def __init__(self, data: np.ndarray, words: Words, own: slice, piece: np.ndarray, lang: np.ndarray, salts: np.ndarray) -> None:
        self.data, self.starts, self.ends = pack(data, words.starts[own], words.ends[own])
        self.piece, self.lang = piece[own], lang[own]
        self.salt = salts[self.lang]

    def marks(self, n: int) -> np.ndarray:
        return fingerprints(self.data, self.starts, self.ends, self.salt, n)

    def whole(self, n: int, first: int) -> np.ndarray:
        """Whether the runs of ``n`` words from the ``first`` starts lie in one piece."""
        many = max(0, min(first, len(self.starts) - n + 1))
        return self.piece[:many] == self.piece[n - 1:n - 1 + many]


def _chunks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[Chunk, int, pa.Array]]:
    """(chunk, number of words that start phrases here, languages)."""
    langs = pc.dictionary_encode(batch.column("lang"))
    words = split(batch.column("text"), _WORD, hashed=False)
    data = np.frombuffer(words.data, np.uint8)
    breaks = np.cumsum(_BREAK[data], dtype=np.int32)
    piece = breaks[words.starts]
    lang = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
    salts = np.array([xxhash.xxh64_intdigest(name.encode()) for name in langs.dictionary.to_pylist()], np.uint64)
    for a in range(0, len(words.starts), CHUNK):
        own = slice(a, a + CHUNK + width - 1)
        yield Chunk(data, words, own, piece, lang, salts), min(CHUNK, len(words.starts) - a), langs.dictionary


def _set(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = marks & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _known(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether both bits of each fingerprint are set."""
    known = _set(bits, marks)
    known[known] = _set(bits, (marks[known] & _MARK) >> np.uint64(SECOND))
    return known


def release_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps now. Spark does so once the
    driver has collected its garbage, which can take until the disks are full."""
    gc.collect()
    spark._jvm.System.gc()


def _frequent(docs: DataFrame, n: int, least: int, bits: np.ndarray) -> np.ndarray:
    """The bits of phrases of ``n`` words whose fingerprints occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def count() -> pa.RecordBatch:
            marks, many = np.unique(np.concatenate(gathered) & _MARK, return_counts=True)
            return pa.record_batch([pa.array(marks.view(np.int64)), pa.array(many)], ["mark", "n"])

        for batch in pieces(batches):
            for chunk, first, _ in _chunks(batch, n):
                good = chunk.whole(n, first)
                if n > 1:
                    parts = _known(bits, chunk.marks(n - 1))
                    good = good & parts[:len(good)] & parts[1:len(good) + 1]
                gathered.append(chunk.marks(n)[:len(good)][good])
                size += len(gathered[-1])
                if size > GATHERED:
                    yield count()
                    gathered, size = [], 0
        if size:
            yield count()

    # already counted in each task, so the shuffle comes first and keeps the order, which compresses better
    counted = docs.mapInArrow(run, "mark long, n long").repartition("mark")
    found = counted.groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = found.select(F.explode(F.array("mark", F.shiftright("mark", SECOND))).alias("mark"))
    at = F.col("mark").bitwiseAND(BITS - 1)
    set_bits = found.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toArrow()
    del counted, found
    release_shuffles(docs.sparkSession)
    out = bits.copy()
    out[set_bits.column("at").to_numpy()] |= set_bits.column("bits").to_numpy().view(np.uint64)
    return out


def _same(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether data[a:a + length] equals data[b:b + length], for each pair of spans."""
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    out, todo, at = np.ones(len(a), bool), np.flatnonzero(a != b), 0
    while len(todo):
        x, y = (eight[s[todo] + at].view("<u8").ravel() for s in (a, b))
        rest = np.minimum(length[todo] - at, 8).astype(np.uint64)
        equal = (x ^ y) << (np.uint64(64) - rest * np.uint64(8)) == 0
        out[todo[~equal]] = False
        at += 8
        todo = todo[equal & (length[todo] > at)]
    return out


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, words, phrase, n): exact counts of all phrases of up to ``longest``
    words that occur at least ``least`` times in a language, and for each language
    a row with 0 words that counts all its words. Parameters and defined cases as
    for ``collocations``."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    bits = np.zeros(BITS >> 6, np.uint64)
    for n in range(1, longest + 1):
        bits = _frequent(docs, n, least, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for chunk, first, langs in _chunks(batch, longest):
                total = np.bincount(chunk.lang[:first], minlength=len(langs))
                yield rows(langs, np.arange(len(langs)), pa.nulls(len(langs), pa.large_string()), total)
                for n in range(1, longest + 1):
                    at = np.flatnonzero(chunk.whole(n, first))
                    marks = chunk.marks(n)[at]
                    known = _known(bits, marks)
                    marks, at = marks[known], at[known]
                    _, pointer, which = np.unique(marks, return_index=True, return_inverse=True)
                    a, b = chunk.starts[at], chunk.ends[at + n - 1]
                    shown = at[pointer][which]
                    length = b - a
                    same = (chunk.lang[shown] == chunk.lang[at]) & (chunk.ends[shown + n - 1] - chunk.starts[shown] == length)
                    same[same] = _same(chunk.data, a[same], chunk.starts[shown[same]], length[same])
                    for own, many in ((pointer, np.bincount(which[same], minlength=len(pointer))), (np.flatnonzero(~same), None)):
                        many = np.ones(len(own), np.int64) if many is None else many
                        order = np.lexsort((length[own], chunk.lang[at[own]]))  # rows that are alike compress better side by side
                        own, many = own[order], many[order]
                        yield rows(langs, chunk.lang[at[own]], strings(chunk.data, a[own], b[own]), many)

    def rows(langs: pa.Array, lang: np.ndarray, phrase: pa.Array, many: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([langs.take(pa.array(lang)).cast(pa.string()), phrase.cast(pa.string()), pa.array(many.astype(np.int64))], ["lang", "phrase", "n"])

    found = docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.expr("coalesce(length(phrase) - length(replace(phrase, ' ')) + 1, 0)")
    return found.select("lang", words.alias("words"), "phrase", "n").where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language in ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts), n (words of the language) and score: a million times a * a / (l * r),
    for the cut into two parts that scores lowest. Phrases that occur mostly
    within a longer one are left out.

    Letters A-Z are lower-cased, punctuation and line ends stop a phrase. A missing
    language is ``und``; null and empty texts have no words; repeated rows count each.
    Equal scores go by occurrences, then by text. An empty table gives no rows.
    Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    counts = phrase_counts(docs, longest, least).checkpoint()
    release_shuffles(docs.sparkSession)
    phrases = counts.where("words > 0").select("lang", "phrase", "n")
    able = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = able.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    for name, count in (("l", "cut"), ("r", "cut - words")):
        cuts = cuts.withColumn("part", F.expr(f"substring_index(phrase, ' ', {count})"))
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name)), ["lang", "part"]).drop("part")
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.expr("(a16 * a16 * 1000000) div (l16 * r16)")
    cuts = cuts.withColumns({f"{c}16": e for c, e in exact.items()}).withColumn("score", score)
    # by the columns that the next join needs, so its rows are in place
    scored = cuts.groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    parts = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    longer = able.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("within") * 100 < F.col("a") * COVERED, F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "low.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", "n")
    return kept.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
