"""Language identification by prediction by partial matching (PPM).

For each language, byte contexts of up to three bytes form a tree with counts
of the bytes that followed. A text's code length in a language is the sum over
its bytes of -log2 of the probability the tree gives: the longest known context
predicts the byte if it has seen it there, or else pays for an escape and asks
the next shorter one, down to 8 bits for a byte never seen. With n symbols and
q different ones after a context, a byte seen c times has c / (n + q) and the
escape q / (n + q). Counts are frozen after training, so lengths are exact and
do not depend on the order of texts. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.words import _LOWER, pieces

#: Context bytes and the predicted byte.
LONGEST = 4
#: Texts of each language that the trees learn from at most, about.
SAMPLE = 1000
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The last LONGEST bytes at every place of all texts, as one number, and
    where each text begins in it (it ends three places before the next one).
    Zero bytes stand before a text."""
    gap = b"\0" * (LONGEST - 1)
    parts = [(x or b"").translate(_LOWER) for x in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(gap + gap.join(parts) + gap, np.uint8).astype(np.uint32)
    grams = np.zeros(len(data) - LONGEST + 1, np.uint32)
    for i in range(LONGEST):
        grams = (grams << np.uint32(8)) | data[i:i + len(grams)]
    lengths = np.array([len(p) for p in parts], np.int64)
    return grams, np.append(0, np.cumsum(lengths + len(gap)))


@dataclass
class Trees:
    """By length: known grams in order with the code length of their last byte
    in each language, and known contexts in order with the cost of an escape."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    def lengths(self, grams: np.ndarray, size: int = LONGEST) -> np.ndarray:
        """Code length of the last byte of every gram, for each language."""
        if not size:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        known = self.grams[size]
        at = np.searchsorted(known, grams).clip(max=len(known) - 1)
        out = self.bits[size][at]
        new = np.flatnonzero(known[at] != grams)
        if len(new):
            out[new] = self.escapes(grams[new] >> np.uint32(8), size - 1) + self.lengths(grams[new] & _ones(size - 1), size - 1)
        return out

    def escapes(self, contexts: np.ndarray, size: int) -> np.ndarray:
        known = self.contexts[size]
        at = np.searchsorted(known, contexts).clip(max=len(known) - 1)
        return np.where((known[at] == contexts)[:, None], self.escape[size][at], 0)


def _ones(size: int) -> np.uint32:
    return np.uint32((1 << 8 * size) - 1)


def fit(rows: DataFrame) -> Trees:
    """Learn from (text, lang), a bounded sample; rows with a null are skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=16 << 20):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                texts = batch.column("text").filter(pa.array(langs == lang))
                grams, first = _grams(texts)
                keep = np.ones(len(grams) + 1, bool)
                for i in range(1, LONGEST):
                    keep[first[1:] - i] = False  # zero bytes after a text
                found, count = np.unique(grams[keep[:-1]], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(count)], ["lang", "gram", "uses"])

    rows = rows.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    table = (rows.mapInArrow(run, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
             .orderBy("lang", "gram").toPandas())
    languages = sorted(table["lang"].unique())
    trees = Trees(languages, [np.zeros(0, np.uint32)], [np.zeros((0, len(languages)), np.float32)], [], [])
    full, of, uses = table["gram"].to_numpy(np.int64).astype(np.uint32), np.searchsorted(languages, table["lang"]), table["uses"].to_numpy(np.int64)
    for size in range(1, LONGEST + 1):
        grams, at = np.unique(full & _ones(size), return_inverse=True)
        count = np.zeros((len(grams), len(languages)))
        np.add.at(count, (at, of), uses)
        contexts, before = np.unique(grams >> np.uint32(8), return_inverse=True)
        total, different = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, before, count)
        np.add.at(different, before, count > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            trees.escape.append(np.where(total > 0, np.log2((total + different) / different), 0).astype(np.float32))
            seen = np.log2((total + different)[before] / count)
        trees.contexts.append(contexts)
        shorter = trees.lengths(grams & _ones(size - 1), size - 1) + trees.escapes(grams >> np.uint32(8), size - 1) if len(grams) else seen
        trees.grams.append(grams)
        trees.bits.append(np.where(count > 0, seen, shorter).astype(np.float32))
    return trees


def has_letters():
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, lang_pred, score, bits, excess) for every document (doc_id, text).

    score is the probability of the language if all learned ones are equally
    likely beforehand, bits the code length of a byte in it, and excess how many
    bits the whole text takes beyond 8 a byte (negative if fewer). A text that is
    null or has no letter is ``und`` with score 0, as are all if no language
    has been learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*trees.languages, UNKNOWN], object)
        for batch in pieces(batches, size=1 << 20):
            n = batch.num_rows
            total = np.zeros((n, len(trees.languages) + 1))
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            if trees.languages:
                grams, first = _grams(batch.column("text"))
                sums = np.zeros((len(grams) + 1, len(trees.languages)))
                for i in range(0, len(grams), 1 << 20):  # a very long text comes in parts
                    sums[i + 1:i + 1 + (1 << 20)] = sums[i] + np.cumsum(trees.lengths(grams[i:i + (1 << 20)]), axis=0, dtype=np.float64)
                total[:, :-1] = sums[first[:-1] + size] - sums[first[:-1]]
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(trees.languages)
            best = np.where(known, total[:, :-1].argmin(1) if trees.languages else 0, len(names) - 1)
            least = total[np.arange(n), best]
            chance = 1 / np.exp2(np.maximum(least[:, None] - total[:, :-1], -1000)).sum(1).clip(min=1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.where(known, chance, 0.0)),
                                   pa.array(np.where(known, least / np.maximum(size, 1), 0.0)), pa.array(np.where(known, least - 8.0 * size, 0.0))],
                                  ["doc_id", "lang_pred", "score", "bits", "excess"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letters().alias("letters")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, bits double, excess double")


def held_out():
    """Documents that the trees never learn from: a fifth, by crc32."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample(docs: DataFrame, most: int = SAMPLE) -> DataFrame:
    """About ``most`` documents of each language, drawn by a hash of doc_id."""
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return known.select("text", "lang")
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, most / n))]), F.col("lang"))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")


def train(spark: SparkSession, data_dir: str) -> Trees:
    return fit(sample(spark.read.parquet(f"{data_dir}/documents.parquet")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by its text alone."""
    found = predict(spark.read.parquet(f"{data_dir}/documents.parquet"), train(spark, data_dir))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "bits")
