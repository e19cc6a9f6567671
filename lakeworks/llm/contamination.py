"""Finding passages of benchmark items in documents.

An item is cut into windows of ten words (a shorter item is one window), and a
window occurs in a document only if all its words do, in order. So one word of
each window is enough to find candidates, and the rarest costs least: words are
ordered by how often the documents have them, windows are filed under their
rarest word, and each place of that word in a document gives the one place
where the window could start. It must lie within the document; then all words
are compared.

Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.words import LETTERS_DIGITS, pieces, split

WINDOW = 10
#: Items are sent to the tasks in slices of about this many bytes of text;
#: documents pass through one stage for each slice.
SLICE_BYTES = 16 << 20


class Windows:
    """The distinct windows of some items, filed under their rarest words."""

    def __init__(self, ids: list[str | None], texts: pa.Array, width: int) -> None:
        words = split(texts, LETTERS_DIGITS)
        rows, owners = {}, []
        for i, name in enumerate(ids):
            own = words.hashes[words.of(i)]
            for start in range(max(1, len(own) - width + 1) if len(own) else 0):
                at = rows.setdefault(own[start:start + width].tobytes(), len(rows))
                if name is not None:
                    owners.append((at, name))
        self.length = np.array([len(k) // 8 for k in rows], np.int64)
        self.words = np.zeros((len(rows), width), np.uint64)
        for i, k in enumerate(rows):
            self.words[i, :len(k) // 8] = np.frombuffer(k, np.uint64)
        owners = sorted(set(owners))
        self.names = np.array([name for _, name in owners], object)
        self.first = np.searchsorted([at for at, _ in owners], np.arange(len(rows) + 1))
        self.inside = np.arange(width) < self.length[:, None]
        self.known = np.unique(self.words[self.inside])

    def file(self, seen: np.ndarray) -> None:
        """Order the windows by their rarest word; ``seen``: uses of ``known``."""
        uses = np.where(self.inside, seen[np.searchsorted(self.known, self.words).clip(max=max(0, len(seen) - 1))], np.iinfo(np.int64).max)
        self.offset = uses.argmin(1)
        rare = self.words[np.arange(len(self.words)), self.offset]
        self.order = rare.argsort(kind="stable")
        self.keys, begin = np.unique(rare[self.order], return_index=True)
        self.begin = np.append(begin, len(rare))

    def find(self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of every occurrence; word i belongs to a text that
        has the words low[i] to high[i] - 1."""
        at = np.searchsorted(self.keys, hashes)
        places = np.flatnonzero(self.keys[at.clip(max=len(self.keys) - 1)] == hashes)
        found = []
        for part in np.array_split(places, len(places) // (1 << 16) + 1):
            key = at[part]
            many = self.begin[key + 1] - self.begin[key]
            place = np.repeat(part, many)
            window = self.order[np.repeat(self.begin[key] - np.cumsum(many) + many, many) + np.arange(len(place))]
            start = place - self.offset[window]
            fits = (start >= low[place]) & (start + self.length[window] <= high[place])
            start, window = start[fits], window[fits]
            for j in range(self.words.shape[1]):  # most candidates fail on an early word
                same = (j >= self.length[window]) | (hashes[np.minimum(start + j, len(hashes) - 1)] == self.words[window, j])
                start, window = start[same], window[same]
            found.append((start, window))
        return np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found])


def _uses(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often the documents use each of the words ``known`` (sorted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(known), np.int64)
        for batch in pieces(batches):
            hashes = split(batch.column("text"), LETTERS_DIGITS).hashes
            at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
            uses += np.bincount(at[known[at] == hashes], minlength=len(known))
        some = np.flatnonzero(uses)
        yield pa.record_batch([pa.array(some), pa.array(uses[some])], ["word", "uses"])

    rows = docs.select("text").mapInArrow(run, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")).toPandas()
    total = np.zeros(len(known), np.int64)
    total[rows["word"]] = rows["uses"]
    return total


def _mark(windows: Windows):
    """A stage that adds the occurrences of the windows to spans and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split(batch.column("text"), LETTERS_DIGITS)
            first, n = words.first, len(words.hashes)
            counts = np.diff(first)
            edge = np.zeros(n + 1, np.int64)
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    edge[first[i] + span["start"]] += 1
                    edge[first[i] + span["end"]] -= 1
            items = [set(x) for x in batch.column("items").to_pylist()]
            if n:
                start, window = windows.find(words.hashes, np.repeat(first[:-1], counts), np.repeat(first[1:], counts))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + windows.length[window], -1)
                text = np.searchsorted(first, start, "right") - 1
                for i, w in np.unique(np.stack([text, window], 1), axis=0).tolist():
                    items[i].update(windows.names[windows.first[w]:windows.first[w + 1]])
            # a hit that fills the end of one text and the start of the next is two spans
            hit = np.cumsum(edge[:-1]) > 0
            begins = np.zeros(n + 1, bool)
            begins[first] = True
            open_ = hit & (begins[:-1] | ~np.append(False, hit[:-1]))
            close = hit & (begins[1:] | ~np.append(hit[1:], False))
            a, b = np.flatnonzero(open_), np.flatnonzero(close) + 1
            text = np.searchsorted(first, a, "right") - 1
            a, b = a - first[text], b - first[text]
            at = np.searchsorted(text, np.arange(len(first)))
            spans = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["start", "end"]))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(counts.astype(np.int64)), spans,
                                   pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])

    return run


def find_items(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Where documents (doc_id, text) hold passages of items (item_id, text).

    Returns for every document doc_id, n_words, spans (start, end: runs of
    words that lie in a passage, numbered from 0) and items (the ids as
    strings, in order, each once). A null or empty text has no words. Passages
    of items without id are marked but not listed. Without any item words, no
    document has spans. Other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // SLICE_BYTES)
    docs = docs.select("doc_id", F.col("text").cast("string"))
    marked = docs.selectExpr("doc_id", "text", "0L as n_words", "cast(array() as array<struct<start:bigint,end:bigint>>) as spans", "cast(array() as array<string>) as items")
    for i in range(max(1, slices)):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == i).toArrow() if slices else items.limit(0).toArrow()
        windows = Windows(part.column("item_id").to_pylist(), part.column("text").combine_chunks(), width)
        if not len(windows.words):
            windows.words, windows.length = np.zeros((1, width), np.uint64), np.array([width])  # a window that no text has
            windows.inside, windows.known, windows.first = windows.words == 0, np.zeros(1, np.uint64), np.zeros(2, np.int64)
        windows.file(_uses(docs, windows.known))
        marked = marked.mapInArrow(_mark(windows), marked.schema)
    return marked.drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark
    items, and in which: a digest of the item ids."""
    found = find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
