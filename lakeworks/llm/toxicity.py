"""A convolutional text classifier for toxic documents.

A word's embedding is the sum of hashed rows for the word and for its first
four and five bytes, so that unseen forms of a known stem are known too.
Filters of several widths slide over the text, the strongest response of each
is kept (max pooling), and a logistic unit weighs them. The model is fitted in
numpy on a bounded sample; scoring runs over whole texts in tasks.

Languages differ in how strongly filters respond. On a part of the sample that
the fit does not see, a threshold is chosen for each language, and scores are
shifted so that all thresholds lie at one cut. The language is judged from the
bytes of the text, never read from a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.words import Words, mix, pieces, split

ROWS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Score from which a document counts as toxic.
CUT = 0.3
#: Labelled documents of each class that the fit reads at most, about.
SAMPLE = 4000


def _rows(words: Words) -> np.ndarray:
    """Embedding rows of every word: of the word, and of its first bytes."""
    data = np.frombuffer(words.data, np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[words.starts].view("<u8").ravel()
    length = words.ends - words.starts
    stems = [mix((eight & np.uint64((1 << 8 * n) - 1)) + np.uint64(n)) for n in (4, 5)]
    whole = mix(words.hashes)
    return np.stack([whole, *(np.where(length >= n, s, whole) for n, s in zip((4, 5), stems, strict=True))], 1) % np.uint64(ROWS)


def _bytes(batch: pa.Array) -> np.ndarray:
    """How often each byte value occurs in each text."""
    return np.array([np.bincount(np.frombuffer(x.as_py() or b"", np.uint8), minlength=256) for x in batch.cast(pa.large_binary())]).reshape(-1, 256)


@dataclass
class Classifier:
    table: np.ndarray  # embedding rows
    filters: list[np.ndarray]  # by width: (width, SIZE, FILTERS)
    bias: list[np.ndarray]
    weigh: np.ndarray
    start: float
    spelling: np.ndarray  # by language: log share of each byte value
    shift: np.ndarray  # by language: the logit that counts as the cut

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest responses of all filters to one text, and where."""
        n = max(1, len(vectors))
        padded = np.zeros((n + max(WIDTHS) - 1, vectors.shape[1]), np.float32)
        padded[:len(vectors)] = vectors
        best, places = [], []
        for filters, bias in zip(self.filters, self.bias, strict=True):
            out = sum(padded[j:j + n] @ filters[j] for j in range(len(filters))) + bias
            places.append(out.argmax(0))
            best.append(out.max(0))
        return np.concatenate(best), places

    def logits(self, words: Words) -> np.ndarray:
        """Of every text. Each distinct word of the batch meets the filters
        once; texts then only add and compare what their words have given."""
        _, some, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        chosen = Words(words.data, words.starts[some], words.ends[some], words.first, words.hashes[some])
        vectors = self.table[_rows(chosen)].sum(1)
        first, empty = words.first, np.diff(words.first) == 0
        pooled = []
        for filters, bias in zip(self.filters, self.bias, strict=True):
            out = np.zeros((len(back) + 1, FILTERS), np.float32)
            for j, one in enumerate(filters):
                gives = (vectors @ one)[back]
                if j:  # the word j places on, if it is of the same text
                    gives = gives[j:]
                    inside = np.ones(len(gives), bool)
                    for back_by in range(1, j + 1):
                        at = first[1:-1] - back_by
                        inside[at[(at >= 0) & (at < len(inside))]] = False
                    out[:len(gives)] += gives * inside[:, None]
                else:
                    out[:-1] += gives
            out[-1] = -np.inf
            best = np.maximum.reduceat(out, first[:-1], axis=0)
            best[empty] = 0
            pooled.append(best + bias)
        return np.concatenate(pooled, 1) @ self.weigh + self.start

    def scores(self, logits: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        language = (spelling @ self.spelling.T).argmax(1)
        x = np.clip(logits - self.shift[language] + np.log(CUT / (1 - CUT)), -40, 40)
        return 1 / (1 + np.exp(-x))


def _features(rows: DataFrame) -> list[dict]:
    """Labelled rows (text, label, lang) as embedding rows and byte counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split(batch.column("text"))
            ids = _rows(words).astype(np.uint16)
            yield pa.record_batch([batch.column("label"), batch.column("lang"), pa.array([ids[words.of(i)].tobytes() for i in range(batch.num_rows)], pa.binary()),
                                   pa.array(_bytes(batch.column("text")).tolist(), pa.list_(pa.int64()))], ["label", "lang", "ids", "bytes"])

    rows = rows.select(F.col("text").cast("string"), F.col("label").cast("int"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    return sorted(rows.mapInArrow(run, "label int, lang string, ids binary, bytes array<long>").toArrow().to_pylist(), key=lambda r: (r["label"], r["ids"], r["lang"]))


def fit(rows: DataFrame, steps: int = 10_000, rate: float = 0.003, seed: int = 1) -> Classifier:
    """Fit on labelled rows (text, label 0 or 1, lang), a bounded sample.

    The sample is read again and again until about ``steps`` texts have
    corrected the model, four times at least. Null texts count as empty, a null lang as a language of its own. Without
    rows of both classes the model gives every text the same low score.
    """
    rng = np.random.default_rng(seed)
    docs = _features(rows.where("label in (0, 1)"))
    ids = [np.frombuffer(d["ids"], np.uint16).reshape(-1, 3) for d in docs]
    label = np.array([d["label"] for d in docs], np.int64)
    # the sign of an embedding starts as the log odds of its row among toxic and other texts
    uses = np.full((2, ROWS), 0.5)
    for x, y in zip(ids, label, strict=True):
        uses[y, np.unique(x)] += 1
    odds = np.log(uses[1] / (1 + (label == 1).sum())) - np.log(uses[0] / (1 + (label == 0).sum()))
    sure = np.minimum(1, np.log(uses.sum(0)) / 4)  # rows that few texts have say little
    table = rng.normal(0, 0.02, (ROWS, SIZE)).astype(np.float32)
    table[:, 0] += np.where(uses.sum(0) > 3, odds * sure, 0) / 3
    filters = [rng.normal(0, 0.1, (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    parts = FILTERS * len(WIDTHS)
    model = Classifier(table, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], np.full(parts, 1 / parts, np.float32), -1.0, np.zeros((1, 256)), np.zeros(1))
    if len(set(label.tolist())) < 2:
        model.weigh[:], model.start = 0, -5.0
        return model
    kept = rng.random(len(docs)) < 0.8
    weight = np.where(label == 1, (label == 0).sum() / (label == 1).sum(), 1.0).clip(0.2, 5)
    rounds = min(40, max(4, steps // len(docs)))
    for turn in range(rounds):
        step = rate / (1 + 4 * turn / rounds)
        for i in rng.permutation(np.flatnonzero(kept)):
            vectors = table[ids[i]].sum(1)
            best, places = model.pooled(vectors)
            error = weight[i] * (1 / (1 + np.exp(-float(np.clip(best @ model.weigh + model.start, -40, 40)))) - label[i])
            if abs(error) < 0.01:
                continue
            back = np.clip(error * model.weigh, -1, 1)
            model.weigh -= step * np.clip(error * best, -1, 1) / parts
            model.start -= step * error
            for k, (filters_, bias, place) in enumerate(zip(model.filters, model.bias, places, strict=True)):
                own = back[k * FILTERS:(k + 1) * FILTERS]
                bias -= step * own
                for j in range(len(filters_)):
                    here = place + j
                    inside = np.flatnonzero(here < len(vectors))
                    x = vectors[here[inside]]
                    turned = filters_[j][:, inside].T * own[inside, None]
                    filters_[j][:, inside] -= step * np.clip(x * own[inside, None], -1, 1).T
                    np.subtract.at(table, ids[i][here[inside]], step * turned[:, None, :])
    langs = sorted({d["lang"] for d in docs})
    of = np.array([langs.index(d["lang"]) for d in docs])
    counts = np.array([d["bytes"] for d in docs], np.float64)
    spelling = np.array([counts[of == i].sum(0) + 0.5 for i in range(len(langs))])
    model.spelling = np.log(spelling / spelling.sum(1, keepdims=True))
    found = np.array([model.pooled(table[x].sum(1))[0] @ model.weigh + model.start for x in ids])
    guess = (counts @ model.spelling.T).argmax(1)
    everywhere = _threshold(found[~kept], label[~kept], _threshold(found, label, 0.0, 3))
    model.shift = np.array([_threshold(found[(guess == i) & ~kept], label[(guess == i) & ~kept], everywhere) for i in range(len(langs))])
    return model


def _threshold(logits: np.ndarray, label: np.ndarray, default: float, least: int = 10) -> float:
    """The middle of the cut with the fewest errors, a clean text weighing
    twice; the default without ``least`` texts of each class."""
    if min((label == 1).sum(), (label == 0).sum()) < least:
        return default
    order = np.argsort(logits)
    logits, label = logits[order], label[order]
    errors = np.append(0, np.cumsum(label == 1)) + 2 * np.append(np.cumsum((label == 0)[::-1])[::-1], 0)
    at = np.flatnonzero(errors == errors.min())
    low, high = max(at[0] - 1, 0), min(at[-1], len(logits) - 1)
    return float((logits[low] + logits[high]) / 2)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score) of every document by its whole text; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = model.scores(model.logits(split(batch.column("text"))), _bytes(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept for measuring: a quarter, by crc32."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Labelled rows (text, label, lang) to learn from: about ``most`` of each
    class, drawn by a hash of doc_id, none of them held out."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, most / max(1, counts.get(1, 0))).otherwise(most / max(1, counts.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "label", "lang")


def train(spark: SparkSession, data_dir: str) -> Classifier:
    return fit(sample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the cut."""
    found = score(spark.read.parquet(f"{data_dir}/documents.parquet"), train(spark, data_dir))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
