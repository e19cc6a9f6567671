"""Near duplicates by the bit distance of text fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. Texts whose
fingerprints differ in few bits are linked, and linked texts form groups.
Candidates come from a generalised pigeonhole filter: the 64 bits are dealt
into m parts, part i gets a threshold t_i, and the thresholds sum to
k - m + 1. Two fingerprints within k bits are then within t_i on at least one
part, so probing each part with all changes of up to t_i bits finds every
pair. Few wide parts need many probes, many narrow parts give many candidates;
the plan with the lowest estimated number of both is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.words import _LOWER, pieces

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text: bit b is set if it is set in more
    than half of the shingles' hashes. Without words it is zero."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, blanks + 1)[:max(1, len(words) - shingle + 1)]
    ends = np.append(blanks, len(joined))[min(shingle, len(words)) - 1:]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist())), repeat(SEED)),
        np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of the documents (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").cast(pa.large_binary())
            made = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(made)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for every two bits how many have both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pa.record_batch([pa.array([n]), pa.array([both.ravel().tolist()])], ["n", "both"])

    rows = prints.select("fingerprint").mapInArrow(run, "n long, both array<double>")
    total = rows.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n"), F.sum("col")).toPandas()
    both = np.zeros(BITS * BITS)
    both[total["pos"]] = total["sum(col)"]
    return int(total["sum(n)"].max() if len(total) else 0), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of like size, correlated bits together."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    near = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        left = sorted(free)
        group = [left[int(np.argmax(near[np.ix_(left, left)].sum(1)))]]
        free.discard(group[0])
        while len(group) < BITS * (i + 1) // parts - BITS * i // parts:
            best = max(sorted(free), key=lambda b: near[b, group].mean())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, at the lowest estimated work.

    The work of a part at threshold t is its probes, plus the pairs expected
    to agree on it within t bits, from the share of ones in every bit. For each
    number of parts, thresholds that sum to distance - parts + 1 are allocated
    by dynamic programming; -1 leaves a part out.
    """
    share = both.diagonal() / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(n, both, parts)
        total = distance - parts + 1
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            chance = np.eye(1, distance + 1)[0]  # of 0, 1, ... differing bits
            for b in group:
                chance = chance * (1 - differ[b]) + np.append(0, chance[:-1]) * differ[b]
            cost = {-1: 0.0}
            for t in range(distance + 1):
                cost[t] = n * sum(comb(len(group), j) for j in range(t + 1)) + n * n / 2 * chance[:t + 1].sum()
            following: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in plans.items():
                for t, c in cost.items():
                    key = spent + t
                    if key not in following or so_far + c < following[key][0]:
                        following[key] = (so_far + c, [*chosen, t])
            plans = following
        if total in plans and plans[total][0] < best[0]:
            best = plans[total][0], [(g, t) for g, t in zip(groups, plans[total][1], strict=True) if t >= 0]
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probe(part: int, mask: int, value: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), value.bitwiseAND(F.lit(_signed(mask))).alias("key"))


def _changes_of(part: int, mask: int) -> Callable[[Column], Column]:
    return lambda change: _probe(part, mask, F.col("fingerprint").bitwiseXOR(change))


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints within the distance.

    Only verified pairs leave the join: the bit distance is part of its
    condition.
    """
    n, both = bit_counts(prints)
    keys, probes = [], []
    for i, (bits, threshold) in enumerate(plan_parts(n, both, distance)):
        mask = sum(1 << b for b in bits)
        changes = [sum(1 << b for b in some) for size in range(threshold + 1) for some in combinations(bits, size)]
        keys.append(_probe(i, mask, F.col("fingerprint")))
        probes.append(F.transform(
            F.lit([_signed(c) for c in changes]), _changes_of(i, mask)))
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*keys)))
    probe = prints.select(F.col("fingerprint").alias("a"), F.inline(F.flatten(F.array(*probes))))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probe.join(index, (probe.part == index.part) & (probe.key == index.key) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id that links lead to, the document's own
    if there is none. Equal fingerprints are one node of the graph, so exact
    copies never make pairs. A null text has no words, and texts without words
    share fingerprint zero; rows that repeat a doc_id stay repeated, and rows
    without doc_id get the component of their fingerprint (null if no other
    row has an id). Other columns of ``docs`` are ignored.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    named = nodes.where("node is not null")
    pairs = (links(named.select("fingerprint"), distance)
             .join(named.select(F.col("fingerprint").alias("a"), F.col("node").alias("first")), "a")
             .join(named.select(F.col("fingerprint").alias("b"), F.col("node").alias("second")), "b")
             .select(F.col("first").alias("a"), F.col("second").alias("b")))
    groups = nodes.join(connected_components(pairs), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of three-word shingles
    within three bits. The fingerprint is written as 16 hex digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
