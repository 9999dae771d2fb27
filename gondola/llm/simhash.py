"""Near-duplicate documents by SimHash, found with vantage-point trees.

A document's fingerprint has 64 bits; each is the majority vote of the hashes of its runs of three words.
Documents whose fingerprints differ in at most ``reach`` bits are linked, and linked documents form
components.

Equal fingerprints become one point first, so copies cost nothing further.  A vantage-point tree then divides the
points: those within a radius of a vantage point (in differing bits) lie inside, the others outside.  By the
triangle inequality, only points within ``reach`` of the boundary can have a neighbour on the other side, and those
visit it as guests.  The upper tree is built from a bounded sample and deals the points to shards, one
task each; any tree gives the same links, a good one only fewer guests.  Each shard goes on dividing in
the same way until few points are left, which are compared exactly.

A group of close points returns one link for each member, never all pairs.  Texts without words have fingerprint
zero and link like any other; null texts count as empty.  Rows that repeat a ``doc_id``
share its component if their texts are alike; rows without one are kept as rows without component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.pretokens import gather
from gondola.llm.spans import LOWER, U, text_slices, word_spans
from gondola.llm.tables import staged
from gondola.operators.components import connected_components

SEED = 42
SAMPLE = 1 << 16  # points that the driver builds the upper tree from
SHARD = 1 << 14  # points that one task should hold, without guests
LEAF = 256
CANDIDATES = 8  # vantage points tried for each division
Tree = tuple | None


def simhashes(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """The fingerprint of every text, from the hashes of its runs of ``width`` words joined by single spaces."""
    starts, ends, firsts = word_spans(data, offsets)
    prints = np.zeros(len(offsets) - 1, U)
    if not len(starts):
        return prints
    # Every word with one character after it, which becomes the space; the last word may end the text.
    bounds = np.stack([starts, ends + 1], axis=1).ravel()
    lowered, places = gather(np.append(LOWER[data], np.uint8(0)), np.append(bounds, bounds[-1]), np.arange(0, len(bounds), 2))
    lowered[places[1:] - 1] = 0x20
    counts = np.diff(firsts)
    runs = np.where(counts > width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    begin = firsts[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    stop = np.minimum(begin + width, firsts[text + 1])
    joined, digest = lowered.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(places[begin].tolist(), (places[stop] - 1).tolist())], U)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    filled = np.flatnonzero(runs)
    votes = np.add.reduceat(bits, (np.cumsum(runs) - runs)[filled], axis=0, dtype=np.int64)
    prints[filled] = np.packbits(votes * 2 > runs[filled, None], axis=1, bitorder="little").view(U).ravel()
    return prints


def _printer(width: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhashes(data, offsets, width) for data, offsets in text_slices(batch.column(1))]
            column = np.concatenate(found or [np.zeros(0, U)]).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(column)], ["doc_id", "print"])

    return prints


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and print, the fingerprint's 64 bits as a signed number."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_printer(width), "doc_id long, print long")


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int64)


def division(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that send the fewest points to both sides; None where most would go to both."""
    best, least = None, 0.75 * len(points)
    for vantage in points[:: max(1, len(points) // CANDIDATES)]:
        within = np.cumsum(np.bincount(distance(points, vantage), minlength=65 + reach))
        radius = np.arange(64)
        both = within[radius + reach] - np.where(radius >= reach, within[np.maximum(radius - reach, 0)], 0)
        smaller = np.minimum(within[radius], len(points) - within[radius])
        both = np.where(smaller * 4 >= len(points), both, len(points))
        if both.min() < least:
            best, least = (vantage, int(both.argmin())), both.min()
    return best


def divide(points: np.ndarray, homes: np.ndarray, guests: np.ndarray, vantage: np.uint64, radius: int, reach: int):
    """(homes, guests) inside and outside the radius: every close pair has its two points on one side, one at least at home."""
    home, guest = distance(points[homes], vantage), distance(points[guests], vantage)
    visitors = homes[(home <= radius) & (home > radius - reach)]
    inside = homes[home <= radius], guests[guest <= radius + reach]
    return inside, (homes[home > radius], np.concatenate([guests[guest > radius - reach], visitors]))


def build_tree(points: np.ndarray, size: int, reach: int) -> Tree:
    """Nested (vantage, radius, inside, outside), down to ``size`` points."""
    split = division(points, reach) if len(points) > size else None
    if split is None:
        return None
    inside = distance(points, split[0]) <= split[1]
    return *split, build_tree(points[inside], size, reach), build_tree(points[~inside], size, reach)


def shards(tree: Tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, homes, guests) of all shards, in a fixed order."""
    number = 0
    waiting = [(tree, np.arange(len(points)), np.zeros(0, np.int64))]
    while waiting:
        node, homes, guests = waiting.pop()
        if node is None:
            yield number, homes, guests
            number += 1
        else:
            vantage, radius, *sides = node
            waiting += [(side, *part) for side, part in zip(sides, divide(points, homes, guests, vantage, radius, reach))]


def groups(near: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A row and all columns connected with it, for every connected part of a matrix that has more than one column."""
    left = near.sum(axis=1) > 1
    while left.any():
        row = int(left.argmax())
        columns, known = near[row], 0
        while (found := int(columns.sum())) > known:
            known = found
            rows = near[:, columns].any(axis=1)
            columns = near[rows].any(axis=0)
        left &= ~rows
        yield row, np.flatnonzero(columns)


def close_links(points: np.ndarray, homes: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (from, to) that connect all homes with the homes and guests that differ in at most ``reach`` bits."""
    waiting = [(homes, guests)]
    while waiting:
        homes, guests = waiting.pop()
        split = division(points[homes], reach) if len(homes) > LEAF else None
        if split:
            waiting += divide(points, homes, guests, *split, reach)
            continue
        all_here = np.concatenate([homes, guests])
        for start in range(0, len(homes), LEAF):
            rows = homes[start : start + LEAF]
            near = np.bitwise_count(points[rows][:, None] ^ points[all_here]) <= reach
            for row, columns in groups(near):
                yield np.full(len(columns), rows[row]), all_here[columns]


def _dealer(tree: Tree, reach: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for shard, homes, guests in shards(tree, prints.view(U), reach):
                rows = np.concatenate([homes, guests])
                if len(rows):
                    columns = [np.full(len(rows), shard), np.arange(len(rows)) < len(homes), ids[rows], prints[rows]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["shard", "home", "id", "print"])

    return deal


def _searcher(reach: int):
    def search(shard: pa.Table) -> pa.Table:
        ids, points = shard["id"].to_numpy(), shard["print"].to_numpy().view(U)
        home = shard["home"].to_numpy()
        links = [*close_links(points, np.flatnonzero(home), np.flatnonzero(~home), reach)]
        a, b = (ids[np.concatenate([np.zeros(0, np.int64), *side])] for side in (zip(*links) if links else ((), ())))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return search


def close_points(points: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all points (id, print) whose prints differ in at most ``reach`` bits."""
    total = points.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = points.sample(share, seed=1) if share < 1 else points
    known = sample.select("print").toArrow()["print"].to_numpy().view(U)
    tree = build_tree(np.sort(known), max(int(SHARD * share), LEAF // 4), reach)
    dealt = points.select("id", "print").mapInArrow(_dealer(tree, reach), "shard long, home boolean, id long, print long")
    return dealt.groupBy("shard").applyInArrow(_searcher(reach), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, reach: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id (least linked doc_id)."""
    printed = staged(fingerprints(docs, width), "simhashes")
    points = staged(printed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-simhashes")
    links = staged(close_points(points, reach), "simhash-links")
    joined = points.join(connected_components(links), F.col("id") == F.col("node"), "left")
    components = staged(joined.select("print", F.coalesce("component", "id").alias("component_id")), "simhash-components")
    return printed.join(components, "print", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
