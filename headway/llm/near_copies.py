"""Near duplicates by word shingles, found with a forest of sorted MinHash signatures.

Each tree of the forest sorts all documents by its own sequence of MinHash
values. Documents that share a long prefix stand side by side, however dense
their region is, so neighbours are the candidates and no depth has to be set.
Each row carries four bits of every MinHash value and the size of the set,
which tell neighbours that are too unlike right where they stand. A neighbour
becomes a link only after both whole shingle sets are compared.

What neighbours miss is found exactly. All sets are put in one order, rare
shingles first. Two sets that overlap enough must share a shingle near the
front of both, so a join on the fronts finds every pair that is left. Pages
made from one template have enough rare shingles of their own to fill their
fronts, and don't meet there.

Each set also has a short row of parity bits. Where those of two sets differ,
the sets do too, so most unlike candidates go without their texts being moved,
and none that overlaps enough is lost.

Documents with equal sets are one item from the start. Of the candidates
within a group of near duplicates only as many are compared as it takes to
connect it: first the most similar partner of each document, then one pair
between any two groups found so far, then all that still lie between groups. Every document ends up with those that it can reach through links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm import common, words
from headway.sources.tables import broadcast_if_small

TREES, DEPTH = 16, 8
# Values of a prefix that two documents must share at least to be candidates.
SHARED = 2
# Counters for how common shingles are, as a power of two. They set the order of
# shingles, and with it the size of the exact search, but never its result.
COUNTER_BITS = 22
# Shingles that every set gives to the counters.
SAMPLED = 16

_RNG = np.random.default_rng(20)
_XOR = _RNG.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_ODD = _RNG.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)


def _parities(sets: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Two to four bits for each shingle of a set, set where an odd number of its shingles fall."""
    n = np.diff(offsets)
    size = np.where(n > 0, np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * n, 1))).astype(np.int64)), 0)
    at = np.concatenate([[0], np.cumsum(size)])
    place = np.repeat(at[:-1], n) + (sets & np.repeat(size - 1, n).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=at[-1]) & 1
    bits = np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()
    return [bits[i:j] for i, j in zip((at[:-1] // 8).tolist(), (at[1:] // 8).tolist())]


def _differ(one: bytes, two: bytes) -> int:
    """How many shingles at least are in just one of the sets with these parities."""
    if len(one) > len(two):
        one, two = two, one
    x, y, size = int.from_bytes(one, "little"), int.from_bytes(two, "little"), 8 * len(two)
    while one and size > 8 * len(one):
        size //= 2
        y = y >> size ^ y & (1 << size) - 1
    return (x ^ y).bit_count()


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets, offsets in words.shingle_sets(batch.column(1), size):
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                signature = np.zeros((len(n), TREES * DEPTH), ">u4")
                low = (sets >> np.uint64(32)).astype(np.uint32)
                finger = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    for k in range(TREES * DEPTH):
                        signature[full, k] = np.minimum.reduceat((low ^ _XOR[k]) * _ODD[k], offsets[full])
                    finger[0, full] = np.add.reduceat(sets, offsets[full])
                    finger[1, full] = np.add.reduceat(words.mixed(sets), offsets[full])
                # MinHash values would name the same few shingles of a template in all its pages.
                counters = np.zeros((len(n), SAMPLED), "<u4")
                for k in range(SAMPLED if len(full) else 0):
                    at = words.mixed(finger[0, full] + np.uint64(k)) % n[full].astype(np.uint64)
                    counters[full, k] = sets[offsets[full] + at.astype(np.int64)] >> np.uint64(64 - COUNTER_BITS)
                ids = batch.column(0).slice(first, len(n))
                yield pa.record_batch(
                    [ids, pa.array(n), pa.array(finger[0].view(np.int64)), pa.array(finger[1].view(np.int64)),
                     pa.array([row.tobytes() for row in signature], pa.binary()),
                     pa.array([row.tobytes() for row in counters], pa.binary()),
                     pa.array(_parities(sets, offsets), pa.binary())],
                    names=["doc_id", "n_shingles", "f1", "f2", "signature", "counters", "parity"])
    return run


def _labels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each document and tree, with the tree's part of the signature and four bits of each of its values."""
    size = 4 * DEPTH
    for frame in frames:
        values = np.frombuffer(b"".join(frame["signature"]), ">u4").reshape(-1, TREES * DEPTH)
        nibbles = (words.mixed(values.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
        bits = [row.tobytes() for row in nibbles[:, ::2] << 4 | nibbles[:, 1::2]]
        for tree in range(TREES):
            yield pd.DataFrame({"tree": tree, "label": [s[tree * size:(tree + 1) * size] for s in frame["signature"]],
                                "doc_id": frame["doc_id"], "part": frame["part"], "n": frame["n_shingles"], "bits": bits})


def _alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated overlap of sets from their bits. Of unequal values, one in 16 has equal ones."""
    differ = one ^ two
    equal = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
    return (equal / (TREES * DEPTH) - 1 / 16) * (16 / 15)


def _neighbours(reach: int, percent: int):
    """Pairs of rows at most ``reach`` apart, of different parts, that may overlap by ``percent``.

    Outermost rows are passed on with their task.
    """
    share = percent / 100
    # Four standard deviations of the estimate are allowed for.
    least = share - 4 * (share * (1 - share) / (TREES * DEPTH)) ** 0.5

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, last, begun = TaskContext.get().partitionId(), None, False
        for frame in frames:
            if not len(frame):
                continue
            old = 0 if last is None else len(last)
            rows = frame if last is None else pd.concat([last, frame])
            values = np.frombuffer(b"".join(rows["label"]), ">u4").reshape(-1, DEPTH)[:, :SHARED]
            bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
            tree, ids, part, n = (rows[c].to_numpy() for c in ("tree", "doc_id", "part", "n"))
            # Rows of one run share a tree and the start of their labels.
            new = (values[1:] != values[:-1]).any(axis=1) | (tree[1:] != tree[:-1])
            run_of = np.concatenate([[0], np.cumsum(new)])
            if not begun:
                yield pd.DataFrame({"a": ids[:1], "b": None, "p": part[:1], "q": None, "likely": None, "place": 2 * task, "tree": tree[:1],
                                    "label": rows["label"].iloc[:1].str.slice(0, 4 * SHARED)})
                begun = True
            found = []
            for k in range(1, min(reach, len(rows) - 1) + 1):
                pair = (run_of[k:] == run_of[:-k]) & (part[k:] != part[:-k])
                # Sets of such different size can't overlap enough.
                pair &= 100 * np.minimum(n[k:], n[:-k]) >= percent * np.maximum(n[k:], n[:-k])
                pair[:max(0, old - k)] = False
                pair = np.flatnonzero(pair)
                alike = _alike(bits[pair], bits[pair + k])
                pair, alike = pair[alike >= least], alike[alike >= least]
                found.append(pd.DataFrame({"a": ids[pair], "b": ids[pair + k], "p": part[pair], "q": part[pair + k],
                                           "likely": alike}))
            if found:
                yield pd.concat(found).assign(place=None, tree=None, label=None)
            last = rows.iloc[-reach:]
        if begun:
            end = last.iloc[-1:]
            yield pd.DataFrame({"a": end["doc_id"], "b": None, "p": end["part"], "q": None, "likely": None,
                                "place": 2 * task + 1, "tree": end["tree"], "label": end["label"].str.slice(0, 4 * SHARED)})
    return run


def candidates(signatures: DataFrame, percent: int, reach: int = 1) -> DataFrame:
    """``(a, b, p, q, likely)`` with ``a < b``, once for each pair of neighbours of different ``part``.

    ``p < q`` are their parts. ``likely`` is the estimated overlap of the two sets. It is 0 for the few
    pairs at the borders between tasks, whose sets are compared without it.
    """
    labels = signatures.mapInPandas(_labels, "tree int, label binary, doc_id long, part long, n int, bits binary")
    rows = common.store(labels.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
                        .mapInPandas(_neighbours(reach, percent), "a long, b long, p long, q long, likely double, place long, tree int, label binary"),
                        "neighbours")
    # Two rows for each task: its last document and the first of the next task are neighbours too.
    order = Window.orderBy("place")
    across = rows.where("place is not null").select(
        "a", "place", (F.lead("tree").over(order) == F.col("tree")).alias("same_tree"),
        (F.lead("label").over(order) == F.col("label")).alias("same"), F.lead("a").over(order).alias("b"), "p", F.lead("p").over(order).alias("q"))
    pair = ["a", "b", "p", "q", "likely"]
    across = across.where("place % 2 = 1 and same_tree and same").withColumn("likely", F.lit(0.0)).select(pair)
    pairs = rows.where("place is null").select(pair).union(across).where("p <> q")
    ends = [f(x, y).alias(z) for x, y in ("ab", "pq") for f, z in ((F.least, x), (F.greatest, y))]
    return common.store(pairs.groupBy(*ends).agg(F.max("likely").alias("likely")), "candidates")


def _sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counter, n = np.unique(np.frombuffer(b"".join(frame["counters"]), "<u4"), return_counts=True)
        yield pd.DataFrame({"counter": counter.astype(np.int32), "n": n})


def commonness(signatures: DataFrame) -> np.ndarray:
    """For each counter the magnitude of its count over a few shingles of every set; its size does not depend on the table."""
    counts = signatures.select("counters").mapInPandas(_sampled, "counter int, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).where("n > 1").select("counter", F.ceil(F.log2("n")).cast("int").alias("level")).toArrow()
    out = np.zeros(1 << COUNTER_BITS, np.uint8)
    out[counts.column("counter").to_numpy()] = counts.column("level").to_numpy()
    return out


def _fronts(size: int, percent: int, levels):
    """The rarest shingles of each set, as many as a set of any size that overlaps enough must meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(k).to_numpy() for k in (0, 1))
            for first, sets, offsets in words.shingle_sets(batch.column(2), size):
                n = np.diff(offsets)
                row = np.repeat(np.arange(len(n)), n)
                # Sets are sorted by hash, which stays the order among equally common shingles.
                level = levels.value[(sets >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                sets = sets[np.argsort(row << 8 | level, kind="stable")]
                place = np.arange(len(sets)) - offsets[row]
                front = place <= n[row] * (100 - percent) // 100
                row = row[front]
                yield pa.record_batch(
                    [pa.array(sets[front].view(np.int64)), pa.array(ids[first + row]), pa.array(parts[first + row]),
                     pa.array(n[row].astype(np.int32)), pa.array((n[row] - place[front]).astype(np.int32))],
                    names=["shingle", "doc_id", "part", "n", "rest"])
    return run


def _meet(percent: int, one_rest: str, two_rest: str, one_n: str, two_n: str) -> F.Column:
    """Whether sets can overlap enough if the first shingle that they share has so many from there on."""
    return F.expr(f"{100 + percent} * least({one_rest}, {two_rest}) >= {percent} * ({one_n} + {two_n})")


def _in_short_front(percent: int) -> F.Column:
    """Whether a shingle stands where a set must meet every set that is not smaller."""
    return F.expr(f"n - rest <= n * {100 - percent} div {100 + percent}")


def between_parts(fronts: DataFrame, percent: int) -> DataFrame:
    """The rows of ``fronts`` whose shingle may link documents of different parts; most shingles belong to one alone."""
    shared = fronts.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                           F.max(_in_short_front(percent)).alias("any")).where("low < high and any")
    return common.store(fronts.join(shared.select("shingle"), "shingle", "left_semi"), "shared-shingles")


def hubs(fronts: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: documents with the one that has their shingle earliest, once for any two parts.

    There are no more of them than rows, so dense regions are connected before all their pairs are looked at.
    """
    hub = fronts.where(_in_short_front(percent)).groupBy("shingle").agg(
        F.max_by(F.struct("doc_id", "part", "n", "rest"), F.struct("rest", "doc_id")).alias("hub"))
    pairs = fronts.join(hub, "shingle").where(
        F.expr(f"part <> hub.part and 100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)")
        & _meet(percent, "rest", "hub.rest", "n", "hub.n"))
    return pairs.groupBy(F.least("part", "hub.part"), F.greatest("part", "hub.part")).agg(
        F.min(F.struct(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))).alias("one")
    ).select("one.a", "one.b")


def meetings(fronts: DataFrame, percent: int) -> DataFrame:
    """``(shingle, p, q)``: parts whose sets may overlap enough by a shingle.

    Every part has one row for each shingle, however many of its documents have it.
    """
    parts = common.store(fronts.groupBy("shingle", "part").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"),
        F.max(_in_short_front(percent)).alias("short")), "parts-by-shingle")
    one, two = parts.where("short").alias("one"), parts.alias("two")
    near = (F.expr(f"one.shingle = two.shingle and one.part <> two.part and one.least <= two.most "
                   f"and 100 * one.most >= {percent} * two.least")
            & _meet(percent, "one.rest", "two.rest", "one.least", "two.least"))
    return common.store(one.join(two, near).select("one.shingle", F.col("one.part").alias("p"), F.col("two.part").alias("q")),
                        "meetings")


def met(fronts: DataFrame, between: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents ``(a, b)`` that may overlap enough, for the ``(shingle, p, q)`` of ``between``."""
    one = fronts.where(_in_short_front(percent)).select(
        "shingle", F.col("part").alias("p"), F.col("doc_id").alias("x"), F.col("n").alias("n_x"), F.col("rest").alias("rest_x"))
    two = fronts.select(
        "shingle", F.col("part").alias("q"), F.col("doc_id").alias("y"), F.col("n").alias("n_y"), F.col("rest").alias("rest_y"))
    pairs = between.join(one, ["shingle", "p"]).join(two, ["shingle", "q"]).where(
        F.expr(f"n_x <= n_y and 100 * n_x >= {percent} * n_y") & _meet(percent, "rest_x", "rest_y", "n_x", "n_y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _close(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, n = (batch.column(k).to_pylist() for k in (2, 3, 4))
            close = [(100 + percent) * _differ(x, y) <= (100 - percent) * both for x, y, both in zip(one, two, n)]
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(close, pa.bool_()))
    return run


def possible(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` without those whose parities already show that the sets overlap too little."""
    one, two = (signatures.select(F.col("doc_id").alias(x), F.col("parity").alias(f"{x}_parity"), F.col("n_shingles").alias(f"{x}_n"))
                for x in "ab")
    return common.store(pairs.join(one, "a").join(two, "b").select("a", "b", "a_parity", "b_parity", F.expr("a_n + b_n"))
                        .mapInArrow(_close(percent), "a long, b long"), "possible")


def _compared(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = ([s[x:y] for _, s, o in words.shingle_sets(batch.column(k), size) for x, y in zip(o[:-1], o[1:])]
                        for k in (2, 3))
            linked = []
            for x, y in zip(one, two):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are not
    read. Two documents are linked if their distinct shingles of ``shingle``
    lower-case words overlap by ``percent`` of their union or more. A text
    with fewer words is one shingle; an empty or null text has none and links
    with nothing. Returns one row for each document: ``doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` it reaches) and ``kept``.
    """
    found = common.store(docs.select("doc_id", "text").mapInArrow(
        _signatures(shingle), "doc_id long, n_shingles long, f1 long, f2 long, signature binary, counters binary, parity binary"), "signatures")
    same = found.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("doc_id").alias("first_id"))
    items = found.join(same.select(F.col("first_id").alias("doc_id")), "doc_id")

    def confirmed(some: DataFrame) -> DataFrame:
        """The pairs whose whole sets overlap enough."""
        some = possible(some, found, percent)
        wanted = some.select(F.col("a").alias("doc_id")).union(some.select("b")).distinct()
        texts = common.store(docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id"), "compared-texts")
        one, two = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
        return common.store(some.join(one, "a").join(two, "b").select("a", "b", "a_text", "b_text")
                            .mapInArrow(_compared(shingle, percent), "a long, b long"), "links")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs of parts ``(p, q)`` that are not connected yet, with the groups that they belong to now."""
        gp, gq = (groups.select(F.col("id").alias(x), F.col("component").alias(f"{x}_group")) for x in "pq")
        ends = pairs.select("p", "q").distinct().join(gp, "p", "left").join(gq, "q", "left")
        return ends.select("p", "q", *[F.coalesce(f"{x}_group", x).alias(f"{x}_group") for x in "pq"]).where("p_group <> q_group")

    def in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """Rows with the group of their document as ``part``."""
        return rows.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
            "part", F.coalesce("component", "doc_id")).drop("component")

    best = F.max(F.struct("likely", "a", "b")).alias("best")
    near = candidates(items.select("doc_id", "signature", "n_shingles", F.col("doc_id").alias("part")), percent)
    both = near.select(F.col("a").alias("u"), "a", "b", "likely").union(near.select(F.col("b"), "a", "b", "likely"))
    compared = common.store(both.groupBy("u").agg(best).select("best.a", "best.b").distinct(), "compared")
    links = confirmed(compared)
    groups = common.connected(links)

    # One pair between any two groups: the likeliest neighbours, and documents that share a rare shingle.
    left = near.join(compared, ["a", "b"], "left_anti").join(apart(near, groups), ["p", "q"])
    left = left.groupBy(F.least("p_group", "q_group"), F.greatest("p_group", "q_group")).agg(best).select("best.a", "best.b")
    levels = docs.sparkSession.sparkContext.broadcast(commonness(items))
    parts = common.store(in_groups(items.select("doc_id"), groups), "parts")
    fronts = common.store(docs.select("doc_id", "text").join(broadcast_if_small(parts), "doc_id").select(
        "doc_id", "part", "text").mapInArrow(_fronts(shingle, percent, levels),
                                             "shingle long, doc_id long, part long, n int, rest int"), "fronts")
    shared = between_parts(fronts, percent)
    pairs = common.store(left.union(hubs(shared, percent)).distinct().join(compared, ["a", "b"], "left_anti"), "pairs-of-groups")
    compared = compared.union(pairs)
    links = links.union(confirmed(pairs))
    groups = common.connected(links)

    shared = between_parts(in_groups(shared.drop("part"), groups), percent)
    rest = common.store(met(shared, meetings(shared, percent), percent).join(compared, ["a", "b"], "left_anti"), "open-pairs")
    links = links.union(confirmed(rest))
    groups = common.connected(links)

    roots = same.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "f1", "f2", F.coalesce("component", "first_id").alias("root"))
    out = found.select("doc_id", "n_shingles", "f1", "f2").join(roots, ["f1", "f2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (component == F.col("doc_id")).alias("kept"))


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by at least 85 % of their three-word shingles."""
    return near_copies(common.read(spark, sf_dir, "documents"), shingle=3, percent=85)
