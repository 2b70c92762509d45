"""Removal of every byte that lies in a long string which also starts elsewhere.

A string of ``window`` bytes is repeated if it starts at two places of the
corpus. Finding those places takes four steps:

1. Each window is tied to an anchor, the 32 bytes in it with the smallest
   hash. Equal windows have equal anchors, so only texts around anchors that
   occur twice can hold a repeat; neighbouring windows share an anchor, so
   there is one anchor in about 85 bytes.
2. The stretch of text that an anchor stands for is compared by hash. Equal
   stretches are repeats as a whole and need no further look.
3. What is left, the differing stretches around one anchor, goes to shards
   by anchor. A shard sorts its suffixes by Larsson-Sadakane refinement and
   reads common prefixes off the suffix array by Kasai's method; a suffix
   that shares ``window`` bytes with its neighbour is repeated.
4. An anchor with very many differing stretches is dealt over several
   shards. Each sends one digest for each distinct window, and shards are
   merged by those digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common

ANCHOR = 32
# Texts longer than this are searched in pieces.
PIECE_BYTES = 1 << 20
# Text that a shard sorts at once.
SHARD_BYTES = 2 << 20
# Differing stretches of one anchor that one shard takes.
SHARD_STRETCHES = 4000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position, by doubling."""
    h = _mixed((data.astype(np.uint64) + np.uint64(1)) * _MIX)
    step = 1
    while step < ANCHOR:
        odd = np.uint64(0xA0761D6478BD642F + 2 * step)
        h = h[:-step] * odd + h[step:]
        step *= 2
    return _mixed(h)


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int):
    """Anchors of the texts ``data[starts:ends]``, which lie end to end.

    Returns for each anchor its hash, a hash of the stretch of text it
    stands for, and the first and last window start that it serves.
    """
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < window:
        return none, none, none, none
    grams = gram_hashes(data)
    place = np.uint64((1 << 21) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, want = 1, window - ANCHOR + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[:width - want], least[want - width:])
    at = (least & place).astype(np.int64)
    edge = np.zeros(n + 1, np.int32)
    long = ends - starts >= window
    np.add.at(edge, starts[long], 1)
    np.add.at(edge, ends[long] - window + 1, -1)
    valid = np.cumsum(edge[:len(at)]) > 0
    new = np.empty(len(at), bool)
    new[0] = True
    new[1:] = (at[1:] != at[:-1]) | ~valid[:-1]
    # A text that ends exactly where the next begins still starts a new run.
    new[starts[long]] = True
    first = np.flatnonzero(new & valid)
    if not len(first):
        return none, none, none, none
    stop = np.flatnonzero(np.append(new | ~valid, True))
    last = stop[np.searchsorted(stop, first, side="right")] - 1
    anchor, end = at[first], last + window
    whole = (anchor - first).astype(np.uint64) * _MIX + (end - first).astype(np.uint64)
    for j in range(0, 2 * window, ANCHOR):
        whole = _mixed(whole + _MIX) + grams[np.minimum(first + j, end - ANCHOR)]
    return grams[anchor].view(np.int64), _mixed(whole).view(np.int64), first, last


def _anchor_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, at = common.text_buffer(batch.column(1))
            for i, j in common.groups_of(at, np.diff(at), PIECE_BYTES):
                for base in range(int(at[i]), max(int(at[j]), int(at[i]) + 1), PIECE_BYTES):
                    alone = j == i + 1
                    stop = min(int(at[j]), base + PIECE_BYTES + window - 1) if alone else int(at[j])
                    bounds = np.array([base, stop]) - base if alone else at[i:j + 1] - base
                    key, whole, first, last = anchors(data[base:stop], bounds[:-1], bounds[1:], window)
                    if len(key):
                        doc = i + np.searchsorted(at[i + 1:j + 1], first + base, side="right")
                        begin = (first + base - at[doc]).astype(np.int64)
                        yield pa.record_batch([pa.array(key), pa.array(whole), pa.array(ids[doc]),
                                               pa.array(begin), pa.array((last - first).astype(np.int32))],
                                              names=["anchor", "stretch", "doc_id", "first", "more"])
                    if not alone:
                        break
    return run


def suffix_array(data: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Suffixes of ``data`` in order, equal ones by position.

    ``room`` is the number of bytes from each position to the end of its
    text; a suffix ends there. Groups of equal prefixes are refined by the
    rank of what follows, with twice the length in every round, and sorted
    groups are left alone.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
    key = np.zeros(n, np.uint64)
    for j in range(7):
        key = key * np.uint64(257) + np.where(room > j, padded[j:j + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    size = 7
    while size < room.max(initial=0):
        alone = new & np.append(new[1:], True)
        open_at = np.flatnonzero(~alone)
        if not len(open_at):
            break
        who = order[open_at]
        follows = np.where(room[who] > size, rank[np.minimum(who + size, n - 1)] + 1, 0)
        both = rank[who] * np.int64(n + 1) + follows
        by = np.argsort(both, kind="stable")
        who, both = who[by], both[by]
        order[open_at] = who
        new[open_at] = np.append(True, both[1:] != both[:-1])
        rank[who] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[open_at]
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                    room: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, by position.

    Kasai's method: the suffix one byte further on shares at most one byte
    less, so no byte is compared anew. All texts advance together.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    by = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by], lengths[by]
    held = np.zeros(len(starts), np.int64)
    for t in range(int(lengths.max(initial=0))):
        k = int(np.searchsorted(-lengths, -t, side="left"))
        i = starts[:k] + t
        other = before[i]
        h = np.where(other < 0, 0, np.maximum(held[:k] - 1, 0))
        most = np.where(other < 0, 0, np.minimum(room[i], room[other]))
        live = np.flatnonzero(h < most)
        while len(live):
            live = live[data[i[live] + h[live]] == data[other[live] + h[live]]]
            h[live] += 1
            live = live[h[live] < most[live]]
        held[:k] = h
        shared[i] = h
    return shared


_FOUND = "doc_id long, first long, last long, d1 long, d2 long, single boolean"


def _shards(window: int):
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["text"]), np.uint8)
        lengths = rows["text"].str.len().to_numpy(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        text = np.repeat(np.arange(len(rows)), lengths)
        room = ends[text] - np.arange(len(data))
        order = suffix_array(data, room)
        shared = common_prefixes(data, order, starts, lengths, room)[order]
        same = shared >= window                       # as the suffix before it
        twice = np.zeros(len(data), bool)
        twice[order] = same | np.append(same[1:], False)
        whole, doc, begin = (rows[c].to_numpy() for c in ("whole", "doc_id", "first"))
        hit = np.flatnonzero(twice & ~whole[text])
        cut = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(text[hit]) != 0))) if len(hit) else hit
        end = np.append(cut[1:], len(hit)) - 1 if len(hit) else hit
        at, to = hit[cut], hit[end]
        out = [pd.DataFrame({"doc_id": doc[text[at]], "first": begin[text[at]] + at - starts[text[at]],
                             "last": begin[text[at]] + to - starts[text[at]], "d1": None, "d2": None, "single": None})]
        split = rows["shards"].to_numpy() > 1
        if split.any():
            # One digest for each distinct window of an anchor that other shards hold too.
            lead = order[~same]
            lead = lead[split[text[lead]] & (room[lead] >= window)]
            raw = data.tobytes()
            digest = np.frombuffer(b"".join(hashlib.blake2b(raw[p:p + window], digest_size=16).digest()
                                            for p in lead.tolist()), np.int64).reshape(-1, 2)
            spot = begin[text[lead]] + lead - starts[text[lead]]
            out.append(pd.DataFrame({"doc_id": doc[text[lead]], "first": spot, "last": spot, "d1": digest[:, 0],
                                     "d2": digest[:, 1], "single": ~twice[lead] & ~whole[text[lead]]}))
        return pd.concat(out).astype({"d1": "Int64", "d2": "Int64", "single": "boolean"})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            # Whole anchors go together; rows come sorted by anchor and shard.
            key = frame["anchor"].to_numpy() ^ frame["shard"].to_numpy()
            if held and size >= SHARD_BYTES and len(frame):
                previous = held[-1]
                last = previous["anchor"].iloc[-1] ^ previous["shard"].iloc[-1]
                k = int(np.argmax(key != last)) if (key != last).any() else len(frame)
                held.append(frame.iloc[:k])
                frame = frame.iloc[k:]
                if len(frame):
                    yield found(pd.concat(held, ignore_index=True))
                    held, size = [], 0
            if len(frame):
                held.append(frame)
                size += int(frame["text"].str.len().sum())
        if held and size:
            yield found(pd.concat(held, ignore_index=True))
    return run


def _cut_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc, text, parts in zip(frame["doc_id"], frame["text"], frame["parts"]):
            rows += [(p["anchor"], p["shard"], p["shards"], p["whole"], doc, p["first"],
                      bytes(text[p["first"]:p["end"]])) for p in parts]
        yield pd.DataFrame(rows, columns=["anchor", "shard", "shards", "whole", "doc_id", "first", "text"])


def repeated_windows(docs: DataFrame, window: int = 200) -> DataFrame:
    """Where the repeated strings of ``window`` bytes start.

    ``docs`` has ``doc_id`` and a binary ``text`` without nulls. Returns
    ``(doc_id, first, last)``: every position from ``first`` to ``last``
    starts a string that also starts elsewhere. Ranges may overlap.
    """
    if window < ANCHOR:
        raise ValueError(f"window must be {ANCHOR} bytes or more")
    found = common.store(docs.select("doc_id", "text").mapInArrow(
        _anchor_batches(window), "anchor long, stretch long, doc_id long, first long, more int"), "anchors")
    again = found.groupBy("anchor").count().where("count > 1").select("anchor")
    hot = common.store(found.join(again, "anchor"), "repeated-anchors")

    stretches = hot.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "more")).alias("at"))
    per_anchor = stretches.groupBy("anchor").agg(F.count("*").alias("kinds"))
    open_ = common.store(stretches.join(per_anchor.where("kinds > 1"), "anchor"), "open-stretches")
    whole = hot.join(stretches.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(
        "doc_id", "first", (F.col("first") + F.col("more")).alias("last"))

    shards = F.ceil(F.col("kinds") / F.lit(SHARD_STRETCHES)).cast("long")
    wanted = open_.select(F.col("at.doc_id").alias("doc_id"), F.struct(
        "anchor", F.pmod(F.col("stretch"), shards).alias("shard"), shards.alias("shards"),
        (F.col("n") > 1).alias("whole"), F.col("at.first").alias("first"),
        (F.col("at.first") + F.col("at.more") + F.lit(window)).alias("end")).alias("part"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("part").alias("parts"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").mapInPandas(
        _cut_stretches, "anchor long, shard long, shards long, whole boolean, doc_id long, first long, text binary")
    compared = common.store(texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                            .mapInPandas(_shards(window), _FOUND), "compared")
    merged = compared.where("d1 is not null")
    across = merged.groupBy("d1", "d2").agg(F.count("*").alias("shards_with_it")).where("shards_with_it > 1")
    late = merged.where("single").join(across, ["d1", "d2"]).select("doc_id", "first", "last")
    return whole.union(compared.where("d1 is null").select("doc_id", "first", "last")).union(late)


def _without(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, ranges in zip(frame["doc_id"], frame["text"], frame["ranges"]):
                spans: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in ranges) if ranges is not None else ():
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + window)
                    else:
                        spans.append([first, last + window])
                text, at, kept = bytes(text), 0, []
                for begin, end in spans:
                    kept.append(text[at:begin])
                    at = end
                out.append((doc, len(text), spans, b"".join([*kept, text[at:]])))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Each text without the bytes that repeated strings of ``window`` bytes cover.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are not
    read. A null text counts as empty, and matches never cross texts. All
    copies of a string go, also the first, judged on the texts as given.
    Returns ``doc_id, n_bytes, spans, kept``: the removed ``[begin, end]``
    byte spans in order and the bytes that are left. An empty table gives an
    empty one.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    ranges = repeated_windows(docs, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").mapInPandas(
        _without(window), "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def repeated_text_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur twice: what went, and a hash of the rest."""
    out = remove_repeats(common.read(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x[1] - x[0])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
