"""Language-model scores of whole texts by logistic mixing of bit predictors.

A text is read as lower-case words with one space after each and an end
mark. Every byte is predicted bit by bit. For each bit, predictors keyed by
the hash of the last one to four bytes say how often a 1 followed there in
the training texts. Their log-odds are added with weights that a gate
chooses: how many predictors know their context, and the bit's place in the
byte. The weights are learned online, by gradient steps over the counted
texts with each occurrence taken out of the counts that predict it. A last
table refines the mixed prediction by what came true for such predictions.

Words that the training texts hold are also predicted as a whole, by their
frequency, and words that the text itself has had before by how often it had
them. The probability of a word is a weighted mean of the three. Word counts
are exact and cover the whole vocabulary: texts are dealt into groups, each
group asks for its distinct words only, and the counts join them by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common, words

# Bytes before a predicted byte that the longest context takes.
ORDER = 4
# Slots for the contexts of each order; this bounds the model, whatever the corpus.
SLOTS = 1 << 21
# Text of one group, in bytes.
GROUP_BYTES = 24 << 20
# Learning rate of the online weights, and the steps in which predictions are refined.
RATE, STEPS = 0.5, 33
# Most weight that the words of a text itself get.
OWN_SHARE = 0.2
_PAD = b"\n" * ORDER
_MOST = 255


def plain(text: str | None) -> bytes:
    """Lower-case words, each with one space after it, and an end mark."""
    found = (text or "").encode().lower().split()
    return b" ".join([*found, b"\n"])


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts behind each other with room before each; each byte with the bytes before it; where texts begin."""
    data = np.frombuffer(_PAD + _PAD.join(texts) if texts else b"", np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(lengths + ORDER) - lengths
    key = np.zeros(len(data), np.uint64)
    for k in range(ORDER + 1):
        key[k:] |= data[:len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    return data, key, begin


def bit_slots(key: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit of the last byte: its place, its value, and the slot of each order."""
    byte = key & np.uint64(255)
    contexts = [words.mixed(((key >> np.uint64(8)) & np.uint64((1 << 8 * k) - 1)) * np.uint64(8) + np.uint64(k))
                for k in range(1, ORDER + 1)]
    for place in range(8):
        node = (byte | np.uint64(256)) >> np.uint64(8 - place)
        value = ((byte >> np.uint64(7 - place)) & np.uint64(1)).astype(np.int64)
        spread = words.mixed(node)
        yield place, value, np.stack([((c ^ spread) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
                                      % SLOTS + k * SLOTS for k, c in enumerate(contexts)])


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows the bytes before it, once for each batch."""
    for frame in frames:
        texts = [plain(t) for t in frame["text"]]
        data, key, begin = grams(texts)
        inside = np.ones(len(data), bool)
        inside[(begin[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
        found, n = np.unique(key[inside], return_counts=True)
        yield pd.DataFrame({"gram": found.view(np.int64), "n": n})


def _slot_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        n = frame["n"].to_numpy()
        slots, ones, every = [], [], []
        for _, value, slot in bit_slots(frame["gram"].to_numpy().view(np.uint64)):
            for s in slot:
                slots.append(s), ones.append(n * value), every.append(n)
        if len(n):
            found, at = np.unique(np.concatenate(slots), return_inverse=True)
            yield pd.DataFrame({"slot": found, "ones": np.bincount(at, np.concatenate(ones)).astype(np.int64),
                                "n": np.bincount(at, np.concatenate(every)).astype(np.int64)})


def _levels() -> np.ndarray:
    """Counts that one byte can stand for: exact up to 96, then in steps of 8 %."""
    out = list(range(97))
    while len(out) <= _MOST:
        out.append(int(out[-1] * 1.08) + 1)
    return np.array(out, np.float64)


LEVELS = _levels()


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + 0.4) / (np.maximum(zeros, 0) + 0.4)).astype(np.float32)


# Log-odds of a 1 for each pair of stored counts, as they are and without one occurrence of 0 or 1.
_ZEROS, _ONES = np.repeat(LEVELS, _MOST + 1), np.tile(LEVELS, _MOST + 1)
ODDS = _log_odds(_ZEROS, _ONES)
WITHOUT = np.stack([_log_odds(_ZEROS - 1, _ONES), _log_odds(_ZEROS, _ONES - 1)])


class Mixer:
    """Weights for each gate, and the table that refines their sum."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts                         # two stored counts in 16 bits for each slot
        self.weights = np.full(((ORDER + 1) * 8, ORDER), 0.4, np.float32)
        self.refined: np.ndarray | None = None

    def inputs(self, place: int, value: np.ndarray, slot: np.ndarray, left_out: bool):
        held = self.counts[slot]
        odds = WITHOUT[value[None, :], held] if left_out else ODDS[held]
        gate = (odds != 0).sum(axis=0) * 8 + place
        return odds, gate

    @staticmethod
    def step(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of a log-odds among the refining steps: the step below and the way to the next."""
        at = (np.clip(total, -7.99, 7.99) + 8) * (STEPS - 1) / 16
        low = at.astype(np.int64)
        return low, at - low

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.einsum("ki,ik->i", odds, self.weights[gate])

    def learn(self, key: np.ndarray, n: np.ndarray, batch: int = 512) -> None:
        """Gradient steps over grams that occur ``n`` times."""
        for i in range(0, len(key), batch):
            times = n[i:i + batch].astype(np.float32)
            for place, value, slot in bit_slots(key[i:i + batch]):
                odds, gate = self.inputs(place, value, slot, True)
                error = (value - 1 / (1 + np.exp(-np.clip(self.mixed(odds, gate), -20, 20)))) * times
                total = np.bincount(gate, times, len(self.weights))
                for k in range(ORDER):
                    push = np.bincount(gate, error * odds[k], len(self.weights))
                    self.weights[:, k] += (RATE * push / np.maximum(total, 1)).astype(np.float32)

    def outcomes(self, key: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each gate and step: how often such predictions were made, and how often a 1 came."""
        seen = np.zeros((2, len(self.weights) * STEPS))
        for place, value, slot in bit_slots(key):
            odds, gate = self.inputs(place, value, slot, True)
            low, way = self.step(self.mixed(odds, gate))
            for at, share in ((low, 1 - way), (low + 1, way)):
                seen[0] += np.bincount(gate * STEPS + at, share * n, seen.shape[1])
                seen[1] += np.bincount(gate * STEPS + at, share * n * value, seen.shape[1])
        return seen

    def refine(self, seen: np.ndarray) -> None:
        """Start from the step's own probability, worth 20 observations."""
        own = np.tile(1 / (1 + np.exp(-(np.arange(STEPS) * 16 / (STEPS - 1) - 8))), len(self.weights))
        self.refined = ((seen[1] + 20 * own) / (seen[0] + 20)).astype(np.float32)

    def log10(self, key: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each gram."""
        out = np.zeros(len(key))
        for place, value, slot in bit_slots(key):
            odds, gate = self.inputs(place, value, slot, False)
            total = self.mixed(odds, gate)
            low, way = self.step(total)
            table = gate * STEPS + low
            one = (1 / (1 + np.exp(-np.clip(total, -20, 20)))
                   + (1 - way) * self.refined[table] + way * self.refined[table + 1]) / 2
            one = np.clip(one, 1e-5, 1 - 1e-5)
            out += np.log10(np.where(value == 1, one, 1 - one))
        return out


def repeated_words(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each token, in the order of the texts, the share of the tokens before it that equal it."""
    place = np.arange(len(text)) - np.searchsorted(text, text)
    key = words.mixed(word + words.mixed(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    run = np.arange(len(text))
    earlier = np.empty(len(text), np.int64)
    earlier[order] = run - np.maximum.accumulate(np.where(new, run, 0))
    return earlier / np.maximum(place, 1)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for frame in frames:
        if len(frame):
            yield frame["gram"].to_numpy().view(np.uint64), frame["n"].to_numpy()


def train(texts: DataFrame) -> Mixer:
    """Fit the predictors on all of ``texts``.

    Counts of grams grow with the corpus and stay in Spark. What reaches the
    driver are the counts of at most ``ORDER * SLOTS`` slots.
    """
    spark = texts.sparkSession
    counted = common.store(texts.select("text").mapInPandas(_counted, "gram long, n long")
                           .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    slots = counted.mapInPandas(_slot_counts, "slot long, ones long, n long").groupBy("slot").agg(
        F.sum("ones").alias("ones"), F.sum("n").alias("n"))
    table = np.zeros(ORDER * SLOTS, np.uint16)
    found = slots.select(F.col("slot").cast("int"), F.col("n").cast("float"), F.col("ones").cast("float")).toArrow()
    if found.num_rows:
        slot, n, ones = (c.to_numpy() for c in found.columns)
        nearest = lambda x: np.minimum(np.searchsorted(LEVELS, x), _MOST).astype(np.uint16)
        table[slot] = nearest(n - ones) * np.uint16(_MOST + 1) + nearest(ones)
    shared = spark.sparkContext.broadcast(table)

    def learned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = Mixer(shared.value), 0
        for key, n in _batches(frames):
            order = np.random.default_rng(0).permutation(len(key))
            mixer.learn(key[order], n[order])
            total += int(n.sum())
        yield pd.DataFrame({"n": [total], "weights": [mixer.weights.ravel().tolist()]})

    mixer = Mixer(table)
    parts = counted.mapInPandas(learned, "n long, weights array<double>").where("n > 0").select(
        "n", F.posexplode("weights").alias("at", "weight"))
    means = parts.groupBy("at").agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("weight")).collect()
    for r in means:
        mixer.weights.flat[r["at"]] = r["weight"]
    weights = mixer.weights

    def outcomes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Mixer(shared.value)
        own.weights = weights
        seen = sum((own.outcomes(key, n) for key, n in _batches(frames)), np.zeros((2, len(weights) * STEPS)))
        at = np.flatnonzero(seen[0])
        yield pd.DataFrame({"at": at, "n": seen[0, at], "ones": seen[1, at]})

    seen = np.zeros((2, len(weights) * STEPS))
    for r in counted.mapInPandas(outcomes, "at long, n double, ones double").groupBy("at").agg(
            F.sum("n").alias("n"), F.sum("ones").alias("ones")).collect():
        seen[:, r["at"]] = r["n"], r["ones"]
    mixer.refine(seen)
    return mixer


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each group of texts, and how often its training texts hold them."""
    held: dict[int, list[np.ndarray]] = {}

    def total(part: int) -> pa.RecordBatch:
        found, at = np.unique(np.concatenate(held[part][::2]), return_inverse=True)
        n = np.bincount(at, np.concatenate(held[part][1::2]), len(found)).astype(np.int64)
        return pa.record_batch([pa.array(np.full(len(found), part, np.int32)), pa.array(found.view(np.int64)), pa.array(n)],
                               names=["part", "word", "n"])

    for batch in batches:
        parts, trains = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
        data, at = common.text_buffer(batch.column(1))
        for i, j in common.groups_of(at, np.diff(at), words.CHUNK_BYTES):
            hashed, counts = words.word_hashes(data[at[i]:at[j]], at[i:j + 1] - at[i])
            part, train = np.repeat(parts[i:j], counts), np.repeat(trains[i:j], counts)
            for p in np.unique(parts[i:j]).tolist():
                found, n = np.unique(hashed[part == p], return_inverse=True)
                held.setdefault(p, []).extend([found, np.bincount(n, train[part == p], len(found))])
    for p in held:
        yield total(p)


def score(docs: DataFrame, trains: str, group_bytes: int = GROUP_BYTES, word_share: float = 0.4) -> DataFrame:
    """Score every text of ``docs`` with a model of those texts for which ``trains`` holds.

    ``docs`` needs a unique ``doc_id`` and ``text``; ``trains`` is an SQL
    condition on its columns. A null text is empty: an end mark alone. With no
    training text every byte is a guess. ``word_share`` is the weight of whole
    words against bytes. Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score, bits_per_byte``: tokens are words and one
    end, ``base_score`` is that of token frequencies alone, scores are log10.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.expr(trains).alias("trains"))
    mixer = train(docs.where("trains"))
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")).repartition(groups, "part")

    asked = docs.select("part", "text", "trains").mapInArrow(_distinct_words, "part int, word long, n long")
    asked = common.store(asked, "asked-words")
    counts = common.store(asked.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    ends = docs.where("trains").count()
    n_all, kinds = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    answers = asked.select("part", "word").join(counts, "word")
    model = spark.sparkContext.broadcast(mixer)

    def scored(texts: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(answer["word"].to_numpy().view(np.uint64))
        word, n = answer["word"].to_numpy().view(np.uint64)[order], answer["n"].to_numpy()[order]
        out = []
        at = np.concatenate([[0], np.cumsum(texts["text"].str.len().to_numpy())])
        for i, j in common.groups_of(at[:-1], np.diff(at), 4 << 20):
            rows = texts.iloc[i:j]
            plains = [plain(t) for t in rows["text"]]
            data, key, begin = grams(plains)
            different, where = np.unique(key, return_inverse=True)
            byte = np.concatenate([model.value.log10(different[k:k + (1 << 16)]) for k in range(0, len(different), 1 << 16)])[where]
            ends_at = begin + [len(p) for p in plains]
            inside = np.zeros(len(data), bool)
            # A token begins where a text does, and after each space.
            inside[begin] = True
            inside[1:] |= data[:-1] == 32
            first = np.flatnonzero(inside)
            last = np.append(first[1:], len(data))
            last = np.minimum(last, ends_at[np.searchsorted(begin, first, side="right") - 1])
            sums = np.concatenate([[0.0], np.cumsum(byte)])
            spelled = sums[last] - sums[first]
            hashed, _ = words.word_hashes(data, np.array([0, len(data)]))
            is_end = data[first] == 10
            c = np.zeros(len(first))
            c[is_end] = ends
            if len(word):
                spot = np.minimum(np.searchsorted(word, hashed), len(word) - 1)
                c[~is_end] = np.where(word[spot] == hashed, n[spot], 0)
            token_text = np.searchsorted(begin, first, side="right") - 1
            base = np.log10((c + 0.5) / (n_all + 0.5 * (kinds + 1)))
            ids = np.zeros(len(first), np.uint64)
            ids[~is_end] = hashed
            # The more of a text has been read, the more its own words count.
            place = np.arange(len(first)) - np.searchsorted(token_text, token_text)
            own = OWN_SHARE * place / (place + 20)
            known = (1 - own) * word_share * c / max(n_all, 1) + own * repeated_words(token_text, ids)
            rest = (1 - own) * (1 - word_share)
            total = np.where(spelled > -300, np.log10(np.maximum(known + rest * 10.0 ** np.maximum(spelled, -300), 1e-300)),
                             np.where(known > 0, np.log10(np.maximum(known, 1e-300)), spelled + np.log10(rest)))
            per = lambda x: np.bincount(token_text, x, len(rows))
            length = np.array([len(p) for p in plains])
            out.append(pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "held_out": ~rows["trains"].to_numpy(bool),
                "n_tokens": per(np.ones(len(first))).astype(np.int64), "n_known": per(c > 0).astype(np.int64),
                "train_tokens": n_all, "base_score": per(base), "score": per(total),
                "bits_per_byte": -per(total) / np.log10(2) / length}))
        return pd.concat(out) if out else pd.DataFrame(columns=_SCORE_NAMES)

    return docs.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(scored, _SCORES)


_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
           "score double, bits_per_byte double")
_SCORE_NAMES = [x.split()[0] for x in _SCORES.split(", ")]


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out of the training."""
    return score(common.read(spark, sf_dir, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 5 <> 1")
