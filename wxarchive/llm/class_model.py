"""Language-model scores from a bigram model over word classes.

First, the most frequent words stand for themselves and all others for their endings; these units
are sorted into classes by exchange: each moves to the class where the class bigrams of the corpus
become most likely, until none gains. Then every word of the training texts joins the class that its
own neighbours' classes make most likely; only words not seen there go by their endings. A text's
probability is the product of its class transitions and of each word's share of its class. All words
and bigrams of the training texts are counted.

Texts are parted into words once and kept in chunks: each holds its different words, and its texts as
places of words among them. So a word is counted, and its class looked up, once for a chunk. The words
of all chunks are dealt out in shares, which hold every chunk's record of their words; a share finds
the classes and answers each chunk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import column, stored

#: Units that are sorted into classes: frequent words, and endings of the others.
WORD_UNITS, ENDING_UNITS = 512, 64
CLASSES = 48
EXCHANGE_ROUNDS = 8
#: A chunk ends with the text that brings it to so many words.
CHUNK_TOKENS = 1 << 20
#: Classes of the word after, then of the word before.
SLOTS = 2 * CLASSES
#: The end of a text, counted as a word. Words hold no white space.
END = b"\n"
SMOOTHING = 0.5


def words_of(text: str) -> list[bytes]:
    """The text's words in lower case (A-Z only), parted by ASCII white space, then the end."""
    return [*text.encode().lower().split(), END]


def unit_of_ending(word: bytes) -> int:
    return WORD_UNITS + zlib.crc32(word[-3:]) % ENDING_UNITS


class Units(dict):
    """The unit of every word."""

    def __missing__(self, word: bytes) -> int:
        return unit_of_ending(word)


def exchange(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, given how often units follow each other.

    Maximises the likelihood of the class bigrams. Units start in classes by frequency.
    """
    counts = bigrams.astype(np.float64)
    n = counts.sum(axis=0) + counts.sum(axis=1)
    own = np.empty(len(n), np.int64)
    own[np.argsort(-n, kind="stable")] = np.arange(len(n)) % classes
    log = lambda x: x * np.log(np.maximum(x, 1))
    member = np.eye(classes)[own]
    after, before = counts @ member, counts.T @ member  # by unit: the classes that follow, that precede
    between = member.T @ after
    for _ in range(EXCHANGE_ROUNDS):
        moved = 0
        for w in np.argsort(-n, kind="stable"):
            if not n[w]:
                break
            a, self_ = own[w], counts[w, w]
            out, in_ = after[w].copy(), before[w].copy()
            out[a] -= self_
            in_[a] -= self_
            between[a] -= out
            between[:, a] -= in_
            between[a, a] -= self_
            left, right = between.sum(axis=1), between.sum(axis=0)
            gain = (log(between + out) - log(between)).sum(axis=1) + (log(between + in_[:, None]) - log(between)).sum(axis=0)
            same = np.diag(between)
            gain += log(same + out + in_ + self_) - log(same + out) - log(same + in_) + log(same)
            gain -= log(left + out.sum() + self_) - log(left) + log(right + in_.sum() + self_) - log(right)
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-6 else a
            between[b] += out
            between[:, b] += in_
            between[b, b] += self_
            if b != a:
                own[w] = b
                after[:, a] -= counts[:, w]
                after[:, b] += counts[:, w]
                before[:, a] -= counts[w]
                before[:, b] += counts[w]
                moved += 1
        if not moved:
            break
    return own


class Places(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def packed(values: np.ndarray) -> bytes:
    """Integers in few bytes. First come the lowest bytes of all, so that the high ones, mostly zeros, take little room."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(values: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zlib.decompress(values), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


CHUNK = """chunk long, keys array<string>, training array<boolean>, lengths array<long>, places binary,
    words array<binary>, counts array<long>"""


def in_chunks(rows: DataFrame) -> DataFrame:
    """The texts of `rows` (key: string, text, training) in chunks.

    `words` are a chunk's different words, the end first, with their `counts` in training texts.
    `places` has the place in `words` of every word, text by text, as packed 32-bit integers;
    `lengths` has each text's number of words.
    """

    def chunk(number: int, places: Places, texts: list[tuple[str, bool, np.ndarray]]) -> pd.DataFrame:
        keys, training, own = zip(*texts, strict=True)
        lengths, every = [len(x) for x in own], np.concatenate(own)
        counts = np.bincount(every[np.repeat(training, lengths)], minlength=len(places))
        row = (number, list(keys), list(training), lengths, packed(every), list(places), counts)
        return pd.DataFrame([row], columns=["chunk", "keys", "training", "lengths", "places", "words", "counts"])

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        places, texts, tokens = Places({END: 0}), [], 0
        for batch in batches:
            for key, training, text in zip(batch["key"], batch["training"], batch["text"], strict=True):
                texts.append((key, training, np.fromiter(map(places.__getitem__, words_of(text)), np.int32)))
                tokens += len(texts[-1][2])
                if tokens >= CHUNK_TOKENS:
                    yield chunk(number, places, texts)
                    number, places, texts, tokens = number + 1, Places({END: 0}), [], 0
        if texts:
            yield chunk(number, places, texts)

    return rows.mapInPandas(chunks, CHUNK)


def training_moves(chunk) -> tuple[np.ndarray, np.ndarray]:
    """The places of all neighbouring words in a chunk's training texts; a text follows the end of another."""
    after = unpacked(chunk.places, np.int32).astype(np.int64)
    before = np.r_[0, after[:-1]]
    training = np.repeat(chunk.training.astype(bool), chunk.lengths)
    return before[training], after[training]


def count_bigrams(chunks: DataFrame, units) -> np.ndarray:
    """How often each unit follows each other one in training texts."""
    size = WORD_UNITS + ENDING_UNITS

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, own = np.zeros(size * size, np.int64), Units(units.value)
        for batch in batches:
            for chunk in batch.itertuples():
                unit = np.fromiter(map(own.__getitem__, chunk.words), np.int64, len(chunk.words))
                before, after = training_moves(chunk)
                sums += np.bincount(unit[before] * size + unit[after], minlength=size * size)
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"pair": at, "n": sums[at]})

    pairs = chunks.select("training", "lengths", "places", "words").mapInPandas(counted, "pair long, n long")
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size, np.int64)
    out[pairs["pair"].to_numpy(np.int64)] = pairs["n"].to_numpy(np.int64)
    return out.reshape(size, size)


def classify(chunks: DataFrame, units, unit_class: np.ndarray, between: np.ndarray) -> DataFrame:
    """The class of every word by the classes that its neighbours' units are in, or by its ending if no training text has it.

    One row per chunk and share of the words: `chunk`, the words' `places` there, their `classes` and
    `n`, how often all training texts have them. One row of each share has `words_in`, its number of
    different training words by class. There are as many shares as chunks, so neither grows with the corpus.
    """
    shares = max(1, chunks.count())

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Units(units.value)
        for batch in batches:
            for chunk in batch.itertuples():
                near = unit_class[np.fromiter(map(own.__getitem__, chunk.words), np.int64, len(chunk.words))]
                share = np.fromiter(map(zlib.crc32, chunk.words), np.int64, len(chunk.words)) % shares
                order = np.argsort(share, kind="stable")
                rank = np.argsort(order)
                before, after = training_moves(chunk)
                found, times = np.unique(np.r_[rank[before] * SLOTS + near[after], rank[after] * SLOTS + CLASSES + near[before]], return_counts=True)
                owner, slot = np.divmod(found, SLOTS)
                widths = np.bincount(owner, minlength=len(order)).astype(np.uint8)
                starts = np.flatnonzero(np.r_[True, np.diff(share[order]) > 0])
                ends = np.r_[starts[1:], len(order)]
                rows = []
                for a, b, c, d in zip(starts, ends, np.searchsorted(owner, starts), np.searchsorted(owner, ends), strict=True):
                    words = zlib.compress(b" ".join(chunk.words[order[a:b]]), 1)
                    rows.append((share[order[a]], chunk.chunk, words, packed(order[a:b].astype(np.int32)), packed(chunk.counts[order[a:b]]), packed(widths[a:b]), packed(slot[c:d].astype(np.uint8)), packed(times[c:d])))
                yield pd.DataFrame(rows, columns=["share", "chunk", "words", "places", "counts", "widths", "slots", "times"])

    logs = np.log(between + SMOOTHING)
    sizes = np.log((between + SMOOTHING).sum(axis=1)), np.log((between + SMOOTHING).sum(axis=0))

    def chosen(rows: pd.DataFrame) -> pd.DataFrame:
        every = lambda name, kind: np.concatenate([unpacked(x, kind) for x in rows[name]])
        own = [zlib.decompress(x).split(b" ") for x in rows["words"]]
        known: dict[bytes, int] = {}
        word = np.array([known.setdefault(w, len(known)) for ws in own for w in ws])
        n = np.bincount(word, every("counts", np.int64)).astype(np.int64)
        slots = np.repeat(word, every("widths", np.uint8)) * SLOTS + every("slots", np.uint8)
        near = np.bincount(slots, every("times", np.int64), len(known) * SLOTS).reshape(-1, SLOTS)
        after, before = near[:, :CLASSES], near[:, CLASSES:]
        fit = after @ logs.T + before @ logs - after.sum(axis=1)[:, None] * sizes[0] - before.sum(axis=1)[:, None] * sizes[1]
        classes = np.where(n > 0, fit.argmax(axis=1), unit_class[[unit_of_ending(w) for w in known]]).astype(np.uint8)
        ends = np.cumsum([len(ws) for ws in own])[:-1]
        return pd.DataFrame({
            "chunk": rows["chunk"], "places": rows["places"],
            "classes": [packed(x) for x in np.split(classes[word], ends)], "n": [packed(x) for x in np.split(n[word], ends)],
            "words_in": [np.bincount(classes[n > 0], minlength=CLASSES), *[None] * (len(rows) - 1)],
        })

    schema = "share long, chunk long, words binary, places binary, counts binary, widths binary, slots binary, times binary"
    shared = chunks.select("chunk", "training", "lengths", "places", "words", "counts").mapInPandas(dealt, schema)
    return shared.groupBy("share").applyInPandas(chosen, "chunk long, places binary, classes binary, n binary, words_in array<long>")


def with_classes(chunks: DataFrame, classed: DataFrame) -> DataFrame:
    """One row per text: the classes of its words (one byte each, after that of an end), and sums over its words."""

    def looked_up(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.iloc[0]
        every = lambda name, kind: np.concatenate([unpacked(x, kind) for x in known[name]])
        order = np.argsort(every("places", np.int32))
        classes, n = every("classes", np.uint8)[order], every("n", np.int64)[order]
        places = unpacked(chunk["places"], np.int32)
        ends = np.cumsum(chunk["lengths"])
        starts = ends - chunk["lengths"]
        walk = np.r_[classes[0], classes[places]]
        return pd.DataFrame({
            "key": chunk["keys"], "training": chunk["training"], "n_tokens": chunk["lengths"],
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[places], starts),
            "word_logs": np.add.reduceat(np.log10(n + SMOOTHING)[places], starts),
            "classes": [walk[a : b + 1].tobytes() for a, b in zip(starts, ends, strict=True)],
        })

    texts, known = chunks.select("chunk", "keys", "training", "lengths", "places"), classed.drop("words_in")
    schema = "key string, training boolean, n_tokens long, n_known long, word_logs double, classes binary"
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(looked_up, schema)


def moves_of(classes: bytes) -> np.ndarray:
    """Each step from class to class as one number."""
    own = np.frombuffer(classes, np.uint8).astype(np.int64)
    return own[:-1] * CLASSES + own[1:]


def count_moves(found: DataFrame) -> np.ndarray:
    """How often each class follows each other one in the texts of `found`."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for classes in batch["classes"]:
                sums += np.bincount(moves_of(classes), minlength=len(sums))
        yield pd.DataFrame({"move": np.arange(len(sums)), "n": sums})

    out = np.zeros(CLASSES * CLASSES)
    for move, n in found.select("classes").mapInPandas(counted, "move int, n long").groupBy("move").agg(F.sum("n")).collect():
        out[move] = n
    return out.reshape(CLASSES, CLASSES)


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row's whole text under models learnt from the rows where `training` holds.

    Columns: `key`, `n_tokens` (words and the end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (log10 probability by word frequency alone) and `score` (by the class
    model). Null and empty texts consist of their end. Without training rows every word is equally
    unlikely. Repeated rows are scored, and counted in training, each.
    """
    own = column(key)
    rows = docs.select(own.cast("string").alias("key"), F.coalesce(column(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    chunks = stored(in_chunks(rows))
    counts = chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).filter("w.counts > 0")
    counts = counts.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(WORD_UNITS).toPandas()
    units = rows.sparkSession.sparkContext.broadcast({bytes(w): i for i, w in enumerate(top["word"])})
    bigrams = count_bigrams(chunks, units)
    unit_class = exchange(bigrams)
    between = np.zeros((CLASSES, CLASSES))
    np.add.at(between, (unit_class[:, None], unit_class[None, :]), bigrams)
    classed = stored(classify(chunks, units, unit_class, between))
    found = stored(with_classes(chunks, classed))

    # The share of a word in its class needs the class's tokens and how many different words they are.
    between = count_moves(found.filter("training"))
    size_of, words_in = between.sum(axis=0), np.zeros(CLASSES)
    for c, words in classed.select(F.posexplode("words_in")).groupBy("pos").agg(F.sum("col")).collect():
        words_in[c] = words
    total, distinct = int(size_of.sum()), int(words_in.sum())
    moves = np.log10((between + SMOOTHING) / (between + SMOOTHING).sum(axis=1, keepdims=True))
    steps = (moves - np.log10(size_of + SMOOTHING * (words_in + 1))[None, :]).ravel()

    @F.pandas_udf("double")
    def walked(classes: pd.Series) -> pd.Series:
        return pd.Series([float(steps[moves_of(c)].sum()) for c in classes], dtype=float)

    every = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return found.select(
        F.col("key").cast(docs.select(own).schema[0].dataType).alias(key),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * every).alias("base_score"),
        (F.col("word_logs") + walked("classes")).alias("score"),
    )
