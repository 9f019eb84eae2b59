"""Packing token sequences by concatenating documents and cutting at fixed lengths.

The first pass encodes every document and notes where it starts within its partition. Sums of
the partitions' token totals then give each partition its place in one long row of tokens, and
the second pass cuts that row into sequences of equal length. Only the last one needs padding.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm import bpe
from wxarchive.llm.shared import stored, texts

SEQUENCE_TOKENS = 4096
#: Documents whose pieces are handed on together, so that long texts don't pile up in memory.
BATCH_ROWS = 512


def pack(
    docs: DataFrame, vocabulary_file: str, end_id: int, length: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents, laid gaplessly into sequences of `length` tokens.

    A row is a run of one document's tokens within one sequence: `doc_id`, `start` (the
    document's tokens before it), `length`, `doc_tokens` (all of its tokens with the closing
    `end_id`), `sequence_id`, `offset` (place in the sequence) and `ids` (binary, little-endian
    unsigned 32-bit). Null and empty texts are the end id alone; repeated rows are packed as
    often as they occur; no documents give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = bpe.broadcast_vocabulary(spark, vocabulary_file)
    end = struct.pack("<I", end_id)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part, before = bpe.codec(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                some = batch.iloc[at : at + BATCH_ROWS]
                ids = [own.encode(t) + end for t in some["text"]]
                n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                ends = before + np.cumsum(n)
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "ids": ids, "part": part, "place": ends - n, "doc_tokens": n})
                before = int(ends[-1])

    rows = texts(docs, key, text).withColumnRenamed("key", "doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = stored(rows.mapInPandas(placed, f"doc_id {kind}, ids binary, part int, place long, doc_tokens long"))
    totals = sorted(rows.groupBy("part").agg(F.sum("doc_tokens")).toLocalIterator())
    starts = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0), strict=False))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                yield cut(batch.iloc[at : at + BATCH_ROWS], starts, length)

    return rows.mapInPandas(
        pieces, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def cut(docs: pd.DataFrame, starts: dict[int, int], length: int) -> pd.DataFrame:
    """The pieces of placed documents; `starts` has each partition's first global offset."""
    first = docs["part"].map(starts).to_numpy(np.int64) + docs["place"].to_numpy(np.int64)
    total = docs["doc_tokens"].to_numpy(np.int64)
    sequences = (first + total - 1) // length - first // length + 1
    row = np.repeat(np.arange(len(docs)), sequences)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(sequences) - sequences, sequences)
    sequence = first[row] // length + nth
    begin = np.maximum(sequence * length, first[row])
    end = np.minimum((sequence + 1) * length, (first + total)[row])
    ids, start = docs["ids"].to_numpy(), begin - first[row]
    return pd.DataFrame(
        {
            "doc_id": docs["doc_id"].to_numpy()[row],
            "start": start,
            "length": end - begin,
            "doc_tokens": total[row],
            "sequence_id": sequence,
            "offset": begin - sequence * length,
            "ids": [ids[r][4 * a : 4 * b] for r, a, b in zip(row, start, start + end - begin, strict=True)],
        }
    )
