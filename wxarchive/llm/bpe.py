"""Byte-pair encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can never be
merged over, so a text may be cut there. The fragments are encoded on their own and the ids
are joined. Between words such cuts are everywhere, so most fragments are words, which repeat:
each distinct one is merged once and then looked up. Long unbroken runs are cut the same way,
which keeps a merge short however long the text is.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Fragments that one worker remembers; past this it starts over.
REMEMBERED = 300_000
#: Pieces longer than this many characters are cut at forced boundaries before merging.
LONG_PIECE = 64
WORD_END = "</w>"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How byte-level vocabularies split a text before merging, white space kept.
SPACED = rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+"
#: The same for vocabularies that mark word ends and drop white space.
UNSPACED = rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+"
SPACE_AFTER_WORD = re.compile(r"(?<=\S)(?= )")
SPACES_TOGETHER = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Codec(dict):
    """One vocabulary's encoder and decoder; as a dict, it maps a fragment to its packed ids."""

    def __init__(self, file: str):
        """`file`: the content of a tokenizer.json with a byte-level BPE model."""
        super().__init__()
        spec = json.loads(file)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("dropout"):
            raise ValueError("only deterministic byte-level BPE vocabularies are supported")
        self.marks_ends = model.get("end_of_word_suffix") == WORD_END
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        #: A word end is written as a space: words themselves hold none.
        as_bytes = lambda token: bytes(letters[x] for x in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)
        plain = {t: i for t, i in model["vocab"].items() if t not in self.special}
        ranks = {(as_bytes(t) if self.marks_ends else bytes(letters[x] for x in t)): i for t, i in plain.items()}
        self.pieces = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.inside = np.zeros((256, 256), bool)
        for token in ranks:
            pairs = np.frombuffer(token, np.uint8)
            self.inside[pairs[:-1], pairs[1:]] = True
        if not self.marks_ends and any(re.search(r"\S ", t.decode("utf-8", "ignore")) for t in ranks):
            raise ValueError("a token holds a space after a word, so words can't be encoded alone")
        self.merger = tiktoken.Encoding(
            "own", pat_str=r"[^ ]* " if self.marks_ends else SPACED, mergeable_ranks=ranks, special_tokens={}
        )
        self.split = regex.compile(UNSPACED if self.marks_ends else SPACED)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, fragment: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.merged_words(fragment) if self.marks_ends else self.merged(" " + fragment)
        packed = self[fragment] = packed_ids(ids)
        return packed

    def merged(self, fragment: str) -> list[int]:
        if len(fragment) <= LONG_PIECE:
            return self.merger.encode_ordinary(fragment)
        return [i for p in self.split.findall(fragment) for x in self.cut(p) for i in self.merger.encode_ordinary(x)]

    def merged_words(self, fragment: str) -> list[int]:
        plain = fragment if fragment.isascii() else unicodedata.normalize("NFC", fragment).replace("Σ", "σ")
        plain = plain.lower()
        if plain.isalpha() and len(plain) <= LONG_PIECE:
            return self.merger.encode_ordinary(plain + " ")
        ids: list[int] = []
        for word in self.split.findall(plain):
            *first, last = self.cut(word) if len(word) > LONG_PIECE else [word]
            for part in first:  # it has no end of its own: the last character alone carries one
                ids += self.inner(part)
            ids += self.merger.encode_ordinary(last + " ")
        return ids

    def inner(self, part: str) -> list[int]:
        return self.merger._encode_single_piece(part)

    def cut(self, piece: str) -> list[str]:
        """`piece` cut between characters whose neighbouring bytes no token holds together."""
        raw = np.frombuffer(piece.encode(), np.uint8)
        starts = np.flatnonzero((raw & 0xC0) != 0x80)[1:]
        at = np.flatnonzero(~self.inside[raw[starts - 1], raw[starts]]) + 1
        return [piece[a:b] for a, b in zip([0, *at], [*at, len(piece)], strict=True)]

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text. Strings of special tokens become those tokens."""
        if self.split_special and "<" in text and len(parts := self.split_special.split(text)) > 1:
            return b"".join(
                packed_ids([self.special[p]]) if i % 2 else self.encode_plain(p)
                for i, p in enumerate(parts)
            )
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if self.marks_ends:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        fragments = SPACE_AFTER_WORD.split(text) if SPACES_TOGETHER.search(text) else None
        if fragments is None:
            fragments = text.split(" ")
        else:  # only a space after a word is a certain cut: runs of spaces stay whole
            fragments[1:] = [x[1:] for x in fragments[1:]]
        first = packed_ids(self.merged(fragments[0])) if fragments[0] else b""
        return first + b"".join(map(self.__getitem__, fragments[1:]))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        joined = b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(file: str) -> Codec:
    """The worker's codec for a vocabulary file's content, kept between tasks."""
    return Codec(file)


def broadcast_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file, a few MB, for every executor; only Spark's driver needs to see `path`."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(text: Column, vocabulary) -> Column:
    """Packed token ids of a text column; a null text counts as empty."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(vocabulary.value)
        for batch in batches:
            yield batch.map(own.encode)

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, vocabulary) -> Column:
    """The text of packed token ids; null counts as no ids."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(vocabulary.value)
        for batch in batches:
            yield batch.map(own.decode)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, vocabulary) -> Column:
    """`ids`, the packed token ids of a text column, and `text`, what they decode to.

    Both come from one pass, so the ids don't leave the worker in between.
    """

    @F.pandas_udf("ids binary, text string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary.value)
        for batch in batches:
            ids = batch.map(own.encode)
            yield pd.DataFrame({"ids": ids, "text": ids.map(own.decode)})

    return there_and_back(F.coalesce(text, F.lit("")))
