"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of every prefix of a word ends in exactly one token. So a
word is encoded by an automaton over the reversed vocabulary, which names the
tokens that a prefix can end in; the one that is compatible with the token
before it (BPE would never merge across their border) is stored as the last
token of that prefix. Following the stored tokens back from the end gives
the ids. Words share the prefixes found so far, and the work is linear in a
word, however long it is.

Encoding needs no shuffle: each document is one row of a map. The vocabulary
(a fixed file) is broadcast, and each Python worker remembers the words it
has encoded, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: Words, prefixes and pairs of tokens that a worker remembers at most, about
#: 30 MB together; it then starts afresh. Words above the length are encoded
#: each time.
REMEMBERED_WORDS = 200_000
REMEMBERED_PREFIXES = 2_000
REMEMBERED_PAIRS = 100_000
REMEMBERED_LENGTH = 64

#: The vocabulary file read when none is named.
VOCABULARY_FILE = "byte_bpe_50k.json"

WORDS = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?[^\s\w]+|\s+(?!\S)|\s+")


def _odd_characters() -> re.Pattern:
    """Characters that WORDS may file under another class than the pre-tokeniser does.

    These are the underscore, four control characters, numbers that are no
    decimal digits, code points this Python's character table lacks, and, to
    keep the test fast, everything beyond the basic plane.
    """
    odd = [
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code)) in ("No", "Nl", "Cn") or code in (0x5F, 0x1C, 0x1D, 0x1E, 0x1F)
    ]
    return re.compile(f"[{re.escape(''.join(odd))}\U00010000-\U0010ffff]")


def _byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str | None = None) -> dict:
    """The tables of a byte-level BPE file, as plain data that can be broadcast.

    ``tokens`` maps a token's bytes (as Latin-1 text) to its id, ``merges``
    maps a pair of ids to its place in the merge order and the merged id,
    and ``specials`` maps the text of special tokens to their ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    to_byte = _byte_characters()
    vocab = spec["model"]["vocab"]
    merges = {}
    for place, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = (place, vocab[left + right])
    return {
        "tokens": {"".join(chr(to_byte[c]) for c in token): i for token, i in vocab.items()},
        "merges": merges,
        "specials": {t["content"]: t["id"] for t in spec.get("added_tokens", [])},
        "worker": {},
    }


class Encoder:
    """Encodes text with the tables of ``read_vocabulary``."""

    def __init__(self, vocabulary: dict):
        tokens, self.merges = vocabulary["tokens"], vocabulary["merges"]
        self.halves = {merged: (place, *pair) for pair, (place, merged) in self.merges.items()}
        self.length = {i: len(token) for token, i in tokens.items()}
        self.bytes_of = {i: token.encode("latin-1") for token, i in tokens.items()}
        self.bytes_of |= {i: text.encode() for text, i in vocabulary["specials"].items()}
        self.packed = {i: i.to_bytes(4, "little") for i in tokens.values()}
        self.endings: dict = {}
        for token, i in tokens.items():
            state = self.endings
            for char in reversed(token):
                state = state.setdefault(char, {})
            state[None] = i
        self.specials = vocabulary["specials"]
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.odd = _odd_characters()
        self.splitter = ByteLevel(add_prefix_space=False)
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.prefixes: dict[str, tuple[int, bytes]] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Undo the merges of both tokens from the latest to the earliest. At
        each step the two parts that touch at the border must not have a
        merge that BPE would have made before the one just undone.
        """
        limit = (sys.maxsize, 0)
        while True:
            merge = self.merges.get((left, right))
            if merge is not None and (merge[0], 0) < limit:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            # Of equal merges BPE makes the leftmost first, so a merge on the
            # right of the border is later than the same merge across it.
            if b is None or (a is not None and a[0] > b[0]):
                limit, left = (a[0], 0), a[2]
            else:
                limit, right = (b[0], 1), b[1]

    def fit(self, left: int, right: int) -> bool:
        """``compatible``, remembered."""
        fits, pair = self.fits, (left, right)
        known = fits.get(pair)
        if known is None:
            if len(fits) >= REMEMBERED_PAIRS:
                fits.clear()
            known = fits[pair] = self.compatible(left, right)
        return known

    def tokens_ending(self, text: str, end: int) -> list[int]:
        """Tokens that ``text[:end]`` can end in, the shortest first."""
        found, state = [], self.endings
        for at in range(end - 1, -1, -1):
            state = state.get(text[at])
            if state is None:
                break
            if None in state:
                found.append(state[None])
        return found

    def encode_prefix(self, text: str) -> tuple[int, bytes]:
        """The last token of a short text and all its packed ids."""
        known = self.prefixes.get(text)
        if known is not None:
            return known
        for token in reversed(self.tokens_ending(text, len(text))):
            before = text[: -self.length[token]]
            if not before:
                found = token, self.packed[token]
                break
            last, ids = self.encode_prefix(before)
            if self.fit(last, token):
                found = token, ids + self.packed[token]
                break
        if len(self.prefixes) >= REMEMBERED_PREFIXES:
            self.prefixes.clear()
        self.prefixes[text] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-tokenised word as little-endian unsigned 32-bit integers."""
        text = word.encode("utf-8", "replace").decode("latin-1")
        if len(text) <= REMEMBERED_LENGTH:
            return self.encode_prefix(text)[1]
        last, length = [-1], self.length
        for end in range(1, len(text) + 1):
            for token in reversed(self.tokens_ending(text, end)):
                before = end - length[token]
                if not before or self.fit(last[before], token):
                    last.append(token)
                    break
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        return np.array(ids[::-1], "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        if self.odd.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts, at = [], 0
        for match in self.special.finditer(text):
            parts += [self._encode_plain(text[at : match.start()]), self.specials[match[0]].to_bytes(4, "little")]
            at = match.end()
        parts.append(self._encode_plain(text[at:] if at else text))
        return b"".join(parts)

    def _encode_plain(self, text: str) -> bytes:
        known, words = self.known, self.words(text)
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            pass
        out = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        table = self.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def encoder_of(vocabulary: dict) -> Encoder:
    """The worker's encoder for a broadcast vocabulary, built on first use and kept with it."""
    worker = vocabulary["worker"]
    if "encoder" not in worker:
        worker["encoder"] = Encoder(vocabulary)
        # The encoder has its own tables of tokens.
        vocabulary["tokens"] = None
    return worker["encoder"]


def tokenize(
    docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it back.

    Returns one row per input row: the id column, ``ids`` (binary,
    little-endian unsigned 32-bit token ids), ``n_tokens`` and ``decoded``
    (the text that the ids stand for). A null text counts as empty and gives
    no ids; a null id stays null; repeated rows give repeated results. Other
    columns of ``docs`` take no part.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch["_text"]]
            yield pd.DataFrame(
                {
                    "_id": batch["_id"],
                    "ids": ids,
                    "n_tokens": [len(packed) // 4 for packed in ids],
                    "decoded": [encoder.decode(packed) for packed in ids],
                }
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .mapInPandas(run, f"_id {kind}, ids binary, n_tokens bigint, decoded string")
        .withColumnRenamed("_id", id_col)
    )


def token_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 digests of the ids and the decoded text, per document."""
    return tokens.select(
        id_col,
        "n_tokens",
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
