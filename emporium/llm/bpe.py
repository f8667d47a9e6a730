"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, and that encoding has one last token. A suffix
automaton over the vocabulary lists the tokens that end at each position; the one that is
compatible with the last token of the prefix before it is stored. Following the stored
tokens back from the end gives exactly the ids that merging pairs by rank would give, in
time linear in the word's length.

The vocabulary is a ``tokenizers`` file of a lower-casing BPE model with byte-level
characters and a word-end suffix. Its path is an argument; the file must be reachable from
every executor.

Defined cases: a null text counts as empty and has no tokens; the literal strings of special
tokens in a text become those tokens; repeated rows are encoded once each; an empty table
gives an empty result; the result has fixed columns, so other input columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import exact_ids, with_id_type

# Characters that the tokeniser's white-space class has; str.split() also splits at U+001C..U+001F.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
# Added to a word's last character, so that tokens at a word's end differ from the others.
WORD_END = 0x1000
NEVER = 1 << 60
CACHED_WORDS = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PrefixEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.id_text = {i: str(i) for i in self.tokens}
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.pieces = regex.compile(splits[0], regex.V0)
        self.bytes = byte_characters()
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.ids = {self._symbols(t): i for t, i in model["vocab"].items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.made_of: dict[str, tuple[str, str, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(self._symbols, pair if isinstance(pair, list) else pair.split(" "))
            if left + right in self.made_of:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.rank[left, right] = rank
            self.made_of[left + right] = (left, right, rank)
        self.edges = functools.cache(self._edges)
        self.stable = functools.cache(self._stable)
        self.automaton = ahocorasick.Automaton()
        for token in filter(self.stable, self.ids):
            self.automaton.add_word(token, (token, len(token)))
        self.automaton.make_automaton()
        # For each token, which tokens may follow it; the empty string stands for a word's start.
        self.follows: dict[str, dict[str, bool]] = {}
        self.words: dict[str, list[int]] = {}

    def _symbols(self, token: str) -> str:
        """The token with its word-end suffix folded into the last character."""
        if token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def _edges(self, token: str, side: int) -> list[tuple[str, int]]:
        """Parts that lie at one edge of the token while it forms, each with the rank that uses it up."""
        parts, used = [], NEVER
        while True:
            parts.append((token, used))
            if token not in self.made_of:
                return parts
            used = self.made_of[token][2]
            token = self.made_of[token][side]

    def _crossing(self, left: str, right: str) -> int:
        """The lowest rank at which a merge would join the two tokens across their border."""
        lowest = NEVER
        for a, a_used in self.edges(left, 1):
            for b, b_used in self.edges(right, 0):
                rank = self.rank.get((a, b), NEVER)
                # Of equal pairs the leftmost merges first: the one inside the left token goes before.
                if rank < a_used and rank <= b_used:
                    lowest = min(lowest, rank)
        return lowest

    def compatible(self, left: str, right: str) -> bool:
        """Whether the text of both tokens together encodes to these two tokens."""
        return not left or self._crossing(left, right) == NEVER

    def _stable(self, token: str) -> bool:
        """Whether the token's own text encodes to the token."""
        if token not in self.made_of:
            return len(token) == 1
        left, right, rank = self.made_of[token]
        return self.stable(left) and self.stable(right) and self._crossing(left, right) == rank

    def encode_piece(self, piece: str) -> list[int]:
        word = piece if piece.isascii() and piece.isprintable() else "".join([self.bytes[b] for b in piece.encode()])
        word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        last: list[str | None] = [""] + [None] * len(word)
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] is None and (before := last[end - length]) is not None:
                allowed = self.follows.get(before)
                if allowed is None:
                    allowed = self.follows[before] = {}
                fits = allowed.get(token)
                if fits is None:
                    fits = allowed[token] = self.compatible(before, token)
                if fits:
                    last[end] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            ids.append(self.ids[token])
            at -= len(token)
        return ids[::-1]

    def _encode_plain(self, text: str) -> list[int]:
        if not text.isascii():
            # Letters are lower-cased one by one, so a capital sigma has no special form at a word's end.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        ids: list[int] = []
        known = self.words
        for word in SPACE.split(text) if SEPARATORS.search(text) else text.split():
            found = known.get(word)
            if found is None:
                found = [i for piece in self.pieces.findall(word) for i in self.encode_piece(piece)]
                if len(word) <= 64:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                        self.follows.clear()
                    known[word] = found
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        if self.split_special is None or "<|" not in text:
            return self._encode_plain(text)
        ids = []
        for part in self.split_special.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces, which is what a file without a decoder asks for."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> PrefixEncoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return PrefixEncoder(path)


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: id and ``token_ids``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "token_ids": [encoder.encode(t) for t in batch["text"]]})

    found = exact_ids(docs, id_column, text_column).fillna("", "text").mapInPandas(run, "id string, token_ids array<int>")
    return with_id_type(found, docs, id_column)


def decode(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """One row per list of token ids: id and the decoded ``text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [encoder.decode(t) for t in batch["token_ids"]]})

    found = encoded.select(F.col(id_column).cast("string").alias("id"), "token_ids").mapInPandas(run, "id string, text string")
    return with_id_type(found, encoded, id_column)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode and decode every text in one pass, returning lengths and SHA-256 digests instead of the lists.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` (of the decoded text).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                listed = " ".join(map(encoder.id_text.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    schema = "id string, n_tokens long, ids_sha256 string, decoded_sha256 string"
    found = exact_ids(docs, id_column, text_column).fillna("", "text").mapInPandas(run, schema)
    return with_id_type(found, docs, id_column)
