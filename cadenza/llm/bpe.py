"""Byte-pair encoding by backtracking, and decoding by an offset table.

For each word an Aho-Corasick automaton finds the longest token at every position. The encoder
takes the longest token that may follow the one before, else the next shorter one, and steps
back where none fits. Two tokens may stand side by side if the merges would never have joined
anything across their border, which a walk back through their merges decides; the answers are
kept in a table. The only sequence whose neighbours all fit is the one the merges give, so the
result is exact and the time linear in the word's length.

The vocabulary is a file of the `tokenizers` library for word-wise BPE with an end-of-word
suffix: text in Unicode form C and lower case, words cut by the file's own pattern.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINAL = 256  # added to the last byte of a word
_CACHED_WORDS = 400_000
# What str.split takes for white space and the vocabulary's pattern does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the
    others from code 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class OffsetTable:
    """Texts by number, joined with blanks: one copy of all bytes, and where each text starts."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode() + b" " for t in texts]
        self.bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])

    def join(self, numbers: np.ndarray) -> bytes:
        starts = self.offsets[numbers]
        lengths = self.offsets[numbers + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        at = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.bytes[at[:-1]].tobytes()


class Vocabulary:
    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        suffix, letters = model["end_of_word_suffix"], _byte_letters()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        texts = dict(sorted([(n, t) for t, n in [*model["vocab"].items(), *special.items()]]))
        self.texts = OffsetTable([texts.get(n, "") for n in range(max(texts) + 1)])
        self.numerals = OffsetTable([str(n) for n in range(max(texts) + 1)])

        def symbols(token: str) -> str:
            last = token.endswith(suffix) and len(token) > len(suffix)
            codes = [letters[c] for c in (token.removesuffix(suffix) if last else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + _FINAL * last)

        vocab = model["vocab"]
        self.spelling = {symbols(t): n for t, n in vocab.items()}
        self.length = {n: len(s) for s, n in self.spelling.items()}
        self.automaton = ahocorasick.Automaton()
        for s, n in self.spelling.items():
            self.automaton.add_word(s, n)
        self.automaton.make_automaton()
        self.joined: dict[tuple[int, int], tuple[int, int]] = {}  # pair: (rank, token)
        self.halves: dict[int, tuple[int, int, int]] = {}  # token: (rank, left, right)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.joined.setdefault(pair, (rank, token))
            self.halves.setdefault(token, (rank, *pair))
        self.beside: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split.replace(r"\s", r"\p{White_Space}"))

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text keeps the border between these two tokens."""
        known = self.beside.get((left, right))
        if known is not None:
            return known
        # Undo the merges of both tokens, the latest first. A merge across the border would have
        # come before the one just undone, if its rank is lower (or equal and further left).
        a, b, fits = left, right, True
        limit = (len(self.joined) + 1, 0)
        while True:
            across = self.joined.get((a, b))
            if across and (across[0], 1) < limit:
                fits = False
                break
            of_a, of_b = self.halves.get(a, (-1, a, a)), self.halves.get(b, (-1, b, b))
            if of_a[0] < 0 and of_b[0] < 0:
                break
            if of_a[0] > of_b[0]:
                limit, a = (of_a[0], 1), of_a[2]
            else:
                limit, b = (of_b[0], 2), of_b[1]
        if len(self.beside) > 4 * _CACHED_WORDS:
            self.beside.clear()
        self.beside[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        text = raw[:-1].decode("latin-1") + chr(raw[-1] + _FINAL)
        longest = [0] * len(text)
        for end, token in self.automaton.iter(text):  # by growing end, so the longest stays
            longest[end - self.length[token] + 1] = token
        out: list[int] = []
        dead = bytearray(len(text) + 1)
        at, token = 0, longest[0]
        while at < len(text):
            size = self.length[token]
            while size:
                if not dead[at + size] and (not out or self.may_follow(out[-1], token)):
                    break
                size -= 1
                while size and (shorter := self.spelling.get(text[at:at + size])) is None:
                    size -= 1
                token = shorter if size else token
            if size:
                out.append(token)
                at += size
                token = longest[at] if at < len(text) else 0
            else:
                dead[at] = 1
                token = out.pop()
                at -= self.length[token]
        return out

    def _piece(self, piece: str) -> bytes:
        numbers = [n for word in self.pattern.findall(piece) for n in self.encode_word(word)]
        if len(self.words) >= _CACHED_WORDS:
            self.words.clear()
        self.words[piece] = found = np.array(numbers, np.uint32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token numbers of a text; the names of special tokens in it are those tokens."""
        out = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.uint32).tobytes())
                continue
            # letter by letter, so a final sigma is lowered like any other
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces = [part] if _SEPARATORS.search(part) else part.split()
            known = self.words.get
            out += [known(p) or self._piece(p) for p in pieces]
        return np.frombuffer(b"".join(out), np.uint32)

    def decode(self, tokens: np.ndarray) -> str:
        """The tokens' texts, joined with blanks."""
        return self.texts.join(np.asarray(tokens, np.int64)).decode()


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text, to be handed to the functions below."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _mapped(documents: DataFrame, definition: str, schema: str, make) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(shared.value)
        for f in frames:
            for first in range(0, len(f), 256):
                yield make(vocabulary, f.iloc[first:first + 256])

    return documents.mapInPandas(run, schema)


def encode_documents(documents: DataFrame, definition: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, tokens): the token numbers of every whole text.

    A null or empty text has no tokens. Repeated rows give a row each; other columns are ignored.
    """
    def make(vocabulary: Vocabulary, f: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": f["doc_id"], "tokens": [vocabulary.encode(t).astype(np.int32) for t in f["text"]]})

    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _mapped(rows, definition, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>", make)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, text): what the token numbers of `encode_documents` stand for."""
    def make(vocabulary: Vocabulary, f: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": f["doc_id"], "text": [vocabulary.decode(t) for t in f["tokens"]]})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return _mapped(encoded, definition, f"doc_id {kind}, text string", make)


def token_digests(documents: DataFrame, definition: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): both directions in one pass, as digests.

    The digests are of the decimal numbers joined with blanks, and of the decoded text in UTF-8.
    Nulls and repeated rows are treated as by `encode_documents`.
    """
    def make(vocabulary: Vocabulary, f: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for name, text in zip(f["doc_id"], f["text"]):
            tokens = vocabulary.encode(text).astype(np.int64)
            rows.append((name, len(tokens), hashlib.sha256(vocabulary.numerals.join(tokens)).hexdigest(),
                         hashlib.sha256(vocabulary.texts.join(tokens)).hexdigest()))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return _mapped(rows, definition, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", make)
