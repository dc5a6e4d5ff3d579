"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens. Its states are the tokens themselves ("the last arc
read was x"), and it accepts exactly the token sequences that the merge rules
produce. It starts with one symbol per arc, every symbol allowed after every
other. Each merge (a, b), in rank order, then adds a gadget:

- the arc for b is cut from the state of a, because the pair is always merged;
- a new token ab gets the arcs into a and the arcs out of b, as they are then.

Copying those arcs would take quadratic memory, so a token only records whose
arcs it copied and when; a cut made later to the original doesn't affect the
copy. Whether an arc exists is settled once by following these records and then
kept in a transition table.

Every prefix of an accepted sequence is accepted too, and each text has exactly
one accepted sequence. So a word is encoded left to right along the longest arcs,
never visiting a position twice once it has led nowhere. Decoding emits the label
of each arc.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.tables import read_table

#: Entries a worker keeps of each table of words and arcs it has already resolved.
CACHE_ENTRIES = 400_000
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Bounded(dict):
    """A dict that computes missing values and starts afresh when it is full."""

    def __init__(self, compute: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.entries:
            self.clear()
        self[key] = value
        return value


class Automaton:
    """The tokenization automaton of a vocabulary and its ranked merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.longest = max(map(len, vocab), default=1)
        self.cut: dict[tuple[int, int], int] = {}
        self.enters_as: dict[int, tuple[int, int]] = {}
        self.leaves_as: dict[int, tuple[int, int]] = {}
        for time, (a, b) in enumerate(merges):
            joined = vocab[a + b]
            if joined in self.enters_as:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.cut[vocab[a], vocab[b]] = time
            self.enters_as[joined] = vocab[a], time
            self.leaves_as[joined] = vocab[b], time
        self.arcs = Bounded(self._has_arc)
        self.reach: dict[str, int] = {}
        for token in vocab:
            size = len(token.removesuffix(word_end)) if word_end else len(token)
            self.reach[token[:3]] = max(size, self.reach.get(token[:3], 0))
        self.word_ids = Bounded(self._word_ids)

    def _has_arc(self, pair: tuple[int, int]) -> bool:
        state, state_copied = pair[0], _NEVER
        while True:
            token, token_copied = pair[1], _NEVER
            while True:
                cut = self.cut.get((state, token), _NEVER)
                # Of equal symbols in a row the left pair merges first: a cut
                # made by the merge itself reaches the token but not the state.
                if cut < state_copied and cut <= token_copied and cut < _NEVER:
                    return False
                if token not in self.enters_as:
                    break
                token, token_copied = self.enters_as[token]
            if state not in self.leaves_as:
                return True
            state, state_copied = self.leaves_as[state]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of a word: its first arc, then the known path of the rest if the arc leads there."""
        n = len(word)
        if n > 32:
            return tuple(self.encode(word))
        vocab, known, arcs = self.vocab, self.word_ids, self.arcs
        token = vocab.get(word + self.word_end)
        if token is not None:
            return (token,)
        for end in range(min(n - 1, self.reach.get(word[:3]) or 2), 0, -1):
            token = vocab.get(word[:end])
            if token is not None:
                rest = known[word[end:]]
                if arcs[token, rest[0]]:
                    return token, *rest
        raise ValueError(f"the vocabulary lacks symbols of {word!r}")

    def encode(self, word: str) -> list[int]:
        """Ids of a word of any length, walked from its start without a table of other words."""
        n, vocab, arcs, longest, tail = len(word), self.vocab, self.arcs, self.longest, self.word_end
        ids, ends, dead, at = [], [0], set(), 0
        while at < n:
            for end in range(min(n, at + longest), at, -1):
                token = vocab.get(word[at:end] if end < n else word[at:] + tail)
                if token is not None and end not in dead and (not ids or arcs[ids[-1], token]):
                    ids.append(token)
                    ends.append(end)
                    at = end
                    break
            else:
                # The path to here was the only accepted one, so no path leads on from here.
                dead.add(at)
                ids.pop()
                ends.pop()
                at = ends[-1]
        return ids


class WordSplitter:
    """Splits text into special tokens and words, as a word-end BPE tokenizer file asks.

    Supports files whose text is composed (NFC), lower-cased and cut into
    contractions, letters, single digits and other signs, white space dropped.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, spec: dict):
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if kinds != ["NFC", "Replace", "Lowercase"] or parts[0].get("pattern", {}).get("Regex") != self.PATTERN:
            raise ValueError("the tokenizer file has another normalizer or split pattern")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.find = regex.compile(self.PATTERN.replace(r"\s", r"\p{White_Space}")).findall
        self.symbols = byte_symbols()

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, in byte symbols."""
        if not text.isascii():
            # Each character is lower-cased by itself: no final form of sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        found = self.find(text.lower())
        return [w if w.isascii() and w.isprintable() else "".join(map(self.symbols.__getitem__, w.encode()))
                for w in found]

    def pieces(self, chunk: str) -> Iterator[int | str]:
        """Ids of special tokens and words in byte symbols, in order."""
        at = 0
        if "<" in chunk or not self.special:
            for m in self.special_pattern.finditer(chunk):
                yield from self.words(chunk[at:m.start()])
                yield self.special[m[0]]
                at = m.end()
        yield from self.words(chunk[at:])


def chunks(text: str) -> list[str]:
    """Cut at spaces and line ends, which no token of a word-end vocabulary crosses."""
    return text.replace("\n", " ").split(" ")


class AutomatonCodec:
    """Encodes and decodes whole texts; repeated words are looked up."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if spec["decoder"] is not None:
            raise ValueError("only tokenizer files without a decoder are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.splitter = WordSplitter(spec)
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.labels = {i: t for t, i in (model["vocab"] | self.splitter.special).items()}
        self.chunk_text = Bounded(self._chunk_text)

    def _chunk_ids(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for piece in self.splitter.pieces(chunk):
            ids += (piece,) if isinstance(piece, int) else self.automaton.word_ids[piece]
        return ids

    def _chunk_text(self, chunk: str) -> tuple[str, str]:
        if chunk.isascii():
            if chunk.isalpha():
                ids = self.automaton.word_ids[chunk.lower()]
                return " ".join(map(str, ids)) + " ", " ".join(map(self.labels.__getitem__, ids)) + " "
            if chunk[:-1].isalpha() and chunk[-1] in ".,":
                word, sign = self.chunk_text[chunk[:-1]], self.chunk_text[chunk[-1]]
                return word[0] + sign[0], word[1] + sign[1]
        ids = self._chunk_ids(chunk)
        return "".join(f"{i} " for i in ids), "".join(f"{self.labels[i]} " for i in ids)

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        return [i for chunk in chunks(text) for i in self._chunk_ids(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The arc labels of the ids, separated by spaces."""
        return " ".join(self.labels[i] for i in ids)

    def round_trip(self, text: str) -> tuple[str, str]:
        """The decimal ids and the decoded text, each separated by single spaces."""
        pairs = list(map(self.chunk_text.__getitem__, chunks(text)))
        return "".join([p[0] for p in pairs])[:-1], "".join([p[1] for p in pairs])[:-1]


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> AutomatonCodec:
    return AutomatonCodec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, which jobs ship to their workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_decode_digests(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text; one row per input row.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256``. A null text counts as empty and has no
    tokens. Repeated rows give repeated results; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shipped.value)
        for batch in texts:
            rows = []
            for text in batch:
                ids, decoded = codec.round_trip(text or "")
                rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col), digests(F.col(text_col)).alias("digests"))
            .select(id_col, "digests.*"))


def document_token_digests(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encode_decode_digests(read_table(spark, root, "documents"),
                                 read_tokenizer(tokenizer_path or default_tokenizer()))


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
