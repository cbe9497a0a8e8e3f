"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton lists the vocabulary's tokens that start at each
place of a word. The encoder takes the longest one, checks it against the
token before it, and steps back when no token fits. Two tokens fit when merging
their joint text would leave the border between them; this is read from the
merge table and remembered, so a word costs time linear in its length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelspark.llm.batches import flat_map, kept_in_worker

VOCABULARY_FILE = "word_bpe_49k.json"
#: Entries a cache may hold.
CACHE_ENTRIES = 600_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte:
    visible Latin-1 bytes stand for themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _latin_words() -> re.Pattern:
    """Words of lower-case text up to U+017F: English endings, runs of letters,
    single digits, and runs of anything else but white space."""
    kinds = {"L": "", "N": "", "": ""}
    for c in map(chr, range(0x180)):
        kind = unicodedata.category(c)[0]
        if not c.isspace() or "\x1c" <= c <= "\x1f":
            kinds[kind if kind in kinds else ""] += re.escape(c)
    return re.compile(f"[{kinds['L']}]+|'s|'t|'re|'ve|'m|'ll|'d|[{kinds['N']}]|[{kinds['']}]+")


class Cache(dict):
    """A dictionary that computes what it lacks. When half full, it sets its entries
    aside and takes back those that are asked for again, so rare ones go first."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.aside = {}

    def __missing__(self, key):
        value = self.aside.pop(key) if key in self.aside else self.compute(key)
        if len(self) >= CACHE_ENTRIES // 2:
            self.aside = dict(self)
            self.clear()
        self[key] = value
        return value


class OffsetTable:
    """Strings by id, stored end to end: a sequence of ids becomes text through
    one gather over the offsets."""

    def __init__(self, strings: list[str]):
        encoded = [s.encode() + b" " for s in strings]
        self.starts = np.cumsum([0, *map(len, encoded)])
        self.bytes = np.frombuffer(b"".join(encoded), np.uint8)

    def text(self, ids: np.ndarray) -> bytes:
        """The ids' strings joined by one space."""
        if not len(ids):
            return b""
        lengths = self.starts[ids + 1] - self.starts[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()[:-1]


class BacktrackingEncoder:
    """Encoder of a byte-level BPE vocabulary with word ends, as a tokenizer
    file describes it: NFC, lower case, white space dropped, special tokens
    found in the raw text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.reference = Tokenizer.from_str(json.dumps(spec))
        self.characters = characters = _byte_characters()

        def symbols(token: str) -> str:
            """One character per byte; the last byte of a word lies 256 higher."""
            ends = token.endswith(suffix) and token != suffix
            values = [characters[c] for c in (token[: -len(suffix)] if ends else token)]
            if ends:
                values[-1] += 256
            return "".join(map(chr, values))

        vocabulary = model["vocab"]
        self.text = {i: symbols(t) for t, i in vocabulary.items()}
        self.ids = {text: i for i, text in self.text.items()}
        self.length = {i: len(text) for i, text in self.text.items()}
        self.merged, self.halves = {}, {}
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = token
            self.halves[token] = pair
        self.matches = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.matches.add_word(text, i)
        self.matches.make_automaton()

        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.foreign_pattern = re.compile(r"[^\x00-\u012f\u0131-\u017f]|<\|")
        self.word_pattern = _latin_words()

        by_id = {i: t for t, i in (vocabulary | special).items()}
        names = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self.tokens = OffsetTable(names)
        self.decimals = OffsetTable([str(i) for i in range(len(names))])
        self.fits = Cache(self._fits)
        self.shorter = Cache(self._next_shorter)
        self.words = Cache(self._encode_word)

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging both tokens' text keeps the border between them.

        The merges along the border are undone from the latest one back; the
        border falls if two neighbours merge before the later of them is whole.
        Ids grow with merge order.
        """
        left, right = pair
        limit = float("inf")
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            splits = [t for t in (left, right) if t in self.halves]
            if not splits:
                return True
            if left in self.halves and (left > right or right not in self.halves):
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        text = self.text[token]
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        text = data[:-1].decode("latin-1") + chr(256 + data[-1])
        fits, chosen, before, at = self.fits, [], None, 0
        for end, token in self.matches.iter_long(text):
            if before is not None and not fits[before, token]:
                self._backtrack(text, chosen, at)
                break
            chosen.append(token)
            before, at = token, end + 1
        return array("I", chosen).tobytes()

    def _backtrack(self, text: str, chosen: list[int], at: int) -> None:
        """Complete the tokens chosen up to ``at`` by longest matches, replaced by
        shorter ones where neighbours don't fit. Places from which no token leads on
        are never entered again."""
        fits, shorter, length, longest, end = self.fits, self.shorter, self.length, self.matches.iter_long, len(text)
        dead, before = set(), chosen[-1]
        while at < end:
            token = next(longest(text, at))[1]
            while True:
                while token is not None and (
                        before is not None and not fits[before, token] or at + length[token] in dead):
                    token = shorter[token]
                if token is not None:
                    break
                dead.add(at)
                token = chosen.pop()
                before = chosen[-1] if chosen else None
                at -= length[token]
            chosen.append(token)
            before = token
            at += length[token]

    def _encode_foreign(self, text: str) -> bytes:
        """Ids of a piece with special tokens or with letters beyond Latin ones.
        The tokenizer's own splitter decides here, as its letter classes follow
        its own Unicode version."""
        out = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                plain = self.reference.normalizer.normalize_str(part)
                for word, _ in self.reference.pre_tokenizer.pre_tokenize_str(plain):
                    out.append(self.words[bytes(self.characters[c] for c in word).decode()])
        return b"".join(out)

    def encode_bytes(self, text: str | None) -> bytes:
        """Ids of a whole text as unsigned 32-bit integers."""
        if not text:
            return b""
        if "<|" not in text if text.isascii() else not self.foreign_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(self._encode_foreign(piece) if self.foreign_pattern.search(piece) else self._encode_plain(piece)
                        for piece in text.split(" "))

    def _encode_plain(self, text: str) -> bytes:
        plain = unicodedata.normalize("NFC", text).lower()
        return b"".join(map(self.words.__getitem__, self.word_pattern.findall(plain)))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), "u4").astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by one space, special tokens included; the
        vocabulary declares no decoder that would undo word ends."""
        return self.tokens.text(np.asarray(ids, np.int64)).decode()


@kept_in_worker
def encoder(path: str) -> BacktrackingEncoder:
    """The vocabulary's encoder, built once per Python worker and job."""
    return BacktrackingEncoder(path)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; return the token count and SHA-256 digests
    of the decimal ids and of the decoded text.

    One row per input row. NULL counts as empty text, which has no tokens;
    repeated rows repeat; other columns are ignored.
    """
    def run(doc_id, text):
        coder = encoder(vocabulary)
        ids = coder.encode(text)
        yield (doc_id, len(ids), hashlib.sha256(coder.decimals.text(ids)).hexdigest(),
               hashlib.sha256(coder.tokens.text(ids)).hexdigest())

    return flat_map(docs, ["doc_id", "text"],
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", run)
