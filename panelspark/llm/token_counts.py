"""Token counts from two finite-state transducers compiled from a byte-level
BPE tokenizer file.

The first transducer splits text into words. Each character is a map from the
states before it to the states after it; the maps of an automaton this small form
a finite table, so a parallel prefix scan over chunks composes them and tells the
state at every character at once.

The second one reads the bytes of a word. Its transitions carry the change in the
number of tokens: how many more (or fewer) tokens the text read so far has with
the next byte. They are compiled when first taken and serve all words, seen or not.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelspark.llm.batches import slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Characters worked on at once; longer texts go on from the state reached.
BLOCK = 1 << 20
#: States of the counting transducer (1 KB each) after which it is compiled anew.
MOST_STATES = 150_000
#: Words that still advance together; fewer are read one by one.
FEWEST_LANES = 16

# Kinds of characters. APOSTROPHE is one of the others, SPACE one of the blanks.
UNKNOWN, LETTER, NUMBER, OTHER, APOSTROPHE, SPACE, BLANK, END = range(8)
# Symbols that refine a kind by what follows.
ENDING, LONG_ENDING, BEFORE_BLANK = range(8, 11)
# States of the splitter: where the last character left it.
FRESH, IN_LETTERS, IN_NUMBER, IN_OTHERS, AFTER_SPACE, IN_BLANKS, AFTER_APOSTROPHE, IN_ENDING = range(8)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """State after a symbol, and whether a word starts with it; by state, symbol.

    A word is a run of letters, of numbers or of others, with one space before it;
    an English ending ('s, 't, 'm, 'd, 're, 've, 'll); or a run of blanks without
    its last one if more text follows.
    """
    after = np.zeros((8, 11), np.uint8)
    starts = np.ones((8, 11), bool)
    letters = [LETTER, ENDING, LONG_ENDING]
    after[:, letters] = IN_LETTERS
    after[:, NUMBER] = IN_NUMBER
    after[:, OTHER] = IN_OTHERS
    after[:, APOSTROPHE] = AFTER_APOSTROPHE
    after[:, SPACE] = AFTER_SPACE
    after[:, BEFORE_BLANK] = IN_BLANKS
    starts[:, [UNKNOWN, END]] = False

    def stay(state: int, symbols: list[int], to: int) -> None:
        after[state, symbols], starts[state, symbols] = to, False

    others = [OTHER, APOSTROPHE]
    stay(IN_LETTERS, letters, IN_LETTERS)
    stay(IN_NUMBER, [NUMBER], IN_NUMBER)
    for state in (IN_OTHERS, AFTER_SPACE, AFTER_APOSTROPHE):
        stay(state, others, IN_OTHERS)
    stay(AFTER_SPACE, letters, IN_LETTERS)
    stay(AFTER_SPACE, [NUMBER], IN_NUMBER)
    stay(IN_BLANKS, [BEFORE_BLANK], IN_BLANKS)
    stay(AFTER_APOSTROPHE, [ENDING], FRESH)
    stay(AFTER_APOSTROPHE, [LONG_ENDING], IN_ENDING)
    stay(IN_ENDING, letters, FRESH)
    return after, starts


class StateMaps:
    """All maps that strings of symbols make of an automaton's states, by number,
    and the table that composes two of them. Map 0 changes nothing."""

    def __init__(self, after: np.ndarray):
        symbols = [tuple(column) for column in after.T.tolist()]
        known = {tuple(range(len(after))): 0}
        for symbol in symbols:
            known.setdefault(symbol, len(known))
        found = list(known)
        for one in found:
            for symbol in symbols:
                both = tuple(symbol[s] for s in one)
                if both not in known:
                    known[both] = len(known)
                    found.append(both)
        self.of_symbol = np.array([known[s] for s in symbols], np.int32)
        self.state = np.array(found, np.uint8)
        self.composed = np.array([[known[tuple(b[s] for s in a)] for b in found] for a in found], np.int32)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.ravel().take(first * len(self.state) + second)

    def scan(self, maps: np.ndarray, chunk: int = 64) -> np.ndarray:
        """Each map composed with all before it: within chunks side by side, then
        over the chunks' totals."""
        chunks = -(-len(maps) // chunk)
        grid = np.zeros(chunks * chunk, np.int32)
        grid[:len(maps)] = maps
        grid = np.ascontiguousarray(grid.reshape(chunks, chunk).T)
        for k in range(1, chunk):
            grid[k] = self._compose(grid[k - 1], grid[k])
        if chunks > 1:
            grid[:, 1:] = self._compose(self.scan(grid[-1])[:-1], grid[:, 1:])
        return grid.T.ravel()[:len(maps)]


class CountingTransducer:
    """Reads the bytes of a word and counts the tokens of its encoding.

    A state lists the ends of the text read that begin a token: the place in the
    vocabulary's trie, the last token before that end, and how many tokens fewer
    stand before it. A token fits where merging it with the token before would
    leave the border between them; exactly one fits at each byte.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list):
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(visible))
        byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        self.merged, self.halves = {}, {}
        for merge in merges:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = token
            self.halves[token] = pair
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for text, token in vocabulary.items():
            node = 0
            for b in map(byte.__getitem__, text):
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][b]
            self.token[node] = token
        self.longer = self._few_longer_tokens(16)
        self.forget()

    def _few_longer_tokens(self, most: int) -> list[list[int] | None]:
        """By trie node the tokens below it, None if there are too many."""
        below: list[list[int] | None] = [None] * len(self.children)
        for node in range(len(self.children) - 1, 0, -1):
            found: list[int] | None = []
            for child in self.children[node].values():
                own = [] if self.token[child] is None else [self.token[child]]
                found = None if below[child] is None else found + own + below[child]
                if found is None or len(found) > most:
                    found = None
                    break
            below[node] = found
        return below

    def forget(self) -> None:
        """Start with the first state only."""
        self.states = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves = np.zeros((4096, 256), np.uint32)

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether the border between two tokens stays when their text is merged:
        undo merges next to it, latest first, and look for an earlier merge across."""
        if left is None:
            return True
        halves, merged = self.halves, self.merged
        before = len(merged) + 256
        while merged.get((left, right), before) >= before:
            if left in halves and (right not in halves or left > right):
                before, left = left, halves[left][1]
            elif right in halves:
                before, right = right + 1, halves[right][0]
            else:
                return True
        return False

    def _compile(self, state: int, byte: int) -> int:
        """The move from a state by a byte: the next state times 256, plus 128,
        plus the change in the number of tokens."""
        going, last, change = [], None, 0
        for node, before, fewer in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            if last is None and self.token[node] is not None and self._fits(before, self.token[node]):
                last, change = self.token[node], fewer + 1
            longer = self.longer[node]
            if longer is not None and before is not None:
                fitting = [self._fits(before, token) for token in longer]
                if not any(fitting):
                    continue
                before = None if all(fitting) else before
            if self.children[node]:
                going.append((node, before, fewer))
        reached = (*((node, before, fewer - change) for node, before, fewer in going), (0, last, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            if number == len(self.moves):
                self.moves = np.concatenate([self.moves, np.zeros_like(self.moves)])
        self.moves[state, byte] = move = number * 256 + 128 + change
        return move

    def _move(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        moves = self.moves[states, data]
        new = np.flatnonzero(moves == 0)
        if len(new):
            for pair in np.unique(states[new].astype(np.int64) * 256 + data[new]).tolist():
                self._compile(*divmod(pair, 256))
            moves[new] = self.moves[states[new], data[new]]
        return moves

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> tuple[np.ndarray, int]:
        """Tokens of every word and the state after the last one. The first word
        goes on from state ``first``."""
        order = np.argsort(-lengths, kind="stable")
        at, left = starts[order], lengths[order]
        states, tokens = np.zeros(len(order), np.uint32), np.zeros(len(order), np.int64)
        states[order == 0] = first
        step, lanes = 0, np.count_nonzero(left)
        while lanes > FEWEST_LANES:
            moves = self._move(states[:lanes], data[at[:lanes] + step])
            states[:lanes] = moves >> 8
            tokens[:lanes] += (moves & 255).astype(np.int64) - 128
            step += 1
            lanes = np.searchsorted(-left[:lanes], -step)
        for lane in range(lanes):
            state, total = int(states[lane]), 0
            for byte in data[at[lane] + step: at[lane] + left[lane]].tobytes():
                move = int(self.moves[state, byte]) or self._compile(state, byte)
                state, total = move >> 8, total + (move & 255) - 128
            states[lane] = state
            tokens[lane] += total
        by_word = np.empty_like(tokens)
        by_word[order] = tokens
        return by_word, int(states[np.flatnonzero(order == len(order) - 1)[0]])


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does: byte-level BPE that
    splits words by the usual pattern, with special tokens found in the raw text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.split = Tokenizer.from_str(json.dumps(spec)).pre_tokenizer.pre_tokenize_str
        self.after, self.starts = _splitter()
        self.maps = StateMaps(self.after)
        self.words = CountingTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.kinds = np.zeros(0x110000, np.uint8)

    def _kind(self, character: str) -> int:
        """The tokenizer itself tells what a character runs together with."""
        if character in "' ":
            return APOSTROPHE if character == "'" else SPACE
        joins = (kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                 if len(self.split(other + character)) == 1)
        return next(joins, BLANK)

    def _symbols(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A symbol for each character but the last, which is only looked at."""
        for code in np.unique(codes[self.kinds[codes] == UNKNOWN]).tolist():
            self.kinds[code] = self._kind(chr(code))
        kinds = self.kinds[codes]
        kinds[ends] = END
        here, following, symbols = codes[:-1], codes[1:], kinds[:-1].copy()
        blank = (symbols == SPACE) | (symbols == BLANK)
        symbols[blank & (kinds[1:] >= SPACE)] = BEFORE_BLANK
        letter = symbols == LETTER
        symbols[letter & np.isin(here, [ord(c) for c in "stmd"])] = ENDING
        for one, two in ("re", "ve", "ll"):
            symbols[letter & (here == ord(one)) & (following == ord(two)) & (kinds[1:] == LETTER)] = LONG_ENDING
        return symbols

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Tokens of texts without special tokens. Texts stand in one row, each
        closed by a character that counts as the end."""
        joined = "\0".join(pieces) + "\0"
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        counts = np.zeros(len(pieces), np.int64)
        split_state, word_state = FRESH, 0
        for low in range(0, len(joined), BLOCK):
            block = joined[low: low + BLOCK]
            codes = np.frombuffer(joined[low: low + BLOCK + 1].encode("utf-32-le"), np.uint32)
            codes = codes if len(codes) > len(block) else np.append(codes, np.uint32(0))
            first, beyond = np.searchsorted(ends, [low, low + len(codes)])
            symbols = self._symbols(codes, ends[first:beyond] - low)

            reached = self.maps.state[self.maps.scan(self.maps.of_symbol[symbols]), split_state]
            before = np.concatenate([[split_state], reached[:-1]]).astype(np.uint8)
            split_state = int(reached[-1])
            closed = symbols == END
            marks = self.starts[before, symbols] | closed
            marks[0] = True  # the word that the last block left off

            data = np.frombuffer(block.encode(), np.uint8)
            begins = np.flatnonzero(marks)
            places = np.flatnonzero((data & 0xC0) != 0x80)[begins]
            lengths = np.diff(np.append(places, len(data)))
            lengths[closed[begins]] = 0
            goes_on = not self.starts[before[0], symbols[0]]
            tokens, word_state = self.words.run(data, places, lengths, word_state if goes_on else 0)
            owner = first + np.cumsum(closed)[begins] - closed[begins]
            counts += np.bincount(owner, tokens, len(pieces)).astype(np.int64)[:len(pieces)]
            if closed[begins[-1]]:
                word_state = 0
        return counts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of every text; None counts as empty."""
        if len(self.words.states) > MOST_STATES:
            self.words.forget()
        pieces, parts = [], []
        for text in texts:
            found = self.special.split(text or "")
            pieces += found
            parts.append(len(found))
        if not pieces:
            return np.zeros(0, np.int64)
        parts = np.array(parts)
        return np.add.reduceat(self._count_pieces(pieces), np.cumsum(parts) - parts) + parts - 1


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The vocabulary's counter, built once per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    One row per input row, in one pass without a shuffle. NULL counts as empty
    text, which has no bytes and no tokens; a special token's string inside a text
    is one token; repeated rows repeat; an empty table gives no rows; other columns
    are ignored. A text of any length is read in blocks, whole.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = counter(vocabulary).count
            counts = [count(texts) for texts in slices(batch.column(1).to_pylist(), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]))],
                schema=schema)

    return (docs.selectExpr("doc_id", "text", "coalesce(octet_length(text), 0)::long AS n_bytes")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long"))
