"""Token counts by a finite-state transducer compiled from a BPE piece vocabulary.

The token sequence of a text is the only one in which every piece follows its
predecessor stably (merging the two alone would not join them).  After any
character it is therefore enough to remember, for each position at which a
longer piece may still have begun, the piece that ended there and how many
tokens the text had by then.  That is a finite state; a transition reads one
character and is annotated with the change of the token count.

States are compiled when a text first reaches them.  Texts are read in many
chunks side by side: every chunk first runs from the start state, then the
chunks are composed, each taking over the end state of the one before it until
the two runs meet.  The counts are those of the vocabulary's own library, with
its defaults: strings of special tokens are ordinary text, no begin or end
token is added, and nothing is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.texts import map_texts, strings

SPACE = "▁"
BEGIN = 0x110000  # One past the last code point: the start of a text.
CHUNK = 192
MAX_STATES = 400_000
_HASH = np.uint64(0x9E3779B97F4A7C15)


class TokenTransducer:
    """Counts tokens of whole texts; memory is bounded by ``max_states``."""

    def __init__(self, model: bytes, max_states: int = MAX_STATES):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        special = (pieces.is_byte, pieces.is_control, pieces.is_unknown, pieces.is_unused)
        self.score = {pieces.id_to_piece(i): pieces.get_score(i) for i in ids if not any(f(i) for f in special)}
        # What a string can still be: 1 for a piece, 2 for the beginning of a longer one, 3 for both.
        self.kinds = {p: 1 for p in self.score if len(self._merge(p)) == 1}
        for beginning in {p[:k] for p in self.kinds for k in range(1, len(p))}:
            self.kinds[beginning] = self.kinds.get(beginning, 0) | 2
        self.inner_pairs = {p[k : k + 2] for p in self.score for k in range(len(p) - 1)}
        self.chars = sorted({c for p in self.score for c in p})
        # Classes: 0 begins a text, then one per known character, then unknown ones by their UTF-8 length.
        n = len(self.chars)
        self.classes = np.empty(BEGIN + 1, np.int64)
        for end, length in ((0x110000, 4), (0x10000, 3), (0x800, 2), (0x80, 1)):
            self.classes[:end] = n + length
        self.classes[[ord(c) for c in self.chars]] = np.arange(1, n + 1)
        self.classes[ord(" ")] = self.classes[ord(SPACE)]
        self.classes[BEGIN] = 0
        self.width = n + 5
        self.max_states = max_states
        self._forget()

    def _forget(self) -> None:
        """Start with the start state alone: no text read so far, nothing can still be merged."""
        self.start = (("", None, 0),)
        self.states, self.ids = [self.start], {self.start: 0}
        self.stable: dict[tuple[str, str], bool] = {}
        self.filled = 0
        self._room(1 << 20)

    def _room(self, size: int) -> None:
        self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        self.shift, self.mask = np.uint64(64 - size.bit_length() + 1), size - 1

    def _merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored adjacent pair is merged first, the left one on a tie."""
        parts = list(text)
        while len(parts) > 1:
            scored = [
                (s, -k) for k in range(len(parts) - 1) if (s := self.score.get(parts[k] + parts[k + 1])) is not None
            ]
            if not scored:
                break
            k = -max(scored)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _follows(self, left: str | None, piece: str) -> bool:
        if left is None or left[-1] + piece[0] not in self.inner_pairs:
            return True
        known = self.stable.get((left, piece))
        if known is None:
            known = self.stable[left, piece] = self._merge(left + piece) == [left, piece]
        return known

    def _compile(self, key: int) -> int:
        """The next state and the change of the token count, packed in one number."""
        state, symbol = divmod(key, self.width)
        if symbol == 0:
            live, change = self._read(self.start, SPACE)
        elif symbol > len(self.chars):
            live, change = self.start, symbol - len(self.chars)
        else:
            live, change = self._read(self.states[state], self.chars[symbol - 1])
        following = self.ids.setdefault(live, len(self.states))
        if following == len(self.states):
            self.states.append(live)
        return following << 8 | change + 128

    def _read(self, state: tuple, char: str) -> tuple[tuple, int]:
        before = state[-1][1]
        if before is not None and before[-1] + char not in self.inner_pairs:
            state = self.start
        live, last, change = [], None, 0
        for begun, left, count in state:
            piece = begun + char
            kind = self.kinds.get(piece, 0)
            if kind & 1 and last is None and self._follows(left, piece):
                last, change = piece, count + 1
            if kind & 2:
                live.append((piece, left, count))
        if last is None:  # A character that occurs inside pieces only: spelled in bytes.
            return self.start, len(char.encode())
        return (*[(piece, left, count - change) for piece, left, count in live], ("", last, 0)), change

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 4 * (self.filled + len(keys)) > len(self.keys):
            old = self.keys >= 0
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            self.filled = 0
            self._room(2 * len(self.keys))
        self.filled += len(keys)
        for key, value, at in zip(keys.tolist(), values.tolist(), self._home(keys).tolist(), strict=True):
            while self.keys[at] >= 0:
                at = at + 1 & self.mask
            self.keys[at], self.values[at] = key, value

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Packed transitions of many runs at once; unknown ones are compiled."""
        keys = states * self.width + symbols
        at = self._home(keys)
        values = self.values[at]
        left = np.flatnonzero(self.keys[at] != keys)
        at = at[left]
        while len(left):
            found = self.keys[at]
            new = found == -1
            if new.any():
                fresh, which = np.unique(keys[left[new]], return_inverse=True)
                compiled = np.array([self._compile(k) for k in fresh.tolist()], np.int64)
                values[left[new]] = compiled[which]
                self._insert(fresh, compiled)
                left = left[~new]
                at = self._home(keys[left])
                continue
            same = found == keys[left]
            values[left[same]] = self.values[at[same]]
            left, at = left[~same], at[~same] + 1 & self.mask
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH >> self.shift).view(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the empty text has none."""
        if len(self.states) > self.max_states:
            self._forget()
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths + 1)
        codes = np.frombuffer("\0".join(["", *texts]).encode("utf-32-le"), np.uint32).copy()
        codes[ends - lengths - 1] = BEGIN
        lanes = -(-len(codes) // CHUNK)
        symbols = np.zeros(lanes * CHUNK, np.int64)
        symbols[: len(codes)] = self.classes[codes]
        symbols = np.ascontiguousarray(symbols.reshape(lanes, CHUNK).T)
        states, changes = np.empty((CHUNK, lanes), np.int32), np.empty((CHUNK, lanes), np.int8)
        state = np.zeros(lanes, np.int64)
        for k in range(CHUNK):
            packed = self._step(state, symbols[k])
            state = packed >> 8
            states[k], changes[k] = state, (packed & 255) - 128
        # Compose: a chunk whose entry state was another one is run again until it meets its first run.
        entered, todo = np.zeros(lanes, np.int64), np.arange(1, lanes)
        while len(todo):
            state = states[-1, todo - 1].astype(np.int64)
            moved = state != entered[todo]
            todo, state = todo[moved], state[moved]
            entered[todo] = state
            for k in range(CHUNK):
                if not len(todo):
                    break
                packed = self._step(state, symbols[k, todo])
                state = packed >> 8
                apart = state != states[k, todo]
                states[k, todo], changes[k, todo] = state, (packed & 255) - 128
                todo, state = todo[apart], state[apart]
            todo = todo[todo < lanes - 1] + 1
        total = np.append(0, np.cumsum(changes.T.ravel(), dtype=np.int64))
        return np.where(lengths > 0, total[ends] - total[ends - lengths - 1], 0)


_compiled: dict[int, TokenTransducer] = {}


def _transducer(model: bytes) -> TokenTransducer:
    """The worker's transducer for this vocabulary: compiled once and kept between tasks."""
    key = hash(model)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenTransducer(model)
    return _compiled[key]


def token_counts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    A NULL text counts as empty: no bytes and no tokens.  Repeated rows give
    repeated results; other columns of ``docs`` are not read.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = pa.array(_transducer(model).count(strings(batch, "text")), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = map_texts(rows, "text", run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
