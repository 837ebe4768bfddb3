"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text's words are marked with the piece vocabulary's space sign. No piece spans
the start of a marked word, so each distinct word is encoded once per batch. The
words are sorted, which lays them out as a trie read depth-first: neighbours
share their prefix, and the forward states of the shared part are reused.

The state at a position holds the best way to cut the word up to there. In a
unigram model that is the way with the highest total score. In a merge (BPE)
model a cut is allowed only where merging would leave the two neighbouring
pieces apart, which exactly one way satisfies, so the search returns what
merging returns. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapak.llm.common import int32_lists, tokenizer_file

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Distinct words whose pieces one worker remembers between batches.
WORDS_KEPT = 250_000
#: Texts that a worker encodes or decodes at a time.
TEXTS = 1000
UNKNOWN_PENALTY = 10.0


class Pieces:
    """A SentencePiece vocabulary and its Viterbi search."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.merges = proto.trainer_spec.model_type == 2
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        library = SentencePieceProcessor(model_proto=model)
        kinds = proto.pieces
        self.scores = [p.score for p in kinds]
        self.ids = {p.piece: i for i, p in enumerate(kinds) if p.type == 1}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        data = [p.piece.encode() for p in kinds]
        if self.bytes[0] != self.bytes[1]:
            for byte, at in enumerate(self.bytes):
                data[at] = bytes([byte])
        self.data = pa.array(data, pa.large_binary())
        self.unknown = library.unk_id()
        self.fallback = proto.trainer_spec.byte_fallback
        self.usable = {piece: i for piece, i in self.ids.items() if not self.merges or self._merge(piece) == [piece]}
        self.starts = {piece[:i] for piece in self.usable for i in range(1, len(piece) + 1)}
        self.inside = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.endings: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.least = min((p.score for p in kinds if p.type == 1), default=0.0) - UNKNOWN_PENALTY
        self.apart: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge neighbouring pieces, best score first and leftmost on ties."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        pair = (left, right)
        answer = self.apart.get(pair)
        if answer is None:
            if len(self.apart) > WORDS_KEPT:
                self.apart.clear()
            answer = self.apart[pair] = self._merge(left + right) == [left, right]
        return answer

    def _ending(self, key: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of ``key`` that begins a piece, and the pieces that ``key`` ends with, longest first."""
        if len(self.endings) > WORDS_KEPT:
            self.endings.clear()
        state = key
        while state and state not in self.starts:
            state = state[1:]
        ends = [state[i:] for i in range(len(state)) if state[i:] in self.usable]
        if not ends or len(ends[-1]) > 1:
            ends.append(key[-1])
        answer = self.endings[key] = state, tuple(ends)
        return answer

    def search(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Cut sorted distinct words into pieces, reusing the states of shared prefixes."""
        before, states, last, total = "", [""], [""], [0.0]
        endings, apart, ids, scores = self.endings, self.apart, self.usable, self.scores
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del states[shared + 1:], last[shared + 1:], total[shared + 1:]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                key = state + word[end - 1]
                state, found = endings.get(key) or self._ending(key)
                states.append(state)
                if self.merges:
                    for piece in found:
                        left = last[end - len(piece)]
                        fits = apart.get((left, piece))
                        if fits or not left or (fits is None and self._stay_apart(left, piece)):
                            break
                    last.append(piece)
                else:
                    ways = [(total[end - len(piece)] + (scores[ids[piece]] if piece in ids else self.least), piece) for piece in found]
                    best = max(ways, key=lambda way: way[0])
                    total.append(best[0])
                    last.append(best[1])
            before, pieces, end = word, [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return array("i", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:
            out, unknown = array("i"), False
        for piece in pieces:
            at = self.ids.get(piece)
            if at is None and self.fallback:
                out.extend(self.bytes[b] for b in piece.encode())
            elif at is not None or not unknown:
                out.append(self.unknown if at is None else at)
            unknown = at is None
        return out.tobytes()

    def _split(self, word: str) -> list[str]:
        """Cut a marked word between characters that no piece has side by side."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.inside] if self.fallback else []
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def words(self, text: str) -> list[str]:
        """The text's words with the spaces in front of them as space signs, less the sign that every word begins with."""
        if self.prefix and text and text[0] != " " and text[-1] != " " and "  " not in text:
            return text.split(" ")
        marked = self.prefix + text.replace(" ", SPACE) if text else ""
        return [word[len(self.prefix):] for word in WORD.findall(marked)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as 32-bit data."""
        known, parts, prefix = self.known, self.parts, self.prefix
        if len(known) > WORDS_KEPT:
            known.clear()
            parts.clear()
        split = [self.words(text) for text in texts]
        fresh = {word: [prefix + word] if word.isalpha() else self._split(prefix + word) for word in set().union(*split).difference(known)}
        for part, pieces in self.search(sorted({part for cut in fresh.values() for part in cut}.difference(parts))):
            parts[part] = self._ids(pieces)
        for word, cut in fresh.items():
            known[word] = parts[cut[0]] if len(cut) == 1 else b"".join([parts[part] for part in cut])
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The texts that lists of ids stand for."""
        data = self.data.take(ids.flatten())
        ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:]
        lengths = np.array(pc.fill_null(pc.list_value_length(ids), 0), dtype=np.int64)
        places = ends[np.concatenate(([0], np.cumsum(lengths)))].tolist()
        joined = memoryview(data.buffers()[2] or b"")
        texts = [str(joined[a:b], "utf-8", "replace").replace(SPACE, " ") for a, b in zip(places, places[1:])]
        return [None if missing else text[1:] if self.prefix and text[:1] == " " else text
                for missing, text in zip(ids.is_null().to_pylist(), texts)]


@functools.lru_cache(maxsize=1)
def load(model: bytes) -> Pieces:
    return Pieces(model)


def _encode(model: bytes, verify: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for start in range(0, max(1, len(batch)), TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [text or "" for text in part.column(0).to_pylist()]
                data = pieces.encode(texts)
                ids = int32_lists(np.frombuffer(b"".join(data), dtype=np.int32), [len(x) // 4 for x in data])
                columns = {**dict(zip(part.schema.names[1:], part.columns[1:])), "ids": ids}
                if verify:
                    columns["round_trip"] = pa.array(map(str.__eq__, texts, pieces.decode(ids)), pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for start in range(0, max(1, len(batch)), TEXTS):
                part = batch.slice(start, TEXTS)
                texts = pa.array(pieces.decode(part.column(0)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return run


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema.fields)


def encode_texts(docs: DataFrame, *keep: str, verify: bool = False, model_path: str | None = None) -> DataFrame:
    """``keep`` columns and the piece ``ids`` of every text; a missing or empty text has none.

    With ``verify`` the ids are decoded again, and ``round_trip`` tells whether that gives back the text.
    """
    run = _encode(tokenizer_file("piece_bpe_32k.model", model_path), verify)
    schema = f"{_fields(docs.select(*keep))}ids array<int>{', round_trip boolean' if verify else ''}"
    return docs.select("text", *keep).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, *keep: str, model_path: str | None = None) -> DataFrame:
    """``ids``, ``keep`` columns and the ``text`` that every ``ids`` row stands for; missing ids give a missing text."""
    rows = encoded.select("ids", *keep)
    return rows.mapInArrow(_decode(tokenizer_file("piece_bpe_32k.model", model_path)), f"{_fields(rows)}text string")
