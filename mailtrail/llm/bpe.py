"""Byte-level BPE as a streaming transducer, and its inverse.

Texts go through :class:`StreamingEncoder` in blocks.  It emits a token as soon
as no later text can change it and holds back only what is still open, so its
memory doesn't grow with the text.  Two facts make that possible:

* a run of white space after other characters always starts a new piece of the
  split pattern, so everything before it is settled;
* inside one endless run (a million letters without a space), a token is
  settled once the bytes within the merge list's lookahead behind it are
  known.  :func:`lookahead` computes that distance from the merge list.

Tokens found so far never depend on what was emitted before them, because BPE
splits the text behind a token border as it would split that text alone.

What becomes certain are mostly whole pieces of the split pattern, whose tokens are
remembered.  New pieces of many blocks are merged side by side, much faster than
one by one.

:class:`StreamingDecoder` is the inverse: bytes of the tokens go through an
incremental UTF-8 decoder that holds at most one unfinished character.

Null texts count as empty; an empty text has no tokens.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUNS = [regex.compile(p) for p in (r"\s+", r" ?\p{L}+", r" ?\p{N}+", r" ?[^\s\p{L}\p{N}]+")]
REST = [regex.compile(p) for p in (r"\s*", r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*")]
#: The standard library splits faster, and alike but for these characters.
QUICK_SPLIT = re.compile(r"'(?:[sdmt]|ll|ve|re)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_QUICK = re.compile("[\x1c-\x1f²³¹¼½¾]|[^\x00-\u052f]")
BEYOND_CYRILLIC = re.compile("[^\x00-\u052f]")

BLOCK_CHARS = 1 << 16
#: Settled text of many blocks that is merged at once.
MERGED_CHARS = 1 << 20
#: Open text beyond this many characters is treated as an endless run.
RUN_CHARS = 1 << 12
#: Pieces of text whose tokens a worker remembers; the memory is emptied when full.
CACHED_PIECES = 400_000
LONG_PIECE = 64
NO_MERGE = 1 << 40


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content: ``path``, or byte_bpe_50k.json in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write bytes as printable letters: printable Latin-1 stands for itself, the rest follows from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def bytes_of(letters: dict[str, int], token: str) -> bytes:
    return bytes(letters[c] for c in token)


def token_ids(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of plain and of special tokens in a vocabulary file."""
    data, letters = json.loads(vocabulary), _byte_letters()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    taken = set(special.values())
    return {bytes_of(letters, t): i for t, i in data["model"]["vocab"].items() if i not in taken}, special


def lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token that can decide whether the token exists.

    Follows the merges in order and keeps for each token how far behind its end
    the text matters so far.  A merge of ``left`` and ``right`` makes ``left``
    depend on ``right`` being there, and ``right`` on ``left`` being there.
    """
    reach: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        a, b = reach[left], reach[right]
        behind = max(b, a - len(right))
        reach[left + right] = max(reach[left + right], behind)
        reach[left] = max(a, len(right) + b)
        reach[right] = max(reach[right], behind)
    return max(reach.values(), default=0)


@lru_cache(maxsize=1)
def _newer_letters() -> regex.Pattern:
    """Letters and digits that only newer versions of Unicode know; the split pattern takes them as unassigned."""
    unassigned = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn")
    return regex.compile("[" + "".join(regex.findall(r"[\p{L}\p{N}]", unassigned) or ["͸"]) + "]")


def _plain(text: str) -> str:
    """The text with newer letters replaced, of the same length, for matching only."""
    return text if text.isascii() or not BEYOND_CYRILLIC.search(text) else _newer_letters().sub("͸", text)


class _Pieces(dict):
    """Pieces of the split pattern and their ids; ids (bytes) stand for themselves."""

    def __init__(self, codec: Codec) -> None:
        self.codec = codec

    def __missing__(self, piece: str | bytes) -> bytes:
        if isinstance(piece, bytes):
            return piece
        ids = array("I", self.codec.merge(piece.encode("utf-8", "surrogatepass"))).tobytes()
        if len(piece) < LONG_PIECE:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class _PairTable:
    """Ranks of token pairs for whole arrays: hash tables, each for the pairs that met a taken slot in the one before."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int]) -> None:
        self.made, self.tables = np.array(made, np.int64), []
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks = np.arange(len(keys))
        while len(keys):
            bits = max(4, len(keys).bit_length() + 2)
            slots, first = np.unique(self._slots(keys, bits), return_index=True)
            table = np.full((2, 1 << bits), -1, np.int64)
            table[:, slots] = keys[first], ranks[first]
            self.tables.append((bits, *table))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys ^ keys >> 23).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits) >> np.uint64(64 - bits)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        out = np.full(len(keys), NO_MERGE)
        for bits, known, ranks in self.tables:
            slots = self._slots(keys, bits)
            found = known[slots] == keys
            out[found] = ranks[slots[found]]
        return out

    def merge_all(self, of_byte: list[int], pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece: each round merges the lowest-ranked pair of each piece wherever it occurs there."""
        done: list[bytes] = [b""] * len(pieces)
        ids = np.array(of_byte, np.int64)[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        while len(ids):
            ranks = np.append(self.ranks(ids[:-1], ids[1:]), NO_MERGE)
            ranks[np.flatnonzero(np.diff(piece, append=-1))] = NO_MERGE
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            settled = best == NO_MERGE
            if settled.any():
                flat = ids[settled].astype(np.uint32).tobytes()
                ended = settled[starts]
                at = 0
                for k, n in zip(piece[starts[ended]].tolist(), (4 * sizes[ended]).tolist()):
                    done[k] = flat[at : at + n]
                    at += n
            hits = np.flatnonzero((ranks == best) & ~settled)
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]  # of overlapping equal pairs, the leftmost merges
            ids[hits] = self.made[ranks[hits]]
            settled[hits + 1] = True
            ids, piece = ids[~settled], piece[~settled]
        return done


class Codec:
    """A byte-level BPE vocabulary with its merges and special tokens."""

    def __init__(self, vocabulary: str) -> None:
        data = json.loads(vocabulary)
        letters = _byte_letters()
        to_bytes = lambda token: bytes_of(letters, token)
        ids = {to_bytes(t): i for t, i in data["model"]["vocab"].items()}
        merges = [tuple(map(to_bytes, m.split(" ") if isinstance(m, str) else m)) for m in data["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_split = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = token
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        self.rank_of = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}.get
        self.made = [ids[a + b] for a, b in merges]
        self.pair_table = _PairTable([(ids[a], ids[b]) for a, b in merges], self.made)
        self.lookahead = lookahead(merges)
        self.split = regex.compile(SPLIT)
        self.pieces = _Pieces(self)

    def split_settled(self, text: str) -> list[str]:
        """Pieces of text that starts and ends at borders of the split pattern."""
        if not NOT_QUICK.search(text):
            return QUICK_SPLIT.findall(text)
        return [text[slice(*m.span())] for m in self.split.finditer(_plain(text))]

    def encode_all(self, texts: list[str]) -> list[array]:
        """Ids of many texts."""
        out, settled, chars = [array("I") for _ in texts], [], 0
        for ids, text in zip(out, texts):
            encoder = StreamingEncoder(self)
            for i in range(0, len(text), BLOCK_CHARS):
                settled.append((ids, encoder.settle(text[i : i + BLOCK_CHARS])))
                chars += min(BLOCK_CHARS, len(text) - i)
                if chars > MERGED_CHARS:
                    self._write(settled)
                    settled, chars = [], 0
            settled.append((ids, encoder.settle_rest()))
        self._write(settled)
        return out

    def _write(self, settled: list[tuple[array, list[str | bytes]]]) -> None:
        """Adds the ids of settled pieces to the texts they belong to."""
        if len(self.pieces) > CACHED_PIECES // 2:
            self.pieces.clear()
        new = [p for p in set().union(*(pieces for _, pieces in settled)).difference(self.pieces) if isinstance(p, str) and len(p) < LONG_PIECE]
        self.pieces.update(zip(new, self.pair_table.merge_all(self.of_byte, [p.encode("utf-8", "surrogatepass") for p in new])))
        for ids, pieces in settled:
            ids.frombytes(b"".join(map(self.pieces.__getitem__, pieces)))

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one piece: the lowest-ranked pair merges first, the leftmost among equals."""
        ids = [self.of_byte[b] for b in data]
        if len(ids) > 48:
            return self._merge_long(ids)
        rank_of, made = self.rank_of, self.made
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges through a queue of pairs, for time n log n."""
        n, rank_of, made = len(ids), self.rank_of, self.made
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank_of(pair, NO_MERGE)) != NO_MERGE]
        heapify(queue)
        while queue:
            rank, i, left, right = heappop(queue)
            j = after[i]
            if j >= n or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j] = (new := made[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of((new, ids[k]), NO_MERGE)) != NO_MERGE:
                    heappush(queue, (r, i, new, ids[k]))
            if (h := before[i]) >= 0 and (r := rank_of((ids[h], new), NO_MERGE)) != NO_MERGE:
                heappush(queue, (r, h, ids[h], new))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> array:
        """All ids of a text."""
        return self.encode_all([text])[0]

    def decode(self, ids: Iterable[int]) -> str:
        decoder = StreamingDecoder(self)
        return decoder.feed(ids) + decoder.finish()


class StreamingEncoder:
    """Takes text in blocks and returns what has become certain.

    ``feed`` and ``finish`` return ids, as bytes of unsigned 32-bit numbers.  ``settle`` and ``settle_rest`` take the
    same steps but return pieces of text whose ids depend on nothing else, and ids where a piece is too long to wait for.
    """

    def __init__(self, codec: Codec) -> None:
        self.codec = codec
        self.tail = ""  # may be the start of a special token
        self.held = ""  # text whose pieces aren't settled
        self.kind: int | None = None  # the endless run that is open, and its bytes
        self.run = b""

    def feed(self, text: str) -> bytes:
        return b"".join(map(self.codec.pieces.__getitem__, self.settle(text)))

    def finish(self) -> bytes:
        return b"".join(map(self.codec.pieces.__getitem__, self.settle_rest()))

    def settle(self, text: str) -> list[str | bytes]:
        codec, text, out = self.codec, self.tail + text, []
        while m := codec.special_split.search(text):
            out += [*self._feed(text[: m.start()]), *self._finish(), array("I", [codec.special[m[0]]]).tobytes()]
            text = text[m.end() :]
        keep = max((n for s in codec.special for n in range(1, len(s)) if text.endswith(s[:n])), default=0)
        self.tail = text[len(text) - keep :]
        return out + self._feed(text[: len(text) - keep])

    def settle_rest(self) -> list[str | bytes]:
        out = self._feed(self.tail) + self._finish()
        self.tail = ""
        return out

    def _feed(self, text: str) -> list[str | bytes]:
        if self.kind is not None:
            return self._feed_run(text)
        held = self.held + text
        words = held.rsplit(" ", 1)  # a border, if the space follows another character
        if len(words) == 2 and words[0] and words[1][:1].strip() and words[0][-1].strip():
            self.held = held[len(words[0]) :]
            return self.codec.split_settled(words[0])
        self.held = held
        return self._open_run() if len(held) > RUN_CHARS else []

    def _open_run(self) -> list[str | bytes]:
        """Settles the pieces before the last one, which later text may still extend, and opens it as a run if it is long."""
        spans = [m.span() for m in self.codec.split.finditer(_plain(self.held))]
        settled = [self.held[a:b] for a, b in spans[:-2] if b <= len(self.held) - 3]
        self.held = held = self.held[sum(map(len, settled)) :]
        if len(held) > RUN_CHARS:
            for kind, run in enumerate(RUNS):
                if (m := run.match(_plain(held))) and m.end() == len(held):
                    self.kind, self.held, self.run = kind, "", b""
                    return settled + self._feed_run(held)
        return settled

    def _feed_run(self, text: str) -> list[str | bytes]:
        kind = self.kind
        text, self.held = self.held + text, ""
        end = REST[kind].match(_plain(text)).end() if self.run else RUNS[kind].match(_plain(text)).end()
        over = end < len(text)
        if kind == 0:  # the last white space belongs to what follows
            end = max(0, end - 1)
        self.run += text[:end].encode("utf-8", "surrogatepass")
        if over:
            return [self._close_run(), *self._feed(text[end:])]
        self.held = text[end:]
        return [self._settle_run()]

    def _settle_run(self) -> bytes:
        """Tokens whose lookahead is known."""
        if len(self.run) < 4 * self.codec.lookahead:
            return b""
        out, at, last = array("I"), 0, len(self.run) - self.codec.lookahead
        for i in self.codec.merge(self.run):
            if at + len(self.codec.tokens[i]) > last:
                break
            out.append(i)
            at += len(self.codec.tokens[i])
        self.run = self.run[at:]
        return out.tobytes()

    def _close_run(self) -> bytes:
        out = array("I", self.codec.merge(self.run)).tobytes()
        self.kind, self.run = None, b""
        return out

    def _finish(self) -> list[str | bytes]:
        if self.kind is not None:
            self.run += self.held.encode("utf-8", "surrogatepass")
            self.held = ""
            return [self._close_run()]
        held, self.held = self.held, ""
        return self.codec.split_settled(held)


class StreamingDecoder:
    """Takes ids in blocks and returns the text that has become certain; broken UTF-8 becomes U+FFFD."""

    def __init__(self, codec: Codec) -> None:
        self.token = codec.tokens.__getitem__
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.state.decode(b"".join(map(self.token, ids)))

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec_of(vocabulary: str) -> Codec:
    """One codec for each worker and vocabulary."""
    return Codec(vocabulary)


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               vocabulary_path: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns ``id_col``, ``ids`` array<int> and ``decoded`` string, one row for
    each input row.  The vocabulary (a few MB, whatever the input) goes to the
    executors as a broadcast value.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = codec.encode_all([t or "" for t in part.column(1).to_pylist()])
                ends = pa.array([0, *_running_sum(map(len, ids))], pa.int32())
                flat = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(ends, flat),
                                       pa.array([codec.decode(x) for x in ids], pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def _running_sum(lengths: Iterable[int]) -> Iterator[int]:
    total = 0
    for n in lengths:
        total += n
        yield total
