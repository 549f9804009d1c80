"""SentencePiece BPE with seeded merge-dropout.

A vocabulary joins neighbouring pieces in the order of their scores. Dropout
skips some of these merges, so a model sees several segmentations of the same
word. Here a keyed hash decides which, so a run can be repeated exactly on any
cluster, after lost executors too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(" *[^ ]+| +")  # no piece has a space after another character, so merges stay in a chunk
NEVER = 1 << 30  # the rank of a pair that forms no piece
WIDE = 48  # chunks up to this length are merged side by side in arrays
BATCH = 4_000_000  # characters cut at a time
MEMORY = 700_000  # chunks whose pieces a task remembers before it starts afresh
STEP = np.uint64(0x9E3779B97F4A7C15)  # sets the hashes of neighbouring places and draws apart
BLOCKS = 8  # blocks of four draws by which cuts of equal chunks are compared


class Segmenter:
    """Encodes and decodes texts with a BPE model with byte fallback, given as bytes.

    ``drop`` is the share of merges to skip, ``seed`` the key that picks them.
    Every occurrence of a word has a hash of its own, from the text's key and
    its place there, and that decides about each candidate merge in turn. Cuts
    without skipped merges are remembered; only occurrences that skip one are cut anew.

    Symbols are piece ids, or ``size`` plus the code point for a character
    without a piece, which ends up spelt in bytes. So does the mark that stands
    for a space, if a text holds it.
    """

    def __init__(self, model: bytes, drop: float = 0.1, seed: int = 0):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = pieces.get_piece_size()
        texts, self.bytes, scores = {}, [b""] * self.size, {}
        self.single = np.zeros(256, dtype=np.int64)
        for i in range(self.size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[1:-1], 16)
                self.single[value], self.bytes[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                texts[piece], scores[piece], self.bytes[i] = i, pieces.get_score(i), piece.replace(SPACE, " ").encode()
        self.letters = self.size + np.arange(0x110000)
        for p, i in texts.items():
            if len(p) == 1:
                self.letters[ord(p)] = i
        self.letters[ord(SPACE)], self.letters[ord(" ")] = self.size + ord(SPACE), texts[SPACE]

        def symbol(part: str) -> int | None:
            return texts.get(part, self.size + ord(part) if len(part) == 1 else None)

        ordered = sorted((p for p in texts if len(p) > 1), key=lambda p: (-scores[p], texts[p]))
        self.made = np.array([texts[p] for p in ordered] + [0], dtype=np.int64)
        self.ranks = {a << 32 | b: rank for rank, p in enumerate(ordered) for k in range(1, len(p))
                      if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None}
        self.place_pairs()
        self.limit, self.seed = round(drop * 2**16), seed
        self.forget()

    def place_pairs(self) -> None:
        """A hash table of the pairs' ranks, at most a quarter full, in arrays; a pair whose slot is taken has the next free one."""
        pairs, ranks = np.array(list(self.ranks), dtype=np.int64), np.array(list(self.ranks.values()), dtype=np.int64)
        self.bits = max(len(pairs) * 4, 4).bit_length()
        self.slots = np.full(1 << self.bits, -1, dtype=np.int64)
        self.slot_ranks = np.full(1 << self.bits, NEVER, dtype=np.int64)
        at = self.slot(pairs)
        while len(pairs):
            _, first = np.unique(at, return_index=True)
            first = first[self.slots[at[first]] < 0]
            self.slots[at[first]], self.slot_ranks[at[first]] = pairs[first], ranks[first]
            pairs, ranks, at = (np.delete(a, first) for a in (pairs, ranks, at))
            at = (at + 1) & (len(self.slots) - 1)

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * STEP >> np.uint64(64 - self.bits)).view(np.int64)

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self.lengths, self.merges = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.chunks: list[str] = []

    def encode(self, texts: list[str], keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin and end.

        Each text gets a leading space, as the vocabulary expects; an empty one has no ids.
        """
        if len(self.chunks) > MEMORY:
            self.forget()
        known, uses, sizes = self.known, [], []
        for text in texts:
            own = CHUNK.findall(" " + text) if text else []
            sizes.append(len(own))
            found = list(map(known.get, own))
            if None in found:
                for k, at in enumerate(found):
                    if at is None:
                        found[k] = known.setdefault(own[k], len(known))
            uses += found
        self.learn(list(islice(known, len(self.chunks), None)))
        use = np.array(uses, dtype=np.int64)
        begins, counts, pieces = self.ends[use], self.ends[use + 1] - self.ends[use], self.pieces
        if self.limit:
            salts = np.array([xxhash.xxh64_intdigest(key, self.seed) for key in keys], dtype=np.uint64)
            places = np.arange(len(use)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            own = mix(np.repeat(salts, sizes) + places.astype(np.uint64) * STEP)
            varied = self.varied(own, self.merges[use])
            first, same = self.distinct(use[varied], own[varied])
            first = varied[first]
            anew, ends, _ = self.cut([self.chunks[i] for i in use[first].tolist()], own[first])
            begins[varied], counts[varied] = ends[same] + len(pieces), np.diff(ends)[same]
            pieces = np.concatenate([pieces, anew])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return gather(pieces, begins, counts), bounds[np.cumsum([0, *sizes])]

    def learn(self, chunks: list[str]) -> None:
        """Remember how chunks are cut if no merge is skipped."""
        pieces, ends, left = self.cut(chunks, None)
        lengths = np.array([len(c) for c in chunks], dtype=np.int64)
        self.chunks += chunks
        self.ends = np.concatenate([self.ends, ends[1:] + len(self.pieces)])
        self.pieces = np.concatenate([self.pieces, pieces])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.merges = np.concatenate([self.merges, lengths - left])

    def skips(self, salts: np.ndarray, block: int) -> np.ndarray:
        """Whether each occurrence skips its candidates ``4 * block`` to ``4 * block + 3``; a row for each."""
        return mix(salts + np.array([block], dtype=np.uint64) * STEP).view(np.uint16).reshape(-1, 4) < self.limit

    def varied(self, salts: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """The occurrences that skip one of their first ``merges`` candidates, so that their cut may differ."""
        hit, block, left = np.zeros(len(salts), dtype=bool), 0, np.flatnonzero(merges)
        while len(left):
            hit[left] = (self.skips(salts[left], block) & (4 * block + np.arange(4) < merges[left, None])).any(axis=1)
            block += 1
            left = left[~hit[left] & (merges[left] > 4 * block)]
        return np.flatnonzero(hit)

    def distinct(self, use: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of which no two have the same chunk and the same skips, and which of them each one equals.

        A chunk is done once it had one merge less than it has characters, so later draws don't matter.
        """
        skips = np.concatenate([self.skips(salts, block) for block in range(BLOCKS)], axis=1)
        merged, most = np.cumsum(~skips, axis=1, dtype=np.int16), self.lengths[use] - 1
        skips &= merged < most[:, None]
        groups = use << 32 | np.packbits(skips, axis=1).view(np.uint32).ravel()
        unsure = np.flatnonzero(merged[:, -1] < most)
        groups[unsure] = -1 - unsure
        _, first, same = np.unique(groups, return_index=True, return_inverse=True)
        return first, same

    def decode(self, pieces: np.ndarray, ends: np.ndarray) -> list[str]:
        piece = self.bytes.__getitem__
        return [b"".join(map(piece, pieces[a:b].tolist()))[1:].decode() for a, b in zip(ends, ends[1:])]

    def cut(self, chunks: list[str], salts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all chunks in a row, their bounds, and the symbols left of each chunk; no skips without ``salts``."""
        sizes = np.array([len(c) for c in chunks], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        symbols = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le"), dtype="<u4")]
        counts, low = np.zeros(len(chunks), dtype=np.int64), 0
        parts, order = [], []
        for width in (6, 10, 16, 26, WIDE):
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(group):
                place = np.arange(width + 1)
                table = np.where(place < sizes[group, None], symbols[np.minimum(starts[group, None] + place, len(symbols) - 1)], -1)
                self.merge_all(table, None if salts is None else salts[group])
                parts.append(table[table >= 0])
                counts[group] = (table >= 0).sum(axis=1)
                order.append(group)
        for i in np.flatnonzero(sizes > WIDE):
            part = self.merge_long(symbols[starts[i]:starts[i] + sizes[i]].tolist(), None if salts is None else salts[i])
            parts.append(np.array(part, dtype=np.int64))
            counts[i] = len(part)
            order.append(np.array([i]))
        if not parts:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64), counts
        order = np.concatenate(order)
        begins = np.empty(len(chunks), dtype=np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return *self.spell(gather(np.concatenate(parts), begins, counts), counts), counts

    def spell(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become their UTF-8 bytes."""
        odd = symbols >= self.size
        codes = symbols[odd] - self.size
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[odd] += (codes >= 0x80).astype(int) + (codes >= 0x800) + (codes >= 0x10000)
        out = np.repeat(symbols, sizes)
        spelt = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(odd, sizes)] = self.single[np.frombuffer(spelt, dtype=np.uint8)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return out.astype(np.int32), bounds

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = self.slot(pairs)
        held = self.slots[at]
        ranks = np.where(held == pairs, self.slot_ranks[at], NEVER)
        ranks[(left < 0) | (right < 0)] = NEVER
        seek = np.nonzero((held != pairs) & (held >= 0) & (pairs >= 0))
        at, pairs = at[seek], pairs[seek]
        while len(at):
            at = (at + 1) & (len(self.slots) - 1)
            held = self.slots[at]
            hit = held == pairs
            ranks[tuple(axis[hit] for axis in seek)] = self.slot_ranks[at[hit]]
            more = ~hit & (held >= 0)
            at, pairs, seek = at[more], pairs[more], tuple(axis[more] for axis in seek)
        return ranks

    def merge_all(self, table: np.ndarray, salts: np.ndarray | None) -> None:
        """Merge the symbols of each row in place; merged-away places become -1.

        Every row's agenda holds the rank of each pair of neighbours. A step
        takes each row's best candidate, leftmost on ties, and merges it or
        skips it for good.
        """
        rows, width = table.shape
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (rows, 1))
        before = np.tile(np.arange(-1, width - 1), (rows, 1))
        agenda = np.full((rows, width), NEVER, dtype=np.int64)
        agenda[:, :-1] = self.rank(table[:, :-1], table[:, 1:])
        active, step = np.arange(rows), 0
        while len(active):
            ranked = agenda[active]
            best = ranked.argmin(axis=1)
            ranks = ranked[np.arange(len(active)), best]
            left = ranks < NEVER
            active, best, ranks = active[left], best[left], ranks[left]
            skip = np.zeros(len(active), dtype=bool) if salts is None else self.skips(salts[active], step // 4)[:, step % 4]
            step += 1
            agenda[active[skip], best[skip]] = NEVER
            row, i, rank = active[~skip], best[~skip], ranks[~skip]
            j = after[row, i]
            k = after[row, j]
            table[row, i], table[row, j] = self.made[rank], -1
            agenda[row, j] = NEVER
            after[row, i], before[row, k] = k, i
            agenda[row, i] = self.rank(table[row, i], table[row, k])
            h = before[row, i]
            row, i, h = row[h >= 0], i[h >= 0], h[h >= 0]
            agenda[row, h] = self.rank(table[row, h], table[row, i])

    def merge_long(self, parts: list[int], salt: np.uint64 | None) -> list[int]:
        """The same for one long chunk, with a heap as its agenda."""
        n, ranks = len(parts), self.ranks
        # Each merge brings two new candidates at most, so there are under three for each character.
        skips = iter([False] * 3 * n if salt is None else self.skips(salt + np.arange(n, dtype=np.uint64) * STEP, 0).ravel().tolist())
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := parts[i] << 32 | parts[i + 1]) in ranks]
        heapify(agenda)
        while agenda:
            rank, i, pair = heappop(agenda)
            j = after[i]
            if j >= n or parts[i] < 0 or parts[i] << 32 | parts[j] != pair:
                continue
            if next(skips):
                continue
            parts[i], parts[j] = int(self.made[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((i, k), (before[i], i)):
                if a >= 0 and b < n and (pair := parts[a] << 32 | parts[b]) in ranks:
                    heappush(agenda, (ranks[pair], a, pair))
        return [p for p in parts if p >= 0]


def mix(values: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers in which every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gather(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``begins``, one after the other."""
    shift = begins - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())]


def encode_documents(docs: DataFrame, model: str, drop: float = 0.1, seed: int = 0, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Piece ids of every document with merge-dropout: (key, ``pieces``, ``n_pieces``, ``lossless``).

    ``model`` is the path of a SentencePiece BPE model with byte fallback on the
    driver; its bytes travel with the tasks. ``lossless`` says whether decoding
    the pieces gives back the text. Null and empty texts have no pieces.
    Repeated rows are cut alike, repeated words each in their own way.
    """
    with open(model, "rb") as file:
        proto = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(proto, drop, seed)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < BATCH:
                    texts.append(batch.column(1)[start + len(texts)].as_py() or "")
                    size += len(texts[-1])
                keys = batch.column(0).slice(start, len(texts))
                start += len(texts)
                pieces, ends = segmenter.encode(texts, [str(k) for k in keys.to_pylist()])
                same = [a == b for a, b in zip(segmenter.decode(pieces, ends), texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32())),
                     pa.array(np.diff(ends), pa.int32()), pa.array(same)], [key, "pieces", "n_pieces", "lossless"])

    picked = docs.select(F.col(key), F.col(text))
    return picked.mapInArrow(encode, f"`{key}` {picked.schema[0].dataType.simpleString()}, pieces array<int>, "
                                     "n_pieces int, lossless boolean")
