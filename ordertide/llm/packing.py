"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit decreasing packs each partition of document pieces on its own.  Dual-feasible functions of
the piece lengths give a lower bound on the sequences that any packing needs.  While the packing has
more sequences than the bound over all pieces, sequences with gaps are opened again: their pieces are
exchanged between fewer partitions and packed anew.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize
from ordertide.llm.words import blocks, word_hashes

#: Pieces that one task packs.
PIECES_PER_TASK = 50_000
#: Distinct words whose ids a Python worker remembers at most; then it starts anew.
KNOWN_WORDS = 1_000_000

_PIECES = "piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids of texts, from ids remembered per word.

    It serves lower-casing tokenizers whose pre-tokens are runs of letters or runs of other characters
    without white space, so that the ids of a text are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        # Sorted word hashes, and for each the place of its ids: word ``k`` has ``ids[first[k]:first[k + 1]]``.
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first, self.known = np.zeros(1 << 20, np.uint32), np.zeros(1 << 16, np.int64), 0

    def learn(self, words: list[str]) -> np.ndarray:
        """Encode new words, remember their ids, and return their places."""
        tokenize = self.tokenizer.model.tokenize
        plain = [tokenize(w.lower()) if w.isascii() and w.isalpha() else None for w in words]
        rest = [w for w, found in zip(words, plain, strict=True) if found is None]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        ids = [next(others).ids if found is None else [t.id for t in found] for found in plain]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        n, start = self.known, self.first[self.known]
        end = int(start + sizes.sum())
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        self.ids[start:end] = np.fromiter(chain.from_iterable(ids), np.uint32, end - start)
        self.first[n + 1 : n + 1 + len(words)] = start + np.cumsum(sizes)
        self.known += len(words)
        return np.arange(n, self.known)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, each followed by ``end_id``, and where each text begins."""
        words = word_hashes(data, offsets, spans=True)
        distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self.known + len(distinct) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            raw, begins, ends = data.tobytes(), words.begins[at[new]].tolist(), words.ends[at[new]].tolist()
            learned = self.learn([raw[a:b].decode("utf-8", "replace") for a, b in zip(begins, ends, strict=True)])
            self.hashes, self.places = np.insert(self.hashes, place[new], distinct[new]), np.insert(self.places, place[new], learned)
            place = np.searchsorted(self.hashes, distinct)
        slots = self.places[place][which]
        sizes = self.first[slots + 1] - self.first[slots]
        total = np.concatenate([[0], np.cumsum(sizes)])
        # Every text gets one more place, for the end id.
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        out = np.full(total[-1] + len(offsets) - 1, end_id, np.uint32)
        source = np.arange(total[-1])
        out[source + np.repeat(text_of, sizes)] = self.ids[source + np.repeat(self.first[slots] - total[:-1], sizes)]
        return out, total[words.first] + np.arange(len(offsets))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder that the tasks of one Python worker share, with all words it knows by now."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize texts and cut those over ``capacity`` tokens: (doc_id, piece, start, length, ids).

    ``ids`` holds little-endian unsigned 32-bit token ids.  Each text ends with ``end_id``, so that a
    null or empty one is a single token.  ``tokenizer`` is a JSON file that executors can read; see
    ``WordEncoder`` for the kind.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, data, offsets in blocks(batch.column("text")):
                raw = data.tobytes()
                if any(s in raw for s in encoder.specials):
                    parts = []
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                        text = data[a:b].tobytes().decode("utf-8", "replace")
                        parts.append([*encoder.tokenizer.encode(text, add_special_tokens=False).ids, end_id])
                    ids = np.concatenate([np.array(p, np.uint32) for p in parts])
                    begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                else:
                    ids, begins = encoder.encode(data, offsets, end_id)
                sizes = np.diff(begins)
                n = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                at = (begins[doc] + start) * 4
                # Pieces follow each other without gaps, so the ids are one binary column already.
                ends = np.concatenate([at, [len(ids) * 4]]).astype(np.int32)
                column = pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(first + doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), column],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {ids}, {_PIECES}")


def least_bins(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for ``counts`` items of each length, by dual-feasible functions.

    For each e up to half the capacity, lengths over capacity - e count as a whole bin and lengths
    under e as nothing; the others keep their length.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order], counts[order]
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * lengths)])
    e = np.arange(capacity // 2 + 1)
    low = np.searchsorted(lengths, e, "left")
    high = np.searchsorted(lengths, capacity - e, "right")
    needed = (number[-1] - number[high]) * capacity + volume[high] - volume[np.minimum(low, high)]
    return int(-(-needed.max() // capacity)) if len(lengths) else 0


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit of items in the given order: bin and offset per item, and the room left per bin."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    bins, offsets, left = [], [], []
    for size in lengths:
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(left)
            left.append(capacity)
        bins.append(b)
        offsets.append(capacity - room)
        room -= size
        left[b] = room
        if room:
            by_room[room].append(b)
            rooms |= 1 << room
    return bins, offsets, left


def assign_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a sequence and a place in it: the columns of ``pieces``, sequence_id, offset.

    ``pieces`` needs ``length`` from 1 to ``capacity`` and should be small rows in a stored table; it is
    read several times.  Null and repeated ids are packed like any other row.
    """
    columns = pieces.columns
    histogram = pieces.groupBy("length").count().toPandas()  # a row per length, at most ``capacity``
    bound = least_bins(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), capacity)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long, room long"

    def packed(rows: DataFrame, n: int, round_: int) -> DataFrame:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            table = table.take(pc.sort_indices(table, [("length", "descending"), *((c, "ascending") for c in columns if c != "length")]))
            bins, offsets, left = best_fit(table["length"].to_pylist(), capacity)
            base = (round_ << 56) + (TaskContext.get().partitionId() << 32)
            bins = np.array(bins, np.int64)
            table = table.append_column("sequence_id", pa.array(bins + base)).append_column("offset", pa.array(offsets, pa.int64()))
            table = table.append_column("room", pa.array(np.array(left, np.int64)[bins]))
            yield from table.to_batches(max_chunksize=10_000)

        return materialize(rows.repartition(n, F.xxhash64(F.lit(round_), *columns)).mapInArrow(pack, schema), "packed")

    def bins_of(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    n = max(1, math.ceil(int(histogram["count"].sum()) / PIECES_PER_TASK))
    now, done, round_ = packed(pieces, n, 0), [], 0
    used = bins_of(now)
    total = used
    while total > bound and n > 1:
        gaps, full = now.where("room > 0"), now.where("room = 0")
        n, round_ = max(1, math.ceil(gaps.count() / PIECES_PER_TASK)), round_ + 1
        again = packed(gaps.select(*columns), n, round_)
        used_again = bins_of(again)
        saved = used - bins_of(full) - used_again
        if saved <= 0:
            break
        done.append(full)
        now, used, total = again, used_again, total - saved
    for rows in done:
        now = now.unionByName(rows)
    return now.drop("room")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Training sequences with their token ids: (doc_id, piece, start, length, ids, sequence_id, offset).

    A sequence is the pieces with its id, joined by ``offset``.  See ``token_pieces`` for the texts.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "tokens")
    places = assign_sequences(pieces.select("doc_id", "piece", "length"), capacity)
    return pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
