"""Packing tokenised documents into training sequences by dynamic programming.

Documents are laid end to end in order and the line is cut into windows. A cut
costs nothing at a document's end, little at a sentence's end and more elsewhere;
padding costs one per token. The cheapest cuts are found with a monotone queue
over the cuts within one window length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Cost of a cut, in padding tokens: at a sentence's end, and at every 32nd token.
SENTENCE_CUT, HARD_CUT, HARD_STEP = 4, 16, 32

#: Documents are packed in batches of about this many tokens, to bound memory.
BATCH_TOKENS = 1 << 20

#: Where a text holds this mark, it is one token, whose id follows those of the vocabulary.
TEXT_END = "<|endoftext|>"

_CACHED_WORDS = 300_000


class WordTokens(dict):
    """Token ids, as bytes, of words with their leading space; computed on first use."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})
        ends = [rank for token, rank in ranks.items() if token[-1:] in b".!?\n"]
        self.ends_sentence = np.zeros(max(ranks.values()) + 2, dtype=bool)
        self.ends_sentence[ends] = True

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode(word, allowed_special="all"), dtype="<u4").tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text``. A single space between other characters always starts a
        token, so the words there are independent; runs of white space are not cut."""
        first, *rest = text.split(" ")
        words, held = [], first
        for word in rest:
            if word and not word[0].isspace() and held and not held[-1].isspace():
                words.append(held)
                held = " " + word
            else:
                held = f"{held} {word}"
        words.append(held)
        return b"".join(map(self.__getitem__, words))


def cheapest_cuts(places: list[int], costs: list[int], window: int) -> list[int]:
    """Cut the line at some of the ascending ``places`` (the first and the last
    included) into windows of at most ``window``, at least total cost.

    ``costs`` are those of cutting at each place; a window costs its padding.
    No two neighbouring places may lie further apart than ``window``.
    """
    best, back = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for k in range(1, len(places)):
        at = places[k]
        while places[queue[0]] < at - window:
            queue.popleft()
        j = queue[0]
        back[k] = j
        best[k] = value = best[j] + places[j] + window - at + costs[k]
        value += at
        while queue and best[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(k)
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [places[k] for k in reversed(cuts)]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``vocabulary`` is the path of a byte-level BPE rank file, readable where the
    job starts (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``). A
    document is its text's token ids (null: none) and an end mark, id 0. Each
    sequence is a run of consecutive pieces without gaps; what is missing to
    ``window`` is padding. A piece row holds ``doc_id``, ``start`` in its
    document, ``length``, its ``ids``, ``ids_crc32`` over them as little-endian
    32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A repeated row is packed again. Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = WordTokens(ranks)
        sequence = TaskContext.get().partitionId() << 40
        waiting, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.frombuffer(words.encode(text.as_py() or "") + bytes(4), dtype="<u4")
                waiting.append((doc_id.as_py(), 0, ids, len(ids)))
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    rows, waiting, sequence = packed(waiting, words.ends_sentence, sequence, last=False)
                    tokens = sum(len(piece[2]) for piece in waiting)
                    yield rows
        if waiting:
            yield packed(waiting, words.ends_sentence, sequence, last=True)[0]

    def packed(waiting: list, ends_sentence: np.ndarray, sequence: int, last: bool):
        """Rows of all windows but, unless ``last``, the final one, whose pieces wait for more."""
        line = np.concatenate([piece[2] for piece in waiting])
        ends = np.cumsum([len(piece[2]) for piece in waiting])
        cost = np.full(len(line) + 1, -1, dtype=np.int64)
        cost[::HARD_STEP] = HARD_CUT
        cost[1:][ends_sentence[line]] = SENTENCE_CUT
        cost[ends] = cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        cuts = np.array(cheapest_cuts(places.tolist(), cost[places].tolist(), window))
        stop = cuts[-1] if last or len(cuts) < 3 else cuts[-2]
        bounds = np.union1d(cuts, ends)
        rows, rest, piece, begin = [], [], 0, 0
        for start, end in zip(np.concatenate(([0], bounds[bounds > 0][:-1])).tolist(), bounds[bounds > 0].tolist(), strict=True):
            while ends[piece] <= start:
                begin, piece = int(ends[piece]), piece + 1
            doc_id, before, _, total = waiting[piece]
            if start >= stop:
                rest.append((doc_id, before + start - begin, line[start:end].copy(), total))
                continue
            number = int(np.searchsorted(cuts, start, "right")) - 1
            ids = line[start:end]
            rows.append((doc_id, before + start - begin, end - start, ids, zlib.crc32(ids), total, sequence + number, start - int(cuts[number])))
        columns = list(zip(*rows, strict=True))
        columns[3] = pa.ListArray.from_arrays(np.cumsum([0, *columns[2]], dtype=np.int32), np.concatenate(columns[3]).view(np.int32))
        frame = pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, id_type) for i, c in enumerate(columns)], names=NAMES)
        return frame, rest, sequence + len(cuts)

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return docs.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


NAMES = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
