"""Pack tokenised documents into windows of fixed length with little padding.

A document is encoded and closed with an end token.  Full windows are cut off
first; what is left of it is dealt with the remainders of other documents by
multiway differencing (Karmarkar and Karp): partial partitions of the pieces
into windows are merged two at a time, the fullest windows of one with the
emptiest of the other, always taking those with the largest imbalance.  The
windows end up nearly equal, and if one exceeds the capacity the pieces are
dealt anew to more windows.

The vocabulary may define added tokens, such as ``<|endoftext|>``, that are
found in a text before it is split.  The few texts that hold one are encoded by
the ``tokenizers`` library, all others by the faster ``tiktoken``.

Each task packs its own documents, ``GROUP`` remainders at a time, so nothing
is shuffled.  NULL and empty texts consist of the end token alone.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 2048
END_TOKEN = 1
#: Remainders that are packed together.
GROUP = 500
#: Remainders longer than this are cut in two, which leaves far less padding.
LONGEST_PIECE = 1024

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose rank file lies at ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the rank file at ``path`` and the added tokens of the ``.json`` vocabulary beside it."""
    plain = encoder(path).encode_ordinary
    vocabulary = os.path.splitext(path)[0] + ".json"
    with open(vocabulary, encoding="utf-8") as file:
        added = [token["content"] for token in json.load(file)["added_tokens"]]
    whole = Tokenizer.from_file(vocabulary)

    def encode(text: str) -> list[int]:
        if any(token in text for token in added):
            return whole.encode(text, add_special_tokens=False).ids
        return plain(text)

    return encode


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal pieces to ``windows`` groups with nearly equal sums; returns the pieces of each group."""
    # A partial partition is (sums, members), sums falling and only as long as it has filled windows.
    heap = [(-size, i, np.array([size]), [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        apart = max(0, windows - len(b))  # so many of a's fullest windows meet empty ones of b
        sums = np.concatenate([a, np.zeros(min(windows, len(a) + len(b)) - len(a), a.dtype)])
        members = in_a + [[]] * (len(sums) - len(a))
        if len(a) <= apart:
            sums[len(a) :], members[len(a) :] = b, in_b
        else:
            sums[len(sums) - len(b) :] += b[::-1]
            members[len(sums) - len(b) :] = [x + y for x, y in zip(members[len(sums) - len(b) :], in_b[::-1], strict=True)]
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order], [members[i] for i in order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (-int(sums[0] - least), made, sums, members))
        made += 1
    return heap[0][3] if heap else []


def deal(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of pieces that hold at most ``capacity`` each."""
    total = sum(sizes)
    windows = -(-total // capacity)
    while True:
        groups = difference(sizes, windows)
        over = max((sum(sizes[i] for i in g) for g in groups), default=0) - capacity
        if over <= 0:
            return groups
        # The mean has to fall by about what the fullest window has too much.
        windows += 1 + windows * over // capacity


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    rank file with its ``.json`` vocabulary beside it and defaults to one in
    ``TOKENIZER_DIR``.  ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit integers, ``start`` the
    number of the document's tokens before it, ``offset`` its place in the
    sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                rows, waiting = [], []
                for doc_id, text in zip(*(batch[c][first : first + GROUP].to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = np.array([*encode(text or ""), END_TOKEN], "<u4")
                    whole = len(ids) // window * window
                    for start in range(0, whole, window):
                        rows.append((doc_id, start, window, ids[start : start + window].tobytes(), len(ids), sequence, 0))
                        sequence += 1
                    parts = -(-(len(ids) - whole) // (LONGEST_PIECE * window // WINDOW or 1))
                    cuts = [whole + (len(ids) - whole) * i // parts for i in range(parts + 1)] if parts else []
                    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                        waiting.append((doc_id, start, stop - start, ids[start:stop].tobytes(), len(ids)))
                for group in deal([w[2] for w in waiting], window):
                    offset = 0
                    for i in group:
                        rows.append((*waiting[i], sequence, offset))
                        offset += waiting[i][2]
                    sequence += 1
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
