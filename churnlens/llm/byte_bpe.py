"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.common import table
from churnlens.llm.word_cache import PATTERN, WordCache

_MASK = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash from byte strings to whole numbers: n keys lie in n slots.

    Keys are dealt to buckets. From the largest bucket on, each gets the first
    displacement that puts its keys into free slots; a bucket of one key names
    its slot directly. ``get`` compares the key in the slot, so other strings
    are told from the keys.
    """

    def __init__(self, values: dict[bytes, int]):
        n = self.n = len(values)
        self.n_buckets = n // 3 + 1
        self.shift, self.keys, self.values = array("q", [0] * self.n_buckets), [b""] * n, array("q", [-1] * n)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(self.n_buckets)]
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, key))
        free = bytearray([1]) * n
        order = sorted((b for b in range(self.n_buckets) if buckets[b]), key=lambda b: -len(buckets[b]))
        last = 0
        for b in order:
            bucket = buckets[b]
            if len(bucket) == 1:
                last = free.index(1, last)
                slots, self.shift[b] = [last], -last - 1
            else:
                shift = 1
                while True:
                    slots = [self._slot(h, shift) for h, _ in bucket]
                    if all(free[s] for s in slots) and len(set(slots)) == len(slots):
                        break
                    shift += 1
                self.shift[b] = shift
            for slot, (_, key) in zip(slots, bucket, strict=True):
                free[slot], self.keys[slot], self.values[slot] = 0, key, values[key]

    def _slot(self, h: int, shift: int) -> int:
        return (((h ^ shift * 0x9E3779B97F4A7C15) & _MASK) * 0xD6E8FEB86659FD93 & _MASK) % self.n

    def get(self, key: bytes) -> int:
        """The key's number, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.n_buckets]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return self.values[slot] if self.keys[slot] == key else -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece that is no token: join the pair with the lowest rank, the leftmost first, until none is left.

    The parts are a linked list over the piece's bytes, the possible joins a heap.
    """
    n, known = len(piece), ranks.get
    ids = [ranks[piece[i:i + 1]] for i in range(n)]
    before, after, end = list(range(-1, n - 1)), list(range(1, n + 1)), list(range(1, n + 1))
    joins = [(r, i, i + 2) for i in range(n - 1) if (r := known(piece[i:i + 2])) is not None]
    heapq.heapify(joins)
    while joins:
        rank, i, upto = heapq.heappop(joins)
        right = after[i]
        if end[i] < 0 or right >= n or end[right] != upto:
            continue  # one of the two has been joined meanwhile
        ids[i], end[i], end[right], after[i] = rank, upto, -1, after[right]
        following, left = after[i], before[i]
        if following < n:
            before[following] = i
            if (r := known(piece[i:end[following]])) is not None:
                heapq.heappush(joins, (r, i, end[following]))
        if left >= 0 and (r := known(piece[left:upto])) is not None:
            heapq.heappush(joins, (r, left, upto))
    return [ids[i] for i in range(n) if end[i] > 0]


def piece_encoder(whole: PerfectHash, ranks: dict[bytes, int], pattern: str = PATTERN) -> Callable[[str], bytes]:
    """A function from texts to ids as unsigned 32-bit numbers: ``whole`` resolves pieces that are tokens, ``merge`` the others."""
    pieces, token = regex.compile(pattern).findall, whole.get

    def encode(text: str) -> bytes:
        ids = array("I")
        for piece in pieces(text):
            raw = piece.encode("utf-8", "surrogatepass")
            rank = token(raw)
            if rank >= 0:
                ids.append(rank)
            else:
                ids.extend(merge(raw, ranks))
        return ids.tobytes()

    return encode


class Codec:
    """Encoder and decoder for tasks. The vocabulary is sent to each worker once, which keeps what it has encoded."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.pattern = pattern
        self.sent = spark.sparkContext.broadcast({"hash": vars(PerfectHash(ranks)), "ranks": ranks, "tokens": tokens})

    def words(self) -> WordCache:
        own = self.sent.value
        if "words" not in own:
            whole = PerfectHash.__new__(PerfectHash)
            vars(whole).update(own["hash"])
            own["words"] = WordCache(piece_encoder(whole, own["ranks"], self.pattern), self.pattern, most=1_500_000)
        return own["words"]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.sent.value["tokens"]
        return b"".join([tokens[i] for i in array("I", ids)])


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as Arrow lists of numbers."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(
        np.frombuffer(b"".join(encoded), dtype=np.int32))).cast(pa.list_(pa.int32()))


def encode_texts(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for each row of ``docs``: its text's token ids. Null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec.words()
        for batch in batches:
            encoded = [words.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(encoded)], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_texts(encoded: DataFrame, codec: Codec, id_col: str = "doc_id") -> DataFrame:
    """(id, text) for rows with ``ids`` as ``encode_texts`` gives them; text is binary, as ids may end within a character."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec.decode(np.asarray(ids.values, dtype=np.int32).tobytes()) if ids.is_valid else b""
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], [id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, text binary")


def encoding_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens, with hashes of its token ids and of the bytes that they decode to.

    ``vocabulary`` is a rank file; by default byte_bpe_multi_50k.tiktoken in the
    folder that TOKENIZER_DIR names. Texts are encoded and decoded in one pass.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = Codec(spark, read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec.words()
        for batch in batches:
            encoded = [words.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                 pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
