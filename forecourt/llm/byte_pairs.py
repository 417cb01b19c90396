"""Byte-level BPE encoding and decoding with a given vocabulary.

Text is split into pre-tokens. Those that exactly match a vocabulary entry are resolved with a minimal perfect hash.
The rest are encoded by merging a linked list of their bytes, using a min-heap of pairs ordered by rank.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from forecourt.llm.batches import map_slices, encode_utf8
from forecourt.llm.perfect_hash import MinimalPerfectHash
from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Produces the same splits faster by trying the most common case first.
_WORDS_FIRST_PATTERN = rf" \p{{L}}+|{SPLIT_PATTERN}"

# Letters and numbers added after Unicode 16. The regex package recognizes them, but the vocabularies'
# reference encoder does not, and splits them like any unassigned code point.
_AFTER_UNICODE_16 = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

# Per-task token id cache limits: the number of pre-tokens, and the length of each in characters.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 64


class BytePairCodec:
    """Column expressions that encode text to token ids and decode them back, without a shuffle.

    Special tokens are treated as ordinary text. Null is encoded as an empty string, and invalid
    UTF-8 bytes as U+FFFD. Encoding an n-byte pre-token takes O(n log n), so no length limit is needed.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = _WORDS_FIRST_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._hash = MinimalPerfectHash(list(ranks))
        self._slots = sorted(ranks.items(), key=lambda entry: self._hash.slot(entry[0]))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = _WORDS_FIRST_PATTERN
    ) -> "BytePairCodec":
        """Read a local file with a Base64 token and its rank on each line. Executors do not need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        cache = _Memo(self._packed_ids)
        return map_slices(
            lambda texts: self._encode_all(texts, cache),
            encode_utf8(text),
            "array<int>",
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes; return null if the array is null or contains a null or unknown id."""
        return map_slices(self._decode_all, ids, "binary")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""
        cache = _Memo(self._packed_ids)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_all(texts, cache)
            return pa.StructArray.from_arrays(
                [ids, self._decode_all(ids)], ["ids", "decoded"]
            )

        return map_slices(
            encode_and_decode,
            encode_utf8(text),
            "struct<ids: array<int>, decoded: binary>",
        )

    def _encode_all(self, texts: pa.Array, cache: "_Memo") -> pa.Array:
        packed = [
            b"".join(map(cache.__getitem__, pre_tokens))
            for pre_tokens in self._split_all(texts)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        )

    def _split_all(self, texts: pa.Array) -> Iterator[list[str]]:
        new_char_flags = pc.match_substring_regex(
            texts.cast(pa.large_string(), safe=False), _AFTER_UNICODE_16.pattern
        )
        for content, has_new_chars in zip(
            texts.to_pylist(), new_char_flags.to_pylist()
        ):
            text = content.decode(errors="replace")
            if has_new_chars:
                masked = _AFTER_UNICODE_16.sub(_NONCHARACTER, text)
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                # concurrent=False avoids releasing and reacquiring the GIL for every pre-token.
                yield self._pattern.findall(text, concurrent=False)

    def _decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(0, end_offsets), tokens, mask=id_lists.is_null()
            ),
            b"",
        )

    def _packed_ids(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        token, rank = self._slots[self._hash.slot(piece)]
        return array("i", [rank] if token == piece else self._merge(piece)).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent pairs, lowest rank first and leftmost on ties, until no pair is in the vocabulary.

        Nodes are indexed by start offset. ``next_start`` points to the next node, or is 0 for nodes removed by a merge.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != stop:
                continue
            next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[(left := prev_start[start]) : stop]))
                is not None
            ):
                heappush(heap, (rank, left, stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : (right := next_start[stop])]))
                is not None
            ):
                heappush(heap, (rank, start, right))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : (start := next_start[start])]))
        return ids


class _Memo(dict):
    """A bounded cache of packed token ids, keyed by pre-token. It is cleared when full."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._compute(pre_token)
        if len(pre_token) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[pre_token] = ids
        return ids
