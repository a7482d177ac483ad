"""A byte-level BPE vocabulary and single-word encoding."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# Pre-tokenisation pattern of the public 50k vocabularies: English contractions, then runs of letters,
# digits or other symbols, each with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hexadecimal code points that became letters or numbers after Unicode 16. tiktoken 0.14 uses that version
# and splits them like any other symbol, whereas the regex package treats them as letters or numbers.
NEWER_THAN_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""
_NEWER_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_THAN_UNICODE_16
)
# The leading range is a cheap prefilter that lets the most common scripts skip the long character class.
_NEWER_CHAR_PATTERN = re.compile(
    f"[{_NEWER_RANGES[0]}-{_NEWER_RANGES[-1]}](?<=[{_NEWER_RANGES}])"
)
# A noncharacter, which no Unicode version will classify as a letter, a number or whitespace.
_PLACEHOLDER_CHAR = "\uffff"


class Vocabulary:
    """A BPE vocabulary of token ``ranks``, which double as token ids, and a pre-tokenisation ``pattern``."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte; {len(missing)} lack one"
            )
        self.ranks, self.pattern = ranks, pattern
        self.id_code = "H" if max(ranks.values()) < 1 << 16 else "I"
        self._splitter = regex.compile(pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each token's ``id`` and ``bytes``."""
        columns = {
            "id": pa.array(self.ranks.values(), pa.int32()),
            "bytes": pa.array(self.ranks.keys()),
        }
        return spark.createDataFrame(pa.table(columns))

    def words(self, text: str) -> Iterator[str]:
        """Split text into words with the pattern, using the Unicode 16 definitions of letters and numbers."""
        masked, replaced = _NEWER_CHAR_PATTERN.subn(_PLACEHOLDER_CHAR, text)
        matches = self._splitter.finditer(masked, concurrent=False)
        return (
            (text[slice(*match.span())] for match in matches)
            if replaced
            else map(itemgetter(0), matches)
        )

    def packed_ids(self, word: bytes) -> bytes:
        """Pack a word's token ``ids`` as 16-bit integers if the vocabulary allows, otherwise 32-bit."""
        return array(self.id_code, self.ids(word)).tobytes()

    def ids(self, word: bytes) -> list[int]:
        """Encode a word's bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Candidate merges are kept in a heap, so a word of a million bytes takes seconds rather than hours.
        """
        ranks, length = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        # Indexed by start offset: the token's end (0 once merged away) and the previous token's start.
        ends = [*range(1, length + 1), 0]
        prev_starts = list(range(-1, length))
        starts = range(length - 1)
        merge_heap = [
            (ranks[pair], pos, pos + 2)
            for pos in starts
            if (pair := word[pos : pos + 2]) in ranks
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (pair := word[prev_starts[start] : end]) in ranks:
                heappush(merge_heap, (ranks[pair], prev_starts[start], end))
            if end < length and (pair := word[start : ends[end]]) in ranks:
                heappush(merge_heap, (ranks[pair], start, ends[end]))
        return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
