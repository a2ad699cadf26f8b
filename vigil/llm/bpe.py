"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

Each word is held as a contiguous array of parts beside the merge ranks at the boundaries between
them. The lowest rank is found by scanning, its boundary deleted and the two neighbouring ranks
refreshed, until no adjacent parts merge. Long words use a heap over the same merges, since
repeated scans would take quadratic time. Encoded words are remembered per task.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.workers import returning_memory

#: Ids take this many bits where two of them, or a rank and an id, share one integer.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
NO_RANK = 1 << 60
#: Words above this many bytes are merged through the heap.
SCAN_LIMIT = 64
#: Runs and words remembered in each generation.
MEMORY = 100_000
#: Rows returned to Spark at a time, so that results of a large batch are not all held.
PART = 500
#: Control characters that Python's ``split`` takes for white space though Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in seen else chr(next(spare)) for b in range(256)]


class Remembered(dict[str, bytes]):
    """Ids by text, as bytes of 32-bit integers; a text met for the first time is encoded.

    Short texts are kept in two generations: when the younger one is full it takes the place of
    the older one, so frequent texts stay and memory is bounded.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text) or self.encode(text)
        if len(text) <= SCAN_LIMIT:
            if len(self) >= MEMORY:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class WordTokenizer:
    """A vocabulary of lower-case words whose last part carries an end mark.

    Reads the JSON format of the ``tokenizers`` library: normal form C and lower case, a split
    pattern, bytes as letters and ranked merges. Special tokens written in a text keep their id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*self.ids.values(), *self.specials.values()]) + 1)
        for token, i in (self.ids | self.specials).items():
            self.tokens[i] = token
        end = model["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        #: Two adjacent ids -> rank of their merge and the id of the merged part.
        self.ranks = {self.ids[a] << ID_BITS | self.ids[b]: rank << ID_BITS | self.ids[a + b] for rank, (a, b) in enumerate(merges)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.letters = [self.ids[letter] for letter in byte_letters()]
        self.last_letters = [self.ids[letter + end] for letter in byte_letters()]
        self.known = Remembered(self._run)

    def _merge(self, parts: list[int]) -> list[int]:
        """Merge by scanning the array of boundary ranks."""
        rank = self.ranks.get
        ranks = [rank(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) != NO_RANK:
            i = ranks.index(least)
            parts[i] = merged = least & ID_MASK
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(merged << ID_BITS | parts[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | merged, NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the next one taken from a heap."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = parts[i] << ID_BITS | parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] < 0 or parts[i] << ID_BITS | parts[j] != pair:
                continue
            parts[i], parts[j] = merged & ID_MASK, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.letters[b] for b in data]
        parts[-1] = self.last_letters[data[-1]]
        return array("i", self._merge(parts) if len(parts) <= SCAN_LIMIT else self._merge_long(parts)).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of a run without white space; no token spans white space.

        A word that the pattern has split off matches it again as a whole, so runs and words share
        one memory.
        """
        if run.isascii() and run.isalpha():
            return self._word(run)
        words = self.pattern.findall(run)
        return self._word(run) if words == [run] else b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> array:
        """The ids as 32-bit integers."""
        out = array("i")
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        for part in parts:
            if part in self.specials:
                out.append(self.specials[part])
                continue
            if not part.isascii():
                # letter by letter, so that a final capital sigma is lowered like any other
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            runs = regex.split(r"\p{White_Space}+", part) if SEPARATORS.search(part) else part.split()
            out.frombytes(b"".join(map(self.known.__getitem__, runs)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by a space, as a vocabulary without a decoder spells them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode(text: str | Column, path: str) -> Column:
    """Token ids of a text column as ``array<int>``; null counts as the empty text."""
    @F.arrow_udf("array<int>")
    @returning_memory
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = WordTokenizer(path)
        for texts in batches:
            for start in range(0, len(texts), PART):
                ids = [own.encode(t.as_py() or "") for t in texts.slice(start, PART)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))
    return ids_of(text)


def decode(ids: str | Column, path: str) -> Column:
    """Text of a column of token ids; null counts as no ids, an unknown id is an error."""
    @F.arrow_udf("string")
    @returning_memory
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = WordTokenizer(path)
        for rows in batches:
            for start in range(0, len(rows), PART):
                part = rows.slice(start, PART)
                flat = part.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()]).tolist()
                yield pa.array([own.decode(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.string())
    return text_of(ids)
