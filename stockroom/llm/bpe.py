"""Byte-level BPE encoding and decoding with a published tokenizer file.

Each pre-token keeps a segment tree over the ranks of its adjacent pairs. The
root names the leftmost pair of lowest rank; merging it changes three leaves and
their ancestors. The trees of all new pre-tokens of similar length advance
together, one merge a step, as rows of one array; encoded pre-tokens are kept in
a cache of bounded size.
"""

from __future__ import annotations

import functools
import json
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stockroom.llm.columns import add_columns, whole_text

CACHE_BYTES = 24 << 20  # of encoded pre-tokens kept by each Python worker
ENTRY_BYTES = 100  # what a dictionary takes for an entry besides its key and value
LONG_WORD = 256  # bytes; longer pre-tokens are rare and encoded one by one
# English endings that follow an apostrophe and form a pre-token with it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_NEVER = np.iinfo(np.int64).max
_LETTER, _NUMBER, _SPACE = 1, 2, 3


@functools.cache
def _character_kinds() -> np.ndarray:
    """For every code point: letter, number, white space or (0) anything else."""
    kinds = np.zeros(0x110000, np.uint8)
    codes = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))  # without surrogates
    every = codes.tobytes().decode("utf-32-le")  # a list of single characters would take 100 MB
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for run in regex.findall(pattern, every):
            kinds[ord(run[0]):ord(run[-1]) + 1] = kind
    return kinds


def split_texts(texts: list[str]) -> tuple[list[str], list[int]]:
    """The pre-tokens of all texts in order, and how many each text has.

    A pre-token is a run of letters, of numbers or of other visible characters,
    with one space before it; the white space left over; or an apostrophe with an
    English ending, where no visible character or space joins it from the left.
    """
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    if not joined:
        return [], [0] * len(texts)
    kinds = _character_kinds()[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    start = edge[:-1].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero(start[1:] & ~edge[1:-1] & (kinds[:-1] == _SPACE)) + 1
    start[after_space - 1] = True
    start[after_space] = codes[after_space - 1] != 32
    for at in np.flatnonzero(start & (codes == 39)).tolist():
        for ending in _ENDINGS:
            end = at + 1 + len(ending)
            if joined.startswith(ending, at + 1) and not edge[at + 1:end].any():
                start[at + 1] = False
                if end < len(start):
                    start[end] = True
                break
    first = np.flatnonzero(start)
    ends = [*first[1:].tolist(), len(joined)]
    return [joined[a:b] for a, b in zip(first.tolist(), ends)], np.diff(np.searchsorted(first, bounds)).tolist()


def _byte_letters() -> dict[str, int]:
    """The printable letter by which tokenizer files write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encodes text to token ids and back as the tokenizer file describes.

    The file must hold a plain byte-level BPE model. Its added tokens are
    recognised in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            if token not in self.special:
                self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank_of_key = np.argsort(keys)
        self.rank_of_pair = {key: rank for rank, key in enumerate(keys.tolist())}
        self.keys = keys[self.rank_of_key]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                           + ")") if self.special else None
        self.cache: dict[str, bytes] = {}
        self.cached_bytes = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or _NEVER; an id below 0 stands for no token."""
        ranks = np.full(left.shape, _NEVER, np.int64)
        both = np.flatnonzero((left >= 0) & (right >= 0))
        key = left.ravel()[both] << 32 | right.ravel()[both]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[found] == key
        ranks.ravel()[both[known]] = self.rank_of_key[found[known]]
        return ranks

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids of words of at most ``width`` bytes (a power of two), packed as 32-bit integers.

        Row r of the flat tree starts at r * 2 * width, with its root at 1 and the
        leaf of place p at width + p. A leaf holds rank * width + p.
        """
        n, levels, side = len(words), width.bit_length() - 1, width + 2
        filled = np.arange(width) < np.fromiter(map(len, words), np.int64, n)[:, None]
        ids = np.full((n, side), -1, np.int64)  # one free place before and after each word
        ids[:, 1:-1][filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((n, 2 * width), _NEVER, np.int64)
        ranks = self._ranks(ids[:, 1:-1], ids[:, 2:])
        tree[:, width:] = np.where(ranks < _NEVER, ranks * width + np.arange(width), _NEVER)
        for level in range(levels - 1, -1, -1):
            below = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        following = np.tile(np.arange(1, side + 1), n)
        before = following - 2
        ids, tree = ids.ravel(), tree.ravel()
        row = np.flatnonzero(tree[1::2 * width] < _NEVER)
        while len(row):
            top, base = row * 2 * width, row * side
            rank, place = tree[top + 1] >> levels, (tree[top + 1] & (width - 1)) + 1
            gone = following[base + place]
            after, previous = following[base + gone], before[base + place]
            token = self.merged[rank]
            ids[base + place], ids[base + gone] = token, -1
            following[base + place], before[base + after] = after, place
            own, left = self._ranks(token, ids[base + after]), self._ranks(ids[base + previous], token)
            nodes = [top + width + gone - 1, top + width + place - 1, top + width + previous - 1]
            tree[nodes[0]] = _NEVER
            tree[nodes[1]] = np.where(own < _NEVER, own * width + place - 1, _NEVER)
            first = previous == 0  # no token before: this leaf isn't one
            nodes[2][first] = nodes[1][first]
            tree[nodes[2]] = np.where(first, tree[nodes[1]], np.where(left < _NEVER, left * width + previous - 1, _NEVER))
            for node in nodes:
                node -= top
                for _ in range(levels):
                    node >>= 1
                    pair = top + 2 * node
                    tree[top + node] = np.minimum(tree[pair], tree[pair + 1])
            row = row[tree[top + 1] < _NEVER]
        present = ids >= 0
        packed = ids[present].astype("<u4").tobytes()
        ends = (4 * np.cumsum(present.reshape(n, side).sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one long word, with its tree in plain lists."""
        n, width = len(word), 1 << (len(word) - 1).bit_length()
        ids = [int(self.byte_ids[byte]) for byte in word]
        following, before = list(range(1, n + 1)), list(range(-1, n))
        leaf = lambda a, b: self.rank_of_pair[pair] * width + a if b < n and (pair := ids[a] << 32 | ids[b]) in self.rank_of_pair else _NEVER
        tree = [_NEVER] * width + [leaf(i, i + 1) for i in range(n)] + [_NEVER] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int, value: int) -> None:
            node = width + place
            while node and tree[node] != value:
                tree[node] = value
                value, node = min(value, tree[node ^ 1]), node >> 1

        while tree[1] < _NEVER:
            rank, place = divmod(tree[1], width)
            gone = following[place]
            ids[place], ids[gone] = int(self.merged[rank]), -1
            following[place] = after = following[gone]
            before[after] = place
            update(gone, _NEVER)
            update(place, leaf(place, after))
            if before[place] >= 0:
                update(before[place], leaf(before[place], place))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Puts the words' ids into the cache."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << max(1, (len(word.encode()) - 1).bit_length()), []).append(word)
        for width, group in by_width.items():
            if width > LONG_WORD:
                self.cache.update((word, self._merge_long(word.encode())) for word in group)
                continue
            step = max(1, (1 << 17) // width)
            for start in range(0, len(group), step):
                part = group[start:start + step]
                self.cache.update(zip(part, self._merge([w.encode() for w in part], width)))
        self.cached_bytes += sum(sys.getsizeof(word) + sys.getsizeof(self.cache[word]) + ENTRY_BYTES for word in words)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts, owner = [], []
        for number, text in enumerate(texts):
            pieces = self.special_split.split(text) if self.special_split else [text]
            parts += pieces
            owner += [number] * len(pieces)
        plain = [part for part in parts if part not in self.special]
        words, counts = split_texts(plain)
        if self.cached_bytes > CACHE_BYTES:
            self.cache.clear()
            self.cached_bytes = 0
        self._learn(list(set(words).difference(self.cache)))
        ids, result, at, counts = list(map(self.cache.__getitem__, words)), [[] for _ in texts], 0, iter(counts)
        for number, part in zip(owner, parts):
            if part in self.special:
                result[number].append(self.special[part].to_bytes(4, "little"))
            else:
                count = next(counts)
                result[number] += ids[at:at + count]
                at += count
        return [b"".join(x) for x in result]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The process's encoder for a tokenizer file, read once."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids``: the whole text's ids as packed little-endian unsigned 32-bit integers.

    Null and empty texts get no ids (an empty value). ``tokenizer`` is a file
    that every executor can open. ``keep`` names the columns to carry over.
    """
    return add_columns(docs, lambda b: [pa.array(encoder(tokenizer).encode_batch(whole_text(b, text)), pa.binary())],
                       "token_ids binary", keep, text)


def decode_documents(encoded: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``decoded_text``, the text of ``token_ids``; null ids give an empty text."""
    return add_columns(encoded, lambda b: [pa.array([encoder(tokenizer).decode(x or b"") for x in b.column("token_ids").to_pylist()],
                                                    pa.string())], "decoded_text string", keep, "token_ids")
