"""Byte-level BPE encoding and decoding of whole texts.

The ids are those of the ``tokenizers`` library for the same JSON file. A text
is cut before each space that a visible character follows, where byte-level
pre-tokenization always cuts, so every word is encoded once per worker and
looked up afterwards. Columns of texts are cut all at once by the classes of
their bytes, down to letters, digits and marks, and each distinct piece is looked
up once for the whole batch.

A piece that has no such cut for a long stretch (a wall of letters, say) is
encoded as a tree: its parts are encoded side by side, then neighbours are
joined pair by pair. At each join a growing window of tokens around the seam is
encoded again until its first token equals the left side's and its last token
the right side's. Byte-pair encodings are the only sequences whose neighbouring
tokens all encode to themselves, so from there on both sides stand.

Null and empty texts have no tokens. Repeated rows and null ids are encoded
like any others, and every other column stays.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

LEAF_CHARS = 16_384
CACHED_WORDS, CACHED_PIECES, CACHED_CHARS = 800_000, 500_000, 64

# The split pattern of byte-level BPE, spelled out for texts of Latin letters
# and printable ASCII; other texts go through the library's own splitter.
_L = "A-Za-zÀ-ÖØ-öø-ɏ"
_PLAIN = re.compile(rf"[\t\n\r -~{_L}]*")
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[0-9]+| ?[^\s{_L}0-9]+|\s+(?!\S)|\s+")
_CUTS = re.compile(r" (?=\S)")
_LETTERS = re.compile(rf" ?[{_L}]+")

# Classes of UTF-8 bytes. The first two begin what is left to the library's splitter; the first may be white space.
_UNSURE, _FOREIGN, _LETTER, _DIGIT, _MARK, _BREAK, _SPACE = range(7)
_CLASSES = np.full(256, _FOREIGN, np.uint8)
_CLASSES[[*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_CLASSES[33:127] = [_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK for b in range(33, 127)]
_CLASSES[ord("'")] = _FOREIGN  # may begin a contraction
_CLASSES[0x80:0xC0] = _CLASSES[0xC3:0xCA] = _LETTER  # later bytes of a character, and Latin letters
_CLASSES[list(b"\t\n\r")], _CLASSES[ord(" ")] = _BREAK, _SPACE


class _Words(dict):
    """Ids of a word with a space before it, as bytes; None for what is not a word."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = None if not word or word[0].isspace() else self.encode(" " + word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _piece_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where byte-level pre-tokenization cuts texts that stand one after another in UTF-8.

    Words with characters that are no printable ASCII or Latin letters, or with an apostrophe, stay whole.
    """
    if not len(data):
        return np.empty(0, np.int64)
    kind = _CLASSES[data]
    sign = (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # multiplied and divided by
    kind[:-1][sign] = _FOREIGN
    begins = begins[begins < len(data)]
    visible = kind < _BREAK
    followed = np.append(visible[1:], False)
    followed[begins[1:] - 1] = False  # the last byte of a text
    cut = np.empty(len(data), bool)
    # A visible character goes with the space before it, white space with all before it but the last.
    cut[1:] = np.where(visible[1:], (kind[1:] != kind[:-1]) & (kind[:-1] != _SPACE), visible[:-1] | followed[1:])
    cut[begins] = True
    foreign = np.flatnonzero(kind <= _FOREIGN)
    if len(foreign):
        word = (kind == _SPACE) & followed & (np.append(kind[1:], _UNSURE) != _UNSURE)
        word[begins] = True
        number = np.cumsum(word, dtype=np.int32)
        kept_whole = np.zeros(number[-1] + 1, bool)
        kept_whole[number[foreign]] = True
        cut &= word | ~kept_whole[number]
    return np.flatnonzero(cut)


class _Pieces(dict):
    """Ids of pieces of text, both as bytes."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.encode(piece.decode())
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"] or {}
        if (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) != ("ByteLevel", True, False) \
                or spec["normalizer"] or spec["model"]["type"] != "BPE":
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.leaf = leaf_chars
        self.added = [t["content"] for t in spec["added_tokens"]]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.to_char = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        to_byte = {c: b for b, c in self.to_char.items()}
        vocab = self.library.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token) if set(token) <= to_byte.keys() else token.encode()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(len(self.token_bytes))]
        self.byte_chars = "".join(self.to_char[b] for b in range(256))
        self.words = _Words(self._encode)
        self.pieces = _Pieces(lambda part: self._piece(part) if _LETTERS.fullmatch(part) else self._encode(part))

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text."""
        if not text:
            return np.empty(0, np.uint32)
        if any(t in text for t in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        head, *words = text.split(" ")
        try:
            found = b"".join(map(self.words.__getitem__, words))
        except TypeError:  # runs of spaces, or other white space after one
            head, *words = _CUTS.split(text)
            found = b"".join(map(self.words.__getitem__, words))
        return np.frombuffer(self._encode(head) + found, np.uint32)

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of many whole texts."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        texts = pc.fill_null(texts.cast(pa.string()), "")
        special = np.zeros(len(texts), bool)
        for token in self.added:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = {i: self.ids(texts[i].as_py()).tobytes() for i in np.flatnonzero(special).tolist()}
        if whole:
            texts = pc.if_else(pa.array(special), "", texts)
        begins = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[0]:begins[-1]]
        begins = begins - begins[0]
        starts = _piece_starts(data, begins[:-1])
        coded = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        joined = b"".join(map(memoryview, filter(None, coded.dictionary.buffers()[2:])))
        ends = np.cumsum(pc.binary_length(coded.dictionary)).tolist()
        found = [self.pieces[joined[a:b]] for a, b in zip([0, *ends], ends)]
        at, rows = coded.indices.to_numpy(), np.searchsorted(starts, begins)
        if whole:  # one entry each, where the emptied texts stand
            at = np.insert(at, rows[list(whole)], len(found) + np.arange(len(whole)))
            rows += np.append(0, np.cumsum(special))
            found += whole.values()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                         pa.array(np.frombuffer(b"".join(found), np.int32)))
        ids = lists.take(pa.array(at))
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[rows]), ids.values)

    def text(self, ids: np.ndarray) -> str:
        """The text of token ids, broken characters replaced."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _encode(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part):
            pieces = _PIECES.findall(part)
            if len(pieces) == 1:
                return self._piece(part)
            return b"".join(self.words[p[1:]] if p[0] == " " and not p.isspace() else self._piece(p) for p in pieces)
        if len(part) > self.leaf:
            cuts = [at for _, at in self.library.pre_tokenizer.pre_tokenize_str(part)]
            if all(a[1] == b[0] for a, b in zip(cuts, cuts[1:])):
                return b"".join(self._piece(part[a:b]) for a, b in cuts)
        return np.array(self.library.encode(part, add_special_tokens=False).ids, np.uint32).tobytes()

    def _piece(self, piece: str) -> bytes:
        if len(piece) > self.leaf:
            return self._tree(piece)
        tokens = self.model.tokenize(charmap_decode(piece.encode(), "strict", self.byte_chars)[0])
        return b"".join([self.id_bytes[t.id] for t in tokens])

    def _tree(self, piece: str) -> bytes:
        parts = [piece[i:i + self.leaf] for i in range(0, len(piece), self.leaf)]
        level = [e.tokens for e in self.library.encode_batch(parts, add_special_tokens=False)]
        while len(level) > 1:
            level = [self._join(*level[i:i + 2]) for i in range(0, len(level), 2)]
        return np.array([self.model.token_to_id(t) for t in level[0]], np.uint32).tobytes()

    def _join(self, left: list[str], right: list[str] | None = None) -> list[str]:
        if right is None:
            return left
        n = 4
        while True:
            a, b = left[-n:], right[:n]
            window = [t.value for t in self.model.tokenize("".join(a + b))]
            if (n >= len(left) or window[0] == a[0]) and (n >= len(right) or window[-1] == b[-1]):
                return left[:-n] + window + right[n:]
            n *= 2


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of a file, with its word cache, once per worker process."""
    return ByteBpe(path)


def _texts(bpe: ByteBpe, lists: pa.ListArray) -> pa.Array:
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return pa.array([bpe.text(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def small(batches: Iterable[pa.RecordBatch], rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds the ids of few texts at a time."""
    for batch in batches:
        if batch.num_rows > 1 and (batch.num_rows > rows or batch.nbytes > size):
            half = batch.num_rows // 2
            yield from small([batch.slice(0, half), batch.slice(half)], rows, size)
        elif batch.num_rows:
            yield batch


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as an array of integers."""
    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def ids(texts: pa.Array) -> pa.Array:
        coder, none = load(tokenizer), pa.array([], pa.list_(pa.int32()))
        parts = small([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays([none, *(coder.id_lists(part["text"]) for part in parts)])

    return ids(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of an array of token ids, special tokens included."""
    @F.arrow_udf(T.StringType())
    def texts(lists: pa.Array) -> pa.Array:
        return _texts(load(tokenizer), lists)

    return texts(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, the ids of each whole text, and the text ``decoded`` from them, by one pass over the rows."""
    def code(batches):
        bpe = load(tokenizer)
        for batch in small(batches):
            ids = bpe.id_lists(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, _texts(bpe, ids)], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(code, "doc_id LONG, ids ARRAY<INT>, decoded STRING"))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in the column ``into``."""
    return docs.withColumn(into, encoded(F.col(text), tokenizer))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of each list of token ids in the column ``into``."""
    return docs.withColumn(into, decoded(F.col(ids), tokenizer))
