"""Byte-level BPE: text to token ids and back, with the ``tokenizers`` library over Arrow batches.

The vocabulary comes from a rank file (one ``base64(token) rank`` line per
token).  Byte-level vocabularies write every byte as a printable character;
:func:`byte_characters` gives that mapping and decoding reverses it, so ids
that hold only part of a character still decode to their exact bytes.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerscope.llm.batches import list_slices, lists, text_slices, widened

# The split pattern published with the vocabulary: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space after white space, before white space or at the end: there a piece may hold more than one space.
LOOSE_SPACE = re.compile(r"\s | \s| $")

# Pieces remembered by a worker before it starts afresh; bounds its memory, at about 80 MB.
MEMORY_PIECES = 400_000
# Text encoded at a time, about; ids and decoded bytes take several times as much.
ENCODED_BYTES = 2 << 20
# Longer pieces are encoded each time, as they hardly ever repeat.
MEMORY_CHARS = 64


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if visible, else the next one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_json(rank_file: str) -> str:
    """Describe the rank file's vocabulary as a ``tokenizers`` BPE model.

    Any two neighbours whose union is a token may merge, the lowest rank
    first, so every way to split a token into two tokens is listed as a merge.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    letter = byte_characters()
    name = {token: "".join(letter[b] for b in token) for token in ranks}
    merges = [
        [name[token[:cut]], name[token[cut:]]]
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = {"type": "BPE", "vocab": {name[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True}
    pieces = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": pieces, "model": model})


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has met."""

    def __init__(self, description: str):
        tokenizer = Tokenizer.from_str(description)
        self.model = tokenizer.model
        letter = byte_characters()
        byte_of = {c: b for b, c in letter.items()}
        self.token_bytes = {i: bytes(map(byte_of.__getitem__, t)) for t, i in tokenizer.get_vocab().items()}
        self.letters = {b: c for b, c in letter.items() if chr(b) != c}
        self.split = regex.compile(SPLIT_PATTERN)
        self.memory: dict[str, bytes] = {}

    def segments(self, text: str) -> list[str]:
        """Cut a text where the split pattern always ends a piece: before a lone space between two other characters."""
        if text[0] == " " or LOOSE_SPACE.search(text):
            return self.split.findall(text)
        words = text.split(" ")
        return [words[0], *[" " + w for w in words[1:]]]

    def merge(self, piece: str) -> list:
        """The library's tokens of one match of the split pattern, written in byte characters."""
        return self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))

    def ids(self, segment: str) -> bytes:
        """Packed ids of a segment, remembered unless it is long."""
        found = self.memory.get(segment)
        if found is None:
            pieces = self.split.findall(segment)
            if len(pieces) == 1:
                found = array("i", [t.id for t in self.merge(segment)]).tobytes()
            else:
                found = b"".join([self.ids(p) for p in pieces])
            if len(segment) <= MEMORY_CHARS:
                self.memory[segment] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        if not text:
            return b""
        segments = self.segments(text)
        if len(self.memory) > MEMORY_PIECES:
            self.memory.clear()
        known = list(map(self.memory.get, segments))
        if None in known:
            known = [self.ids(s) if k is None else k for s, k in zip(segments, known)]
        return b"".join(known)

    def characters(self, text: str | None, ids: bytes) -> tuple[bytes, bytes]:
        """For each token of a text, its first character and the one after its last."""
        if not text:
            return b"", b""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum([len(self.token_bytes[i]) for i in np.frombuffer(ids, dtype=np.int32).tolist()])
        starts = np.concatenate([[0], ends[:-1]])
        return character[starts].astype(np.int32).tobytes(), (character[ends - 1] + 1).astype(np.int32).tobytes()


@lru_cache(maxsize=2)
def worker_encoder(description: str) -> PieceEncoder:
    """One encoder per vocabulary and Python worker."""
    return PieceEncoder(description)


def token_text(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    """The exact bytes of a sequence of ids."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text, without special tokens: (key, ids), one row per input row.

    With ``offsets``, ``starts`` and ``ends`` give each token's characters;
    the tokens of a character that is split between them all name it.  With
    ``decoded``, the ids are decoded again at once, to check them without
    another pass: ``decoded`` holds their exact bytes.  A null or empty text
    has an empty list; null keys, repeated rows and other columns of ``docs``
    do not matter.
    """
    description = tokenizer_json(rank_file)
    more = {"starts": "array<int>", "ends": "array<int>"} if offsets else {}
    names = ["ids", *more, *(["decoded"] if decoded else [])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(description)
        for part in text_slices(batches, "text", ENCODED_BYTES):
            texts = part.column("text").to_pylist()
            columns = [[encoder.encode(t) for t in texts]]
            if offsets:
                columns += zip(*map(encoder.characters, texts, columns[0]))
            made = [lists(c, np.int32, pa.int32()) for c in columns]
            if decoded:
                made.append(pa.array([token_text(encoder.token_bytes, np.frombuffer(p, dtype=np.int32)) for p in columns[0]], pa.binary()))
            yield pa.RecordBatch.from_arrays([part.column("key"), *made], names=["key", *names])

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    types = {"ids": "array<int>", **more} | ({"decoded": "binary"} if decoded else {})
    schema = f"key {source.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} {t}" for n, t in types.items())
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def worker_tokens(description: str) -> dict[int, bytes]:
    """The bytes of every token, once per vocabulary and Python worker; decoding needs nothing else."""
    byte_of = {c: b for b, c in byte_characters().items()}
    return {i: bytes(map(byte_of.__getitem__, t)) for t, i in json.loads(description)["vocab"].items()}


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (the exact bytes) and ``decoded_text`` to rows of token ids.

    ``decoded_text`` shows a character of which the ids hold only a part as
    U+FFFD.  A null list of ids decodes to null.  Columns of ``encoded`` named
    like the added ones are replaced.
    """
    vocabulary = json.dumps({"vocab": json.loads(tokenizer_json(rank_file))["model"]["vocab"]})
    rest = encoded.drop("decoded", "decoded_text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(vocabulary)
        for part in list_slices(batches, ids):
            raw = [token_text(tokens, row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in part.column(ids)]
            shown = [None if r is None else r.decode("utf-8", "replace") for r in raw]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(raw, pa.binary()), pa.array(shown, pa.string())],
                names=[*part.schema.names, "decoded", "decoded_text"],
            )

    return rest.mapInArrow(run, widened(rest, "decoded binary, decoded_text string"))
