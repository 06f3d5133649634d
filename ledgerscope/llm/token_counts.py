"""Token counts for a lower-casing word-end BPE vocabulary, without merging every word.

Most words of a text are whole tokens.  Which strings of the vocabulary encode
alone as exactly one token is proved once, by encoding each of them; in a text
those words count as one each, and only other words go through the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerscope.llm.batches import text_slices

# Distinct words remembered by a worker before it starts afresh; bounds its memory.
MEMORY_WORDS = 400_000
MEMORY_CHARS = 64
WORD_END = "</w>"
# The vocabulary's own split of lower-case ASCII text into words, single digits and runs of symbols.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
# Special tokens are found in the raw text; words that may hold one go to the library whole.
SPECIAL_OPENING = "<|"


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The ASCII strings of the vocabulary that are one piece of text and encode alone as a single token."""
    names = [t.removesuffix(WORD_END) for t in tokenizer.get_vocab() if t.endswith(WORD_END)]
    names = [n for n in names if n.isascii() and ASCII_PIECES.fullmatch(n) and SPECIAL_OPENING not in n]
    encoded = tokenizer.encode_batch_fast(names, add_special_tokens=False)
    return frozenset(n for n, e in zip(names, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts; remembers the words it has merged."""

    def __init__(self, description: str, whole: frozenset[str]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.whole = whole
        self.memory: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Token count of a word without spaces: whole tokens directly, only other pieces by merging."""
        if word in self.whole:
            n = 1
        elif word.isascii() and word.isprintable() and SPECIAL_OPENING not in word:
            n = sum(1 if p in self.whole else len(self.model.tokenize(p)) for p in ASCII_PIECES.findall(word.lower()))
        else:
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= MEMORY_CHARS:
            self.memory[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        words = text.split(" ")  # no token, special string or normalisation spans a space
        known = list(map(self.memory.get, words))
        if None in known:
            known = [self.word(w) if n is None else n for w, n in zip(words, known)]
        return sum(known)


@lru_cache(maxsize=2)
def worker_counter(description: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per vocabulary and Python worker."""
    return TokenCounter(description, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """UTF-8 size and token count of every whole text: (key, n_bytes, n_tokens), one row per input row.

    No begin or end tokens are added; special strings inside a text count as
    the library counts them by default.  A null or empty text has zero of
    both; null keys, repeated rows and other columns of ``docs`` do not matter.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = f.read()
    whole = whole_tokens(Tokenizer.from_str(description))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(description, whole)
        for part in text_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            sizes = np.array([len(t.encode()) if t else 0 for t in texts], dtype=np.int64)
            tokens = np.array([counter.count(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sizes), pa.array(tokens)], names=["key", "n_bytes", "n_tokens"]
            )

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
