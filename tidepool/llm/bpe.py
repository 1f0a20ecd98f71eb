"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut before every space that starts a word: no token of a byte-level
vocabulary crosses such a cut, so each distinct chunk is encoded once per task.
A stretch that nothing splits and that is longer than a leaf is encoded by tree
concatenation: its halves are encoded in parallel, and a growing window around
each join is encoded again until it agrees with both sides.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidepool.llm.common import text_groups
from tidepool.sources.tables import read_table

#: The public split pattern of byte-level BPE vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A cut before a space whose next character is white space for no library.
WORD_START = re.compile(r"(?= [^\s\x1c-\x1f])")

#: Chunks that a task remembers, and the longest that is worth remembering.
CACHED_CHUNKS, CACHED_CHARS = 200_000, 64
#: Threads of one task that encode parts of long texts.
LIBRARY_THREADS = 2
#: New chunks that are encoded in one run.
RUN_CHUNKS = 512
#: Longest unsplit stretch that is encoded in one piece.
LEAF_CHARS = 1 << 12


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names.

    It is read where the job starts and travels to the tasks with the code, so
    executors need no copy of the file.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> str:
    """The letter that a byte-level vocabulary writes for each byte value.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(spare)) for b in range(256))


class Codec:
    """Encodes and decodes texts exactly as the tokenizers library does."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.splits_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        # For parts of one stretch: nothing may split them again.
        self.whole = Tokenizer.from_str(definition)
        self.whole.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.pattern = regex.compile(PATTERN)
        self.leaf_chars = leaf_chars
        value = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        self.bytes_of = {i: b"".join(value[c] for c in token) if token not in self.added
                         else token.encode() for token, i in self.library.get_vocab().items()}
        self.sizes = np.array([len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)])
        #: Packed token ids of chunks met lately, and the bytes they decode to.
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that no token crosses."""
        if not any(a in text for a in self.added):
            return WORD_START.split(text)
        return [c for part in self.splits_added.split(text)
                for c in ([part] if part in self.added else WORD_START.split(part))]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two neighbouring parts of one stretch as those of the whole.

        A window that keeps its first and last token leaves every pair of
        neighbours outside it as it was, so the result is exact.
        """
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            window = self.encode_parts([b"".join(map(self.bytes_of.get, a + b))])[0]
            if ((size >= len(left) or window[0] == a[0])
                    and (size >= len(right) or window[-1] == b[-1])):
                return left[:-size] + window + right[size:]
            size *= 2

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        """Tokens of parts of stretches, which may begin or end inside a character."""
        letters = byte_letters()
        model = self.whole.model
        return [[t.id for t in model.tokenize("".join(letters[x] for x in p))] for p in parts]

    def encode_stretch(self, stretch: str) -> list[int]:
        """Tokens of a text that the split pattern leaves whole, by tree concatenation."""
        step = self.leaf_chars
        leaves = [stretch[i:i + step] for i in range(0, len(stretch), step)]
        level = [e.ids for e in self.whole.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(level) > 1:
            level = [self.joined(*level[i:i + 2]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        return level[0]

    def encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for piece in self.pattern.findall(chunk):
            ids += (self.encode_stretch(piece) if len(piece) > self.leaf_chars
                    else self.whole.encode(piece, add_special_tokens=False).ids)
        return ids

    def encode_chunks(self, chunks: list[str]) -> dict[str, list[int]]:
        """Tokens of many chunks; those that begin with a word's space are encoded in one run."""
        words = [c for c in chunks if WORD_START.match(c)]
        alone = [c for c in chunks if not WORD_START.match(c)]
        found = dict(zip(alone, (e.ids for e in self.library.encode_batch_fast(
            alone, add_special_tokens=False))))
        runs = [words[i:i + RUN_CHUNKS] for i in range(0, len(words), RUN_CHUNKS)]
        for run, e in zip(runs, self.library.encode_batch_fast(
                list(map("".join, runs)), add_special_tokens=False)):
            ids = e.ids
            ends = np.cumsum([len(c.encode()) for c in run])
            cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).tolist()]
            found |= {c: ids[a:b] for c, a, b in zip(run, cuts, cuts[1:])}
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        """The token ids of each text, and the text decoded from them."""
        split = [self.chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = [c for c in set(chain.from_iterable(split)) if c not in self.known]
        found = self.encode_chunks([c for c in new if len(c) <= self.leaf_chars])
        found |= {c: self.encode_chunk(c) for c in new if len(c) > self.leaf_chars}
        for c, ids in found.items():
            self.known[c] = np.array(ids, np.int32).tobytes(), b"".join(map(self.bytes_of.__getitem__, ids))
        del found
        for parts in split:
            ids, decoded = zip(*map(self.known.__getitem__, parts)) if parts else ((), ())
            yield np.frombuffer(b"".join(ids), np.int32), b"".join(decoded).decode("utf-8", "replace")
        for c in new:
            if len(c) > CACHED_CHARS:
                del self.known[c]


def encode_decode(docs: DataFrame, definition: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, ids, decoded`` of every row: its token ids and the text they decode to.

    Null texts count as empty and have no ids.  Strings of added tokens inside
    a text become those tokens, which is the library's default.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every thread of the library keeps memory of its own, and Spark runs a task on each core.
        os.environ.setdefault("RAYON_NUM_THREADS", str(LIBRARY_THREADS))
        codec = Codec(definition)
        for batch in found:
            at = 0
            for texts in text_groups(t.as_py() or "" for t in batch.column(1)):
                ids, decoded = zip(*codec.encode(texts))
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)),
                     pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(decoded)],
                    names=[id_col, "ids", "decoded"])
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        batches, f"`{id_col}` {kind}, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    return encode_decode(docs, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token and round-trip digests of every document of the corpus."""
    return encoded_digests(read_table(spark, folder, "documents"), tokenizer_json())
