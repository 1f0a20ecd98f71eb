"""Exact token counts of texts and of all their prefixes.

Inside a stretch that the vocabulary's split pattern leaves whole, the tokens of
a prefix are those of a shorter prefix and one last token.  That token is the
only one that may follow the shorter prefix's last token, so one pass over the
stretch gives the count at every prefix.  Whole texts add up their chunks.  Cuts
to a token budget are then read off the stored counts without encoding again.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import (CACHED_CHARS, CACHED_CHUNKS, PATTERN, WORD_START, byte_letters,
                              tokenizer_json)
from tidepool.llm.common import text_groups
from tidepool.sources.tables import read_table


class PrefixCounter:
    """Token counts of a byte-level BPE vocabulary, given as a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in parts["model"]["merges"]]
        self.rank = {pair: r for r, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        #: Every beginning of a token, and whether it is a token itself.
        self.begins = {t[:i]: False for t in self.halves for i in range(1, len(t))}
        self.begins |= dict.fromkeys([*byte_letters(), *self.halves], True)
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.split_added = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.pattern = regex.compile(PATTERN)
        self.letters = dict(enumerate(byte_letters()))
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}

    def may_follow(self, a: str, b: str) -> bool:
        """Whether tokens a and b stay apart when their joined text is encoded.

        While they are built, the last symbol of a and the first of b stand side
        by side.  They stay apart unless such a pair merges before either symbol
        is used up by its own token.
        """
        never = len(self.rank)
        ends, starts = [], []
        for token, side, found in ((a, 1, ends), (b, 0, starts)):
            used = never
            while True:
                found.append((token, used))
                if token not in self.halves:
                    break
                used = self.rank[self.halves[token]]
                token = self.halves[token][side]
        return not any((r := self.rank.get((x, y), never)) < until_x and r <= until_y and r < never
                       for x, until_x in ends for y, until_y in starts)

    def prefix_counts(self, stretch: str) -> list[int]:
        """Tokens of every prefix of an unsplit stretch, by bytes: entry i is for i bytes."""
        s = stretch.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        counts, last = [0] * (len(s) + 1), [""] * (len(s) + 1)
        begins, follows = self.begins, self.follows
        for start in range(len(s)):
            before, count = last[start], counts[start] + 1
            for end in range(start + 1, len(s) + 1):
                token = s[start:end]
                if (is_token := begins.get(token)) is None:
                    break
                if is_token and not counts[end]:
                    if before:
                        if (fits := follows.get((before, token))) is None:
                            fits = follows[before, token] = self.may_follow(before, token)
                        if not fits:
                            continue
                    counts[end], last[end] = count, token
        return counts

    def chunk_count(self, chunk: str) -> int:
        """Tokens of a part of a text that no token crosses."""
        count = self.known.get(chunk)
        if count is None:
            if len(self.follows) > 8 * CACHED_CHUNKS:
                self.follows.clear()
            stretches = self.pattern.findall(chunk)
            count = (sum(map(self.chunk_count, stretches)) if len(stretches) > 1
                     else self.prefix_counts(chunk)[-1])
            if len(chunk) <= CACHED_CHARS:
                if len(self.known) > 4 * CACHED_CHUNKS:
                    self.known.clear()
                self.known[chunk] = count
        return count

    def chunks(self, text: str) -> tuple[list[str], list[int]]:
        """The chunks of a text and their token counts; an added token is a chunk of one."""
        if not any(a in text for a in self.added):
            parts = WORD_START.split(text)
            return parts, list(map(self.chunk_count, parts))
        parts, counts, at = [], [], 0
        for m in [*self.split_added.finditer(text), None]:
            plain = WORD_START.split(text[at:m.start() if m else len(text)])
            parts += plain
            counts += map(self.chunk_count, plain)
            if m:
                parts.append(m[0])
                counts.append(1)
                at = m.end()
        return parts, counts

    def cut(self, parts: list[str], counts: list[int], budget: int) -> int:
        """Characters of the longest prefix of whole chunks and stretches within a budget.

        Where the budget ends inside a stretch, its prefix counts say how many
        more characters fit.  A cut right after the space before a word is
        left out, as that space then joins the white space before it.
        """
        totals = list(accumulate(counts))
        k = bisect_right(totals, budget)
        chars, left = sum(map(len, parts[:k])), budget - (totals[k - 1] if k else 0)
        if k == len(parts) or parts[k] in self.added:
            return chars
        for stretch in self.pattern.findall(parts[k]):
            table = self.prefix_counts(stretch)
            if table[-1] > left:
                ends = list(accumulate(len(c.encode("utf-8", "replace")) for c in stretch))
                fit = [i for i, end in enumerate(ends, 1) if table[end] <= left]
                return chars + (fit[-1] if fit and stretch[:fit[-1]] != " " else 0)
            left -= table[-1]
            chars += len(stretch)
        return chars


def token_counts(docs: DataFrame, definition: str, budget: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens, fit_chars`` of every row.

    ``fit_chars`` is how many characters of the text fit the token budget.  Null
    texts count as empty.  Strings of added tokens count as one token.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(definition)
        for batch in found:
            rows = []
            for texts in text_groups(t.as_py() or "" for t in batch.column(1)):
                for text in texts:
                    parts, counts = counter.chunks(text)
                    total = sum(counts)
                    rows.append((len(text.encode()), total, len(text) if total <= budget
                                 else counter.cut(parts, counts, budget)))
            made = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made.T)],
                                             names=[id_col, "n_bytes", "n_tokens", "fit_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        batches, f"`{id_col}` {kind}, n_bytes long, n_tokens long, fit_chars long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the corpus, and which exceed 512 tokens."""
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer_json(), 512)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
