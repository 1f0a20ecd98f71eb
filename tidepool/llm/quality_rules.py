"""Quality rules as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a set of rules that reject) can be
changed, compared or ablated later with bitwise arithmetic alone, without
reading the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import let, words_of
from tidepool.sources.tables import read_table

#: Rule names in bit order: the first is bit 0.  Append new rules at the end.
RULES = ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals")


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES.index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
DEFAULT = Policy("default-1", RULES)


def _words_in_repeated_windows(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    Windows are sorted by hash with their positions, so equal ones become
    neighbours; the covered words are then summed in text order.
    """
    windows = F.when(F.size(words) >= 4, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1),
                                      F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def starts(w):
        same = lambda x, j: F.coalesce(F.get(w, j)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(w, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    covered = let(F.sort_array(windows), lambda w: F.aggregate(
        starts(w), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"),
                              (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"))))
    return F.coalesce(covered["n"], F.lit(0)).cast("long")


def measurements(text: Column) -> Column:
    """One struct of counts for a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def counted(words):
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(joined, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            )).alias("lines"),
            _words_in_repeated_windows(words).alias("n_repeat_words"))

    return let(words_of(text), counted)


def failure_bits(m: Column) -> Column:
    """The bits of the rules that the measurements fail."""
    failed = {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 10 * m["lines"]["n_dup_lines"] > 5 * m["lines"]["n_lines"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
        "capitals": 10 * m["n_capitals"] > 5 * m["word_chars"],
    }
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(failed[rule], F.lit(1 << i)).otherwise(0).cast("long"))
    return bits


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, every measurement and the failure bits.

    Null and empty texts have no words and fail ``few_words``.  Repeated rows
    are judged one by one.  Other columns of ``docs`` are left out, so their
    names cannot clash.
    """
    m = F.col("m")
    return (docs.select(F.col(id_col), measurements(F.col(text_col)).alias("m"))
            .select(id_col, "m.n_words", "m.word_chars", "m.n_symbols", "m.n_capitals",
                    "m.lines.n_lines", "m.lines.n_dup_lines", "m.n_repeat_words",
                    failure_bits(m).alias("failed")))


def rejected(failed: Column, policy: Policy) -> Column:
    """Whether failure bits reject a document under a policy."""
    return failed.bitwiseAND(F.lit(policy.mask).cast("long")) != 0


def keep_passing(docs: DataFrame, policy: Policy = DEFAULT, text_col: str = "text") -> DataFrame:
    """The documents that a policy does not reject, with all their columns."""
    return docs.filter(~let(measurements(F.col(text_col)),
                            lambda m: rejected(failure_bits(m), policy)))


def ablations(ledger: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that no other rule rejects.

    ``only_rule`` is what the policy would keep if the rule were dropped.  Both
    are sums over the failure bits, so no text is read.
    """
    bits = F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    sums = [F.sum(F.when(test, 1).otherwise(0)).alias(f"{kind}{i}")
            for i, rule in enumerate(policy.rules) for bit in [1 << RULES.index(rule)]
            for kind, test in (("f", bits.bitwiseAND(F.lit(bit).cast("long")) != 0),
                               ("o", bits == bit))]
    rows = F.array(*(F.struct(F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
                              F.coalesce(F.col(f"f{i}"), F.lit(0)).alias("failed"),
                              F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("only_rule"))
                     for i, rule in enumerate(policy.rules)))
    return ledger.agg(*sums).select(F.inline(rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for every document of the corpus."""
    return rule_ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected(F.col("failed"), BASE).alias("base_failed"),
        (~rejected(F.col("failed"), DEFAULT)).alias("kept"))
