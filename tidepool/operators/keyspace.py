"""Replaying key-value store commands to the final state of every key.

Input: ``kv_commands(seq, key, op, field, value, score)``, applied per key in
seq order.  Only the commands after a key's last ``del`` can matter, so the
first step is one aggregate (the last ``del`` per key) and a join.  The key's
type is then fixed by its first creating command; commands of other types
are ignored until a list or set runs empty.  Per type:

* hashes and sorted sets: the latest value or score per (key, field) is a
  ``max_by`` aggregate, so hot keys are combined map-side;
* counters (strings with only increments after the last ``set``): the last
  set value plus a sum of valid increments, again an aggregate;
* strings with only appends after the last ``set``: the pieces joined in
  seq order;
* strings mixing appends and increments, lists and sets: the state depends
  on order, so the key's remaining commands are folded in seq order with
  ``F.aggregate`` (a JVM higher-order function, no Python).

An increment that would leave the 64-bit range is ignored.  A ``spop`` removes
the member with the least MD5 digest of ``seq:member``: a seeded, repeatable
choice among the members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table

TYPE_OF_OP = {
    "set": "string", "append": "string", "incrby": "string",
    "lpush": "list", "lpop": "list", "lrem": "list",
    "sadd": "set", "spop": "set",
    "zadd": "zset",
    "hset": "hash",
}
_INTEGER = r"^[+-]?[0-9]+\z"


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull(), F.lit(False))


def _type_of(op: Column) -> Column:
    expr = None
    for name, kind in TYPE_OF_OP.items():
        expr = F.when(op == name, kind) if expr is None else expr.when(op == name, kind)
    return expr


def _valid_score() -> Column:
    """A usable zadd: a member and a score that is neither null nor NaN."""
    return F.col("field").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")


def _no_life() -> Column:
    return F.struct(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("type"),
                    F.array().cast("array<string>").alias("items"))


def _life_step(acc: Column, x: Column) -> Column:
    """Since when a key exists, as what, and its items if it is a list or set."""
    items = (F.when(x["type"] == "list", _list_step(acc["items"], x))
             .when(x["type"] == "set", _set_step(acc["items"], x)).otherwise(acc["items"]))
    applies = F.when(acc["type"].isNull(), x["creates"]).otherwise(acc["type"] == x["type"])
    emptied = x["type"].isin("list", "set") & (F.size(items) == 0)
    return (F.when(~applies, acc).when(emptied, _no_life())
            .otherwise(F.struct(F.coalesce(acc["seq"], x["seq"]).alias("seq"), x["type"].alias("type"),
                                items.alias("items"))))


def live_commands(commands: DataFrame) -> DataFrame:
    """Commands that shape each key's final value, tagged with the key's type.

    Keeps commands after the key's last ``del``, from its first creating
    command on, of the type that command gave the key.  A list or set that
    runs empty ends its key, and the next creating command may give the key
    another type.  That matters only where commands of several types follow,
    so just those keys are followed step by step.
    """
    cmds = commands.select("seq", "key", "op", "field", "value", "score")
    last_del = (cmds.where(F.col("op") == "del").groupBy("key")
                .agg(F.max("seq").alias("_del")))
    after = (cmds.where(F.col("op") != "del").join(last_del, "key", "left")
             .where(F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
             .withColumn("type", _type_of(F.col("op")))
             .where(F.col("type").isNotNull()))
    creating = (F.col("op").isin("set", "append", "lpush")
                | ((F.col("op") == "incrby") & _is_int(F.col("value")))
                | ((F.col("op") == "sadd") & F.col("field").isNotNull())
                | ((F.col("op") == "zadd") & _valid_score())
                | ((F.col("op") == "hset") & F.col("field").isNotNull()))
    first = (after.where(creating).groupBy("key")
             .agg(F.min(F.struct("seq", "type")).alias("_b"), F.count_distinct("type").alias("_types")))
    changeable = F.col("_b.type").isin("list", "set") & (F.col("_types") > 1)
    steps = (after.withColumn("creates", creating)
             .join(first.where(changeable).select("key"), "key", "left_semi").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("seq", "op", "field", "value", "type", "creates")))
                  .alias("_steps")))
    born = (first.where(~changeable).select("key", "_b.seq", "_b.type")
            .unionByName(steps.select("key", F.aggregate("_steps", _no_life(), _life_step).alias("_b"))
                         .select("key", "_b.seq", "_b.type"))
            .toDF("key", "_born", "_type"))
    return (after.join(born, "key")
            .where((F.col("seq") >= F.col("_born")) & (F.col("type") == F.col("_type")))
            .drop("_del", "_born", "_type"))


# ---- strings ------------------------------------------------------------------

def _string_step(acc: Column, x: Column) -> Column:
    cur = F.coalesce(acc["v"], F.lit("0"))
    total = F.try_add(cur.try_cast("bigint"), x["value"].try_cast("bigint"))
    appended = F.struct(F.concat(F.coalesce(acc["v"], F.lit("")),
                                 F.coalesce(x["value"], F.lit(""))).alias("v"),
                        F.lit("append").alias("op"))
    added = F.struct(total.cast("string").alias("v"), F.lit("incrby").alias("op"))
    incr_ok = _is_int(cur) & _is_int(x["value"]) & total.isNotNull()
    return (F.when(x["op"] == "append", appended)
            .when((x["op"] == "incrby") & incr_ok, added)
            .otherwise(acc))


def strings(live: DataFrame) -> DataFrame:
    """Final value and last applied op of every string key: (key, value, last_op)."""
    s = live.where(F.col("type") == "string")
    last_set = (s.where(F.col("op") == "set").groupBy("key")
                .agg(F.max(F.struct("seq", F.coalesce("value", F.lit("")).alias("v")))
                     .alias("_set")))
    tail = s.join(last_set, "key", "left").where(
        F.col("_set").isNull() | (F.col("seq") > F.col("_set.seq")))
    amount = F.when((F.col("op") == "incrby") & _is_int(F.col("value")),
                    F.col("value").try_cast("decimal(38,0)"))
    totals = tail.groupBy("key").agg(
        F.count_if(F.col("op") == "append").alias("_appends"), F.count(amount).alias("_incrs"),
        F.sum(amount).alias("_sum"), F.sum(F.abs(amount)).alias("_reach"))
    keys = (s.select("key").distinct().join(last_set, "key", "left").join(totals, "key", "left")
            .fillna(0, ["_appends", "_incrs"]))
    appends, incrs = F.col("_appends"), F.col("_incrs")
    text = F.coalesce(F.col("_set.v"), F.lit("0"))
    base = F.when(_is_int(text), text.try_cast("decimal(38,0)"))
    # Where no partial sum can leave 64 bits, the order of increments is free.
    any_order = base.isNull() | (F.abs(base) + F.col("_reach") <= F.lit(2**63 - 1))
    summed = (appends == 0) & ((incrs == 0) | any_order)

    # Increments only after the last set: a sum, combined map-side for hot counters.
    applied = base.isNotNull() & (incrs > 0)
    numeric = keys.where(summed).select(
        "key",
        F.when(applied, (base + F.col("_sum")).cast("string")).otherwise(F.col("_set.v")).alias("value"),
        F.when(applied, "incrby").when(F.col("_set").isNotNull(), "set").alias("last_op"))

    # Only appends after the last set: the pieces joined in seq order, in one pass.
    joined_keys = keys.where((appends > 0) & (incrs == 0)).select("key", "_set")
    pieces = (tail.where(F.col("op") == "append").join(joined_keys.select("key"), "key", "left_semi")
              .groupBy("key").agg(F.sort_array(F.collect_list(
                  F.struct("seq", F.coalesce("value", F.lit("")).alias("v")))).alias("_p")))
    joined = (joined_keys.join(pieces, "key").select(
        "key", F.concat(F.coalesce(F.col("_set.v"), F.lit("")),
                        F.array_join(F.transform("_p", lambda e: e["v"]), "")).alias("value"),
        F.lit("append").alias("last_op")))

    # Appends mixed with increments, or sums near the limit: fold the steps in seq order.
    folded_keys = keys.where(~summed & (incrs > 0)).select("key", "_set")
    steps = (tail.join(folded_keys.select("key"), "key", "left_semi")
             .groupBy("key").agg(F.sort_array(F.collect_list(
                 F.struct("seq", "op", "value"))).alias("_steps")))
    init = F.struct(F.col("_set.v").alias("v"),
                    F.when(F.col("_set").isNotNull(), "set").alias("op"))
    folded = (folded_keys.join(steps, "key")
              .select("key", F.aggregate("_steps", init, _string_step).alias("_r"))
              .select("key", F.col("_r.v").alias("value"), F.col("_r.op").alias("last_op")))
    return (numeric.unionByName(joined).unionByName(folded)
            .where(F.col("value").isNotNull()))


# ---- lists and sets -------------------------------------------------------------

def _list_step(acc: Column, x: Column) -> Column:
    v = x["value"]
    # No list has more elements than an int counts, so larger counts mean the same.
    most = 2**31 - 1
    count = F.when(x["field"].rlike(_INTEGER), x["field"].try_cast("decimal(38,0)"))
    n = F.when(count > most, most).when(count < -most, -most).otherwise(count).cast("int")
    hits = F.filter(F.transform(acc, lambda e, i: F.when(e == v, i)), lambda p: p.isNotNull())
    k = F.abs(n)
    head_limit = F.when(F.size(hits) >= k, F.get(hits, k - 1)).otherwise(F.lit(2**31 - 1))
    tail_limit = F.when(F.size(hits) >= k, F.get(hits, F.size(hits) - k)).otherwise(F.lit(-1))
    removed = F.when(n == 0, F.filter(acc, lambda e: F.coalesce(e != v, F.lit(True)))) \
        .when(n > 0, F.filter(acc, lambda e, i: ~F.coalesce((e == v) & (i <= head_limit), F.lit(False)))) \
        .otherwise(F.filter(acc, lambda e, i: ~F.coalesce((e == v) & (i >= tail_limit), F.lit(False))))
    popped = F.slice(acc, 2, F.greatest(F.size(acc) - 1, F.lit(0)))
    return (F.when(x["op"] == "lpush", F.concat(F.array(v), acc))
            .when(x["op"] == "lpop", popped)
            .when((x["op"] == "lrem") & n.isNotNull(), removed)
            .otherwise(acc))


def _set_step(acc: Column, x: Column) -> Column:
    digest = lambda m: F.md5(F.concat_ws(":", x["seq"].cast("string"), m))
    chosen = F.array_min(F.transform(acc, lambda m: F.struct(digest(m).alias("h"), m.alias("m"))))["m"]
    return (F.when((x["op"] == "sadd") & x["field"].isNotNull(),
                   F.array_union(acc, F.array(x["field"])))
            .when((x["op"] == "spop") & (F.size(acc) > 0), F.array_remove(acc, chosen))
            .otherwise(acc))


def _fold(live: DataFrame, kind: str, step) -> DataFrame:
    steps = (live.where(F.col("type") == kind).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("seq", "op", "field", "value")))
                  .alias("_steps")))
    empty = F.array().cast("array<string>")
    return (steps.select("key", F.aggregate("_steps", empty, step).alias("items"))
            .where(F.size("items") > 0))


def lists(live: DataFrame) -> DataFrame:
    """Final list per key, head first: (key, items)."""
    return _fold(live, "list", _list_step)


def sets(live: DataFrame) -> DataFrame:
    """Final members per set key: (key, items), ascending."""
    return _fold(live, "set", _set_step).withColumn("items", F.array_sort("items"))


# ---- sorted sets and hashes -------------------------------------------------------

def latest_scores(live: DataFrame) -> DataFrame:
    """``key, member, score``: every member of the sorted sets with its latest score."""
    valid = live.where((F.col("type") == "zset") & _valid_score())
    return valid.groupBy("key", F.col("field").alias("member")).agg(F.max_by("score", "seq").alias("score"))


def sorted_sets(live: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Latest score per member with ranks in both directions.

    A member's rank counts the members of its key before it in (score,
    member) order: members are cut into score ranges (``ChunkedScan``), so a
    large sorted set is ranked by many tasks, with the counts of lower
    ranges carried in.
    """
    scan = ChunkedScan(latest_scores(live), ["key"], ["score", "member"], rows_per_chunk, unique=["member"])
    rows = scan.rows.withColumn("_r", F.row_number().over(scan.ordered()))
    everything = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)
    rows = scan.carry(rows, [F.count(F.lit(1)).alias("n")],
                      lambda by_key, earlier: [F.sum("n").over(earlier).alias("_below"),
                                               F.sum("n").over(everything).alias("_size")])
    rank = (F.col("_r") - 1 + F.coalesce("_below", F.lit(0))).cast("bigint")
    return rows.select("key", "member", "score", rank.alias("rank"),
                       (F.col("_size") - 1 - rank).cast("bigint").alias("rev_rank"))


def hashes(live: DataFrame) -> DataFrame:
    h = live.where((F.col("type") == "hash") & F.col("field").isNotNull())
    return h.groupBy("key", "field").agg(F.max_by("value", "seq").alias("value"))


# ---- reports ------------------------------------------------------------------------

def string_report(live: DataFrame, head_bytes: int = 5) -> DataFrame:
    s = strings(live)
    return s.select("key", "value", F.octet_length("value").cast("bigint").alias("strlen"),
                    F.substring(F.encode("value", "UTF-8"), 1, head_bytes).alias("head"))


def counters(live: DataFrame) -> DataFrame:
    return (strings(live).where(F.col("last_op") == "incrby")
            .select("key", F.col("value").cast("bigint").alias("value")))


def list_elements(live: DataFrame) -> DataFrame:
    return lists(live).select("key", F.posexplode("items").alias("pos", "value")).select(
        "key", F.col("pos").cast("int"), "value")


def set_members(live: DataFrame) -> DataFrame:
    return sets(live).select("key", F.size("items").cast("bigint").alias("size"),
                             F.col("items").alias("members"))


def score_range_counts(live: DataFrame, lo: float = 80.0, hi: float = 90.0) -> DataFrame:
    return latest_scores(live).groupBy("key").agg(
        F.count_if(F.col("score").between(lo, hi)).alias("in_range"))


def set_difference(live: DataFrame, pairs: DataFrame) -> DataFrame:
    """Members of ``key_a`` that are not members of ``key_b``, for each given pair."""
    members = sets(live).select("key", F.explode("items").alias("member"))
    a = pairs.select("key_a", "key_b").join(
        members.withColumnRenamed("key", "key_a"), "key_a")
    b = members.select(F.col("key").alias("key_b"), "member")
    return a.join(b, ["key_b", "member"], "left_anti").select("key_a", "key_b", "member")


def keyspace(live: DataFrame) -> DataFrame:
    """One row per live key: type and size (bytes for strings, elements otherwise)."""
    parts = [
        strings(live).select("key", F.lit("string").alias("type"),
                             F.octet_length("value").cast("bigint").alias("size")),
        lists(live).select("key", F.lit("list").alias("type"),
                           F.size("items").cast("bigint").alias("size")),
        sets(live).select("key", F.lit("set").alias("type"),
                          F.size("items").cast("bigint").alias("size")),
        latest_scores(live).groupBy("key").agg(F.count(F.lit(1)).alias("size"))
        .select("key", F.lit("zset").alias("type"), "size"),
        hashes(live).groupBy("key").agg(F.count(F.lit(1)).alias("size"))
        .select("key", F.lit("hash").alias("type"), "size"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _live(spark: SparkSession, folder: str) -> DataFrame:
    return written_once(live_commands(read_table(spark, folder, "kv_commands")), "live-commands")


def kv_strings(spark: SparkSession, folder: str) -> DataFrame:
    return string_report(_live(spark, folder))


def kv_counters(spark: SparkSession, folder: str) -> DataFrame:
    return counters(_live(spark, folder))


def kv_lists(spark: SparkSession, folder: str) -> DataFrame:
    return list_elements(_live(spark, folder))


def kv_sets(spark: SparkSession, folder: str) -> DataFrame:
    return set_members(_live(spark, folder))


def kv_sorted_sets(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_sets(_live(spark, folder))


def kv_score_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    return score_range_counts(_live(spark, folder))


def kv_hashes(spark: SparkSession, folder: str) -> DataFrame:
    return hashes(_live(spark, folder))


def kv_keyspace_summary(spark: SparkSession, folder: str) -> DataFrame:
    return keyspace(_live(spark, folder))


def kv_set_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Set differences for every pair of keys in the ``kv_set_pairs`` table."""
    pairs = read_table(spark, folder, "kv_set_pairs").select(
        F.col("left_key").alias("key_a"), F.col("right_key").alias("key_b")).distinct()
    return set_difference(_live(spark, folder), pairs)
