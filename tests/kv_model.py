"""A plain-Python model of the key-value commands, for checking the Spark replay."""

import math
import re
from hashlib import md5

INT = re.compile(r"^[+-]?[0-9]+$")
KIND = {"set": "string", "append": "string", "incrby": "string", "lpush": "list",
        "lpop": "list", "lrem": "list", "sadd": "set", "spop": "set", "zadd": "zset",
        "hset": "hash"}


def _int(s):
    if s is None or not INT.match(s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def replay(rows):
    """rows: (seq, key, op, field, value, score); returns {key: (kind, state, last_op)}."""
    db = {}
    for seq, key, op, field, value, score in sorted(rows, key=lambda r: r[0]):
        if op == "del":
            db.pop(key, None)
            continue
        kind = KIND.get(op)
        if kind is None:
            continue
        cur = db.get(key)
        if cur is not None and cur[0] != kind:
            continue
        if kind == "string":
            v = cur[1] if cur else None
            if op == "set":
                db[key] = ("string", value or "", "set")
            elif op == "append":
                db[key] = ("string", (v or "") + (value or ""), "append")
            else:
                a, b = _int(v if v is not None else "0"), _int(value)
                if a is not None and b is not None and -2**63 <= a + b < 2**63:
                    db[key] = ("string", str(a + b), "incrby")
        elif kind == "list":
            items = list(cur[1]) if cur else []
            if op == "lpush":
                items.insert(0, value)
            elif op == "lpop":
                items = items[1:]
            else:
                if field is None or not INT.match(field):
                    continue
                n = int(field)
                hits = [i for i, e in enumerate(items) if e == value]
                if n > 0:
                    drop = set(hits[:n])
                elif n < 0:
                    drop = set(hits[n:])
                else:
                    drop = set(hits)
                items = [e for i, e in enumerate(items) if i not in drop]
            if items:
                db[key] = ("list", items, op)
            else:
                db.pop(key, None)
        elif kind == "set":
            members = set(cur[1]) if cur else set()
            if op == "sadd" and field is not None:
                members.add(field)
            elif op == "spop" and members:
                members.remove(min(members, key=lambda m: md5(f"{seq}:{m}".encode()).digest()))
            if members:
                db[key] = ("set", members, op)
            else:
                db.pop(key, None)
        elif kind == "zset":
            if field is None or score is None or math.isnan(score):
                continue
            z = dict(cur[1]) if cur else {}
            z[field] = score
            db[key] = ("zset", z, op)
        else:
            if field is None:
                continue
            h = dict(cur[1]) if cur else {}
            h[field] = value
            db[key] = ("hash", h, op)
    return db
