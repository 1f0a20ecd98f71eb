"""Search phrases, visitor segments, traffic revisions and the erasure of students."""

import re
import unicodedata
from collections import defaultdict

import numpy as np
from compare import assert_same, duck

from tidepool.operators import erasure, revisions, searches, segments, tables
from tidepool.sources.tables import read_table

VISITS = "seq long, user string, url string, ts_ms long"


def phrase(url):
    """The phrase searched for, in plain Python; None if the url is no search."""
    pieces = [p for p in url[8:].split("&") if p.startswith("q=")] if url and url.startswith("/search?") else []
    if not pieces:
        return None
    def text(run):
        return bytes.fromhex(run[0].replace("%", "")).decode("utf-8")
    try:
        found = re.sub("(?:%[0-9A-Fa-f]{2})+", text, pieces[0][2:].replace("+", " "))
    except UnicodeDecodeError:
        return None
    return re.sub("[\x00-\x20]+", " ", unicodedata.normalize("NFC", found.lower())).strip(" ") or None


def phrase_rows(visits):
    visits = sorted({tuple(v) for v in visits}, key=lambda v: (v[3], v[0]))
    following, found = {}, defaultdict(lambda: [0, set(), 0])
    for seq, user, url, ts in reversed(visits):
        name, after = phrase(url), following.get(user)
        if name:
            row = found[name]
            row[0] += 1
            row[1] |= {user} - {None}
            row[2] += bool(after and after[1] - ts <= 1_800_000 and (after[0] or "").split("?")[0] == "/detail")
        if user is not None:
            following[user] = url, ts
    return [(name, n, len(users), views) for name, (n, users, views) in found.items()]


def test_search_phrases(spark, folder):
    visits = read_table(spark, folder, "visits").select("seq", "user", "url", "ts_ms").collect()
    assert_same(searches.search_phrase_report(spark, folder), phrase_rows(visits))


def test_odd_search_urls(spark):
    # Made-up urls: lone percent signs, broken UTF-8, split letters, control characters, missing parts.
    urls = ["/search?q=100%25+Wool", "/search?q=100%+wool", "/search?q=%FF", "/search?q=caf%C3%A9", "/search?q=cafe%CC%81",
            "/search?q=%%41", "/search?q=%C3%", "/search?q=+%09%00+", "/search?q=", "/search?Q=a", "/search?a=1&q=b=c&q=d",
            "/search?q=%EF%BF%BD", "/search?q=a%0A%0Ab", "/search", "/search?", "/searching?q=a", None, "/detail?id=1"]
    rows = [(i, "ann" if i % 3 else None, url, i * 1_000) for i, url in enumerate(urls + ["/detail", "/search?q=A%2Bb"])]
    visits = spark.createDataFrame(rows + rows[:5], VISITS)
    assert_same(searches.phrase_report(searches.with_next_visit(visits, rows_per_chunk=3)), phrase_rows(rows))


def test_traffic_revisions(spark, folder):
    assert_same(revisions.hourly_traffic_revisions(spark, folder, 24), duck(folder, revisions.REVISIONS_SQL))


def test_traffic_batches_can_be_repeated(spark, odd):
    visits, traffic = read_table(spark, odd, "visits"), revisions.HourlyTraffic(spark)
    cuts = [0, 1772445600000, 1772496000000, 1 << 42]
    for start, end in [*zip(cuts, cuts[1:]), (cuts[1], cuts[2])]:
        traffic.update(visits, start, end)
    assert_same(traffic.revisions(), duck(odd, revisions.REVISIONS_SQL))


def test_erasure(spark, folder, tmp_path):
    given = {name: read_table(spark, folder, name) for name in erasure.ID_COLUMNS}
    assert_same(erasure.erase(given, str(tmp_path)), duck(folder, erasure.ERASURE_SQL))
    cleaned = {name: read_table(spark, str(tmp_path), name) for name in given}
    merged = [tables.merge(some["students"], some["student_changes"])[0] for some in (given, cleaned)]
    assert_same(merged[1], merged[0].collect())
    gone = {r.id for r in erasure.erased_ids(given["student_changes"]).collect()}
    assert gone
    for name, column in erasure.ID_COLUMNS.items():
        others = [r for r in given[name].collect() if r[column] not in gone]
        assert_same(cleaned[name].where(~cleaned[name][column].isin(*gone) | cleaned[name][column].isNull()), others)
    again = erasure.erase(cleaned, str(tmp_path / "again"))
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0, 0)}


def test_visitor_segments(spark, folder):
    rows = segments.visitor_segments(spark, folder).collect()
    points = np.log1p(np.array([r[1:5] for r in rows], float))
    found = np.array([r.segment for r in rows])
    names = np.unique(found)
    assert names.tolist() == list(range(1, min(5, len(np.unique(points, axis=0))) + 1))
    centres = np.array([points[found == n].mean(0) for n in names])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    own = distances[np.arange(len(rows)), found - 1]
    assert (own > distances.min(1) + 1e-9).mean() <= 0.001
    assert len({(tuple(p), n) for p, n in zip(points, found)}) == len(np.unique(points, axis=0))


def test_few_different_visitors(spark):
    users = spark.createDataFrame([("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0), ("c", 0, 0, 0, 0)],
                                  "user string, home long, detail long, cart long, pay long")
    found = {r.user: r.segment for r in segments.segments(users).collect()}
    assert found["a"] == found["b"] != found["c"] and set(found.values()) == {1, 2}
    assert segments.segments(users.limit(0)).count() == 0
