import pytest

from compare import assert_same, duck
from tidepool.operators import windows as w

CASES = [
    (w.window_page_views, w.PAGE_VIEWS_SQL),
    (w.window_unique_visitors, w.UNIQUE_VISITORS_SQL),
    (w.window_views_per_visitor, w.VIEWS_PER_VISITOR_SQL),
    (w.window_user_clicks, w.USER_CLICKS_SQL),
    (w.window_url_views, w.URL_VIEWS_SQL),
    (w.top_urls_ranked, w.TOP_URLS_SQL),
    (w.clickstream_window_dashboard, w.DASHBOARD_SQL),
    (w.daily_clicks_utc8, w.DAILY_CLICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder, sql))


def test_report_arrays(spark, folder):
    df = w.top_urls_report(spark, folder)
    assert df.columns == ["window_start_ms", "window_end_ms", "urls", "views", "report"]
    assert_same(df.select("window_start_ms", "window_end_ms", "urls", "views"),
                duck(folder, w.TOP_URLS_ARRAYS_SQL))


def test_small_fixture(spark):
    rows = [(1, "Tom", "/home", 1000), (2, "Ann", "/home", 2000), (3, "Tom", "/cart", 9999),
            (4, "Ann", "/pay", 4000), (5, "Tom", "/detail", 9999), (6, "Ann", "/home", 10000),
            (7, "Bob", "/cart", 15000), (7, "Bob", "/cart", 15000)]
    df = spark.createDataFrame(rows, "seq long, user string, url string, ts_ms long")
    pv = {r[0]: (r[2], r[3]) for r in w.page_views(df).collect()}
    assert pv == {0: (5, "Tom"), 10000: (2, "Ann")}
    ratio = {r[0]: r[4] for r in w.views_per_visitor(df).collect()}
    assert ratio == {0: 2.5, 10000: 1.0}
    top = [(r[0], r[2], r[3], r[4]) for r in w.top_urls(df).orderBy("window_start_ms", "rank").collect()]
    assert top == [(0, 1, "/home", 2), (0, 2, "/cart", 1), (0, 3, "/detail", 1),
                   (10000, 1, "/cart", 1), (10000, 2, "/home", 1)]


def test_null_user_label_kept(spark):
    df = spark.createDataFrame([(1, None, "/a", 5), (2, "x", "/a", 6)],
                               "seq long, user string, url string, ts_ms long")
    assert [tuple(r) for r in w.page_views(df).collect()] == [(0, 10000, 2, None)]
    assert [tuple(r) for r in w.unique_visitors(df.where("seq = 1")).collect()] == [(0, 10000, 0)]
