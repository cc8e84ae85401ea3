"""Paged fetching against a small service that is made up for these tests."""

import json

import pytest
from terrascreen.sources.page_fetch import fetch_by_call, fetch_pages

#: Records a page, by request; the service states their total as the count.
PAGES = {"a": [2, 2, 1], "b": [1], "c": [0], "d": [3, 3], "blank": [1]}


def _service():
    """The service as a nested function, which Spark can send to its tasks."""
    pages = dict(PAGES)

    def answer(request_id, page):
        sizes = pages.get(request_id, [])
        if page > len(sizes):
            return 404, None
        results = [{"parcel_id": f"{request_id}-{page}-{i}", "geom_as_wkt": None} for i in range(sizes[page - 1])]
        return 200, json.dumps({"count": sum(sizes), "results": results})

    return answer


def _caller():
    answer = _service()
    return fetch_by_call(lambda: lambda request, page: answer(request["request_id"], page))


def _requests(spark):
    rows = [(r, "  " if r == "blank" else "11001") for r in [*PAGES, "unknown"]]
    return spark.createDataFrame(rows, "request_id string, county_id string")


def _rows(df):
    return sorted((r.request_id, r.page, r.http_status, r.records, r.records_so_far) for r in df.collect())


WANT = sorted([("a", 1, 200, 2, 2), ("a", 2, 200, 2, 4), ("a", 3, 200, 1, 5), ("b", 1, 200, 1, 1), ("c", 1, 200, 0, 0),
               ("d", 1, 200, 3, 3), ("d", 2, 200, 3, 6), ("unknown", 1, 404, 0, 0)])


def test_pages_are_fetched_until_the_count_is_reached(spark, tmp_path):
    got = fetch_pages(_requests(spark), _caller(), f"{tmp_path}/pages")
    assert _rows(got) == WANT


def test_a_stopped_run_goes_on_at_the_next_page(spark, tmp_path):
    asked = []

    def fetch_until(stop):
        def fetch(due):
            rows = [(r.request_id, r.page, *_service()(r.request_id, r.page)) for r in due.collect()]
            if rows and rows[0][1] >= stop:
                raise ConnectionError("the service went away")
            asked.extend(r[:2] for r in rows)
            return due.sparkSession.createDataFrame(rows, "request_id string, page int, http_status int, body string")
        return fetch

    path = f"{tmp_path}/pages"
    for stop in (2, 3):
        with pytest.raises(ConnectionError):
            fetch_pages(_requests(spark), fetch_until(stop), path)
    assert _rows(fetch_pages(_requests(spark), fetch_until(99), path)) == WANT
    assert sorted(asked) == [w[:2] for w in WANT]  # each page once over all runs
    fetch_pages(_requests(spark), fetch_until(1), path)  # nothing is left to ask for


def test_a_page_that_fails_is_asked_for_again(spark, tmp_path):
    flag, answer = tmp_path / "up", _service()

    def make_fetch():
        def fetch(request, page):
            if request["request_id"] == "a" and page == 2 and not flag.exists():
                raise TimeoutError
            return answer(request["request_id"], page)
        return fetch

    first = fetch_pages(_requests(spark), fetch_by_call(make_fetch), f"{tmp_path}/pages")
    assert _rows(first) == [w for w in WANT if w[:2] not in (("a", 2), ("a", 3))]
    flag.touch()
    assert _rows(fetch_pages(_requests(spark), fetch_by_call(make_fetch), f"{tmp_path}/pages")) == WANT
