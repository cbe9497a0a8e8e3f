"""Fetching over an injected transport: failures, retries and page counts."""

from __future__ import annotations

import http.client
import io
import json
import os
import tempfile
import urllib.error
import urllib.request

import pytest

from panelspark.sources import fetch, pages
from tests.builders import body, record


class Service:
    """An invented service that notes each request in a folder, as tasks run in other
    processes. Series: OK has 3 pages, FLAKY's page 2 works when asked again, DOWN's
    never does, GREEDY announces more pages than anyone could read."""

    def __init__(self, notes):
        self.notes = notes

    def __call__(self, url):
        series, query = url.rsplit("/", 1)[1].split("?")
        page = int(query.split("page=")[-1])
        asked = sum(name.startswith(f"{series}-{page}-") for name in os.listdir(self.notes))
        open(os.path.join(self.notes, f"{series}-{page}-{asked}"), "w").close()
        if page == 2 and (series == "DOWN" or series == "FLAKY" and not asked):
            return None, None
        if series == "GONE":
            return 404, "not here"
        return 200, body([record("AAA", str(2000 + page), series, 1.0)], total=3, pages=10 ** 12 if series == "GREEDY" else 3)


def test_a_failed_page_is_asked_for_again_alone(spark):
    notes = tempfile.mkdtemp(prefix="asked-")
    service = fetch.HttpPages("http://statistics.invalid/v2", pages_per_run=2, pause=0.0, get=Service(notes))
    series = spark.createDataFrame([(s,) for s in ("OK", "FLAKY", "DOWN", "GONE", "GREEDY")], "series_code string")
    saved = fetch.save_pages(fetch.fetch_all_pages(fetch.page_requests(series), service),
                             os.path.join(tempfile.mkdtemp(prefix="fetched-"), "pages"))
    got = {(r.series, r.page): r.status for r in saved.collect()}
    assert got == {**{(s, p): 200 for s in ("OK", "FLAKY", "DOWN") for p in (1, 2, 3)}, ("DOWN", 2): None,
                   ("GONE", 1): 404, ("GREEDY", 1): 200, ("GREEDY", 2): None}
    asked = sorted(os.listdir(notes))
    assert [n for n in asked if n.startswith("FLAKY")] == ["FLAKY-1-0", "FLAKY-2-0", "FLAKY-2-1", "FLAKY-3-0"]
    assert len([n for n in asked if n.startswith("DOWN-2")]) == 3 and len([n for n in asked if n.startswith("GONE")]) == 1
    assert {r.series for r in pages.drop_failed_series(saved).select("series").distinct().collect()} == {"OK", "FLAKY"}


class Broken(io.BytesIO):
    """A response whose body breaks off."""

    status = 200

    def __init__(self, error):
        super().__init__()
        self.error = error

    def read(self, *args):
        raise self.error


@pytest.mark.parametrize("error", [http.client.IncompleteRead(b"[{"), TimeoutError(), ConnectionResetError()])
def test_a_body_that_breaks_off_counts_as_no_answer(monkeypatch, error):
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Broken(error))
    assert fetch.http_get("http://statistics.invalid") == (None, None)


def test_an_error_status_keeps_its_body(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(json.dumps("later").encode()))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert fetch.http_get("http://statistics.invalid") == (503, '"later"')
