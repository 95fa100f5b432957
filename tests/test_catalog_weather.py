"""Link extraction, the file manifest and weather payload handling."""

from datetime import datetime
from html.parser import HTMLParser

import duckdb
import pytest

from tripaudit.operators import catalog, demand
from tripaudit.schemas import LISTING_PAGES, WEATHER_PAYLOADS
from tripaudit.sources import pages, weather

BASE = "https://data.example.org/trips/index.html"
# A made-up listing page: absolute, root-relative, relative, parent and
# scheme-relative links, plus links that must be dropped or never seen.
PAGE = f"""<html><head><script>var x = '<a href="/s/yellow_tripdata_2025-03.parquet">';</script>
<style>a {{ color: red }}</style></head><body>
<a href="https://cdn.example.org/yellow_tripdata_2025-01.parquet">1</a>
<a class="f" href='/files/green_tripdata_2025-01.parquet'>2</a>
<A HREF=yellow_tripdata_2025-02.parquet>3</A>
<a title="a > b" href="../old/yellow_tripdata_2024-12.parquet">4</a>
<a href="//mirror.example.org/./yellow_tripdata_2025-01.parquet">5</a>
<!-- <a href="/files/green_tripdata_2025-05.parquet">hidden</a> -->
<a href="/files/other_tripdata_2025-01.parquet">6</a>
<a href="/files/green_tripdata_2025-02.parquet?x=1&amp;y=2">7</a>
<a href="/files/Yellow_tripdata_2025-04.parquet">8</a>
<a data-href="/files/green_tripdata_2025-06.parquet">no href</a>
<a href=" /files/green_tripdata_2025-07.parquet ">9</a>
<a href="a/./b/../green_tripdata_2025-08.parquet">10</a>
</body></html>"""

EXPECTED_LINKS = [
    (1, 1, "https://cdn.example.org/yellow_tripdata_2025-01.parquet"),
    (1, 2, "https://data.example.org/files/green_tripdata_2025-01.parquet"),
    (1, 3, "https://data.example.org/trips/yellow_tripdata_2025-02.parquet"),
    (1, 4, "https://data.example.org/old/yellow_tripdata_2024-12.parquet"),
    (1, 5, "https://mirror.example.org/yellow_tripdata_2025-01.parquet"),
    (1, 10, "https://data.example.org/trips/a/green_tripdata_2025-08.parquet"),
]


@pytest.fixture(scope="module")
def page_df(spark):
    return spark.createDataFrame([(1, BASE, datetime(2025, 3, 1), PAGE)], LISTING_PAGES)


def test_extract_links(page_df):
    got = sorted(tuple(r) for r in pages.extract_links(page_df).collect())
    assert got == EXPECTED_LINKS


def test_manifest_and_missing_files(spark, page_df):
    manifest = catalog.resolve_manifest(pages.extract_links(page_df), catalog.expected_files(spark))
    found = {r.filename: r.link for r in manifest.collect()}
    assert len(found) == 28
    linked = {f: link for f, link in found.items() if link is not None}
    assert linked == {
        "yellow_tripdata_2025-01.parquet": "https://cdn.example.org/yellow_tripdata_2025-01.parquet",
        "green_tripdata_2025-01.parquet": "https://data.example.org/files/green_tripdata_2025-01.parquet",
        "yellow_tripdata_2025-02.parquet": "https://data.example.org/trips/yellow_tripdata_2025-02.parquet",
        "yellow_tripdata_2024-12.parquet": "https://data.example.org/old/yellow_tripdata_2024-12.parquet",
        "green_tripdata_2025-08.parquet": "https://data.example.org/trips/a/green_tripdata_2025-08.parquet",
    }
    statuses = [r.status for r in catalog.missing_partitions(manifest).collect()]
    assert sorted(set(statuses)) == ["historical_missing", "needs_imputation", "not_released"]
    assert statuses.count("needs_imputation") == 2 and statuses.count("historical_missing") == 3


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a" and d.get("href") is not None:
            self.hrefs.append(d["href"])


def _payloads(spark, bodies):
    return spark.createDataFrame(
        [(i, 40.7831, -73.9712, datetime(2025, 1, 1).date(), datetime(2025, 1, 31).date(),
          datetime(2025, 2, 1, 0, 0, i), b) for i, b in enumerate(bodies)], WEATHER_PAYLOADS)


def test_weather_payload_cases(spark):
    # Answers made up for the test, including deliberately broken ones.
    bodies = [
        '{"daily":{"time":["2025-01-01","2025-01-02"],"precipitation_sum":[1.5,null]}}',
        '{"daily":{"time":["2025-01-01","2025-01-02"],"precipitation_sum":[1.5]}}',
        '{"error":true}',
        '{"daily":{"time":["2025-01-01","2025-',
        '[1, 2]',
    ]
    df = _payloads(spark, bodies)
    flat = [(r.payload_id, r.pos, str(r.date), r.precipitation)
            for r in weather.flatten_weather(df).orderBy("pos").collect()]
    assert flat == [(0, 1, "2025-01-01", 1.5), (0, 2, "2025-01-02", None)]
    bad = {r.payload_id: r.reason for r in weather.bad_weather_payloads(df).collect()}
    assert bad == {1: "unequal_lengths", 2: "no_daily", 3: "not_json", 4: "not_json"}


def test_daily_weather_latest_fetch_wins_even_when_null(spark):
    # Two answers for the same day, made up for the test.
    bodies = ['{"daily":{"time":["2025-01-01"],"precipitation_sum":[3.0]}}',
              '{"daily":{"time":["2025-01-01"],"precipitation_sum":[null]}}']
    got = demand.daily_weather(_payloads(spark, bodies), 40.7831, -73.9712, 2025).collect()
    assert [(str(r.date), r.precipitation) for r in got] == [("2025-01-01", None)]


def test_every_form_of_character_reference_is_decoded_once(spark):
    # Made up: links written with decimal, hexadecimal and named references.
    page = ("<a href='a&#46;parquet'>1</a><a href='&#103;reen&#x5F;b&#X2e;parquet'>2</a>"
            "<a href='c&lowbar;d&period;parquet?x=1&amp;lt;&copy=2'>3</a>")
    made = spark.createDataFrame([(1, "http://h/", None, page)],
                                  "page_id long, url string, fetched_at timestamp_ntz, html string")
    assert [r.href for r in pages.anchors(made).orderBy("pos").collect()] == \
        ["a.parquet", "green_b.parquet", "c_d.parquet?x=1&lt;&copy=2"]


def test_odd_weather_answers(spark):
    # Made up: a quoted amount, one that is no number, and text after the object.
    bodies = ['{"daily":{"time":["2025-01-01","2025-01-02"],"precipitation_sum":["1.5",2.0]}}',
              '{"daily":{"time":["2025-01-03"],"precipitation_sum":["wet"]}}',
              '{"daily":{"time":["2025-01-04"],"precipitation_sum":[1.0]}} trailing']
    payloads = spark.createDataFrame([(i, 0.0, 0.0, b) for i, b in enumerate(bodies)],
                                     "payload_id long, latitude double, longitude double, body string")
    rows = [(r.payload_id, r.precipitation) for r in weather.flatten_weather(payloads).orderBy("date").collect()]
    assert rows == [(0, 1.5), (0, 2.0), (1, None)]
    assert [r[0] for r in payloads.select(weather.payload_problem()).collect()] == [None, None, "not_json"]
