"""A run from addresses alone, answered by a made-up web inside the tasks."""

import json
import os

import pytest

from ridegrid.operators.enrich import enrich_trips
from ridegrid.operators.weather import flatten_hourly
from ridegrid.plans.fetched_run import Addresses, run_from_addresses
from tests.builders import listing_html, write_month_file

KEY = "made-up secret+key"
ASK = Addresses("https://site.test/data/page", "https://site.test/zones.csv", "https://feed.test/timeline", "Some Town")
ZONES = 'LocationID,Borough,Zone,service_zone\n1,A,"One, Two",Core Zone\n2,B,Two,N/A\n'


def weather_body(month):
    hours = [{"datetime": f"{h:02d}:00:00", "temp": float(h)} for h in range(24)]
    return json.dumps({"days": [{"datetime": f"{month}-{d:02d}", "hours": hours} for d in range(1, 29)]})


def web(files, **changed):
    """Answers of a made-up site; `changed` replaces some by (status, body)."""
    listing = listing_html([f"/files/yellow_tripdata_2024-{m:02d}.parquet" for m in (1, 2, 3, 4)])

    def answer(url):
        for part, given in changed.items():
            if part in url:
                return given
        if url == ASK.listing:
            return 200, listing.encode()
        if url == ASK.zones:
            return 200, ZONES.encode()
        if "/timeline/" in url:
            if "secret" not in url:
                return 401, b"no key"
            if "2024-03-01" in url:
                return 429, b"too many requests for made-up secret+key or made-up+secret%2Bkey"
            return 200, weather_body(url.split("/")[5][:7]).encode()
        path = files.get(url.rsplit("-", 1)[-1][:2])
        if not path:
            return 404, b""
        with open(path, "rb") as f:
            return 200, f.read()

    return answer


@pytest.fixture
def files(tmp):
    os.makedirs(f"{tmp}/files")
    return {m: write_month_file(f"{tmp}/files", f"2024-{m}") for m in ("01", "02")}


def run(spark, tmp, transport, end="2024-04-02"):
    return run_from_addresses(spark, "2024-01-01", end, f"{tmp}/target", f"{tmp}/staged", ASK, KEY, transport, pause_seconds=0.0)


def test_key_is_stored_nowhere(spark, tmp, files, caplog):
    caplog.set_level("INFO")
    run(spark, tmp, web(files))
    assert "secret" not in caplog.text
    bodies = [r.body for r in spark.read.parquet(*[f"{tmp}/staged/{d}/weather" for d in os.listdir(f"{tmp}/staged")]).collect()]
    assert any("[key] or [key]" in b for b in bodies) and not any("secret" in b for b in bodies)


def test_command_line_fetches_from_addresses(spark, tmp, files, capsys):
    from ridegrid.__main__ import main

    with open(f"{tmp}/zones.csv", "w") as f:
        f.write(ZONES)
    with open(f"{tmp}/page.html", "w") as f:
        f.write(listing_html([files["01"]]))
    given = {"--start": "2024-01-01", "--end": "2024-01-05", "--target": f"{tmp}/target", "--staging": f"{tmp}/staged",
             "--listing": f"file://{tmp}/page.html", "--zones": f"file://{tmp}/zones.csv", "--weather": f"file://{tmp}/feed"}
    assert main(["fetch", *[x for pair in given.items() for x in pair]]) == 0
    assert "saved 8 rows" in capsys.readouterr().out
