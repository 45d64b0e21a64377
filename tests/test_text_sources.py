"""Catalog entries and survey files: broken text set apart, against plain Python parsers."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

from terramosaic.plans.samples_io import run_import_survey_files, run_ingest_catalog_items
from terramosaic.sources.catalog_items import latest_scenes, parse_items
from terramosaic.sources.survey_files import parse_survey_files


def _item(**changes):
    item = {"id": "S2A_1", "bbox": [-99, 19.5, -98.0, 20], "geometry": {"type": "Polygon", "coordinates": [[[-99, 19.5], [-98, 20.25], [-99, 19.5]]]},
            "properties": {"datetime": "2022-01-02T03:04:05.123456Z", "platform": "Sentinel-2A", "eo:cloud_cover": 7},
            "assets": {"visual": {"href": "https://images.invalid/a.tif"}}}
    return {k: v for k, v in (item | changes).items() if v is not ...}


def test_catalog_entries_one_by_one(spark):
    properties = _item()["properties"]
    fine = {1: json.dumps(_item()), 2: json.dumps(_item(), indent=2), 3: json.dumps(dict(reversed(_item(more={"a": [1]}).items()))),
            4: json.dumps(_item(geometry={"type": "Point", "coordinates": [1, 2]}, assets=None)),
            5: json.dumps(_item(properties=properties | {"datetime": "2022-01-01T21:04:05-06:00", "eo:cloud_cover": "7"}))}
    broken = {10: (json.dumps(_item())[:-20], "not one JSON object"), 11: (json.dumps(_item()) + " x", "not one JSON object"), 12: (None, "not one JSON object"),
              13: (f"[{json.dumps(_item())}]", "not one JSON object"), 14: (json.dumps(_item(id=5)), "no id"), 15: (json.dumps(_item(id="")), "no id"),
              16: (json.dumps(_item(properties=properties | {"datetime": "2022-01-02"})), "no datetime"),
              17: (json.dumps(_item(properties=properties | {"datetime": "2022-13-02T00:00:00Z"})), "no datetime"),
              18: (json.dumps(_item(properties=properties | {"platform": None})), "no platform"), 19: (json.dumps(_item(properties=...)), "no datetime"),
              20: (json.dumps(_item(bbox=[1, 2, 3])), "no bounding box"), 21: (json.dumps(_item(bbox=[2, 0, 1, 1])), "no bounding box"),
              22: (json.dumps(_item(bbox=["1", 2, 3, 4])), "no bounding box"), 23: (json.dumps(_item(bbox=[1, 2, 3, None])), "no bounding box"), 24: ("", "not one JSON object")}
    when = dt.datetime(2022, 2, 1)
    rows = [(i, when, b) for i, b in fine.items()] + [(i, when, b) for i, (b, _) in broken.items()]
    parsed = parse_items(spark.createDataFrame(rows, "entry_id long, received timestamp, body string"))
    got = {r.entry_id: r for r in parsed.collect()}
    assert {i: got[i].reason for i in got} == dict.fromkeys(fine) | {i: reason for i, (_, reason) in broken.items()}
    assert got[1].footprint == [[[-99.0, 19.5], [-98.0, 20.25], [-99.0, 19.5]]] and got[1][2:] == got[2][2:] == got[3][2:]
    assert (got[1].min_lon, got[1].min_lat, got[1].max_lon, got[1].max_lat, got[1].cloud_cover) == (-99.0, 19.5, -98.0, 20.0, 7.0)
    assert got[4].footprint is None and got[4].visual_href is None and got[5].cloud_cover is None
    assert parsed.where("entry_id = 5").selectExpr("unix_seconds(ts)").first()[0] == 1641092645
    assert latest_scenes(parsed.where("reason is null")).selectExpr("scene_id", "cloud_cover").collect() == [("S2A_1", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_items_equal_a_json_parser(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    newest = {}
    for entry, received, body in duckdb.execute(f"SELECT * FROM '{data}/catalog_items.parquet' ORDER BY received, entry_id").fetchall():
        try:
            item = json.loads(body)
            p, box = item["properties"], item["bbox"]
            stamp = dt.datetime.fromisoformat(p["datetime"]).timestamp()
        except (TypeError, ValueError, KeyError):
            continue
        if item.get("id") and isinstance(p.get("platform"), str) and box and len(box) == 4:
            newest[item["id"]] = (round(stamp * 1e6), p["platform"], *box, p.get("eo:cloud_cover"), item["assets"].get("visual", {}).get("href"),
                                  (item.get("geometry") or {}).get("coordinates"))
    got = run_ingest_catalog_items(spark, data).selectExpr("scene_id", "unix_micros(ts)", "platform", "min_lon", "min_lat", "max_lon", "max_lat", "cloud_cover",
                                                           "visual_href", "footprint").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == newest and len(got) == len(newest)


def test_survey_records_one_by_one(spark):
    """Made-up survey files with every kind of fault."""
    bodies = {
        1: 'Notes, UID,latitude,LONGITUDE,date,crew\r\n" a, ""b""\r\nc ",abc , 19.5,"-99",2022-01-31,x\r\n\r\n,Abc,19,-99,,y\r\n',
        2: "uid,latitude,longitude\na,1,2\na,1,2\nb,1\nc,1,2,3\n,1,2\nd,91,2\ne,1,-180.5\nf,1e1,2\ng,+1,2\nh,n/a,2\ni,90,180",
        3: 'uid,latitude,longitude,date\na,1,2,2022-02-30\nb,1,2,2022-2-3\nc,1,2,"2022-02-03\nd,1,2,\ne,1,2,\n',
        4: None, 5: "", 6: "uid,latitude,longitude\n", 7: "name,latitude,longitude\nx,1,2\n"}
    files = spark.createDataFrame(list(bodies.items()), "file_id long, body string")
    rows = {(r.file_id, r.record): r for r in parse_survey_files(files).collect()}
    good = {k: (r.uid, r.latitude, r.longitude, r.date and r.date.isoformat(), r.notes) for k, r in rows.items() if r.reason is None}
    assert good == {(1, 1): ("abc", 19.5, -99.0, "2022-01-31", ' a, "b"\r\nc '), (1, 2): ("Abc", 19.0, -99.0, None, None), (2, 1): ("a", 1.0, 2.0, None, None),
                    (2, 2): ("a", 1.0, 2.0, None, None), (2, 11): ("i", 90.0, 180.0, None, None)}
    reasons = {k: r.reason.split(":")[0] for k, r in rows.items() if r.reason}
    assert reasons == {(2, 3): "2 fields for 3 columns", (2, 4): "4 fields for 3 columns", (2, 5): "no uid", (2, 6): "bad latitude", (2, 7): "bad longitude",
                       (2, 8): "bad latitude", (2, 9): "bad latitude", (2, 10): "bad latitude", (3, 1): "bad date", (3, 2): "bad date", (3, 3): "broken quotes", (7, 1): "no uid"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_files_keep_most_records(spark, data_root, folder):
    usable = run_import_survey_files(spark, os.path.join(data_root, folder))
    lines = duckdb.execute(f"SELECT sum(len(string_split(body, chr(10)))) FROM '{data_root}/{folder}/survey_files.parquet'").fetchone()[0]
    assert 0.6 * lines < usable.count() < lines
    assert usable.columns == ["file_id", "record", "uid", "latitude", "longitude", "date", "notes"]
