"""Sample points from the CSV files of field teams, whose columns and quality vary."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import parse_iso_date

COLUMNS = ("uid", "latitude", "longitude", "date", "notes")
DECIMAL = r"^-?\d+(\.\d+)?$"


def split_records(body: str | None) -> Iterator[tuple[int, dict[str, str], str | None]]:
    """(position, fields by lower-case column name, what is wrong) of each record after the header.

    Empty lines don't count.  A quote that is never closed makes the rest of the file one broken record.
    """
    csv.field_size_limit(sys.maxsize)
    lines, names, at = csv.reader(io.StringIO(body or "", newline=""), strict=True), None, 0
    while True:
        wrong = None
        try:
            fields = next(lines)
        except StopIteration:
            return
        except csv.Error as error:
            fields, wrong = ["?"], f"broken quotes: {error}"
        if not fields:
            continue
        if names is None:
            names = [f.strip().lower() for f in fields]
            continue
        at += 1
        if wrong is None and len(fields) != len(names):
            wrong = f"{len(fields)} fields for {len(names)} columns"
        yield at, {} if wrong else dict(zip(reversed(names), reversed(fields))), wrong


def parse_survey_files(files: DataFrame) -> DataFrame:
    """One row per record of ``files`` (``file_id``, ``body``): ``COLUMNS``, ``record`` (its position) and ``reason``.

    ``reason`` says what makes a record unusable, and is null if it is fine.  Edge spaces are dropped except in notes;
    an empty date, empty notes and columns that a file lacks are null.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file_id, body in zip(part.column(0), part.column(1)):
                found = [(at, [fields.get(c) for c in COLUMNS], wrong) for at, fields, wrong in split_records(body.as_py())]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id.as_py()] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int32()),
                         *(pa.array([f[1][i] for f in found], pa.string()) for i in range(len(COLUMNS))), pa.array([f[2] for f in found], pa.string())],
                        ["file_id", "record", *COLUMNS, "wrong"])

    raw = files.select("file_id", "body").mapInArrow(batches, f"file_id long, record int, {', '.join(f'{c} string' for c in COLUMNS)}, wrong string")
    trimmed = raw.withColumns({c: F.trim(c) for c in COLUMNS if c != "notes"})

    def degrees(name: str, limit: int):
        return F.when(F.col(name).rlike(DECIMAL) & (F.abs(F.col(name).try_cast("double")) <= limit), F.col(name).try_cast("double"))

    date = parse_iso_date("date")
    parsed = trimmed.withColumns({"_latitude": degrees("latitude", 90), "_longitude": degrees("longitude", 180), "_date": date})
    reason = (F.when(F.col("wrong").isNotNull(), F.col("wrong")).when(F.coalesce("uid", F.lit("")) == "", "no uid")
              .when(F.col("_latitude").isNull(), "bad latitude").when(F.col("_longitude").isNull(), "bad longitude")
              .when((F.coalesce("date", F.lit("")) != "") & F.col("_date").isNull(), "bad date"))
    return parsed.select("file_id", "record", "uid", F.col("_latitude").alias("latitude"), F.col("_longitude").alias("longitude"),
                         F.col("_date").alias("date"), F.nullif("notes", F.lit("")).alias("notes"), reason.alias("reason"))
