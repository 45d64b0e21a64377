"""Scene catalog kept current from a stream of catalog entries.

Entries arrive as files and may come late or repeat.  Each micro-batch is
merged into a versioned catalog table keyed by ``scene_id``: the entry with
the latest ``published`` wins.  That rule is commutative and idempotent, so
re-applying a batch after a restart (between the table commit and the stream
checkpoint) changes nothing; the applied batch id is also recorded with each
snapshot so a replayed batch is skipped outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.storage import VersionedTable
from ..sources.tables import SCENES

CATALOG_COLS = [f.name for f in SCENES.fields]

# Reference SQL (DuckDB) of the final catalog: latest published entry per scene, platform normalised.
SCENE_CATALOG_SQL = """SELECT scene_id, ts, lower(trim(platform)) AS platform, min_lon, min_lat, max_lon, max_lat,
  cloud_cover, published
FROM (SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY published DESC) AS rk FROM scenes) WHERE rk = 1"""


def normalise_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumn("platform", F.lower(F.trim(F.col("platform")))).select(*CATALOG_COLS)


def merge_catalog(current: DataFrame | None, entries: DataFrame) -> DataFrame:
    """One row per scene_id: the entry with the latest ``published`` among current rows and new entries."""
    rows = normalise_entries(entries)
    if current is not None:
        rows = current.select(*CATALOG_COLS).unionByName(rows)
    latest = F.max_by(F.struct(*[F.col(c) for c in CATALOG_COLS if c != "scene_id"]), F.col("published"))
    return rows.groupBy("scene_id").agg(latest.alias("_e")).select("scene_id", "_e.*")


def upsert_batch(table: VersionedTable, entries: DataFrame, batch_id: int | None = None) -> None:
    """Merge one batch of entries into the catalog table (skipped if this batch id was applied)."""
    if batch_id is not None:
        applied = table.property("batch_id")
        if applied is not None and int(applied) >= batch_id:
            return
    version = table.commit(merge_catalog(table.read(), entries))
    if batch_id is not None:
        table.set_property(version, "batch_id", str(batch_id))


def start_catalog_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    table = VersionedTable(spark, table_root, SCENES)
    reader = spark.readStream.schema(SCENES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(table, df, bid))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def maintain_catalog(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the catalog stream over ``source`` until drained; return the current catalog table."""
    query = start_catalog_stream(spark, source, f"{out_dir}/catalog", f"{out_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    current = VersionedTable(spark, f"{out_dir}/catalog", SCENES).read()
    if current is None:
        return spark.createDataFrame([], SCENES)
    return current.select(*CATALOG_COLS)
