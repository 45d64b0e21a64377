"""terramosaic: land-cover mapping from satellite image time series on Apache Spark.

The library works on DataFrames of per-pixel satellite observations and their
catalogs.  Every public operator takes DataFrames (plus parameters) and returns
a DataFrame; the jobs in :mod:`terramosaic.plans` and :mod:`terramosaic.streaming`
compose them into restartable pipelines that read and write Parquet tables.

Sub-packages
------------
``sources``    explicit schemas and readers/writers (Parquet, CSV, GeoJSON, versioned tables)
``functions``  column expressions (time bins, cloud mask, logits, geodesy, polygons)
``operators``  DataFrame -> DataFrame operators (composites, labels, scenes, metrics, patches)
``plans``      end-to-end batch jobs (cube build, training, inference) taking (spark, data_dir)
``streaming``  Structured Streaming jobs (incremental composites, catalog upsert)
"""

__version__ = "0.1.0"
