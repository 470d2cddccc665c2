"""A keyed Parquet table that is replaced atomically, one version per committed run.

Plain Parquet has no MERGE, and a Spark job cannot overwrite the files it is
reading.  Each merge therefore writes the merged rows to a folder of their own
and then appends one record naming it to a commit log; readers take the newest
committed version.  A run that dies before its commit record leaves the
previous version current, and nothing is ever overwritten or removed, so stops
and restarts never expose half a merge and earlier results stay readable.
Only one writer per table is assumed.  Where a table format with MERGE (Delta
Lake, Iceberg) is installed, the same merges map onto it directly.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, committed_at string, folder string, info string"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log)
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _newest(self) -> Row | None:
        log = self._commits()
        return None if log is None else log.agg(F.max(F.struct("version", "committed_at", "folder", "info"))).first()[0]

    def history(self) -> list[dict]:
        log = self._commits()
        if log is None:
            return []
        return [
            {"version": r.version, "committed_at": r.committed_at, **json.loads(r.info)}
            for r in log.orderBy("version").collect()
        ]

    def greatest(self, key: str) -> int | None:
        """The greatest whole number that any commit recorded under ``key``."""
        log = self._commits()
        if log is None:
            return None
        return log.agg(F.max(F.get_json_object("info", f"$.{key}").cast("long"))).first()[0]

    def current_info(self) -> dict:
        """What the newest commit recorded; empty before the first one."""
        newest = self._newest()
        return json.loads(newest.info) if newest else {}

    def current_version(self) -> int | None:
        newest = self._newest()
        return newest.version if newest else None

    def read(self, schema=None) -> DataFrame | None:
        newest = self._newest()
        if newest is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{newest.folder}")

    def read_newest_by(self, key: str, schema) -> DataFrame:
        """The rows of the newest commit for each value recorded under ``key``."""
        value = F.get_json_object("info", f"$.{key}")
        newest = self._commits().groupBy(value).agg(F.max(F.struct("version", "folder"))["folder"].alias("folder"))
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{row.folder}" for row in newest.collect()))

    def commit(self, df: DataFrame, info: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version, then record it; returns a scan of it."""
        version = (self.current_version() or 0) + 1
        folder = f"v{version:010d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        record = (version, _dt.datetime.now(_dt.timezone.utc).isoformat(), folder, json.dumps(info or {}, default=str))
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
