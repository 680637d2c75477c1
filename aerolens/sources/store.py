"""The writable store of the model.

Layout under the store root:

* ``aqi_readings/reading_date=YYYY-MM-DD/version=V/``: the facts by the reading's
  calendar date.  A load reads and writes anew only the dates it touches.
* ``<dimension>/version=V/``: each dimension table is small and written whole.
* ``consumed_files/version=V/``: the landed files that loads have taken in.
* ``quarantine/<table>/load_id=...``: rejected rows with their reasons.
* ``_snapshots/``: which of these versions are current.

Nothing is overwritten.  A write makes new versions, and readers see them once a
snapshot names them; :meth:`Store.publishing` publishes the writes of a whole load at once.
A load that stops midway leaves readers on the tables from before.
"""

from __future__ import annotations

import copy
import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from aerolens import schemas
from aerolens.operators.merge import ensure_envelope
from aerolens.session import delete_work_dir, made_here, new_work_dir, note_made
from aerolens.sources.snapshots import latest_number, matching, path_exists, publish_snapshot, read_snapshot

FACTS = "aqi_readings"
FILES = "consumed_files"
DIMENSIONS = {
    "country_facts": schemas.COUNTRIES,
    "pollutant_params": schemas.POLLUTANTS,
    "monitor_sites": schemas.LOCATIONS,
    "sensor_registry": schemas.SENSORS,
}
FACT_SCHEMA = T.StructType(schemas.READINGS.fields + [
    T.StructField("src_fetched_at", T.TimestampType()),
    T.StructField("src_sensor_pos", T.IntegerType()),
    T.StructField("src_result_pos", T.IntegerType()),
])
FILE_ROWS = 1_000_000        # rows of one date that a compacted data file holds at most


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition: str,
                         cluster: list[str], stage: bool = True) -> None:
    """Replaces the ``partition`` values present in ``df`` under ``path``.

    With ``stage`` (needed when ``df`` reads the partitions it replaces),
    ``df`` is first written under the checkpoint root, so the final write
    reads only the staged copy and a lost executor repeats only that read.
    Range partitioning keeps files clustered while splitting a partition
    value that holds many rows over several tasks.
    """
    if stage:
        stage_dir = new_work_dir(spark, "stage-partitions")
        df.write.mode("overwrite").partitionBy(partition).parquet(stage_dir)
        df = spark.read.parquet(stage_dir)
    (df.repartitionByRange(partition, *cluster[:1])
     .sortWithinPartitions(partition, *cluster)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


class Store:
    """Reads and writes the five model tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # snapshots -----------------------------------------------------------
    def current(self) -> dict:
        """The published versions: of each dimension, of the facts by date, of the file lists."""
        return read_snapshot(self.spark, self.root, latest_number(self.spark, self.root))

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Publishes everything written inside the block at once, when it ends without an error.

        Until then, reads give the tables from before, also inside the block.
        """
        number = latest_number(self.spark, self.root)
        before = read_snapshot(self.spark, self.root, number)
        self._pending = copy.deepcopy(before)
        try:
            yield
            if self._pending != before:
                publish_snapshot(self.spark, self.root, number + 1, self._pending)
        finally:
            self._pending = None

    def _write(self, df: DataFrame, name: str, *partitions: str) -> str:
        """Writes a new version of (parts of) a table; returns its name."""
        version = str(time.time_ns())
        if partitions:
            (df.withColumn("version", F.lit(version)).write.mode("append").option("maxRecordsPerFile", FILE_ROWS)
             .partitionBy(*partitions, "version").parquet(self.path(name)))
        else:
            # Written as a folder of its own, a table without rows exists as well.
            df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(f"{self.path(name)}/version={version}")
        for folder in self._versions(name, version):
            note_made(folder)
        return version

    def _versions(self, name: str, version: str = "*") -> list[str]:
        """The folders of a table's versions, or of one of them."""
        dates = "/reading_date=*" if name == FACTS else ""
        return matching(self.spark, f"{self.path(name)}{dates}/version={version}")

    def _record(self, change) -> None:
        """Applies a change to what is published next; publishes now if no block is open."""
        if self._pending is None:
            with self.publishing():
                change(self._pending)
        else:
            change(self._pending)

    # facts ---------------------------------------------------------------
    def facts(self, date_from=None, date_to=None, dates=None) -> DataFrame:
        """Stored facts with their envelope, optionally only some dates.

        Only the folders of those dates are listed and read.
        """
        versions = self.current().get(FACTS, {})
        wanted = None if dates is None else {str(d) for d in dates}
        kept = [day for day in sorted(versions) if (date_from is None or day >= str(date_from)[:10])
                and (date_to is None or day <= str(date_to)[:10]) and (wanted is None or day in wanted)]
        if not kept:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        df = (self.spark.read.option("basePath", self.path(FACTS))
              .schema(T.StructType(FACT_SCHEMA.fields + [T.StructField("reading_date", T.DateType()),
                                                         T.StructField("version", T.StringType())]))
              .parquet(*[f"{self.path(FACTS)}/reading_date={day}/version={versions[day]}" for day in kept]))
        if date_from is not None:
            df = df.where(F.col("reading_date") >= F.lit(date_from).cast("date"))
        if date_to is not None:
            df = df.where(F.col("reading_date") <= F.lit(date_to).cast("date"))
        return df.drop("reading_date", "version")

    @property
    def readings(self) -> DataFrame:
        return self.facts().select(*schemas.READING_COLUMNS)

    def fact_dates(self) -> list[dt.date]:
        """The dates that hold facts, from the snapshot alone."""
        return [dt.date.fromisoformat(day) for day in self.current().get(FACTS, {})]

    def latest_reading(self) -> dt.datetime | None:
        """The latest stored reading time, read from the newest date only."""
        dates = self.fact_dates()
        if not dates:
            return None
        return self.facts(dates=[max(dates)]).agg(F.max("datetime")).first()[0]

    def write_facts(self, merged: DataFrame, arrange: bool = True) -> None:
        """Replaces the dates present in ``merged`` with its rows; ``merged`` may read the facts.

        Range partitioning splits a date with many rows over several tasks.  Without ``arrange``,
        every partition of ``merged`` writes its own files.
        """
        rows = merged.select(*FACT_SCHEMA.fieldNames()).withColumn("reading_date", F.to_date("datetime"))
        if arrange:
            rows = (rows.repartitionByRange("reading_date", "location_id")
                    .sortWithinPartitions("reading_date", "location_id", "pollutant_id", "datetime"))
        self._publish_facts(rows)

    def _publish_facts(self, rows: DataFrame) -> None:
        version = self._write(rows, FACTS, "reading_date")
        days = {folder.split("reading_date=")[1].split("/")[0]: version for folder in self._versions(FACTS, version)}
        self._record(lambda tables: tables.setdefault(FACTS, {}).update(days))

    def fact_files(self) -> DataFrame:
        """The data files of the current facts by date: ``reading_date``, ``n_files``, ``n_rows``."""
        return (self.facts().select(F.to_date("datetime").alias("reading_date"), F.col("_metadata.file_path").alias("file"))
                .groupBy("reading_date", "file").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("reading_date").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_rows")))

    def _dealt_by_file(self, sizes: dict[dt.date, int]) -> DataFrame:
        """The facts of dates with their numbers of rows, each partition holding those of one data file.

        A task thus sorts FILE_ROWS rows at most, however many dates there are and however many rows they have.
        """
        files, total = [], 0
        for day, n_rows in sizes.items():
            files.append((day, total, -(-n_rows // FILE_ROWS)))
            total += files[-1][2]
        files = self.spark.createDataFrame(files, "reading_date date, file int, parts int")
        rows = (self.facts(dates=sizes).withColumn("reading_date", F.to_date("datetime"))
                .join(F.broadcast(files), "reading_date"))
        if total > len(sizes):
            # Rows of a date with several files are numbered part by part, to fill all files but its last.
            part, order = ["reading_date", "part"], ["location_id", "pollutant_id", "datetime"]
            rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), "parts"))
            earlier = Window.partitionBy("reading_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
            before = (rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
                      .select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
            nth = F.col("before") + F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1
            rows = (rows.repartition(total, *part).join(F.broadcast(before), part)
                    .withColumn("file", (F.col("file") + F.floor(nth / FILE_ROWS)).cast("int")))
        return (rows.repartitionById(total, "file").select(*FACT_SCHEMA.fieldNames(), "reading_date")
                .sortWithinPartitions("reading_date", "location_id", "pollutant_id", "datetime"))

    def compact(self) -> list[str]:
        """Merges small files, then drops versions that are no longer current, of every table.

        A date of the facts gets one file, and one more for each further million rows begun; a date
        that has no more than that is left alone.  The lists of landed files, one for each load, become one.
        What is merged is published first, so a compaction that stops midway loses nothing and can
        be repeated.  Folders that this process wrote are then deleted.
        Those of earlier runs are returned, for a retention job to remove when no reader needs them.
        """
        many = (self.fact_files().where(F.col("n_files") > F.ceil(F.col("n_rows") / FILE_ROWS))
                .select("reading_date", "n_rows").where("reading_date is not null").collect())
        if many:
            self._publish_facts(self._dealt_by_file({row.reading_date: row.n_rows for row in many}))
        if len(self.current().get(FILES, [])) > 1:
            merged = self._write(self.consumed_files().distinct(), FILES)
            self._record(lambda tables: tables.update({FILES: [merged]}))
        return self.drop_outdated()

    def drop_outdated(self) -> list[str]:
        """Deletes outdated versions that this process wrote; returns those that others wrote."""
        if self._pending is not None:
            raise RuntimeError("versions that are not published yet would count as outdated")
        tables, left = self.current(), []
        days = {f"reading_date={day}/version={version}" for day, version in tables.get(FACTS, {}).items()}
        needed = {FACTS: days, FILES: {f"version={version}" for version in tables.get(FILES, [])}}
        needed |= {name: {f"version={tables.get(name)}"} for name in DIMENSIONS}
        for name, versions in needed.items():
            for folder in self._versions(name):
                if folder.rsplit(f"/{name}/", 1)[1] in versions:
                    continue
                if made_here(folder):
                    delete_work_dir(self.spark, folder)
                else:
                    left.append(folder)
        return left

    # landed files --------------------------------------------------------
    def consumed_files(self) -> DataFrame:
        """The landed files (``path``) that loads have taken in."""
        versions = self.current().get(FILES, [])
        if not versions:
            return self.spark.createDataFrame([], "path string")
        return self.spark.read.schema("path string").parquet(*[f"{self.path(FILES)}/version={v}" for v in versions])

    def note_consumed(self, files: DataFrame) -> None:
        """Adds to the list of files that loads have taken in."""
        version = self._write(files.select("path"), FILES)
        self._record(lambda tables: tables.setdefault(FILES, []).append(version))

    # dimensions ----------------------------------------------------------
    def dimension(self, name: str) -> DataFrame:
        """The current version of a dimension table (empty if never written)."""
        version = self.current().get(name)
        if version is None:
            return self.spark.createDataFrame([], DIMENSIONS[name])
        return self.spark.read.schema(DIMENSIONS[name]).parquet(f"{self.path(name)}/version={version}")

    def write_dimension(self, name: str, df: DataFrame) -> None:
        """Writes ``df`` as the new version of a dimension table; it may read the current one."""
        version = self._write(df.select(*DIMENSIONS[name].fieldNames()), name)
        self._record(lambda tables: tables.update({name: version}))

    @property
    def locations(self) -> DataFrame:
        return self.dimension("monitor_sites")

    @property
    def countries(self) -> DataFrame:
        return self.dimension("country_facts")

    @property
    def pollutants(self) -> DataFrame:
        return self.dimension("pollutant_params")

    @property
    def sensors(self) -> DataFrame:
        return self.dimension("sensor_registry")

    # quarantine ----------------------------------------------------------
    def quarantine(self, table: str, rejected: DataFrame, load_id: str) -> None:
        """Writes rejected rows of one load; rewriting a load id replaces it."""
        (rejected.withColumn("load_id", F.lit(load_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.path(f"quarantine/{table}")))

    def quarantined(self, table: str) -> DataFrame | None:
        """Rows quarantined for ``table`` by any load; None if there never were any."""
        path = self.path(f"quarantine/{table}")
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    # bootstrap -----------------------------------------------------------
    def import_tables(self, readings: DataFrame | None = None, fetched_before: str | None = None,
                      **dimensions: DataFrame) -> None:
        """Writes exported tables into the store, all in one snapshot.

        Without ``fetched_before``, any landed reading replaces an imported one.  With it, a reading
        fetched earlier than that only adds missing keys.
        """
        with self.publishing():
            for name, df in dimensions.items():
                if df is not None:
                    self.write_dimension(name, df)
            if readings is not None:
                facts = ensure_envelope(readings)
                if fetched_before is not None:
                    facts = facts.withColumn("src_fetched_at", F.lit(fetched_before).cast("timestamp"))
                self.write_facts(facts)
