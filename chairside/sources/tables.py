"""Reading and writing the marketplace tables.

Tables are Parquet folders or files named after the table inside one data
directory. They are always read with the declared schema, so column pruning
and filter pushdown reach the scan and nothing is inferred.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources import schemas

# Defaults that the booking table gives to flags missing from older rows.
BOOKING_DEFAULTS: dict[str, object] = {
    "status": "pending",
    "reminded_3h": False,
    "client_ack_needed": False,
    "reminded_24h": False,
    "reminded_2h": False,
    "deposit_status": "not_required",
}


# Column defaults of the other tables, used when an older file lacks a column
# or holds a null where the table declares a default.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "bookings": BOOKING_DEFAULTS,
    "barbers": {
        "is_published": False, "work_start": 540, "work_end": 1200, "slot_duration_minutes": 30,
        "is_approved": True, "is_rejected": False, "is_location_verified": False,
        "auto_reminders_enabled": False, "auto_reminder_days": 21,
    },
    "client_profiles": {"checkin_streak": 0, "checkin_bonus_points": 0, "penalty_points": 0},
    "services": {"duration_minutes": 30, "is_active": True},
}
EMPTY_LIST_DEFAULTS = {"barbers": ["specialties", "work_days"]}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table lies: ``<name>.parquet``, a file or folder, or else a folder ``<name>``."""
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if not path_exists(spark, single) and path_exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return single


#: The folder of a versioned table that lists the files of each version.
VERSIONS = "_versions"


def latest_version(spark: SparkSession, root: str) -> int:
    """The number of a table's latest version, 0 for a table without any."""
    folder, files = open_path(spark, f"{root}/{VERSIONS}")
    if not files.exists(folder):
        return 0
    return max([0, *(int(x.getPath().getName()) for x in files.listStatus(folder) if x.getPath().getName().isdigit())])


def version_files(spark: SparkSession, root: str, number: int) -> list[str]:
    """The data files of a version."""
    path, files = open_path(spark, f"{root}/{VERSIONS}/{number:08d}")
    stream = files.open(path)
    try:
        return bytes(stream.readAllBytes()).decode().splitlines()
    finally:
        stream.close()


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Scan some data files of a table; no files are an empty table."""
    reader = spark.read.schema(schemas.TABLES[name])
    return reader.parquet(*files) if files else spark.createDataFrame([], schemas.TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; of a versioned one, the latest version."""
    path = table_path(spark, data_dir, name)
    number = latest_version(spark, path)
    if number:
        return read_files(spark, name, version_files(spark, path, number))
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def conform_bookings(df: DataFrame) -> DataFrame:
    """Project a bookings scan onto the 26 declared columns and fill defaults.

    Null flags become false, a null deposit status ``not_required`` and a null
    status ``pending``. Columns absent from the input are added with the same
    default, or null when they have none. Text is left byte for byte.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in schemas.BOOKING_FIELDS:
        value = F.col(name) if name in present else F.lit(None).cast(dtype)
        if name in BOOKING_DEFAULTS:
            value = F.coalesce(value, F.lit(BOOKING_DEFAULTS[name]))
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Project any scan of ``table`` onto its declared columns, filling defaults.

    Columns missing from older files are added; nulls in columns with a
    declared default take that default. Bookings follow
    :func:`conform_bookings`.
    """
    if table == "bookings":
        return conform_bookings(df)
    defaults = TABLE_DEFAULTS.get(table, {})
    lists = EMPTY_LIST_DEFAULTS.get(table, [])
    present = set(df.columns)
    cols: list[Column] = []
    for field in schemas.TABLES[table].fields:
        value = F.col(field.name) if field.name in present else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]))
        elif field.name in lists:
            value = F.coalesce(value, F.array().cast(field.dataType))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_bookings(read_table(spark, data_dir, "bookings"))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset (a
    local session), a fresh folder is made and registered for this session.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="chairside-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a new folder and publish it by a marker written last.

    Readers look for ``_PUBLISHED``; a crashed write leaves no marker, so a
    half-written snapshot is never read as complete. A folder that exists is
    left alone, and the write fails.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.text(
        f"{path}/_PUBLISHED"
    )
    return path


def open_path(spark: SparkSession, path: str):
    """A path as Hadoop sees it, and the file system that it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    found, files = open_path(spark, path)
    return bool(files.exists(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system the path names."""
    found, files = open_path(spark, path)
    return bool(files.exists(found) and files.getFileStatus(found).isDirectory())
