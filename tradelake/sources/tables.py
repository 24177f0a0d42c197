"""Input table folders and the stored warehouse tables.

A *tables folder* holds one Parquet table per input, named
``<name>.parquet``: the two raw feeds, the region and group list, the
register of known reporters and the log of searches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.sources import feeds

MERCHANDISE_FEED = "merchandise_feed"
SERVICES_FEED = "services_feed"
ECONOMY_GROUPS = "economy_groups"
REPORTER_REGISTRY = "reporter_registry"
SEARCH_REQUESTS = "search_requests"

# Declared schemas of the four warehouse tables.
INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("icode", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("indicator", T.StringType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("procode", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("classification_code", T.StringType()),
        T.StructField("classification", T.StringType()),
    ]
)
ECONOMIES_SCHEMA = T.StructType(
    [
        T.StructField("ecode", T.StringType()),
        T.StructField("ename", T.StringType()),
        T.StructField("iso3a", T.StringType()),
        T.StructField("is_reporter", T.BooleanType()),
        T.StructField("is_partner", T.BooleanType()),
        T.StructField("is_region", T.BooleanType()),
        T.StructField("is_group", T.BooleanType()),
    ]
)
TRADE_SCHEMA = T.StructType(
    [
        T.StructField("icode", T.StringType()),
        T.StructField("rcode", T.StringType()),
        T.StructField("pcode", T.StringType()),
        T.StructField("procode", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("unitcode", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("valueflagcode", T.StringType()),
        T.StructField("valueflag", T.StringType()),
        T.StructField("tradevalue", T.LongType()),
        T.StructField("growthrate", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
    ]
)
SCHEMAS = {
    "indicators": INDICATORS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "economies": ECONOMIES_SCHEMA,
    "trade": TRADE_SCHEMA,
}

FACT_COLUMNS = tuple(f.name for f in TRADE_SCHEMA.fields)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def input_files(spark: SparkSession, folder: str, name: str) -> list[tuple]:
    """Path, size and time of the files that hold an input table; empty files are left out."""
    about = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    return sorted((path, size, time.isoformat()) for path, size, time in read_input(spark, folder, name).select(*about).distinct().collect())


@dataclass(frozen=True)
class Feeds:
    """Both raw feeds, already reduced to the twenty named text columns."""

    merchandise: DataFrame
    services: DataFrame


SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
# A row of the feeds takes some 6 bytes in Parquet and 350 in a shuffle, so this is about half a gigabyte there.
SCAN_BYTES = 8 << 20


def limit_scans(spark: SparkSession) -> None:
    """Let a task read ``SCAN_BYTES`` of a file at most from now on in this session, unless the user chose a size.

    A task that deals rows to many others first holds all that it reads.
    """
    if spark.conf.get(SCAN_SIZE) == f"{128 << 20}b":
        spark.conf.set(SCAN_SIZE, f"{SCAN_BYTES}b")


def read_feeds(spark: SparkSession, folder: str, where: Column | None = None) -> Feeds:
    """Both feeds; ``where`` picks rows by their raw columns, inside the scan."""
    limit_scans(spark)
    merchandise, services = (read_input(spark, folder, name) for name in (MERCHANDISE_FEED, SERVICES_FEED))
    return Feeds(feeds.select_raw(merchandise, where), feeds.select_raw(services, where))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a table to its declared schema, dropping extra columns."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so
    every executor reads the same files whichever machine it runs on. A
    cluster must have the setting; on a single machine the SQL warehouse
    folder is used without it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server owns the checkpoint folder.
        return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tradelake").rstrip("/")
    root = configured or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        root = root.rstrip("/")
    elif current:
        # Spark places checkpoints in a fresh sub-folder of the folder given.
        root = current.rstrip("/").rsplit("/", 1)[0]
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tradelake"
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not current:
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder and cut the lineage.

    The result survives the loss of any executor, and everything built on
    it reads the stored rows instead of recomputing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
