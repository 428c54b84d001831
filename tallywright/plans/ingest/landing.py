"""Read landed CSV files as numbered lines, from the landing directory or a table of raw lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed
from tallywright.sources import filesystem
from tallywright.sources.checkpoints import stage
from tallywright.sources.schemas import EXPORT_LINES
from tallywright.sources.tables import read_table

LANDING_FOLDER = "landing"

# Spark reports a URI-encoded file name. Escape literal plus signs so they don't decode to spaces.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_FEED = f"regexp_extract({_FILE_NAME}, '^[^_.]*', 0)"


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a DataFrame with the ``export_lines`` schema."""

    rows: DataFrame

    def files(self) -> DataFrame:
        """Return each file's ``file_name``, ``export_date`` and content ``fingerprint``."""
        fingerprint = F.bit_xor(F.xxhash64("line_no", "line"))
        latest_date = F.max("export_date")
        return aggregate(
            self.rows, ["file_name"], export_date=latest_date, fingerprint=fingerprint
        )

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the lines of the files in ``files_df``, or of all files by default."""
        if files_df is None:
            return self.rows
        return Lookup(files_df.select("file_name"), ["file_name"]).attach_to(
            self.rows, "inner"
        )


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by a directory of CSV files. Only the requested files are opened."""

    spark: SparkSession
    folder: str
    name: str

    def files(self) -> DataFrame:
        """Return each ``file_name``, ``export_date`` and a ``fingerprint`` of size and mtime."""
        listing_df = self.spark.read.load(
            self.folder, "binaryFile", pathGlobFilter="*.csv"
        )
        return listing_df.where(F.expr(_FEED) == self.name).selectExpr(
            f"{_FILE_NAME} AS file_name",
            "date(modificationTime) AS export_date",
            "xxhash64(length, modificationTime) AS fingerprint",
        )

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the lines of the files in ``files_df``, or of all files by default."""
        file_filter = F.expr(_FEED) == self.name
        if files_df is not None:
            # Safe to collect: Spark already holds the full directory listing in memory.
            file_filter &= F.expr(_FILE_NAME).isin(
                [row.file_name for row in files_df.collect()]
            )
        return _read_numbered_lines(self.spark, self.folder, file_filter)


Feed = TableFeed | FolderFeed


def open_feed(spark: SparkSession, data_dir: str, feed_name: str) -> Feed:
    """Open ``landing/<feed_name>_*.csv``, or ``export_lines`` if there is no landing directory."""
    landing_dir = filesystem.join(data_dir, LANDING_FOLDER)
    if filesystem.is_directory(spark, landing_dir):
        return FolderFeed(spark, landing_dir, feed_name)
    return TableFeed(
        read_table(spark, data_dir, EXPORT_LINES).where(F.col("feed") == feed_name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all feeds."""
    landing_dir = filesystem.join(data_dir, LANDING_FOLDER)
    if filesystem.is_directory(spark, landing_dir):
        return _read_numbered_lines(spark, landing_dir, F.lit(True))
    return read_table(spark, data_dir, EXPORT_LINES)


def _read_numbered_lines(
    spark: SparkSession, landing_dir: str, file_filter: Column
) -> DataFrame:
    """Read matching files into the ``export_lines`` schema without shuffling their text.

    Large files are split across tasks, so line numbers come from cumulative counts per block.
    ``line_id`` orders lines within this read. Only ``file_name`` and ``line_no`` identify a line
    across reads.
    """
    lines_df = stage(
        spark.read.text(landing_dir, pathGlobFilter="*.csv")
        .where(file_filter)
        .selectExpr(
            "_metadata.file_modification_time AS landed_at",
            f"{_FILE_NAME} AS file_name",
            "_metadata.file_block_start AS block",
            f"{_FEED} AS feed",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    block_keys = ["landed_at", "file_name", "block"]
    offsets_df = (
        Windowed.over(
            aggregate(
                lines_df, block_keys, lines=F.count("*"), last_place=F.max("place")
            )
        )
        .with_running_totals(block_keys, last_id=F.col("lines"))
        .with_group_values("file_name", before_file=F.expr("min(last_id - lines)"))
        .frame.selectExpr(*block_keys, "last_id - last_place AS shift", "before_file")
    )
    return (
        Lookup(offsets_df, block_keys)
        .attach_to(lines_df)
        .selectExpr(
            "place + shift AS line_id",
            "feed",
            "file_name",
            "date(landed_at) AS export_date",
            "place + shift - before_file AS line_no",
            "line",
        )
    )
