"""Output tables stored as plain folders of Parquet, JSON, CSV or text files with an explicit schema."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekglass.sources.scratch import checkpoint, materialise_as_parquet

# Partition values appear unescaped in folder names, so strings must come from `text.to_safe_folder_name`.
PartitionValue = date | int | str
WEEK_PARTITION_COLUMNS = ("week_start",)

# CSV options that preserve quotes, whitespace and line breaks on a round trip.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(hadoop_path)
    return [match.getPath().toString() for match in matches or ()]


@dataclass(frozen=True)
class Table:
    """A table stored in the `name` subfolder of a job's target `folder`. Writes only touch that subfolder.

    Disable `rebalance` if the caller repartitions the data itself before writing.
    """

    spark: SparkSession
    folder: str
    name: str
    columns: str | StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True

    @property
    def path(self) -> str:
        """The table's root path."""
        return f"{self.folder}/{self.name}"

    @cached_property
    def schema(self) -> StructType:
        """The declared schema as a StructType."""
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return bool(_glob_paths(self.spark, self.path))

    def is_complete(self) -> bool:
        """Return whether a full table write completed, based on the _SUCCESS marker."""
        return bool(_glob_paths(self.spark, f"{self.path}/_SUCCESS"))

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return (
            self.spark.range(0)
            .select(F.lit(None).cast(self.schema).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return self._load([self.path])

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the rows with these values in the first partition column, without listing other folders."""
        return self._load([self._folder_of([value]) for value in set(values)])

    def read_folders(
        self, partitions: Collection[Sequence[PartitionValue]]
    ) -> DataFrame:
        """Read partitions that are known to exist, each identified by its partition values."""
        return self._read([self._folder_of(values) for values in partitions])

    def partition_names(self) -> list[str]:
        """List the stored values of the first partition column, as they appear in folder names."""
        return [
            path.rpartition("=")[2]
            for path in _glob_paths(self.spark, self._folder_of(["*"]))
        ]

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the sorted distinct values of the first partition column in `df`, one per output folder."""
        return sorted(
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(df, "append")

    def upsert_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def upsert_rows(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by `key`, rewriting only the affected partitions. The key must determine the partition.

        A failure while Spark swaps a partition can lose that partition's other rows, so only use this for
        tables that can be rebuilt. Otherwise, use `ledger.UpsertTable`.
        """
        if self.exists():
            df = materialise_as_parquet(df.select(*self.schema.names), "upsert")
            unchanged_df = self.read_partitions(self.partitions_of(df)).join(
                df, list(key), "left_anti"
            )
            df = checkpoint(unchanged_df.unionByName(df))
        self.upsert_partitions(df)

    def replace_partitions(
        self, df: DataFrame, values: Collection[PartitionValue]
    ) -> None:
        """Replace all data under these values of the last partition column with `df`.

        A dynamic overwrite alone would leave stale rows in partitions that receive no new data.
        """
        stale_partitions = self._partitions_in(
            self.read().filter(F.col(self.partition_by[-1]).isin(*values))
        )
        if stale_partitions:
            df = checkpoint(df)
            stale_partitions -= self._partitions_in(df)
        self.upsert_partitions(df)
        for partition in stale_partitions:
            empty_df = self.empty().drop(*self.partition_by)
            empty_df.write.save(
                self._folder_of(partition),
                self.file_format,
                "overwrite",
                **self._options,
            )

    @property
    def _options(self) -> dict[str, str]:
        return FORMAT_OPTIONS.get(self.file_format, {})

    def _partitions_in(self, df: DataFrame) -> set[Row]:
        return set(df.select(*self.partition_by).distinct().collect())

    def _folder_of(self, values: Sequence[PartitionValue]) -> str:
        return self.path + "".join(
            f"/{name}={value}"
            for name, value in zip(self.partition_by, values, strict=False)
        )

    def _load(self, patterns: list[str]) -> DataFrame:
        return self._read(
            [path for pattern in patterns for path in _glob_paths(self.spark, pattern)]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.path, **self._options
        )
        # The text reader treats a declared partition column as a data column unless partition discovery finds it.
        if not paths or (
            self.file_format == "text" and not reader.load(paths).inputFiles()
        ):
            return self.empty()
        return reader.schema(self.schema).load(paths).select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df.select(*self.schema.names).to(self.schema)
        if self.partition_by and self.rebalance:
            # Rebalance to avoid small files while still splitting partitions that are too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        df.write.save(
            self.path,
            self.file_format,
            mode,
            list(self.partition_by),
            **self._options,
            **options,
        )
