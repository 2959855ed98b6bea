"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, make_valid_utf8, split, xxhash64

from wardwatch.schemas import INPUT_TABLES, to_ddl
from wardwatch.sources import files

# Enough to saturate a large cluster, while a failed run loses at most one batch of this size.
FILES_PER_BATCH = 10_000


def get_table_location(
    data_dir: str, table_name: str, extension: str = "parquet"
) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        get_table_location(data_dir, table_name)
    )


@dataclass(frozen=True)
class ParquetStreamSource:
    """A source of Parquet files arriving at `location`, with the schema of input table `name`."""

    spark: SparkSession
    location: str
    name: str
    files_per_batch: int | None = FILES_PER_BATCH

    def stream(self) -> DataFrame:
        """Read the files as a stream, oldest first."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[self.name]))
        # Spark would otherwise skip files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(self.spark, self.location):
            # The file source accepts only directories and globs, so match the file with a glob.
            return reader.parquet(f"{self.location[:-1]}[{self.location[-1]}]")
        return reader.parquet(self.location)

    def table(self) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[self.name])).parquet(
            self.location
        )

    def fits_one_batch(self) -> bool:
        """Return whether a new stream would read all existing files in one micro-batch."""
        limit = self.files_per_batch
        return not limit or files.count(self.spark, self.location) <= limit


def read_delivered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files laid out as `<input_dir>/<dataset>/<file>` into the `dataset_files` schema."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    path_parts = split("path", "/")
    return files_df.select(
        xxhash64("path").alias("file_id"),
        element_at(path_parts, -2).alias("dataset"),
        element_at(path_parts, -1).alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def repartition_for_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition before expensive parsing if the scan would leave at least half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, id_column)
    )
