"""File scans: chart exports as CSV, the prepared chart and labelled videos as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunereach.schemas import CHART_COLUMNS, CHART_SCHEMA


def _csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Every ``.csv`` file below ``folder`` (listing only, through the cluster file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.endswith(".csv") and not name.startswith((".", "_")):
            found.append(status.getPath().toString())
    return found


def read_chart_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Chart export lines from every ``.csv`` file below ``folder``, with their place in the file.

    The header names the 25 fields; values are typed by the fixed schema.
    Quoted fields may hold commas and doubled quotes; an empty unquoted field
    is null while ``""`` is the empty string, and ``NA`` or ``None`` stay text.
    ``source_file`` is the file name and ``line_no`` the physical line (the
    header is line 1). Fails when the folder holds no ``.csv`` file.
    """
    if not _csv_files(spark, folder):
        raise FileNotFoundError(f"no .csv chart export found below {folder}")
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .text(folder))
    return _parse_csv_lines(number_lines(text, "line_no").withColumnRenamed("file_name", "source_file"))


def number_lines(text: DataFrame, name: str = "line") -> DataFrame:
    """Physical 1-based line numbers for a text scan, without gathering a file in one task."""
    tagged = text.select("value", F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_block_start").alias("block_start"))
    return number_rows(tagged, name)


def number_rows(tagged: DataFrame, name: str = "line") -> DataFrame:
    """Line numbers for rows carrying ``file_path`` and ``block_start`` straight from a text scan.

    Lines of one file split are read in order, so ``monotonically_increasing_id``
    taken right after the scan is consecutive within a split. A small table of
    line counts per (file, split start) gives each split its first line number
    through a running sum; that table has one row per split and is joined
    back to the lines.
    """
    from pyspark.sql import Window

    tagged = tagged.withColumn("_pos", F.monotonically_increasing_id())
    splits = (tagged.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first_pos")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = tagged.join(splits.drop("n"), ["file_path", "block_start"])
    line = F.col("lines_before") + (F.col("_pos") - F.col("first_pos")) + 1
    keep = [c for c in tagged.columns if c not in ("_pos", "block_start")]
    return numbered.select(*keep, line.cast("long").alias(name))


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed chart rows from numbered CSV lines; line 1 of each file is the header."""
    data = lines.filter(F.col("line_no") > 1)
    # An unquoted empty field is null and a quoted "" is the empty string: the
    # null marker is set to a control character no export contains.
    options = {"escape": '"', "quote": '"', "nullValue": "\u0001", "mode": "PERMISSIVE"}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CHART_SCHEMA.fields)
    parsed = data.withColumn("r", F.from_csv(F.col("value"), ddl, options))
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in CHART_COLUMNS], "source_file", "line_no")


def read_chart_json(spark: SparkSession, path: str) -> DataFrame:
    """The prepared chart read back from JSON lines with the fixed 25-field schema.

    A line that is not valid JSON becomes a row of nulls; extra keys are
    ignored. ``line`` is the 1-based line number in its file.
    """
    numbered = number_lines(spark.read.text(path), "line")
    parsed = numbered.withColumn("r", F.from_json("value", CHART_SCHEMA, {"mode": "PERMISSIVE"}))
    return parsed.select("line", *[F.col(f"r.{c}").alias(c) for c in CHART_COLUMNS])


def read_training(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Labelled videos from JSON lines; the nested schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
