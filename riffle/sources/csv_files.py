"""Read CSV files in parallel, each by many tasks, although quoted fields may hold line breaks.

A task that starts in the middle of a file cannot see whether it starts inside a
quoted field. The number of quotes before it tells: inside a field it is odd, as
quotes within quoted text are doubled. So the files are read as lines, quotes are
counted over all parts of a file, and the few records that span several lines are
put together again before all records are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions.running import PART_ROWS, with_running
from riffle.sources.storage import stored

PARSING = {
    "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, part_rows: int = PART_ROWS) -> DataFrame:
    """The records of UTF-8 files with one header line each and columns in the order of ``schema``.

    Lines end in a line feed, after a carriage return or not. A field that holds a quote must be
    quoted itself. Empty fields are null, empty lines are left out. The lines are stored
    once under ``spark.checkpoint.dir``.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    own = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = with_running(lines.withColumn("own", own), "file", F.col("block"), ["place"], {"quotes": F.col("own"), "line": F.lit(1)})
    starts, ends = (F.col("quotes") - F.col("own")) % 2 == 0, F.col("quotes") % 2 == 0
    records = counted.where("line > 1").select("file", "line", "value", starts.alias("starts"), ends.alias("ends"))
    records = stored(records, "csv-lines")

    whole = records.where("starts and ends").select("value")
    pieces = with_running(
        records.where("not (starts and ends)"), "file", F.floor(F.col("line") / part_rows), ["line"], {"record": F.col("starts").cast("int")}
    )
    joined = pieces.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("lines"))
    texts = whole.unionByName(joined.select(F.array_join("lines.value", "\n").alias("value")))
    texts = texts.select(F.regexp_replace("value", r"\r\z", "").alias("value")).where("value <> ''")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return texts.select(F.from_csv("value", columns, PARSING).alias("row")).select("row.*")
