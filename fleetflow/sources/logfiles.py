"""Raw log files to numbered lines, the input of the slow-log and error-log parsers.

A server writes one log file per instance and period. Each file is read whole (logs
rotate, so a file is bounded) and split into lines with their 1-based numbers; files are
spread over tasks, so a fleet's logs are read in parallel. The instance is taken from the
file path with a pattern, as shippers lay logs out by instance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, paths: str | list[str], instance_pattern: str,
                   line_sep: str = "\n") -> DataFrame:
    """Lines of every file under ``paths``: instance_id, file_name, line_no, line.

    ``instance_pattern`` is a regular expression whose first group captures the numeric
    instance id from the file path (for example ``r"/instance=(\\d+)/"``). A trailing line
    separator does not make an extra empty line.
    """
    files = (spark.read.text(paths if isinstance(paths, list) else [paths], wholetext=True)
             .select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_text")))
    body = F.regexp_replace("_text", f"{line_sep}$", "")
    lines = files.select(
        F.regexp_extract("_path", instance_pattern, 1).try_cast("bigint").alias("instance_id"),
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(body, line_sep)).alias("_pos", "line"))
    return lines.select("instance_id", "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")
