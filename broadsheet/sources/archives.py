"""Article rows from compressed tar archives of raw article files.

Each archive is one ``binaryFile`` row and one task; its members are read
with the standard ``tarfile`` module inside ``mapInPandas`` and split into
the raw columns.  An archive must fit in one row (under 2 GB).
"""

from __future__ import annotations

import io
import tarfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = (
    "archive string, member string, line_no long, malformed boolean, id long, url string, "
    "publisher string, time string, title string, content string"
)


def read_archives(spark: SparkSession, path: str, encoding: str = "latin1", limit: int | None = None) -> DataFrame:
    """Rows of every member file of the ``.tar.gz`` archives under ``path``.

    Lines are decoded with ``encoding`` and split on tabs without quoting;
    lines without six fields or a numeric id are flagged ``malformed``.
    ``limit`` keeps only the first lines of each member, for previews.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.gz").load(path)
    files = files.select("path", "content").repartition(max(1, spark.sparkContext.defaultParallelism), "path")

    def explode_archives(batches):
        cols = ["archive", "member", "line_no", "malformed", "id", "url", "publisher", "time", "title", "content"]
        for pdf in batches:
            rows = []
            for archive, blob in zip(pdf["path"], pdf["content"]):
                with tarfile.open(fileobj=io.BytesIO(blob), mode="r:gz") as tar:
                    for member in tar:
                        if not member.isfile():
                            continue
                        data = tar.extractfile(member).read().decode(encoding)
                        lines = data.split("\n")
                        if lines and lines[-1] == "":
                            lines.pop()
                        for n, line in enumerate(lines, start=1):
                            if limit is not None and n > limit:
                                break
                            line = line[:-1] if line.endswith("\r") else line
                            parts = line.split("\t")
                            ok = len(parts) == 6 and parts[0].isascii() and parts[0].isdigit()
                            if ok:
                                vals = [p if p != "" else None for p in parts[1:]]
                                rows.append([archive, member.name, n, False, int(parts[0]), *vals])
                            else:
                                rows.append([archive, member.name, n, True, None, None, None, None, None, None])
            out = pd.DataFrame(rows, columns=cols)
            out["id"] = out["id"].astype("Int64")
            yield out

    return files.mapInPandas(explode_archives, ARCHIVE_SCHEMA).withColumn("line_no", F.col("line_no").cast("bigint"))
