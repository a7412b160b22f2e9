"""Export a table as exactly one named file: CSV (';'), JSON lines or Parquet.

The rows are gathered into one write task with ``repartition(1)``: upstream
stages keep their parallelism and only the final write is single-threaded,
which is what "one file" requires.  Large tables can instead be exported as
named parts written in parallel (``single_file=False``).  The part file is written into a staging
folder unique to this export (so concurrent exports to one folder never meet),
renamed to its final name with the Hadoop FileSystem API, and the staging
folder is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame

from stratum import paths

FORMATS = {"csv": ".csv", "json": ".json", "parquet": ".parquet"}


def export_file(
    df: DataFrame,
    folder: str,
    name: str,
    fmt: str,
    add_timestamp: bool = False,
    compress: bool = False,
    header: bool = True,
    now: dt.datetime | None = None,
    single_file: bool = True,
) -> str | list[str]:
    """Write ``df`` as one file ``name[_YYYY-MM-DD-HHMMSS].ext[.gz]`` in ``folder``.

    CSV is ';'-separated with a header (``header=False`` to omit it), NULL as
    an empty field; JSON keeps NULL fields as ``null``; Parquet ignores
    ``compress``.  Returns the file's path.  An unknown format raises ``ValueError``.

    With ``single_file=False`` the parts are written in parallel, one per
    partition, and published as ``name[_stamp]_partNNNNN.ext``; the list of
    their paths is returned.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {sorted(FORMATS)}")
    spark = df.sparkSession
    stamp = ""
    if add_timestamp:
        t = now or dt.datetime.now(dt.timezone.utc)
        stamp = "_" + t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d-%H%M%S")
    gz = compress and fmt != "parquet"
    final = f"{name}{stamp}{FORMATS[fmt]}{'.gz' if gz else ''}"
    staging = paths.join(folder, f".export-{uuid.uuid4().hex}")
    w = (df.repartition(1) if single_file else df).write.mode("overwrite")
    if fmt == "csv":
        # Text is written exactly: the CSV writer would otherwise trim blanks.
        w = (
            w.option("sep", ";")
            .option("header", header)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        if gz:
            w = w.option("compression", "gzip")
        w.csv(staging)
    elif fmt == "json":
        w = w.option("ignoreNullFields", False)
        if gz:
            w = w.option("compression", "gzip")
        w.json(staging)
    else:
        w.parquet(staging)
    parts = [f for f in paths.list_files(spark, staging) if f.name.startswith("part-")]
    if not single_file:
        published = []
        ext = f"{FORMATS[fmt]}{'.gz' if gz else ''}"
        for i, part in enumerate(sorted(parts, key=lambda f: f.name)):
            target = paths.join(folder, f"{name}{stamp}_part{i:05d}{ext}")
            paths.rename(spark, part.path, target)
            paths.remove_own(spark, paths.join(folder, f".{name}{stamp}_part{i:05d}{ext}.crc"))
            published.append(target)
        paths.remove_own(spark, staging)
        return published
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    target = paths.join(folder, final)
    paths.rename(spark, parts[0].path, target)
    # The local file system moves its checksum sidecar along; it is not data.
    paths.remove_own(spark, paths.join(folder, f".{final}.crc"))
    paths.remove_own(spark, staging)
    return target
