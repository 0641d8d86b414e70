"""Reading a folder of Parquet files as one table.

Only ``*.parquet`` files directly inside the folder are read: other files and
sub-folders are ignored, and a missing folder is an error. With a declared schema
the files are read under it: narrower integers widen, absent columns are NULL.

Files written without a common schema (a column NULL throughout a file gets no
type at all) can make one read fail. ``drift_tolerant=True`` reads each group of
files that share a footer schema on its own, casts it to the declared schema and
unions the groups; the footers are read on executors, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.workspace import hadoop_path


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Qualified paths of the ``*.parquet`` files directly in ``folder``.

    Raises ``FileNotFoundError`` if the folder does not exist.
    """
    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(folder)
    if fs.getFileStatus(p).isFile():
        return [p.toString()]
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(".parquet") and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def _footer_schemas(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Group files by the Arrow schema in their footers; footers are read in tasks."""

    def read_footers(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            out = []
            for path in pdf["path"]:
                # Hadoop-style URIs as Arrow understands them.
                uri = path
                for hadoop_scheme in ("s3a://", "s3n://"):
                    if uri.startswith(hadoop_scheme):
                        uri = "s3://" + uri[len(hadoop_scheme) :]
                if uri.startswith("file:"):
                    uri = "file:///" + uri[len("file:") :].lstrip("/")
                fs, inner = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri)
                with fs.open_input_file(inner) as fh:
                    schema = pq.ParquetFile(fh).schema_arrow
                out.append(";".join(f"{f.name}:{f.type}" for f in schema))
            yield pd.DataFrame({"path": pdf["path"], "schema": out})

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    paths = paths.repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism)))
    groups = (
        paths.mapInPandas(read_footers, "path string, schema string")
        .groupBy("schema")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .collect()
    )
    return {r["schema"]: list(r["paths"]) for r in groups}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None or isinstance(src.dataType, T.NullType):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(src.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    drift_tolerant: bool = False,
) -> DataFrame:
    """All rows of the Parquet files directly under ``folder`` (or one named file)."""
    files = parquet_files(spark, folder)
    if not files:
        if schema is None:
            raise FileNotFoundError(f"no Parquet files in {folder}")
        return spark.createDataFrame([], schema)
    if not drift_tolerant:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        # One argument for the whole folder; the pattern leaves out sub-folders and other files.
        path, fs = hadoop_path(spark, folder)
        return reader.parquet(folder if fs.getFileStatus(path).isFile() else f"{folder.rstrip('/')}/*.parquet")
    if schema is None:
        raise ValueError("drift_tolerant needs a declared schema")
    groups = _footer_schemas(spark, files)
    parts = []
    for fingerprint, paths in sorted(groups.items()):
        typed = [
            item.split(":", 1)[0]
            for item in fingerprint.split(";")
            if item and item.split(":", 1)[1] != "null"
        ]
        wanted = {f.name.lower(): f for f in schema.fields}
        sub = T.StructType([wanted[c.lower()] for c in typed if c.lower() in wanted])
        part = spark.read.schema(sub).parquet(*paths)
        parts.append(_conform(part, schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
