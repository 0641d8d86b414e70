"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m epitally``.

    python -m epitally ingest  --url URL [--url URL ...] | --manifest PATH  --output RAW
    python -m epitally filter  --input RAW --output FILTERED [--column C --value V]
    python -m epitally compare --input FILTERED --output AGGREGATED
    python -m epitally refresh --manifest PATH --raw RAW --filtered FILTERED --aggregated AGGREGATED
    python -m epitally report  NAME --tables TABLES [--output PATH] [--show N]

Object-store settings (``--s3-endpoint``, ``--s3-path-style``) become the S3A
options of the session; credentials come from the deployment's provider chain.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from epitally.sources.sinks import DEFAULT_BATCH_SIZE


def _session(args) -> SparkSession:
    builder = SparkSession.builder.appName(f"epitally-{args.command}")
    if args.s3_endpoint:
        builder = builder.config("spark.hadoop.fs.s3a.endpoint", args.s3_endpoint)
    if args.s3_path_style:
        builder = builder.config("spark.hadoop.fs.s3a.path.style.access", "true")
    return builder.getOrCreate()


def _manifest(spark: SparkSession, args):
    if args.manifest:
        return spark.read.parquet(args.manifest)
    if not args.url:
        raise SystemExit("give --manifest or at least one --url")
    return spark.createDataFrame([(i + 1, u) for i, u in enumerate(args.url)], "file_id long, url string")


def _reports() -> dict:
    from epitally.plans import comparison, estimates, manifest, quality, records, timeseries, totals

    found = {}
    for mod in (comparison, totals, timeseries, quality, records, manifest, estimates):
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="epitally", description=__doc__.split("\n")[0])
    p.add_argument("--s3-endpoint", help="S3-compatible endpoint, host:port")
    p.add_argument("--s3-path-style", action="store_true", help="use path-style S3 addressing")
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="fetch listed Parquet files into the raw dataset")
    ing.add_argument("--url", action="append", help="URL of a Parquet file (repeatable)")
    ing.add_argument("--manifest", help="Parquet table with file_id and url columns")
    ing.add_argument("--output", required=True)
    ing.add_argument("--staging", help="shared folder for downloads (default: under spark.checkpoint.dir)")

    flt = sub.add_parser("filter", help="keep the rows whose column equals a value")
    flt.add_argument("--input", required=True)
    flt.add_argument("--output", required=True)
    flt.add_argument("--column", default="continent_exp")
    flt.add_argument("--value", default="Europe")

    cmp_ = sub.add_parser("compare", help="GBR-NLD monthly comparison of a raw-shaped dataset")
    cmp_.add_argument("--input", required=True)
    cmp_.add_argument("--output", required=True)

    ref = sub.add_parser("refresh", help="ingest, filter and compare in order")
    ref.add_argument("--url", action="append")
    ref.add_argument("--manifest")
    ref.add_argument("--raw", required=True)
    ref.add_argument("--filtered", required=True)
    ref.add_argument("--aggregated", required=True)

    rep = sub.add_parser("report", help="run a report over a tables folder")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output", help="write the report as Parquet here")
    rep.add_argument("--show", type=int, default=0, help="print this many rows")

    for s in (ing, flt, cmp_, ref, rep):
        s.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    for s in (ing, flt, cmp_, rep):
        s.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    return p


def main(argv: list[str] | None = None) -> int:
    from epitally.plans import comparison, jobs
    from epitally.sources.sinks import write_parquet

    args = build_parser().parse_args(argv)
    spark = _session(args)
    if args.command == "ingest":
        n = jobs.ingest_files(spark, _manifest(spark, args), args.output, args.staging, args.batch_size, args.mode)
        print(f"ingested {n} rows into {args.output}")
    elif args.command == "filter":
        n = jobs.filter_table(spark, args.input, args.output, args.column, args.value, args.mode, args.batch_size)
        print(f"wrote {n} rows to {args.output}")
    elif args.command == "compare":
        n = comparison.compare_table(spark, args.input, args.output, args.mode, args.batch_size)
        print(f"wrote {n} rows to {args.output}")
    elif args.command == "refresh":
        counts = jobs.refresh(
            spark, _manifest(spark, args), args.raw, args.filtered, args.aggregated, batch_size=args.batch_size
        )
        print(" ".join(f"{k}={v}" for k, v in counts.items()))
    else:
        reports = _reports()
        if args.name not in reports:
            raise SystemExit(f"unknown report {args.name!r}; known: {', '.join(sorted(reports))}")
        df = reports[args.name](spark, args.tables)
        if args.output:
            n = write_parquet(df, args.output, args.mode, args.batch_size)
            print(f"wrote {n} rows to {args.output}")
        if args.show:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
