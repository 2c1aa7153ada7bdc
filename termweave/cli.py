"""Run one job over a folder of input tables and write its rows.

    python -m termweave.cli search_with_all_subclasses /data/inputs --out /data/out/search --param term=XFO:0000022
    spark-submit --py-files termweave.zip termweave/cli.py build_search_database /data/inputs --param out_dir=/warehouse/db

The session comes from the environment (spark-submit or a local default);
``--param name=value`` sets a job parameter, converted to the type of its
default.  Rows are written as Parquet (default) or as TSV with a header, or
shown with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termweave.plans import build, counts, ontology, records, search, text_mapping
from termweave.sources.sinks import export_tsv

JOB_MODULES = (ontology, counts, records, search, text_mapping, build)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every batch job: public functions of the plan modules taking (spark, folder, ...)."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def _convert(fn: Callable, name: str, text: str):
    param = inspect.signature(fn).parameters.get(name)
    if param is None:
        raise SystemExit(f"unknown parameter {name!r}; known: {list(inspect.signature(fn).parameters)[2:]}")
    default = param.default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, (int, float)):
        return type(default)(text)
    if isinstance(default, tuple):
        return tuple(x.strip() for x in text.split(","))
    return text


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    available = jobs()
    parser = argparse.ArgumentParser(prog="termweave", description="Run one termweave job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the rows")
    parser.add_argument("--format", choices=("parquet", "tsv"), default="parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    fn = available[args.job]
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _convert(fn, name, value)
    # input timestamps are UTC wall-clock times; months, windows and formatted times assume a UTC session
    spark = spark or (
        SparkSession.builder.appName(f"termweave-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )
    df = fn(spark, args.folder, **params)
    if args.show or not args.out:
        df.show(20, truncate=False)
    elif args.format == "tsv":
        export_tsv(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return df


if __name__ == "__main__":
    main(sys.argv[1:])
