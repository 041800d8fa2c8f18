"""Run one job from the command line.

    spark-submit --py-files gensight.zip -m gensight plans.messages:run_durations \\
        --base s3://bucket/landed --out s3://bucket/gensight --result s3://bucket/results/runs

The job is named ``<module>:<function>`` relative to the package. Its result is
written as Parquet to ``--result`` (or only counted when no result folder is
given); ``--param name=value`` passes integer or text keyword arguments.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return None if text == "none" else text


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="gensight")
    ap.add_argument("job", help="module:function, e.g. plans.reports:user_report")
    ap.add_argument("--base", required=True, help="folder of landed tables")
    ap.add_argument("--out", help="folder the job writes its tables, topics and checkpoints under")
    ap.add_argument("--result", help="folder to write the returned rows to (Parquet)")
    ap.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    args = ap.parse_args(argv)

    module, func = args.job.split(":", 1)
    job = getattr(importlib.import_module(f"gensight.{module}"), func)
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out:
        kwargs["out"] = args.out
    spark = SparkSession.builder.appName(f"gensight {args.job}").getOrCreate()
    df = job(spark, args.base, **kwargs)
    if args.result:
        df.write.mode("errorifexists").parquet(args.result)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
