"""Run one job from the command line and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        -m trendmark progress_stats /data/landed /data/reports/progress

Dates are ISO text (``--as-of 2026-02-28``); other options are passed to the
job as text or numbers by name (``--opt trend_type=linear``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from trendmark import jobs, session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and "spark" in inspect.signature(fn).parameters and not name.startswith("_")
    )


def _value(text: str):
    for parse in (dt.date.fromisoformat, int, float):
        try:
            return parse(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendmark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", help="folder holding the landed tables as {name}.parquet")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the day taken as today")
    parser.add_argument("--opt", action="append", default=[], help="job option name=value")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    kwargs = dict(o.split("=", 1) for o in args.opt)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.as_of is not None and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = session.builder(f"trendmark-{args.job}").getOrCreate()
    fn(spark, args.root, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
