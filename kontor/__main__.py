"""Run one job from the command line.

    python -m kontor NAME LANDED_FOLDER [--store PATH] [--as-of TIME] [--show N] [--out PATH]

With --store a job continues on the tables and watermarks that earlier runs left there.

The session must name a shared folder in ``spark.checkpoint.dir`` (jobs that
write tables keep them there).
"""

from __future__ import annotations

import argparse
from inspect import signature

from kontor.catalog import JOBS
from kontor.session import build_session
from kontor.storage.tables import TableStore


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="kontor")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("landed")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--out", help="write the result as Parquet here")
    ap.add_argument("--store", help="folder of the target tables, kept between runs")
    ap.add_argument("--as-of", help="run time, 'yyyy-MM-dd HH:mm:ss' in UTC")
    a = ap.parse_args(argv)
    options = {k: v for k, v in (("store", a.store), ("as_of", a.as_of)) if v}
    unknown = options.keys() - signature(JOBS[a.job]).parameters.keys()
    if unknown:
        ap.error(f"{a.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session()
    if a.store:
        options["store"] = TableStore(spark, a.store)
    df = JOBS[a.job](spark, a.landed, **options)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
