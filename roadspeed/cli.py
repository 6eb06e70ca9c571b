"""Command line for the long-running jobs, for spark-submit or ``python -m roadspeed``.

    python -m roadspeed ingest --landing L --locations D --log G --quarantine Q --checkpoint C
                               [--bbox 'lat,lon;lat,lon'] [--trigger '60 seconds'] [--on-error fail]
    python -m roadspeed aggregate --log G --documents O --archive A --checkpoint C [--window 5]
    python -m roadspeed archive --log G --archive A --checkpoint C
    python -m roadspeed publish --readings R --log G --quarantine Q --checkpoint C
    python -m roadspeed backfill --log G --out O [--window 5]

``aggregate`` and ``archive`` read the log from a message broker instead with
``--log-format kafka --log-option subscribe=speeds --log-option kafka.bootstrap.servers=...``.

``--trigger available_now`` processes what has landed and exits; any other value is a
processing-time interval and the job runs until stopped.
"""

from __future__ import annotations

import argparse

from roadspeed.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadspeed", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name, help_text, *paths, trigger="60 seconds"):
        p = jobs.add_parser(name, help=help_text)
        for path in paths:
            p.add_argument(f"--{path}", required=path != "log" or name not in ("aggregate", "archive"))
        p.add_argument("--trigger", default=trigger)
        p.add_argument("--master", default=None)
        return p

    ingest = job("ingest", "landed snapshots into the event log",
                 "landing", "locations", "log", "quarantine", "checkpoint")
    ingest.add_argument("--bbox", default=None)
    ingest.add_argument("--on-error", default="quarantine", choices=("quarantine", "fail"))
    aggregate = job("aggregate", "event log into speed documents of closed windows",
                    "log", "documents", "archive", "checkpoint")
    aggregate.add_argument("--window", type=int, default=5, help="window length in minutes")
    archive = job("archive", "event log into a day-partitioned event table",
                  "log", "archive", "checkpoint")
    archive.add_argument("--on-error", default="quarantine", choices=("quarantine", "fail"))
    for reader in (aggregate, archive):
        reader.add_argument("--log-format", default="parquet")
        reader.add_argument("--log-option", action="append", default=[], metavar="NAME=VALUE")
    job("publish", "landed readings into the event log",
        "readings", "log", "quarantine", "checkpoint")
    backfill = job("backfill", "documents rebuilt from an archived log under the late rule",
                   "log", "out", trigger="available_now")
    backfill.add_argument("--window", type=int, default=5, help="window length in minutes")
    return parser


def _options(args) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.log_option)


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"roadspeed-{args.job}")
    from roadspeed.plans import log, snapshots
    from roadspeed.streaming import jobs
    if args.job == "ingest":
        started = snapshots.ingest_snapshots(spark, args.landing, args.locations, args.log,
                                             args.quarantine, args.checkpoint, args.trigger,
                                             box=args.bbox, on_error=args.on_error)
    elif args.job == "aggregate":
        started = jobs.aggregate_log(spark, args.log, args.documents, args.archive,
                                     args.checkpoint, minutes=args.window, trigger=args.trigger,
                                     log_format=args.log_format, log_options=_options(args))
    elif args.job == "archive":
        started = log.archive_log(spark, args.log, args.archive, args.checkpoint,
                                  args.trigger, on_error=args.on_error, log_format=args.log_format,
                                  log_options=_options(args))
    elif args.job == "publish":
        started = log.publish_readings(spark, args.readings, args.log, args.quarantine,
                                       args.checkpoint, args.trigger)
    else:
        from roadspeed.schemas import SPEED_LOG
        log.backfill_log(spark, spark.read.schema(SPEED_LOG).parquet(args.log), args.out,
                         minutes=args.window)
        return None
    if args.trigger != "available_now":
        spark.streams.awaitAnyTermination()
    return started


if __name__ == "__main__":
    main()
