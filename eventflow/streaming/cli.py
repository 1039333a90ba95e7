"""Command line for the stream jobs, for ``spark-submit``.

    spark-submit eventflow/streaming/cli.py sales-ingest --source S --checkpoint C --table T --quarantine Q
    spark-submit eventflow/streaming/cli.py category-sessions --source S --checkpoint C --sink K [--once]
    spark-submit eventflow/streaming/cli.py category-sessions --drain --checkpoint C --sink K

Without ``--once`` a job runs continuously, starting a micro-batch every
``--every`` seconds; with ``--once`` it processes what is available and stops.
``--drain`` writes the windows or sessions still open after a bounded input; for
profit-delayed and profit-on-time it marks the end of the input, and the next run
writes them. till-clock prepares the messages that profit-on-time reads.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.session import JOB_CONF
from eventflow.streaming import delayed, ingest, on_time, panes, relay, sessions, triggers, windows

JOBS = {
    "sales-ingest": ("table", "quarantine"),
    "battle-ingest": ("table", "quarantine"),
    "relay": ("sink",),
    "profit-tumbling": ("sink", "quarantine"),
    "profit-sliding": ("sink",),
    "profit-panes": ("sink",),
    "category-sessions": ("sink",),
    "category-every-n": ("sink",),
    "weapon-skill": ("sink", "lines"),
    "game-scores": ("player_sink", "team_sink"),
    "profit-delayed": ("sink",),
    "till-clock": ("clocked",),
    "profit-on-time": ("clocked", "sink", "late", "quarantine"),
}


def start(spark: SparkSession, job: str, a: argparse.Namespace, trigger: dict):
    common = {"trigger": trigger}
    if job == "sales-ingest":
        return ingest.start_sales_ingest(spark, a.source, a.table, a.quarantine, a.checkpoint, **common)
    if job == "battle-ingest":
        return ingest.start_battle_ingest(spark, a.source, a.table, a.quarantine, a.checkpoint, **common)
    if job == "relay":
        return [relay.start_relay(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "profit-tumbling":
        return windows.start_store_profit_tumbling_job(spark, a.source, a.sink, a.quarantine, a.checkpoint,
                                                       **common)
    if job == "profit-sliding":
        return [windows.start_store_profit_sliding(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "profit-panes":
        return [triggers.start_store_profit_panes(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "category-sessions":
        return [sessions.start_category_units_session(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "category-every-n":
        return [panes.start_category_units_every_n(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "weapon-skill":
        return [sessions.start_weapon_skill(spark, a.source, a.sink, a.lines, a.checkpoint, **common)]
    if job == "profit-delayed":
        return [delayed.start_store_profit_delayed(spark, a.source, a.sink, a.checkpoint, **common)]
    if job == "till-clock":
        return [on_time.start_clock(spark, a.source, a.clocked, a.checkpoint, **common)]
    if job == "profit-on-time":
        return on_time.start_tables(spark, a.clocked, a.sink, a.late, a.quarantine, a.checkpoint, **common)
    return [panes.start_game_scores(spark, a.source, a.player_sink, a.team_sink, a.checkpoint, **common)]


def drain(spark: SparkSession, job: str, a: argparse.Namespace) -> None:
    if job == "profit-sliding":
        windows.drain_store_profit_sliding(spark, a.sink, a.checkpoint)
    elif job == "profit-panes":
        triggers.drain_profit_panes(spark, a.sink, a.checkpoint)
    elif job == "category-sessions":
        sessions.drain_category_units_session(spark, a.sink, a.checkpoint)
    elif job == "profit-delayed":
        delayed.end_input(spark, a.source)
    elif job == "profit-on-time":
        on_time.end_input(spark, a.clocked)
    elif job == "weapon-skill":
        sessions.drain_weapon_skill(spark, a.sink, a.lines, a.checkpoint)
    else:
        raise SystemExit(f"{job} emits its results as they complete; there is nothing to drain")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a stream job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", help="folder where message files land")
    parser.add_argument("--checkpoint", required=True)
    for option in sorted({o for outputs in JOBS.values() for o in outputs}):
        parser.add_argument(f"--{option.replace('_', '-')}", dest=option)
    parser.add_argument("--once", action="store_true", help="process the available input, then stop")
    parser.add_argument("--every", type=int, default=10, help="seconds between micro-batches")
    parser.add_argument("--drain", action="store_true", help="write what is still open, then stop")
    args = parser.parse_args(argv)
    missing = [o for o in JOBS[args.job] if getattr(args, o) is None]
    reads_source = args.job != "profit-on-time" and (not args.drain or args.job == "profit-delayed")
    if missing or (reads_source and not args.source):
        parser.error(f"{args.job} needs --source and " + ", ".join(f"--{o.replace('_', '-')}" for o in JOBS[args.job]))
    spark = SparkSession.builder.appName(f"eventflow-{args.job}").getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    if args.drain:
        drain(spark, args.job, args)
        return
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.every} seconds"}
    queries = start(spark, args.job, args, trigger)
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
