"""Command-line entry for scheduled runs.

    python -m ledgerline daily    --root R --sources S --ds 2024-04-11
    python -m ledgerline backfill --root R --sources S --start 2024-03-01 --end 2024-04-10
    python -m ledgerline bootstrap --root R --sources S --start 2024-03-01 --ds 2024-04-10
    python -m ledgerline replay   --root R --sources S            # the folder's load_runs
    python -m ledgerline catch-up --root R --sources S
    python -m ledgerline stream   --root R --sources S --landing L --checkpoint C

``--sources`` is the folder holding token_transfers.parquet and tokens.parquet
(and load_runs.parquet for replay and catch-up); ``--root`` is the loader's
folder on shared storage. Each run prints its outcome as one JSON line and the
process exits non-zero when a run failed. The session comes from the usual
Spark configuration (spark-defaults, PYSPARK_SUBMIT_ARGS), so the same command
runs locally or against a cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import common, runs
from ledgerline.plans.extract import DEFAULT_START
from ledgerline.plans.loads import bootstrap, run_backfill, run_daily
from ledgerline.session import configure
from ledgerline.sources.tables import read_transfers, table_path
from ledgerline.sources.target import LoaderConfig
from ledgerline.streaming.incremental import run_incremental


def parse(argv):
    p = argparse.ArgumentParser(prog="ledgerline")
    p.add_argument("command", choices=["daily", "backfill", "bootstrap", "replay", "catch-up", "stream"])
    p.add_argument("--root", required=True)
    p.add_argument("--sources", required=True)
    p.add_argument("--ds")
    p.add_argument("--start", default=DEFAULT_START)
    p.add_argument("--end")
    p.add_argument("--limit", type=int)
    p.add_argument("--width", type=int, default=50)
    p.add_argument("--day-column", help="day partition column of the transfer source, if any")
    p.add_argument("--landing")
    p.add_argument("--checkpoint")
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = configure(SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate())
    config = LoaderConfig(root=args.root.rstrip("/"), width=args.width)
    source = table_path(args.sources, "token_transfers")
    transfers = read_transfers(spark, source, partition_column=args.day_column)
    tokens = common.tokens(spark, args.sources)
    if args.command == "stream":
        run_incremental(spark, config, args.landing, tokens, args.checkpoint)
        print(json.dumps({"command": "stream", "status": "succeeded"}))
        return 0
    if args.command == "daily":
        results = [run_daily(spark, config, transfers, tokens, args.ds, args.limit)]
    elif args.command == "backfill":
        results = [run_backfill(spark, config, transfers, tokens, args.start, args.end, args.limit)]
    elif args.command == "bootstrap":
        results = bootstrap(spark, config, transfers, tokens, args.start, args.ds, args.limit)
    else:
        requests = common.load_runs(spark, args.sources)
        results = runs.replay(spark, config, requests, transfers, tokens)
        if args.command == "catch-up":
            results += runs.catch_up(spark, config, requests, transfers, tokens)
    for r in results:
        print(json.dumps({"run_id": r.run_id, "kind": r.kind, "label": r.label,
                          "status": r.status, "batch_rows": r.batch_rows, "error": r.error}))
    return 0 if all(r.ok for r in results) else 1


if __name__ == "__main__":
    sys.exit(main())
