"""Command-line entry point: run one whole job or one streaming job.

Batch jobs read their inputs from ``--input`` and replace their outputs
under ``--output``::

    python -m tessera flights  --input /data/tables --output /data/out/flights
    spark-submit --py-files tessera.zip tessera/__main__.py courses --input /data/tables --output /data/out/courses
    python -m tessera churn    --input /data/tables --output /data/out/churn
    python -m tessera churn    --input /data/telco.csv --csv --output /data/out/churn
    python -m tessera health   --input /data/survey.csv --output /data/out/health
    python -m tessera segments --input /data/tables --output /data/out/segments
    python -m tessera segments --jdbc-url jdbc:sqlite:/data/cards.db --output /data/out/segments

Streaming jobs watch a landing folder and keep a sink current::

    python -m tessera stream hourly_orders --source /landing/orders --sink /out/hourly \\
        --checkpoint /chk/hourly [--available-now]
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session

BATCH_JOBS = ("flights", "courses", "segments", "health", "screening", "churn", "retention", "retail", "returns", "genes")
STREAM_JOBS = ("cohort", "origin_counts", "hourly_orders", "vj_counts")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in BATCH_JOBS:
        p = sub.add_parser(name)
        p.add_argument("--input", required=name != "segments",
                       help="folder of input tables, or the CSV export for health/churn")
        p.add_argument("--output", required=True, help="folder whose outputs are replaced")
        if name == "churn":
            p.add_argument("--csv", action="store_true", help="--input is the raw CSV export")
        if name == "flights":
            p.add_argument("--text", action="store_true", help="--input is the raw CSV text files")
        if name == "segments":
            p.add_argument("--jdbc-url", help="read customers and yearmonth from this database")
            p.add_argument("--jdbc-driver", help="JDBC driver class")
            p.add_argument("--read-partitions", type=int, default=8)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, help="folder that input Parquet files land in")
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files-per-trigger", type=int)
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tessera-{args.job}", cluster=True)
    if args.job == "stream":
        from tessera.streaming import jobs
        start = {"cohort": jobs.start_cohort_stream, "origin_counts": jobs.start_origin_counts_stream,
                 "hourly_orders": jobs.start_hourly_orders_stream, "vj_counts": jobs.start_vj_counts_stream}
        source = jobs.StreamSource(args.source, max_files_per_trigger=args.max_files_per_trigger)
        start[args.name](spark, source, args.sink, args.checkpoint, available_now=args.available_now).awaitTermination()
        return 0
    from tessera.plans import churn, churn_checks, courses, flights, genes, health, retail, returns, screening, segments
    if args.job == "segments":
        props = {"driver": args.jdbc_driver} if args.jdbc_driver else None
        result = segments.run_segments_job(spark, args.output, args.input, args.jdbc_url, props, args.read_partitions)
    elif args.job == "churn":
        result = churn.run_churn_job(spark, args.input, args.output, csv_input=args.csv)
    elif args.job == "flights":
        result = flights.run_flights_job(spark, args.input, args.output, text=args.text)
    else:
        run = {"courses": courses.run_courses_job, "health": health.run_health_job,
               "screening": screening.run_screening_job, "retention": churn_checks.run_retention_job,
               "retail": retail.run_retail_job, "returns": returns.run_returns_job, "genes": genes.run_genes_job}[args.job]
        result = run(spark, args.input, args.output)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
