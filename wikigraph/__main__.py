"""Run one job from the command line and save its result.

    spark-submit -m wikigraph <module>.<job> --tables DIR --out DIR [--format parquet|json|csv]
    python -m wikigraph ranking.top_ranked_pages --tables /data/wiki --out /data/out/top
    python -m wikigraph exports.dump_files_to_rankings --tables /data/dumps --files /data/out/rankings

``<module>`` is one of the modules of ``wikigraph.plans`` (extraction,
ranking, exports, framing, quality, saved_files, saved_runs, sketches,
snapshot); ``<job>`` a function of it taking ``(spark, tables_dir)``.  Jobs that
write files of their own put them under ``--files``.
"""

from __future__ import annotations

import argparse
import importlib

from wikigraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wikigraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<job>, for example ranking.link_rank")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs, or dump files")
    parser.add_argument("--out", help="folder for the rows that the job returns")
    parser.add_argument("--files", help="folder for the files that the job writes")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the result")
    args = parser.parse_args(argv)
    if not args.out and not args.files:
        parser.error("one of --out and --files is needed")
    module_name, job_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"wikigraph.plans.{module_name}"), job_name)
    spark = build_session(app_name=f"wikigraph-{job_name}")
    result = job(spark, args.tables, **({"output_dir": args.files} if args.files else {}))
    if args.out:
        getattr(result.write.mode(args.mode), args.format)(args.out)


if __name__ == "__main__":
    main()
