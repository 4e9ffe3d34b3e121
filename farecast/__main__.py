"""Command line: the whole pricing job, or one of its stages on what is stored.

    python -m farecast run     --out OUT INPUTS [--resume] [--stop-after prepare|model] [MODEL]
    python -m farecast prepare --out OUT INPUTS [--quarantine]
    python -m farecast model   --out OUT [--table PATH] [MODEL]
    python -m farecast report  --out OUT [--shuttles PATH]

INPUTS is --tables DIR, or --companies, --shuttles and --reviews with their formats. MODEL is
--features, --test-size and --seed. Prints a summary as JSON.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from farecast import config
from farecast.plans.run import RawInputs, model_stage, prepare_stage, report_stage, run_all
from farecast.session import build_session


def _parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--tables", help="folder holding companies.parquet, shuttles.parquet, reviews.parquet")
    inputs.add_argument("--companies")
    inputs.add_argument("--shuttles")
    inputs.add_argument("--reviews")
    inputs.add_argument("--companies-format", default="parquet", choices=["parquet", "csv"])
    inputs.add_argument("--shuttles-format", default="parquet", choices=["parquet", "workbooks"])
    inputs.add_argument("--reviews-format", default="parquet", choices=["parquet", "csv"])
    modelling = argparse.ArgumentParser(add_help=False)
    modelling.add_argument("--features", nargs="+", default=list(config.FEATURES), help="columns that the price model uses")
    modelling.add_argument("--test-size", type=float, default=config.TEST_SIZE, help="share of rows held out")
    modelling.add_argument("--seed", type=int, default=config.SEED)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--out", required=True, help="folder for cleaned tables, models and reports")
    common.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")

    parser = argparse.ArgumentParser(prog="farecast")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", parents=[common, inputs, modelling], help="prepare, model and report")
    run.add_argument("--resume", action="store_true", help="reuse completely stored stage outputs")
    run.add_argument("--stop-after", choices=["prepare", "model"])
    prepare = sub.add_parser("prepare", parents=[common, inputs], help="store cleaned tables and the model input")
    prepare.add_argument("--quarantine", action="store_true", help="set rows with unreadable prices or ratings aside")
    model = sub.add_parser("model", parents=[common, modelling], help="fit and score the price model on a stored table")
    model.add_argument("--table", help="stored table with the features and a price; default: the prepared model input")
    report = sub.add_parser("report", parents=[common], help="save the shuttle reports")
    report.add_argument("--shuttles", help="stored cleaned shuttles; default: the prepared ones")
    return parser


def _inputs(args: argparse.Namespace) -> RawInputs | None:
    if args.tables:
        return RawInputs.from_folder(args.tables)
    if args.companies and args.shuttles and args.reviews:
        return RawInputs(args.companies, args.shuttles, args.reviews, args.companies_format, args.shuttles_format, args.reviews_format)
    return None


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    raw = _inputs(args) if args.command in ("run", "prepare") else None
    if args.command in ("run", "prepare") and raw is None:
        print("give --tables or all of --companies, --shuttles and --reviews", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    try:
        if args.command == "run":
            summary = run_all(spark, raw, args.out, resume=args.resume, stop_after=args.stop_after, features=args.features, test_size=args.test_size, seed=args.seed)
        elif args.command == "prepare":
            summary = prepare_stage(spark, raw, args.out, args.quarantine)
        elif args.command == "model":
            summary = model_stage(spark, args.out, args.table, args.features, args.test_size, args.seed)
        else:
            summary = report_stage(spark, args.out, args.shuttles)
    except FileNotFoundError as missing:
        print(missing, file=sys.stderr)
        return 1
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
