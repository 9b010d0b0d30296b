"""Run a job by name: ``python -m tableprep JOB --data DIR [--out DIR] [--set NAME=VALUE]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tableprep.jobs import JOBS
from tableprep.session import build_session
from tableprep.sources.workspace import Workspace


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tableprep",
        description="Run a job, and store its main result as the table 'result'.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet sources"
    )
    parser.add_argument(
        "--out", help="output folder; give the same one again to resume"
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print this many rows"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=3, refresh=true or source=csv:/data/shoppers",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tableprep").setLevel(logging.INFO)

    spark = build_session(f"tableprep {options.job}")
    job = JOBS[options.job]
    workspace = Workspace(spark, options.out)
    out_kwargs = (
        {"out_dir": workspace.root}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = workspace.save(
        "result", job(spark, options.data, **out_kwargs, **dict(options.set))
    )
    if options.show:
        result.show(options.show)
    print(*workspace.table("result").folders())


if __name__ == "__main__":
    main()
