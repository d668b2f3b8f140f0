"""Command-line interface to export a table with the given options or run one of the site's jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from rowpress import Dataset, InvalidOption, UnmappableText, export
from rowpress.jobs import (
    associations,
    audits,
    changes,
    charsets,
    deliveries,
    dialects,
    documents,
    fields,
    json_feeds,
    reports,
)
from rowpress.session import build_session


def get_batch_jobs() -> dict[str, Callable]:
    """Return the public job functions that take a ``data_dir`` parameter, keyed by name."""
    modules = (
        documents,
        fields,
        dialects,
        charsets,
        json_feeds,
        associations,
        reports,
        deliveries,
        changes,
        audits,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. A rejected export prints a one-line error and exits with code 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (InvalidOption, UnmappableText, FileExistsError) as error:
        parser.exit(1, f"rowpress: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowpress", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(required=True)

    export_cmd = subparsers.add_parser(
        "export", help="export a table as one CSV document"
    )
    export_cmd.add_argument("source", help="path of the table")
    export_cmd.add_argument(
        "target",
        help="folder for the part files, or the file's path with --single-file",
    )
    export_cmd.add_argument(
        "--format", default="parquet", help="Spark's name for the source's format"
    )
    export_cmd.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    export_cmd.add_argument(
        "--options",
        type=json.loads,
        default={},
        help='option set as JSON, such as {"bom": true}',
    )
    export_cmd.add_argument("--single-file", action="store_true")
    export_cmd.set_defaults(command=_export)

    run_cmd = subparsers.add_parser(
        "run", help="run one of the site's jobs and show the start of its result"
    )
    run_cmd.add_argument("job", choices=get_batch_jobs(), metavar="job")
    run_cmd.add_argument("data_dir", help="folder of the site's Parquet tables")
    run_cmd.add_argument("--target", help="folder for the files that the job delivers")
    run_cmd.add_argument(
        "--save-result",
        metavar="PATH",
        help="store the whole result as a new Parquet table instead",
    )
    run_cmd.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the site's jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _export(options: argparse.Namespace) -> None:
    df = build_session(options.master).read.format(options.format).load(options.source)
    source = Dataset(df, order_by=options.order_by)
    result = export(
        source, options.options, options.target, single_file=options.single_file
    )
    print(
        f"wrote {result.n_records} records in {result.n_bytes} bytes to {options.target}"
    )


def _run(options: argparse.Namespace) -> None:
    job = get_batch_jobs()[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        raise InvalidOption(
            "--target", f"{options.job} delivers no files; use --save-result"
        )
    result = job(
        build_session(options.master), options.data_dir, *filter(None, [options.target])
    )
    if options.save_result:
        result.write.parquet(options.save_result)
    else:
        result.show(truncate=100)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_batch_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


if __name__ == "__main__":
    main()
