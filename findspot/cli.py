"""Run a job from the command line. Arguments and options are derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import os
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from findspot.jobs import (
    classifiers,
    clustering,
    dictionaries,
    documents,
    imports,
    maintenance,
    reports,
    searches,
)
from findspot.plans import run_query
from findspot.session import create_local_session
from findspot.streaming.launch import run_stream

JOBS: tuple[Callable, ...] = (
    imports.import_catalog,
    imports.import_strict_files,
    imports.resume_import,
    imports.upsert_deliveries,
    imports.quarantine_bad_lines,
    imports.copy_catalog,
    imports.compact_catalog,
    maintenance.maintain_store,
    documents.import_documents,
    documents.count_document_fields,
    documents.locate_documents,
    reports.import_and_report,
    reports.year_class_report,
    reports.start_year_counts,
    reports.refresh_year_counts,
    reports.validate_catalog,
    reports.export_catalog,
    searches.search_catalog,
    searches.query_catalog,
    searches.run_saved_searches,
    searches.match_regions,
    searches.count_around,
    searches.find_nearest,
    searches.measure_density,
    searches.find_strewn_fields,
    dictionaries.import_dictionary,
    dictionaries.derive_dictionary,
    dictionaries.extend_dictionary,
    clustering.cluster_locations,
    clustering.cluster_from_centers,
    clustering.choose_k,
    clustering.cluster_mass_and_year,
    clustering.assign_to_centers,
    classifiers.region_classifier,
    classifiers.class_classifier,
    classifiers.train_class_model,
    classifiers.classify_unclassified,
    classifiers.choose_smoothing,
    run_stream,
    run_query,
)

_MAX_DISPLAY_ROWS = 20


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        is_sequence = typing.get_origin(type_hints[name]) is Sequence
        arg_type = (
            typing.get_args(type_hints[name])[0] if is_sequence else type_hints[name]
        )
        numeric_type = next(
            (t for t in typing.get_args(arg_type) or [arg_type] if t in (int, float)),
            None,
        )
        kwargs = {"type": numeric_type or str, "nargs": "+" if is_sequence else None}
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="findspot", description=__doc__)
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; a report's tables get subfolders",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _output_result(
    result: object, output_path: str | None, name: str = "result"
) -> None:
    if isinstance(result, DataFrame):
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif dataclasses.is_dataclass(result):
        for field in dataclasses.fields(result):
            _output_result(
                getattr(result, field.name),
                output_path and f"{output_path}/{field.name}",
                field.name,
            )
    elif isinstance(result, list):
        print(*result, sep="\n")
    else:
        print(f"{name}: {result}")


def _get_spark_session() -> SparkSession:
    """Return the active session or one configured by ``spark-submit``, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job selected on the command line, and print or save its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("findspot").setLevel(logging.INFO)
    _output_result(job(_get_spark_session(), **arguments), output_path)
