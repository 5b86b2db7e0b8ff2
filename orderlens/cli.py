"""Run one entry point and show the start of its result. The exit status is 1 if a check or a question failed."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from orderlens.entry_points import discover_entry_points, parameters
from orderlens.plans.jobs.calibration import load_calibrated_settings
from orderlens.quality.report import ChecksFailed
from orderlens.session import build_session
from orderlens.sources.catalog import read_release_tables
from orderlens.sources.manifests import snapshot
from orderlens.sources.tables import resolve_output_folder, write_table
from orderlens.synthesis.settings import VOLUMES, Settings

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

_SETTING_TYPES = {field.name: field.type for field in fields(Settings)}


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name not in _SETTING_TYPES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_SETTING_TYPES)}")
    setting_type = _SETTING_TYPES[name]
    return name, (
        setting_type(value)
        if setting_type in (int, float)
        else date.fromisoformat(value)
    )


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderlens", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "job", choices=job_names, metavar="JOB", help="one of: %(choices)s"
    )
    parser.add_argument("source", help="folder that holds the input tables")
    parser.add_argument(
        "--output-dir", help="folder to write to, replacing the last run's tables"
    )
    parser.add_argument(
        "--from-catalog",
        action="store_true",
        help="the source is a published schema, not a folder",
    )
    parser.add_argument(
        "--at-version",
        type=int,
        metavar="NUMBER",
        help="read this version or release of the source",
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the reporting date, like 2026-09-28"
    )
    parser.add_argument("--limit", type=int, help="length of a top list or listing")
    parser.add_argument(
        "--questions", nargs="+", metavar="NAME", help="answer only these questions"
    )
    parser.add_argument("--material", help="ask about this material only")
    parser.add_argument(
        "--materials",
        nargs="+",
        metavar="MATERIAL",
        help="work on these materials only",
    )
    parser.add_argument("--banner", help="ask about this customer banner only")
    parser.add_argument(
        "--banners",
        nargs="+",
        metavar="BANNER",
        help="work on these customer banners only",
    )
    parser.add_argument(
        "--horizon", type=int, help="look this many weeks ahead in the risk report"
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first day to report on"
    )
    parser.add_argument(
        "--until", type=date.fromisoformat, help="last day to report on"
    )
    parser.add_argument(
        "--sites",
        nargs="+",
        metavar="SITE",
        help="sites that get stock columns in the order book",
    )
    parser.add_argument(
        "--as-stored",
        dest="plant",
        action="store_false",
        help="check incidents without planting any",
    )
    parser.add_argument("--namespace", help="catalog schema to publish in")
    parser.add_argument(
        "--next-release",
        metavar="FOLDER",
        help="the data set that is to replace the live release",
    )
    parser.add_argument(
        "--blocking",
        nargs="*",
        metavar="CHECK",
        help="the checks that a release must pass",
    )
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="models train on the orders before this date",
    )
    parser.add_argument("--seed", type=int, help="seed of all random draws")
    synthesis = parser.add_argument_group("synthesis")
    synthesis.add_argument("--volume", choices=VOLUMES, help="size of the data set")
    synthesis.add_argument(
        "--rates",
        metavar="FOLDER",
        help="draw with what calibrate_synthesis_rates wrote there",
    )
    synthesis.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        nargs="+",
        metavar="NAME=VALUE",
        help="settings",
    )
    synthesis.add_argument(
        "--no-incidents",
        dest="with_incidents",
        action="store_false",
        help="plant no incidents",
    )
    synthesis.add_argument(
        "--csv", dest="with_csv", action="store_true", help="also write CSV copies"
    )
    return parser


def _build_job_kwargs(job: Callable, options: dict) -> dict:
    """Convert CLI options to job keyword arguments. Synthesis jobs receive ``seed`` and ``as_of`` in ``settings``."""
    kwargs = dict(options)
    if "volume" in kwargs:
        kwargs["volume"] = VOLUMES[kwargs["volume"]]
    if "settings" in parameters(job):
        overrides = {
            name: kwargs.pop(name) for name in ("seed", "as_of") if name in kwargs
        }
        base = (
            load_calibrated_settings(build_session(), kwargs.pop("rates"))
            if "rates" in kwargs
            else Settings()
        )
        kwargs["settings"] = replace(
            base, **overrides | dict(kwargs.get("settings", ()))
        )
    if "strict" in parameters(job):
        kwargs["strict"] = True
    return kwargs


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_entry_points()
    parser = _build_parser(sorted(jobs))
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    version = options.pop("at_version", None)
    job = jobs[job_name]
    from_catalog = options.pop("from_catalog", False)
    # Question and analysis jobs do not write their own output, so the CLI writes their full result.
    result_dir = (
        None if "output_dir" in parameters(job) else options.pop("output_dir", None)
    )
    kwargs = _build_job_kwargs(job, options)
    if unsupported_args := sorted(kwargs.keys() - parameters(job)):
        parser.error(f"{job_name} does not take {', '.join(unsupported_args)}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    spark = build_session()
    source = (
        read_release_tables(spark, source, release=version)
        if from_catalog
        else snapshot(spark, source, version)
    )
    try:
        result = job(spark, source, **kwargs)
    except ChecksFailed as exc:
        logger.error("%s finished with %d failures", job_name, len(exc.failures))
        return 1
    if result_dir:
        result = write_table(
            result, resolve_output_folder(spark, source, result_dir, job_name), job_name
        )
    result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
