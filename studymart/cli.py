"""Load, stream into and report on a learning-platform warehouse."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from studymart.jobs import JOBS
from studymart.plans import etl
from studymart.plans.erasure import erase_students, erasure_summary
from studymart.plans.facts import build_quiz_lookup
from studymart.plans.options import LoadOptions
from studymart.plans.receipts import UnbalancedLoad
from studymart.plans.repair import insert_late_extract
from studymart.quality.warehouse_checks import quarantine_summary
from studymart.reports import dashboard, drilldown, inspection, restatement
from studymart.reports.export import export_mart
from studymart.session import build_session
from studymart.sources.platform import PRIOR_LOAD_DATE, SOURCE_TABLES, Sources
from studymart.sources.scratch import ScratchScope
from studymart.sources.spec import Tables
from studymart.sources.store import Snapshot, TableStore
from studymart.streaming import activation, attempts, sessions, warehouse
from studymart.streaming.feeds import run_available_now, read_landing_stream

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    **{report.name: report.build for report in dashboard.DASHBOARD},
    "fact_preview": inspection.fact_preview,
    "top_student_courses": inspection.top_student_courses,
    "course_history": lambda tables: inspection.course_history(tables["dim_course"]),
    "calendar_rollup": drilldown.calendar_rollup,
    "cohort_attempt_cube": drilldown.cohort_attempt_cube,
    "instructor_rank_by_quarter": drilldown.instructor_rank_by_quarter,
    "top_courses_per_category": drilldown.top_courses_per_category,
    "daily_activity_trend": drilldown.daily_activity_trend,
    "category_restatement": restatement.category_restatement,
    "quarantine_summary": quarantine_summary,
}


class Invocation:
    """The parsed arguments of one command, and the things they name."""

    def __init__(self, arguments: argparse.Namespace, spark: SparkSession):
        self.arguments = arguments
        self.spark = spark

    def path(self, option: str) -> str:
        if (path := getattr(self.arguments, option)) is None:
            raise ValueError(f"this command needs --{option}")
        return path

    def sources(self) -> Sources:
        return Sources(self.spark, self.path("sources"))

    def store(self, option: str) -> TableStore:
        return TableStore(self.spark, self.path(option))

    def warehouse(self) -> Snapshot:
        tables = self.store("warehouse").read()
        if not tables.version:
            raise ValueError(f"nothing has been published at {self.path('warehouse')}")
        return tables

    def routes(self, dimensions: Tables) -> DataFrame:
        return build_quiz_lookup(self.sources(), dimensions)

    def arriving(self, table: str = "quiz_attempt") -> DataFrame:
        folder = f"{self.path('landing')}/{table}"
        return read_landing_stream(
            self.spark, SOURCE_TABLES[table], folder, self.arguments.files_per_batch
        )

    def emit(self, result: DataFrame) -> None:
        if self.arguments.output:
            result.write.parquet(self.arguments.output)
        else:
            result.show(self.arguments.rows, truncate=False)


def _live_pass_rate(run: Invocation) -> DataStreamWriter:
    dimensions = run.warehouse()
    return warehouse.live_pass_rate(
        run.arriving(), run.routes(dimensions), dimensions, run.store("into")
    )


STREAMS: dict[str, Callable[[Invocation], DataStreamWriter]] = {
    "facts": lambda run: warehouse.load_facts(
        run.arriving(), run.routes(run.warehouse()), run.store("warehouse")
    ),
    "course_history": lambda run: warehouse.load_course_history(
        run.arriving("course_snapshot"),
        run.sources()["category"],
        run.store("warehouse"),
    ),
    "pass_rate": _live_pass_rate,
    "deduplicate": lambda run: attempts.deduplicate(run.arriving(), run.store("into")),
    "hourly_activity": lambda run: attempts.hourly_activity(
        run.arriving(), run.store("into")
    ),
    "low_pass_alerts": lambda run: attempts.low_pass_alerts(
        run.arriving(), run.store("into")
    ),
    "gradebook": lambda run: attempts.gradebook(run.arriving(), run.store("into")),
    "study_sessions": lambda run: sessions.study_sessions(
        run.arriving(), run.store("into")
    ),
    "activation": lambda run: activation.enrollment_activation(
        run.arriving("enrollment"), run.arriving(), run.sources(), run.store("into")
    ),
}


def backfill(run: Invocation) -> None:
    """Start a warehouse from the archived extracts."""
    etl.backfill(run.sources(), run.store("warehouse"), run.arguments.date)


def load(run: Invocation) -> None:
    """Bring a warehouse up to date, creating it if need be."""
    given = run.arguments
    options = LoadOptions(
        **{option.name: getattr(given, option.name) for option in fields(LoadOptions)}
    )
    etl.run_etl(
        run.sources(), run.store("warehouse"), given.date, options
    ).summary().orderBy("table_name").show()


def report(run: Invocation) -> None:
    """Run one report on a stored warehouse."""
    run.emit(REPORTS[run.arguments.name](run.warehouse()))


def sql(run: Invocation) -> None:
    """Run Spark SQL on the tables of a stored warehouse, and on the sources if they are given."""
    tables = {**run.warehouse(), **(run.sources() if run.arguments.sources else {})}
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    run.emit(run.spark.sql(run.arguments.statement))


def publish(run: Invocation) -> None:
    """Publish the dashboard's tables from a stored warehouse."""
    dashboard.publish_dashboard(run.warehouse(), run.store("into")).orderBy(
        "report_name"
    ).show(truncate=False)


def export(run: Invocation) -> None:
    """Export a stored warehouse as one flat table in monthly CSV files."""
    export_mart(run.warehouse(), run.path("into"))


def repair(run: Invocation) -> None:
    """Fit an archived course extract that the loads missed into the stored history."""
    sources, given = run.sources(), run.arguments
    late_rows = sources["course_snapshot"].filter(
        f"to_date(extracted_at) = DATE '{given.extracted_on}'"
    )
    insert_late_extract(run.warehouse().store, sources, late_rows, given.date)


def erase(run: Invocation) -> None:
    """Move a warehouse to a new location without the students who have left the source."""
    before = run.warehouse()
    erasure_summary(
        before, erase_students(before, run.sources()["student"], run.store("into"))
    ).show()
    print(f"To complete the erasure, delete {run.path('warehouse')}.")


def stream(run: Invocation) -> None:
    """Keep a stored table current from files that arrive in <landing>/<source table>."""
    writer = STREAMS[run.arguments.name](run)
    if run.arguments.every:
        writer.trigger(
            processingTime=f"{run.arguments.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)


def job(run: Invocation) -> None:
    """Run a self-contained job on a folder of sources."""
    run.emit(JOBS[run.arguments.name](run.spark, run.path("sources")))


_PATH_OPTIONS = {
    "sources": "folder of the source tables",
    "warehouse": "location of the warehouse",
    "landing": "folder in which new files arrive",
    "into": "location of the tables or files to write",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studymart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the self-contained jobs.")

    def add(
        action: Callable[[Invocation], None], *needs: str, may_use: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for folder in (*needs, *may_use):
            command.add_argument(
                f"--{folder}", required=folder in needs, help=_PATH_OPTIONS[folder]
            )
        return command

    filling = add(backfill, "sources", "warehouse")
    filling.add_argument(
        "--date",
        type=date.fromisoformat,
        default=PRIOR_LOAD_DATE,
        help="day of the previous load",
    )
    loading = add(load, "sources", "warehouse")
    loading.add_argument(
        "--date",
        type=date.fromisoformat,
        help="day on which course changes start (default: today)",
    )
    loading.add_argument(
        "--strict", action="store_true", help="publish nothing if any row is faulty"
    )
    loading.add_argument(
        "--incremental",
        action="store_true",
        help="keep the stored facts and add what is missing",
    )
    loading.add_argument(
        "--null-safe",
        action="store_true",
        help="version a category that moves to or from null",
    )
    loading.add_argument(
        "--sorted-keys",
        action="store_true",
        help="generate reproducible keys, at the cost of a sort",
    )
    add(publish, "warehouse", "into")
    add(export, "warehouse", "into")
    add(erase, "sources", "warehouse", "into")
    repairing = add(repair, "sources", "warehouse")
    repairing.add_argument(
        "--extracted-on",
        type=date.fromisoformat,
        required=True,
        help="day of the missed extract",
    )
    repairing.add_argument(
        "--date", type=date.fromisoformat, required=True, help="day of the latest load"
    )
    streaming = add(stream, "landing", may_use=("sources", "warehouse", "into"))
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running (default: catch up and stop)",
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    querying = add(sql, "warehouse", may_use=("sources",))
    querying.add_argument("statement")
    reporting = add(report, "warehouse")
    running = add(job, "sources")
    reporting.add_argument("name", choices=REPORTS)
    running.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs that 'list' shows"
    )
    for command in (querying, reporting, running):
        command.add_argument(
            "--output",
            help="new folder to write the result to as Parquet (default: print it)",
        )
        command.add_argument("--rows", type=int, default=50, help="rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, function in JOBS.items():
            print(f"{name:35}{function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("studymart").setLevel(logging.INFO)
    spark = build_session()
    try:
        with ScratchScope():
            arguments.action(Invocation(arguments, spark))
    except (
        etl.LoadRefused,
        etl.AuditFailed,
        UnbalancedLoad,
        dashboard.ReconciliationFailed,
        ValueError,
    ) as refusal:
        print(f"studymart: {refusal}", file=sys.stderr)
        return 1
    return 0
