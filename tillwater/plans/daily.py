"""Daily pipeline: extract, rebuild Silver, enforce the data quality gate and publish Gold."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from tillwater.errors import TableProcessingError, strip_jvm_stack_trace
from tillwater.ingest.extract import Extractor
from tillwater.model.shop import EXTRACTED_TABLES, SILVER_TABLES
from tillwater.model.spec import Table
from tillwater.plans.gold import rebuild_gold
from tillwater.plans.silver import rebuild_silver
from tillwater.quality.gate import enforce_constraints, enforce_gate
from tillwater.sources.lake import Lake

log = logging.getLogger(__name__)

Step = Callable[[], object]

ATTEMPTS = 2
NO_DELAY = timedelta(0)


@dataclass(frozen=True)
class RunReport:
    """Attempt counts per step (0 if never reached), plus the failed step and its error, if any."""

    attempts: dict[str, int]
    failed_step: str | None = None
    error: Exception | None = None

    def raise_on_failure(self) -> None:
        if self.error is not None:
            raise self.error


def run_daily(
    extractor: Extractor,
    run_time: datetime,
    extracted: Sequence[Table] = EXTRACTED_TABLES,
    silver_tables: Sequence[Table] = SILVER_TABLES,
    checks: Sequence[str] = (),
    retry_delay: timedelta = NO_DELAY,
) -> RunReport:
    """Run all four steps on the extractor's lake. A failed run leaves Gold unchanged.

    ``checks`` names constraint checks to enforce in addition to the quality gate's two rules.
    """

    def extract(tables: Sequence[Table]) -> None:
        extractor.run_or_raise([table.name for table in tables], run_time)

    downstream = build_downstream_steps(
        extractor.lake, silver_tables, checks, extracted
    )
    return run_steps(
        {"extract": _make_resumable_step(extract, extracted), **downstream}, retry_delay
    )


def build_downstream_steps(
    lake: Lake,
    silver_tables: Sequence[Table] = SILVER_TABLES,
    checks: Sequence[str] = (),
    changed: Sequence[Table] = (),
) -> dict[str, Step]:
    """Return the steps to run after a Bronze update, in execution order.

    Any ``changed`` tables that already exist in Silver are also rebuilt so they do not go stale.
    """
    extra_names = set(lake.silver.snapshot().tables()) - {
        table.name for table in silver_tables
    }
    to_rebuild = [
        *silver_tables,
        *(table for table in changed if table.name in extra_names),
    ]

    def run_quality_gate() -> None:
        enforce_gate(lake.silver)
        enforce_constraints(lake.silver, silver_tables, checks)

    return {
        "silver": _make_resumable_step(
            lambda tables: rebuild_silver(lake, tables), to_rebuild
        ),
        "gate": run_quality_gate,
        "gold": lambda: rebuild_gold(lake),
    }


def run_steps(
    steps: Mapping[str, Step], retry_delay: timedelta = NO_DELAY
) -> RunReport:
    """Run the steps in order. A step that fails is retried once; a second failure ends the run."""
    attempts = dict.fromkeys(steps, 0)
    for name, step in steps.items():
        for attempt in range(1, ATTEMPTS + 1):
            attempts[name] = attempt
            try:
                step()
                break
            except Exception as error:
                log.error(
                    "step %s failed at attempt %d: %s",
                    name,
                    attempt,
                    strip_jvm_stack_trace(error),
                )
                if attempt == ATTEMPTS:
                    return RunReport(attempts, name, error)
                time.sleep(retry_delay.total_seconds())
    return RunReport(attempts)


def _make_resumable_step(
    job: Callable[[Sequence[Table]], object], tables: Sequence[Table]
) -> Step:
    """Wrap a multi-table job in a step that reprocesses only the failed tables on retry."""

    def step() -> None:
        nonlocal tables
        try:
            job(tables)
        except TableProcessingError as exc:
            tables = [table for table in tables if table.name in exc.errors]
            raise

    return step
