"""Lake-wide repair jobs to run after a migration, hard deletes at the source or a bad load.

Each job is idempotent and can be rerun after completing or being interrupted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillwater.ingest.first_load import (
    advance_cursors_after_initial_load,
    land_initial_loads,
)
from tillwater.ingest.withdrawal import QuarantineStats, quarantine_rows
from tillwater.model.shop import ORDERS, TABLES
from tillwater.model.spec import Table
from tillwater.operators.frames import union_all
from tillwater.plans.daily import build_downstream_steps, run_steps
from tillwater.plans.gold import rebuild_gold
from tillwater.plans.silver import (
    DELETED_ORDERS,
    ORDER_CASCADE_TABLES,
    rebuild_silver,
    exclude_deleted_orders,
)
from tillwater.scratch import materialized
from tillwater.sources.bronze import Batch
from tillwater.sources.changes import ChangeSource
from tillwater.sources.lake import Lake


def bootstrap(lake: Lake, source: ChangeSource, run_time: datetime) -> dict[str, Batch]:
    """Fully load tables with no history, build all Silver tables and return the landed batches."""
    tables = list(TABLES.values())
    batches = land_initial_loads(lake, source, tables, run_time)
    advance_cursors_after_initial_load(lake, tables, run_time)
    rebuild_silver(lake, tables)
    return batches


def remove_deleted_orders(lake: Lake, source_keys: DataFrame) -> None:
    """Remove orders missing from ``source_keys``, and their items, from Silver and Gold.

    ``source_keys`` must be complete and newer than Silver. Bronze retains the rows, so the deleted
    ids are stored in Silver as tombstones, which every later rebuild and merge applies.
    """
    key = ORDERS.key
    with lake.silver.draft() as draft:
        silver_keys = union_all(
            draft.read(name).select(key) for name in ORDER_CASCADE_TABLES
        ).dropna()
        missing_keys = silver_keys.distinct().join(
            source_keys.select(key).distinct(), key, "left_anti"
        )
        with materialized(missing_keys) as tombstones:
            if not tombstones.isEmpty():
                draft.put_part(
                    DELETED_ORDERS,
                    f"{len(draft.parts(DELETED_ORDERS)):06d}",
                    tombstones,
                )
                for name in ORDER_CASCADE_TABLES:
                    draft.replace(
                        name, exclude_deleted_orders(draft.read(name), name, draft)
                    )
    rebuild_gold(lake)


def roll_back_load(
    lake: Lake,
    tables: Sequence[Table],
    start: datetime,
    end: datetime,
    run_time: datetime,
) -> dict[Table, QuarantineStats]:
    """Quarantine rows that landed in ``tables`` in ``[start, end)`` and rebuild downstream tables.

    Returns per-table statistics for the rows quarantined by this run.
    """
    stats = quarantine_rows(lake, tables, start, end, run_time)
    run_steps(build_downstream_steps(lake, changed=tables)).raise_on_failure()
    return stats
