"""Every table job with an SQL statement of its answer agrees with it, on clean and on odd tables."""

from __future__ import annotations

import pytest

from costlake.plans import files, stateful
from tests.compare import assert_same
from tests.conftest import data_folder, duck_for

STATEFUL = [
    (stateful.load_cost_files, stateful.LOAD_COST_FILES_SQL),
    (stateful.backfill_cost_files, stateful.BACKFILL_COST_FILES_SQL),
    (stateful.refresh_daily_cost, stateful.REFRESH_DAILY_COST_SQL),
    (stateful.refresh_daily_cost_incremental, stateful.REFRESH_DAILY_COST_INCREMENTAL_SQL),
    (stateful.refresh_compartments, stateful.REFRESH_COMPARTMENTS_SQL),
    (stateful.initial_compartment_load, stateful.INITIAL_COMPARTMENT_LOAD_SQL),
    (stateful.scheduled_cycle, stateful.SCHEDULED_CYCLE_SQL),
    (stateful.first_deployment, stateful.FIRST_DEPLOYMENT_SQL),
    (stateful.restated_days, stateful.RESTATED_DAYS_SQL),
    (stateful.load_batches, stateful.LOAD_BATCHES_SQL),
    (stateful.remove_copied_files, stateful.REMOVE_COPIED_FILES_SQL),
    (stateful.quarantine_report, stateful.QUARANTINE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STATEFUL, ids=[j.__name__ for j, _ in STATEFUL])
def test_stateful_job_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_same(job(spark, folder), duck_for(folder), sql)
