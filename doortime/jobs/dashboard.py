"""Dashboard tables, derived solely from the persisted hospital mart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from doortime.jobs.model import MART, StarSchema
from doortime.measures import LEFT_WITHOUT_BEING_SEEN, PSYCH_TIME, TRANSFER_TIME
from doortime.plans import kpis
from doortime.session import map_concurrently
from doortime.sources.csv_files import write_csv
from doortime.sources.files import join

CUBE = "dashboard_cube"

PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    CUBE: kpis.dashboard_cube,
    "national_ed_time": kpis.national_ed_time,
    "facility_ed_time": kpis.facility_ed_time,
    "transfer_delay": partial(
        kpis.national_average, measure=TRANSFER_TIME, name="avg_minutes"
    ),
    "psych_delay": partial(
        kpis.national_average, measure=PSYCH_TIME, name="avg_minutes"
    ),
    "left_unseen": partial(
        kpis.national_average, measure=LEFT_WITHOUT_BEING_SEEN, name="avg_pct"
    ),
    "state_comparison": kpis.state_comparison,
    "volume_mix": kpis.volume_mix,
    "slowest_in_nation": kpis.slowest_in_nation,
    "slowest_in_states": kpis.slowest_in_states,
}


def refresh_dashboard(
    star: StarSchema, export_dir: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite every panel's table, and also export each as CSV if ``export_dir`` is set."""
    mart = star.read(MART)

    def refresh_and_export(name: str) -> DataFrame:
        panel_df = refresh_panel(star, name, mart)
        if export_dir:
            write_csv(panel_df, join(export_dir, name))
        return panel_df

    return map_concurrently(star.spark, PANELS, refresh_and_export)


def refresh_panel(star: StarSchema, name: str, mart: DataFrame) -> DataFrame:
    """Overwrite and return the table for one of the :data:`PANELS`."""
    return star.table(name).replace(PANELS[name](mart))
