"""Temporary views for the SQL of one application. ``plans.catalog`` makes lasting ones."""

from datetime import date
from itertools import chain

from carestrata.reports.care import clinical_dashboard
from carestrata.reports.labs import lab_trends
from carestrata.reports.revenue import subscription_health
from carestrata.warehouse.catalog import TableProvider, Warehouse
from carestrata.warehouse.mart import latest_labs
from carestrata.warehouse.models import BUILD_ORDER


def publish_views(
    gold: TableProvider, as_of: date, *, for_all_sessions: bool = False
) -> list[str]:
    """Create or replace the three views over the gold tables, and return their names.

    A view stores no rows. It reads the table versions that were current when it was published, so
    publish again after a refresh. With ``for_all_sessions`` the views go to ``global_temp``.
    """
    patients = gold["dim_patient"]
    labs = gold["fact_lab_results"]
    views = {
        "vw_clinical_dashboard": clinical_dashboard(patients, latest_labs(labs), as_of),
        "vw_lab_trends": lab_trends(labs),
        "vw_subscription_health": subscription_health(patients),
    }
    for name, rows in views.items():
        if for_all_sessions:
            rows.createOrReplaceGlobalTempView(name)
        else:
            rows.createOrReplaceTempView(name)
    return list(views)


def publish_models(warehouse: Warehouse) -> list[str]:
    """Let this session's SQL read every stored model by its name, and return those names.

    Unlike the three views, the models hold raw patient ids and birth dates.
    """
    stored = [name for name in chain(*BUILD_ORDER) if warehouse.table(name).exists()]
    for name in stored:
        warehouse[name].createOrReplaceTempView(name)
    return stored
