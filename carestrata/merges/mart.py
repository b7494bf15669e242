"""Incrementally refresh a stored mart without reprocessing the full lab history."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from carestrata.functions.dates import recent_window_start
from carestrata.operators.frames import find_changed_keys, union_all
from carestrata.operators.joins import prefilter_by_keys, lookup_join
from carestrata.operators.sizing import materialize_if_large
from carestrata.sources.feeds import is_received_by
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.scratch import materialize
from carestrata.warehouse import mart
from carestrata.warehouse.catalog import TableProvider
from carestrata.warehouse.gold import fact_visits
from carestrata.warehouse.silver import silver_clinical_visits, silver_lab_results

_PATIENT_KEY = "patient_id_raw"
_LAB_COLUMNS = mart.ACTIVITY_COLUMNS[:2]
_VISIT_COLUMNS = mart.ACTIVITY_COLUMNS[2:]


def last_complete_day() -> date:
    """Return the latest day that can no longer receive rows. Arrival times are in UTC."""
    return datetime.now(UTC).date() - timedelta(days=1)


class IncrementalMart:
    """A stored mart refreshed incrementally from labs and visits received after its as-of date.

    Each patient's latest results are kept in a state table, so a refresh reads only new labs and
    the visits around the recent window. Patients whose chart, subscription or policy changed are
    recomputed. Crossing a month boundary changes every tenure, so it triggers a full rebuild.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._mart = KeyedTable(
            spark, f"{path}/mart", key=[_PATIENT_KEY], hot_keys=True
        )
        self._newest = KeyedTable(spark, f"{path}/latest_labs", key=[_PATIENT_KEY])

    def exists(self) -> bool:
        """Return whether the mart has been built."""
        return self._mart.exists()

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._mart.read()

    def rebuild(self, tables: TableProvider, as_of: date) -> None:
        """Rebuild the full mart from an ``as_of`` snapshot containing all rows received by then."""
        _require_complete_day(as_of)
        self._newest.replace(mart.latest_labs(tables["silver_lab_results"]))
        patients = materialize_if_large(tables["dim_patient"])
        mart_df = mart.assemble_mart(
            mart.build_patient_roster(patients, tables["dim_state_policy"]),
            mart.lab_summaries(self._newest.read()),
            mart.count_recent_visit_facts(
                tables["silver_clinical_visits"], patients, as_of
            ),
        )
        self._mart.replace(mart_df, as_of=as_of.isoformat())

    def advance(self, tables: TableProvider, as_of: date) -> DataFrame:
        """Refresh the mart up to ``as_of`` and return the changes from :func:`diff_summaries`."""
        _require_complete_day(as_of)
        before = self.read()
        watermark = date.fromisoformat(self._mart.version().labels["as_of"])
        if as_of < watermark:
            raise ValueError(
                f"the mart is as of {watermark} and cannot go back to {as_of}"
            )
        if as_of.replace(day=1) != watermark.replace(day=1):
            self.rebuild(tables, as_of)
            return diff_summaries(before, self.read())

        is_new = ~is_received_by(watermark)
        new_labs = materialize_if_large(
            silver_lab_results(tables["lab_results"].filter(is_new))
        )
        visits = tables["clinical_visits"].filter(
            is_new | (col("date") >= recent_window_start(watermark))
        )
        new_or_expired_visits = silver_clinical_visits(
            visits.filter(is_new | (col("date") < recent_window_start(as_of)))
        )
        roster = materialize_if_large(
            mart.build_patient_roster(tables["dim_patient"], tables["dim_state_policy"])
        )
        changed_roster_keys = materialize(
            find_changed_keys(before.select(roster.columns), roster, _PATIENT_KEY)
        )
        affected_keys = materialize(
            union_all(
                df.select(_PATIENT_KEY)
                for df in (new_labs, new_or_expired_visits, changed_roster_keys)
            ).distinct()
        )

        candidate_labs = new_labs.unionByName(
            self._newest.rows_of(new_labs), allowMissingColumns=True
        )
        self._newest.upsert(mart.latest_labs(candidate_labs))

        previous_df = materialize_if_large(self._mart.rows_of(affected_keys))
        affected_visits = lookup_join(
            silver_clinical_visits(visits), affected_keys, _PATIENT_KEY, "left_semi"
        )
        patients = prefilter_by_keys(tables["dim_patient"], affected_keys, _PATIENT_KEY)
        # Patients with any past visit get counts of 0, not null, even if this run read none of them.
        keys_with_visits = previous_df.filter(col("completed_90d").isNotNull()).select(
            _PATIENT_KEY
        )
        if not changed_roster_keys.isEmpty():
            all_visit_keys = silver_clinical_visits(tables["clinical_visits"]).select(
                _PATIENT_KEY
            )
            keys_with_visits = keys_with_visits.union(
                lookup_join(
                    all_visit_keys, changed_roster_keys, _PATIENT_KEY, "left_semi"
                )
            )
        visit_facts = union_all(
            [fact_visits(affected_visits, patients), keys_with_visits],
            fill_missing=True,
        )
        updated_df = mart.assemble_mart(
            lookup_join(roster, affected_keys, _PATIENT_KEY, "left_semi"),
            mart.lab_summaries(self._newest.rows_of(affected_keys)),
            mart.recent_visits(visit_facts, as_of),
        )
        self._mart.upsert(
            updated_df, also_clear=changed_roster_keys, as_of=as_of.isoformat()
        )
        return diff_summaries(previous_df, self._mart.rows_of(affected_keys))


def diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return patients whose lab or visit columns differ between two marts, with the new values."""

    def select_activity(df: DataFrame, prefix: str) -> DataFrame:
        labs = struct(*_LAB_COLUMNS)
        visits = struct(*_VISIT_COLUMNS)
        columns = [labs.alias(f"{prefix}_labs"), visits.alias(f"{prefix}_visits")]
        return df.select("patient_token", *columns).distinct()

    return (
        select_activity(after, "new")
        .join(select_activity(before, "old"), "patient_token", "left")
        .select(
            "patient_token",
            "new_labs.*",
            "new_visits.*",
            *(
                (~col(f"new_{group}").eqNullSafe(col(f"old_{group}"))).alias(
                    f"{group}_changed"
                )
                for group in ("labs", "visits")
            ),
        )
        .filter(col("labs_changed") | col("visits_changed"))
    )


def _require_complete_day(as_of: date) -> None:
    if as_of > last_complete_day():
        raise ValueError(
            f"{as_of} is not over, and later updates would miss the rest of its rows"
        )
