"""Build and save the five study tables, consistent with each other and with their code lists."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from claimtrail.functions import Codes
from claimtrail.operators import cohort, progression
from claimtrail.operators.keyset import KeySet
from claimtrail.plans.terms import BASE_TABLE, Study
from claimtrail.session import run_concurrently
from claimtrail.sources.tables import StoredTable
from claimtrail.sources.workspace import Workspace, materialize

log = logging.getLogger(__name__)

_BROAD_LINE_TABLES = (BASE_TABLE, "first_diagnosis_table")
_DERIVED_TABLES = (
    "first_diagnosis_table",
    "flagged_medical_table",
    "flagged_pharmacy_table",
    "progression_table",
)


@dataclass(frozen=True)
class SavedStudy:
    """Saved study tables whose code lists are recorded as metadata and validated on reuse."""

    study: Study
    workspace: Workspace
    storage_format: str | None = None

    @classmethod
    def of(
        cls, study: Study, workspace: Workspace | None, **options: str
    ) -> "SavedStudy":
        return cls(study, workspace or Workspace.scratch(study.folder.spark), **options)

    def code_lists(self, name: str) -> dict[str, list]:
        """Return summaries of the code lists that the given table depends on."""
        codes = self.study.codes
        if name in _BROAD_LINE_TABLES:
            return {"broad": _summarize_codes(codes.broad)}
        metastatic_codes = self.study.metastatic_codes
        return {
            "primary": _summarize_codes(codes.primary),
            "metastatic": _summarize_codes(metastatic_codes),
        }

    def save(self, name: str, rows: DataFrame, overwrite: bool = False) -> StoredTable:
        table = self.workspace.table(name)
        return table.save(rows, overwrite, self.storage_format, self.code_lists(name))

    def reuse(self, name: str, build_fn: Callable[[], DataFrame]) -> StoredTable:
        """Return the existing table after validating its code lists, or build it if missing."""
        table = self.workspace.table(name)
        if not table.exists():
            return self.save(name, build_fn())
        if table.notes() not in ({}, self.code_lists(name)):
            raise ValueError(
                f"{table.name} was built with other code lists: {table.notes()}"
            )
        return table

    def build_all(
        self, overwrite: bool = False, flagged_fills: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return all five tables by name, first building any that are missing, incomplete or stale.

        A table is stale if it is older than the base table. The raw claims are not read if nothing
        needs building. The base table is aggregated by patient once for all four derived tables.
        If its only changes are deletes, the pharmacy table can be rebuilt from ``flagged_fills``,
        its previous contents, provided the pharmacy claims are unchanged.
        """
        study, codes = self.study, self.study.codes
        if not set(codes.primary) <= set(codes.broad):
            raise ValueError("The broad code list must include the primary one")
        base_table = self.workspace.table(BASE_TABLE)

        def is_usable(table: StoredTable) -> bool:
            if not table.exists() or table.is_older_than(base_table):
                return False
            return bool(table.notes()) or not table.read().isEmpty()

        @cache
        def needs_build(name: str) -> bool:
            return overwrite or not is_usable(self.workspace.table(name))

        def read_or_build(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
            table = self.workspace.table(name)
            if needs_build(name):
                return self.save(name, build_fn(), overwrite or table.exists()).read()
            log.info("Keeping %s from an earlier run", table.name)
            return self.reuse(name, build_fn).read()

        base = read_or_build(BASE_TABLE, study.broad_lines)
        cohort_lines = cohort.filter_by_codes(base, codes.primary)
        metastatic_codes = study.metastatic_codes
        milestones = progression.broad_milestones(
            cohort.flag_metastatic(base, metastatic_codes), codes.primary
        )
        if any(map(needs_build, _DERIVED_TABLES)):
            milestones = materialize(milestones)
        patients = milestones.filter("in_cohort")
        is_flagged = flagged_fills is not None
        builders = {
            "first_diagnosis_table": lambda: cohort.index_lines(
                base, first_days=_date_key_set(milestones, "first_broad_date")
            ),
            "flagged_medical_table": lambda: cohort.flag_medical(
                cohort_lines, metastatic_codes, _date_key_set(milestones, "index_date")
            ),
            "flagged_pharmacy_table": lambda: cohort.flag_pharmacy(
                flagged_fills if is_flagged else study.pharmacy,
                patients,
                metastatic_codes,
                is_flagged,
            ),
            "progression_table": lambda: progression.intervals(patients),
        }
        tasks = [partial(read_or_build, *item) for item in builders.items()]
        return {
            BASE_TABLE: base,
            **dict(zip(builders, run_concurrently(base.sparkSession, *tasks))),
        }


def _date_key_set(milestones: DataFrame, date_column: str) -> KeySet:
    """Build (patient ID, service date) join keys from a column of materialized ``milestones``."""
    service_date = col(date_column).alias("service_from_date")
    return KeySet(
        cohort.drop_nulls(milestones, date_column).select("patient_id", service_date),
        stored=True,
    )


def _summarize_codes(codes: Codes) -> list:
    """Return the sorted distinct codes for table metadata.

    Large code lists, passed as a DataFrame, are reduced to a count and checksum instead.
    """
    if isinstance(codes, DataFrame):
        return list(codes.distinct().agg(count("*"), bit_xor(xxhash64("code"))).first())
    return sorted(set(codes))
