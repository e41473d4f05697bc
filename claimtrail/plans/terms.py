"""Shared study definitions, as DataFrames for the jobs and as CTEs for their SQL equivalents."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.functions import Codes, is_plausible
from claimtrail.operators import cohort, progression, therapy
from claimtrail.sources.claims import Claims, ClaimsFolder
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS, SERVICE_DATE_COLUMNS

BASE_TABLE = "cohort_table"


class Study:
    """Batch or streaming DataFrames derived from a claims folder and a set of code lists.

    If ``plausible`` is set, lines with a null or implausible service date are filtered out.
    ``named`` maps input tables to catalog tables that are read in place of the folder's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Claims,
        codes: StudyCodes = THYROID,
        streaming: bool = False,
        plausible: bool = False,
        named: Mapping[str, str | None] | None = None,
    ):
        self.folder = ClaimsFolder.of(spark, data_dir, **(named or {}))
        self.codes = codes
        self._open = self.folder.stream if streaming else self.folder.read
        self._saved = None if streaming else self.folder.saved
        self._plausible = plausible

    def _screened(self, df: DataFrame, table: str) -> DataFrame:
        return (
            df.filter(is_plausible(SERVICE_DATE_COLUMNS[table]))
            if self._plausible
            else df
        )

    @cached_property
    def medical(self) -> DataFrame:
        return self._screened(self._open("mx_claims"), "mx_claims")

    @cached_property
    def pharmacy(self) -> DataFrame:
        return self._screened(self._open("rx_claims"), "rx_claims")

    @cached_property
    def metastatic_codes(self) -> Codes:
        configured_codes = self.codes.metastatic
        return (
            self.folder.code_list("METASTATIC")
            if configured_codes is None
            else configured_codes
        )

    @cached_property
    def therapies(self) -> Codes:
        configured_codes = self.codes.therapies
        return (
            self.folder.code_list("THERAPIES")
            if configured_codes is None
            else configured_codes
        )

    def lines_with(self, diagnosis_codes: Sequence[str]) -> DataFrame:
        """Return medical lines whose primary diagnosis is in ``diagnosis_codes``.

        A saved study reads from its base table. Raises ``ValueError`` if that table was built
        without one of the codes, since the result would be incomplete.
        """
        if not self._saved:
            return cohort.filter_by_codes(self.medical, diagnosis_codes)
        base_table = self._saved.table(BASE_TABLE)
        if missing_codes := set(diagnosis_codes) - set(
            base_table.notes().get("broad", ())
        ):
            raise ValueError(
                f"{base_table.name} was built without the codes {sorted(missing_codes)}"
            )
        return cohort.filter_by_codes(
            self._screened(base_table.scan(), "mx_claims"), diagnosis_codes
        )

    def broad_lines(self) -> DataFrame:
        """Return medical lines whose primary diagnosis is on the final or early cohort list."""
        return self.lines_with(self.codes.broad)

    def index_lines(self) -> DataFrame:
        """Return each patient's earliest broad cohort lines by service date."""
        return cohort.index_lines(self.broad_lines())

    def some_index_lines(self, num_rows: int) -> DataFrame:
        """Return up to ``num_rows`` arbitrary index lines.

        At most ``num_rows`` patients are needed, which avoids shuffling the claim lines.
        """
        lines_df = self.broad_lines()
        dates_df = cohort.first_dates(lines_df).orderBy("patient_id").limit(num_rows)
        return (
            lines_df.join(dates_df, dates_df.columns, "left_semi")
            .select(*lines_df.columns)
            .limit(num_rows)
        )

    def cohort_lines(self) -> DataFrame:
        """Return medical lines whose primary diagnosis is on the final cohort list."""
        return self.lines_with(self.codes.primary)

    def marked_lines(self) -> DataFrame:
        """Return cohort lines with a ``secondary_diagnosis`` flag that is 1 on metastatic lines."""
        return cohort.flag_metastatic(self.cohort_lines(), self.metastatic_codes)

    def metastatic_lines(self) -> DataFrame:
        """Return cohort lines whose secondary diagnosis is a metastasis."""
        return cohort.filter_by_codes(
            self.cohort_lines(), self.metastatic_codes, ["diagnosis_code_2"]
        )

    def patients(self) -> DataFrame:
        """Return one row per cohort patient, with their index and metastasis dates."""
        return progression.patient_milestones(self.marked_lines())

    def metastasis_dates(self) -> DataFrame:
        """Return ``patient_id`` and ``metastasis_date`` for patients with a metastasis date."""
        return cohort.first_dates(self.metastatic_lines()).toDF(
            "patient_id", "metastasis_date"
        )

    def fills(self) -> DataFrame:
        """Return fills of the study's therapies that have a non-null patient id and date."""
        return therapy.therapy_fills(self.pharmacy, self.therapies)


def restrict_to_plausible_lines(query: str) -> str:
    """Rewrite a SQL query to apply the same service date filter as ``Study(plausible=True)``."""
    for table, date_col in SERVICE_DATE_COLUMNS.items():
        predicate = (
            f"{date_col} BETWEEN '1900-01-02' AND '2099-12-30'"
            f" AND ({date_col} > vendor_received_date) IS NOT true"
        )
        query = query.replace(table, f"(FROM {table} WHERE {predicate})")
    return query


DIAGNOSIS_ARRAY_SQL = f"[{', '.join(DIAGNOSIS_COLUMNS)}]"
NORMALIZED_CODE_SQL = "upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g'))"
GAP_MONTHS_SQL = """
date_diff('month', index_date, metastasis_date) - (day(metastasis_date) < day(index_date))::INT
"""
STAGE_COUNTS_SQL = """
count(*) AS num_cohort,
count(*) FILTER (metastatic) AS num_metastatic,
count(*) FILTER (metastatic AND (index_date = metastasis_date) IS NOT true) AS num_later,
count(*) FILTER (gap_months > 6) AS num_progressed
"""

STUDY_CTES_SQL = f"""
WITH RECURSIVE
broad AS (
    SELECT * FROM mx_claims
    WHERE diagnosis_code_1 IN ('C73', '193', 'C750', 'Z85850', 'C75', 'Z85.85')
),
broad_start AS (
    SELECT patient_id, min(service_from_date) AS service_from_date FROM broad GROUP BY patient_id
),
index_lines AS (
    SELECT * FROM broad SEMI JOIN broad_start USING (patient_id, service_from_date)
),
metastatic_codes AS (SELECT code FROM code_sets WHERE set_name = 'METASTATIC'),
cohort AS (
    SELECT *, coalesce(diagnosis_code_2 IN (FROM metastatic_codes), false) AS metastatic
    FROM mx_claims
    WHERE diagnosis_code_1 IN ('C73', '193', 'C750', 'Z85850')
),
dated_cohort AS (
    SELECT * FROM cohort WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL
),
patient_dates AS (
    SELECT patient_id,
           min(service_from_date) AS index_date,
           min(service_from_date) FILTER (metastatic) AS metastasis_date,
           bool_or(metastatic) AS metastatic
    FROM cohort WHERE patient_id IS NOT NULL GROUP BY patient_id
),
patients AS (
    SELECT *,
           coalesce(index_date = metastasis_date, false) AS metastatic_at_index,
           {GAP_MONTHS_SQL} AS gap_months
    FROM patient_dates
),
therapy_rows AS (
    SELECT * FROM rx_claims
    WHERE ndc_proprietaryname IN (SELECT code FROM code_sets WHERE set_name = 'THERAPIES')
),
fills AS (
    SELECT patient_id, date_of_service AS fill_date, ndc_proprietaryname AS therapy, days_supply
    FROM therapy_rows WHERE patient_id IS NOT NULL AND date_of_service IS NOT NULL
)"""
