"""Vendor feed monitoring, so that delivery artifacts aren't mistaken for study findings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from claimtrail.operators import profiling, quality
from claimtrail.plans.terms import Study
from claimtrail.sources.claims import Claims


def measure_delivery_lag(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Measure how long each vendor takes to send a claim.

    Returns one row per vendor and service month, with the line count, the counts received within
    30 and 90 days, and the exact median lag. This shows how old a month must be before its counts
    are reliable. Lines missing either date, or received before their service date, are excluded.
    """
    return quality.arrival_lags(Study(spark, data_dir).medical)


DELIVERY_LAG_SQL = """
SELECT vendorname, date_trunc('month', service_from_date)::DATE AS service_month,
       count(*) AS num_of_lines, count(*) FILTER (days <= 30) AS num_within_30,
       count(*) FILTER (days <= 90) AS num_within_90,
       list(days ORDER BY days)[(count(*) + 1) // 2]::INT AS median_lag_days
FROM (SELECT *, vendor_received_date - service_from_date AS days FROM mx_claims)
WHERE days >= 0 GROUP BY 1, 2
"""


def check_delivery_volumes(
    spark: SparkSession,
    data_dir: Claims,
    *,
    tolerance: float = 2.0,
    as_of: str | None = None
) -> DataFrame:
    """Flag months in which a vendor's delivery volume was zero, unusually low or unusually high.

    Returns one row per vendor and month from its first delivery until ``as_of``, or until the last
    month in which any vendor delivered, so stopped feeds are also detected. ``alert`` is 'missing',
    'drop' or 'surge' relative to the median of the vendor's last twelve months with a delivery, and
    null for a normal month. A surge is often a reload of old claims, which inflates line counts.
    """
    as_of_date = datetime.date.fromisoformat(as_of) if as_of else None
    return profiling.monthly_volumes(
        Study(spark, data_dir).medical, tolerance, as_of=as_of_date
    )


DELIVERY_VOLUMES_SQL = """
WITH delivered AS (
    SELECT vendorname, date_trunc('month', vendor_received_date) AS month, count(*) AS lines
    FROM mx_claims WHERE vendor_received_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT vendorname, unnest(generate_series(
        min(month), (SELECT max(month) FROM delivered), INTERVAL 1 MONTH
    ))::DATE AS received_month
    FROM delivered GROUP BY vendorname
),
volumes AS (
    SELECT c.vendorname, received_month,
           coalesce(max(lines) FILTER (month = received_month), 0) AS num_of_lines,
           list_median((list(lines ORDER BY month DESC) FILTER (month < received_month))[:12])
               AS usual_lines
    FROM calendar c JOIN delivered d ON d.vendorname IS NOT DISTINCT FROM c.vendorname
    GROUP BY c.vendorname, received_month
)
SELECT *, CASE WHEN num_of_lines = 0 THEN 'missing'
               WHEN (num_of_lines - usual_lines) ** 2 <= 16 * usual_lines THEN NULL
               WHEN num_of_lines > 2 * usual_lines THEN 'surge'
               WHEN num_of_lines < usual_lines / 2 THEN 'drop' END AS alert
FROM volumes
"""


def nowcast_late_claims(
    spark: SparkSession,
    data_dir: Claims,
    *,
    as_of: str = "2022-12-31",
    months: int = 12
) -> DataFrame:
    """Estimate final line counts for recent service months, allowing for late-arriving claims.

    Returns one row per vendor for each of the last ``months`` up to ``as_of``. ``num_known`` counts
    lines received by the end of the ``as_of`` month, and ``expected_lines`` scales it up using the
    vendor's historical lags. ``num_arrived`` includes later deliveries, so a past ``as_of``
    backtests the estimate. Estimates are null for a vendor with no deliveries by then.
    """
    as_of_date = datetime.date.fromisoformat(as_of)
    return profiling.estimate_final_volumes(
        Study(spark, data_dir).medical, as_of_date, months
    )


LATE_CLAIMS_NOWCAST_SQL = """
WITH lines AS (
    SELECT [vendorname] AS vendor, date_diff('month', service_from_date, DATE '2022-12-31') AS age,
           greatest(date_diff('month', service_from_date, vendor_received_date), 0) AS delay,
           age >= 0 AND service_from_date > '1900-01-01' AND year(vendor_received_date) <= 2022
               AS known
    FROM mx_claims
),
ladder AS (
    SELECT vendor, step, avg((delay < step)::INT) AS in_earlier
    FROM (SELECT DISTINCT vendor, delay AS step FROM lines WHERE known) JOIN lines USING (vendor)
    WHERE known AND step BETWEEN delay AND age GROUP BY ALL
),
recent AS (
    SELECT vendor, elapsed, count(*) FILTER (age = elapsed AND known) AS num_known,
           count(*) FILTER (age = elapsed) AS num_arrived, bool_or(known) AS has_history
    FROM (SELECT *, unnest(range(12)) AS elapsed FROM lines) GROUP BY ALL
),
rated AS (
    SELECT *, if(has_history, coalesce((
        SELECT product(in_earlier) FROM ladder l WHERE l.vendor = r.vendor AND step > elapsed
    ), 1), NULL) AS completeness
    FROM recent r
)
SELECT vendor[1] AS vendorname,
       (DATE '2022-12-01' - to_months(elapsed::INT))::DATE AS service_month, num_known,
       completeness, num_known / nullif(completeness, 0) AS expected_lines, num_arrived
FROM rated
"""


def column_completeness(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Count null and blank values in every medical claims column, per vendor.

    A study that depends on a column one vendor leaves empty silently loses that vendor's patients.
    Blank means an empty or space-only string, or an empty array.
    """
    return profiling.count_missing_values(Study(spark, data_dir).medical, "vendorname")


COLUMN_COMPLETENESS_SQL = """
WITH texts AS (SELECT vendorname, COLUMNS(* EXCLUDE (vendorname))::TEXT FROM mx_claims)
SELECT vendorname, column_name, count(*) AS num_of_rows,
       count(*) FILTER (text IS NULL) AS num_null,
       count(*) FILTER (trim(text, ' ') = '' OR (column_name = 'diagnosis_array' AND text = '[]'))
           AS num_blank
FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (vendorname))))
GROUP BY ALL
"""


def resubmission_changes(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Count each vendor's resubmitted claim lines and the fields that changed between submissions.

    Lines are keyed by vendor, claim number and line number, all of which must be non-null. The
    counts show whether dropping exact duplicates is enough for a vendor or ``claim_line_upsert``
    is needed.
    """
    return profiling.count_corrections(Study(spark, data_dir).medical)


RESUBMISSION_CHANGES_SQL = """
WITH lines AS (
    SELECT vendorname, count(*) AS copies, count(DISTINCT [vendor_received_date]) AS arrivals,
           count(DISTINCT [patient_id]) AS ids, count(DISTINCT [service_from_date]) AS dates,
           count(DISTINCT [diagnosis_code_2]) AS diagnoses,
           count(DISTINCT [total_claim_charge_amount_vendor]) AS charges
    FROM mx_claims WHERE vendorname || vendor_claim_number || service_number IS NOT NULL
    GROUP BY vendorname, vendor_claim_number, service_number
)
SELECT vendorname, count(*) AS num_of_lines, count(*) FILTER (copies > 1) AS num_repeated,
       count(*) FILTER (arrivals > 1) AS num_resent, count(*) FILTER (ids > 1) AS num_other_patient,
       count(*) FILTER (dates > 1) AS num_other_date,
       count(*) FILTER (diagnoses > 1) AS num_other_diagnosis,
       count(*) FILTER (charges > 1) AS num_other_charge
FROM lines GROUP BY ALL
"""
