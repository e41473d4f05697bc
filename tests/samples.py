"""Build small claims datasets for tests. All ids, names and misspelt codes are synthetic."""

import datetime
import random
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimtrail.codes import (
    PHARMACY_DRUG_CODES,
    PRIMARY,
    PRIMARY_EARLY,
    SURGERY_CODE,
    TRACED_DRUG_CODES,
    TRACED_DRUG_NAME,
)
from claimtrail.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(38,2)": pa.decimal128(38, 2),
    "array<string>": pa.list_(pa.string()),
}

METASTATIC = ["197", "C770", "C787", "C7951", "C7B00"]
THERAPIES = ["ALPHA", "BETA", "GAMMA", TRACED_DRUG_NAME]
CODE_SETS = [
    {"set_name": name, "code": code, "code_kind": kind}
    for name, kind, codes in [
        ("PRIMARY", "diagnosis", PRIMARY),
        ("PRIMARY_EARLY", "diagnosis", PRIMARY_EARLY),
        ("METASTATIC", "diagnosis", METASTATIC),
        ("METASTATIC_DRAFT", "diagnosis", ["1970", "C770", "C780m"]),
        ("THERAPIES", "drug_name", THERAPIES),
        (f"NDC_{TRACED_DRUG_NAME}", "drug_code", TRACED_DRUG_CODES),
        ("NDC_RX", "drug_code", PHARMACY_DRUG_CODES),
    ]
    for code in codes
]


def to_date(value: str | int | None) -> datetime.date | None:
    """Convert an ISO date string or a day offset from 2020-01-01 to a date."""
    if isinstance(value, int):
        return datetime.date(2020, 1, 1) + datetime.timedelta(value)
    return datetime.date.fromisoformat(value) if value else None


def make_medical_line(
    patient, service_date, main="C73", second=None, **extra_columns
) -> dict:
    """Build a medical claim line. Unspecified columns are written as null."""
    return {
        "patient_id": patient,
        "service_from_date": to_date(service_date),
        "diagnosis_code_1": main,
        "diagnosis_code_2": second,
        **extra_columns,
    }


def make_pharmacy_line(
    patient, service_date, name="ALPHA", supply=30, **extra_columns
) -> dict:
    """Build a pharmacy claim line. Unspecified columns are written as null."""
    return {
        "patient_id": patient,
        "date_of_service": to_date(service_date),
        "ndc_proprietaryname": name,
        "days_supply": supply,
        **extra_columns,
    }


def write_parquet_file(
    data_dir: Path | str, table: str, rows: list[dict], name: str | None = None
) -> None:
    """Append one Parquet file to a table in the data directory."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{name or uuid.uuid4().hex}.parquet")


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except code_sets, which uses CODE_SETS."""
    rows_by_table = {"code_sets": CODE_SETS, **tables}
    for table in TABLE_SCHEMAS:
        write_parquet_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def generate_dirty_tables(
    seed: int = 0, num_patients: int = 120, num_lines: int = 1500
) -> dict[str, list[dict]]:
    """Generate random tables with frequent duplicates and boundary values for the study rules."""
    rng = random.Random(seed)
    patient_ids = [
        "",
        " P001",
        "p001",
        "Ü",
        *(f"P{number:03}" for number in range(num_patients)),
    ]
    start_dates = ["2016-12-31", "2018-07-01", "2018-07-02", "2019-07-31", "2019-08-31"]
    start_dates += [
        "2020-01-01",
        "2020-01-31",
        "2021-01-01",
        "2021-12-31",
        "2022-09-30",
    ]
    start_by_patient = {
        patient: to_date(rng.choice(start_dates))
        for patient in [*patient_ids, "busy", None]
    }
    day_offsets = [
        -184,
        -181,
        -180,
        0,
        0,
        0,
        1,
        27,
        28,
        90,
        91,
        179,
        180,
        181,
        212,
        213,
        365,
        730,
        731,
    ]
    other_diagnoses = [
        "I10",
        "E039",
        "E785",
        "K219",
        "1970",
        "C7B",
        "C78.7",
        "c770",
        "C73",
        "",
        None,
        None,
    ]
    drug_codes = [
        *TRACED_DRUG_CODES[:2],
        *PHARMACY_DRUG_CODES[:2],
        *[
            "50419-390-01",
            "50419039001",
            "50242-210-60",
            " 5024221083",
            "0000000001",
            None,
            None,
        ],
    ]
    drug_names = [*THERAPIES, "alpha", "BETA ", f"{TRACED_DRUG_NAME} 25MG", "OTHER"]

    def pick_or_null(values):
        return None if rng.random() < 0.05 else rng.choice(values)

    def add_random_days(date, offsets):
        offset = pick_or_null(offsets)
        return (
            None
            if date is None or offset is None
            else date + datetime.timedelta(offset)
        )

    def pick_patient_and_date():
        patient = "busy" if rng.random() < 1 / 3 else pick_or_null(patient_ids)
        if rng.random() < 0.01:
            return patient, to_date(rng.choice(["1900-01-01", "2099-12-31"]))
        return patient, add_random_days(
            start_by_patient[patient],
            range(-400, 900) if patient == "busy" else day_offsets,
        )

    def pick_received_date(date):
        base_date = date if date and 2000 < date.year < 2050 else to_date(500)
        return add_random_days(base_date, [-1, 0, 10, 30, 31, 90, 91, 800])

    def generate_medical_line():
        patient, date = pick_patient_and_date()
        return {
            "patient_id": patient,
            "service_from_date": date,
            "service_to_date": add_random_days(date, [-1, 0, 0, 0, 3]),
            "vendor_received_date": pick_received_date(date),
            "vendorname": pick_or_null(["north", "feed_dune", "south", "South"]),
            "vendor_claim_number": pick_or_null(
                [str(number) for number in range(4 * num_lines)]
            ),
            "service_number": pick_or_null(["1", "2"]),
            "total_claim_charge_amount_vendor": pick_or_null(
                [
                    "12",
                    "9.5",
                    "$1,234.00",
                    " 7.25 ",
                    "-12.00",
                    "(3.00)",
                    "N/A",
                    "",
                    "1.234",
                    "5\n",
                ]
            ),
            "units_of_service": pick_or_null([Decimal("1.00"), Decimal("-2.50")]),
            "vendor_payer_id": pick_or_null(["Y1", "Y2", "Y3", "Y4", "y1"]),
            "vendor_payer_name": pick_or_null(['Søn, "Care"', "x" * 2000]),
            "vendor_payer_state": pick_or_null(["AZ", "NY", "WI"]),
            "vendor_type_coverage": pick_or_null(
                ["MEDICARE", "COMMERCIAL", " medicare ", "", " "]
            ),
            "diagnosis_code_1": pick_or_null(
                [*PRIMARY, *PRIMARY_EARLY, "E119", "c73", " 193", ""]
            ),
            "diagnosis_code_2": pick_or_null(METASTATIC + other_diagnoses),
            "diagnosis_code_3": pick_or_null(other_diagnoses),
            "diagnosis_code_4": pick_or_null([None, None, "C787", "z85.850"]),
            "diagnosis_code_5": pick_or_null([None, None, None, "I10"]),
            "diagnosis_array": pick_or_null(
                [[], [None], ["I10", "I10"], [None, "c7.3"], ["C750"]]
            ),
            "procedure_code": pick_or_null([SURGERY_CODE, "76536", "99213", "", None]),
            "national_drug_code": pick_or_null(drug_codes + [None] * 30),
            "vendor_national_drug_code": pick_or_null(drug_codes + [None] * 30),
            "ndc_druginformation": pick_or_null(drug_names + [None] * 10),
            "ndc_proprietaryname": pick_or_null(drug_names + [None] * 10),
        }

    def generate_pharmacy_line():
        patient, date = pick_patient_and_date()
        return {
            "patient_id": patient,
            "date_of_service": date,
            "diagnosis_code": pick_or_null([None, None, "C73", "C787", "c787", ""]),
            "national_drug_code": pick_or_null(drug_codes),
            "ndc_nationaldrugcode": pick_or_null(drug_codes),
            "ndc_proprietaryname": pick_or_null(drug_names),
            "days_supply": pick_or_null([-30, 0, 1, 28, 30, 30, 90, 999]),
            "vendor_claim_number": pick_or_null(["1", "2"]),
            "vendor_received_date": pick_received_date(date),
        }

    def generate_resubmission(line):
        random_line = generate_medical_line()
        mutable_columns = [
            "patient_id",
            "diagnosis_code_2",
            "total_claim_charge_amount_vendor",
        ]
        updates = {
            column: random_line[column] for column in rng.sample(mutable_columns, 1)
        }
        return (
            line
            | updates
            | {"vendor_received_date": pick_received_date(line["service_from_date"])}
        )

    medical_lines = [generate_medical_line() for _ in range(num_lines)]
    medical_lines += map(
        generate_resubmission, rng.choices(medical_lines, k=num_lines // 15)
    )
    pharmacy_lines = [generate_pharmacy_line() for _ in range(num_lines // 2)]
    roster = [
        {
            "patient_id": rng.choice([*patient_ids, "unknown"]),
            "roster_source": pick_or_null(["study", "manual"]),
        }
        for _ in range(num_patients // 2)
    ]
    return {
        "mx_claims": medical_lines + rng.choices(medical_lines, k=num_lines // 10),
        "rx_claims": pharmacy_lines + rng.choices(pharmacy_lines, k=num_lines // 20),
        "prior_roster": [*roster, {"roster_source": "manual"}],
        "review_requests": [
            {"request_id": number, "patient_id": pick_or_null([*patient_ids, "busy"])}
            for number in range(num_patients)
        ],
    }
