"""Schemas of the input tables. All columns are nullable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# Vendor-supplied billing fields of a medical claim line, before any clinical coding.
BILLING_SCHEMA = {
    "service_from_date": "date",
    "service_number": "string",
    "service_to_date": "date",
    "statement_from_date": "date",
    "statement_to_date": "date",
    "total_claim_charge_amount_vendor": "string",
    "units_of_service": "decimal(38,2)",
    "vendor_claim_number": "string",
    "vendor_national_drug_code": "string",
    "vendor_payer_id": "string",
    "vendor_payer_name": "string",
    "vendor_payer_state": "string",
    "vendor_received_date": "date",
    "vendor_type_coverage": "string",
    "vendorcompany": "string",
    "vendorfilemonth": "string",
    "vendorfilename": "string",
    "vendorname": "string",
    "patient_id": "string",
}

DIAGNOSIS_COLUMNS = tuple(f"diagnosis_code_{position}" for position in range(1, 6))

MEDICAL_SCHEMA = {
    **BILLING_SCHEMA,
    **dict.fromkeys(DIAGNOSIS_COLUMNS, "string"),
    "national_drug_code": "string",
    "procedure_code": "string",
    "ndc_druginformation": "string",
    "ndc_proprietaryname": "string",
    "diagnosis_array": "array<string>",
}

PHARMACY_SCHEMA = {
    "patient_id": "string",
    "date_of_service": "date",
    "diagnosis_code": "string",
    "national_drug_code": "string",
    "ndc_nationaldrugcode": "string",
    "ndc_proprietaryname": "string",
    "days_supply": "int",
    "vendor_claim_number": "string",
    "vendor_received_date": "date",
}

ROSTER_SCHEMA = {
    "patient_id": "string",
    "roster_source": "string",
    "listed_date": "date",
}

REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "patient_id": "string",
    "requested_date": "date",
}

CODE_SETS_SCHEMA = {"set_name": "string", "code": "string", "code_kind": "string"}

TABLE_SCHEMAS = {
    "mx_claims": MEDICAL_SCHEMA,
    "rx_claims": PHARMACY_SCHEMA,
    "prior_roster": ROSTER_SCHEMA,
    "review_requests": REQUESTS_SCHEMA,
    "code_sets": CODE_SETS_SCHEMA,
}

SERVICE_DATE_COLUMNS = {
    "mx_claims": "service_from_date",
    "rx_claims": "date_of_service",
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def find_schema_errors(df: DataFrame, expected_schema: Columns) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type."""
    actual_schema = {name.lower(): data_type for name, data_type in df.dtypes}
    return [
        f"{name} is {actual_schema.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_schema.items()
        if actual_schema.get(name) != data_type
    ]


def require_columns(df: DataFrame, expected_schema: Columns) -> None:
    """Raise a single ValueError listing every column that is missing or has the wrong type."""
    if errors := find_schema_errors(df, expected_schema):
        raise ValueError("Unexpected schema: " + "; ".join(errors))
