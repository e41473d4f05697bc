"""Code lists that define a study. The defaults are for thyroid cancer."""

from collections.abc import Sequence
from dataclasses import dataclass

# Primary diagnosis codes for thyroid cancer: the study's final list and its initial list.
PRIMARY = ("C73", "193", "C750", "Z85850")
PRIMARY_EARLY = ("C73", "193", "C75", "Z85.85")

# LIKE patterns for the ICD-9 and ICD-10 families of secondary tumours. C7B is an exact match.
METASTATIC_PATTERNS = ("196%", "197%", "198%", "C77%", "C78%", "C79%", "C7B")

# Brand name and National Drug Codes (NDCs) of the drug tracked in the medical claims.
TRACED_DRUG_NAME = "VITRAKVI"
TRACED_DRUG_CODES = (
    "5041939001",
    "5041939101",
    "5041939201",
    "5041939302",
    "7177739001",
    "7177739101",
    "7177739201",
)

# NDCs of the drug tracked in the pharmacy claims.
PHARMACY_DRUG_CODES = ("5024221060", "5024221083", "5024221090")

# Procedure code for a total thyroidectomy.
SURGERY_CODE = "60240"


@dataclass(frozen=True)
class StudyCodes:
    """Code lists for cohort inclusion, metastatic diagnoses and therapies.

    Matching is exact, including case, whitespace and dots. ``early`` is an earlier version of
    ``primary`` and defaults to it for non-thyroid studies. ``broad`` defaults to their union.
    ``metastatic`` and ``therapies`` default to the METASTATIC and THERAPIES lists that analysts
    maintain in the ``code_sets`` table. Jobs reject empty lists.
    """

    primary: Sequence[str] = PRIMARY
    early: Sequence[str] | None = None
    broad: Sequence[str] | None = None
    metastatic: Sequence[str] | None = None
    metastatic_patterns: Sequence[str] = METASTATIC_PATTERNS
    therapies: Sequence[str] | None = None

    def __post_init__(self) -> None:
        for name, codes in vars(self).items():
            if isinstance(codes, str):
                raise TypeError(
                    f"{name} must be a list of codes, not the single string {codes!r}"
                )
        if self.early is None:
            is_thyroid = set(self.primary) == set(PRIMARY)
            object.__setattr__(
                self, "early", PRIMARY_EARLY if is_thyroid else self.primary
            )
        if self.broad is None:
            object.__setattr__(
                self, "broad", tuple(dict.fromkeys([*self.primary, *self.early]))
            )


THYROID = StudyCodes()
