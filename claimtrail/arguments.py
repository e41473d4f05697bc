"""Validation of job arguments that would otherwise silently produce invalid results."""

import math


def require_range(
    name: str, value: float, minimum: float, maximum: float = math.inf
) -> None:
    if not minimum <= value <= maximum:
        bounds = (
            f"at least {minimum}"
            if maximum == math.inf
            else f"from {minimum} to {maximum}"
        )
        raise ValueError(f"{name} must be {bounds}, not {value}")
