"""DataFrame transformations for claims data.

A single patient id may account for a third of all lines, so operators handle skew in three ways:

* Aggregate lines before shuffling, to one row per patient where possible.
* Apply per-patient windows and arrays only to rows already aggregated by day or code. Their
  size is then bounded by the date range and the code lists, not by the number of lines.
* Join through ``skew.Lookup`` when every line must be preserved.
"""
