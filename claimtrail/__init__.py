"""Cohort analytics on medical and pharmacy claims, as PySpark jobs.

``plans`` contains the runnable jobs. They are composed from ``sources`` (file and table I/O),
``operators`` and ``models`` (DataFrame transformations), ``streaming`` and ``functions``
(column expressions).
"""

from claimtrail.adhoc import register_views
from claimtrail.codes import THYROID, StudyCodes
from claimtrail.session import build_session
from claimtrail.sources.workspace import Workspace

__all__ = ["THYROID", "StudyCodes", "Workspace", "build_session", "register_views"]
