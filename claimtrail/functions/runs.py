"""Sessionization of short, sorted event arrays where run boundaries depend on previous runs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_append, element_at, size, when


def fold_runs(
    events: Column,
    start_run: Callable[[Column], Column],
    is_in_run: Callable[[Column, Column], Column],
    extend: Callable[[Column, Column], Column],
) -> Column:
    """Group a non-empty array of events into an array of runs.

    ``start_run(event)`` creates a run, which ``extend(run, event)`` updates while
    ``is_in_run(run, event)`` is true. A window function can't express this, because each run
    boundary affects all later ones.
    """

    def merge(acc: Column, event: Column) -> Column:
        run = element_at(acc, -1)
        closed = F.slice(acc, 1, size(acc) - 1)
        return when(
            is_in_run(run, event), array_append(closed, extend(run, event))
        ).otherwise(array_append(acc, start_run(event)))

    return aggregate(
        F.slice(events, 2, size(events)), array(start_run(events[0])), merge
    )
