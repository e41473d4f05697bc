"""Ad hoc Spark SQL queries over the claims and workspace tables."""

from pyspark.sql import SparkSession

from claimtrail.sources.claims import Claims, ClaimsFolder
from claimtrail.sources.workspace import Workspace


def register_views(
    spark: SparkSession, data_dir: Claims, workspace: Workspace | None = None
) -> list[str]:
    """Register the input tables and the current workspace tables as temporary views.

    Tables are discovered from their files, so no metastore is needed. Returns the sorted view
    names.
    """
    inputs = ClaimsFolder.of(spark, data_dir)
    views = {name: inputs.read(name) for name in inputs.tables()}
    if workspace:
        for name, table in workspace.finished_tables().items():
            views[name] = table.scan()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
