"""The task log with metadata parsed into columns. A task is one execution of a workflow step.

This is by far the largest table, and JSON parsing dominates the cost of every job that reads it.
Jobs on the raw log extract only the fields they need and prefilter with a substring search where
possible. When running several jobs, it is cheaper to parse once with ``stg_tasks``.
The functions in this module accept either the raw or the staged log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.documents import may_contain
from tillhouse.operators.columns import project, quoted, with_fields
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import TASKS

# Maps column names to JSON paths in the task metadata.
METADATA_FIELDS = {
    "step_id": "trigger._id",
    "step_type": "trigger.step_type",
    "trigger_key": "trigger.trigger_key",
    "workflow_id": "automation._id",
    "first_parent_id": "parents[0].task_id",
    "depth_parent_id": "depth_parent_id",
    "replay_of": "replay_of",
    "unbillable_reason": "unbillable_reason",
    "execution_time": "execution_time",
    "child_fails": "child_fails",
    "is_test": "is_test",
}
# Numbers may be quoted, but flags must be JSON booleans: the string "true" does not count.
_BOOLEAN_FIELDS = ("is_test",)

# Prefix for columns added by the loader that are not in the declared schema. Prevents name
# collisions with columns derived by downstream jobs.
UNDECLARED_PREFIX = "raw_"


def with_metadata(
    tasks: DataFrame, *fields: str, keep_document: bool = False
) -> DataFrame:
    """Ensure the given ``METADATA_FIELDS`` are columns; drop the JSON unless ``keep_document``."""
    if not _is_staged(tasks):
        paths = {name: METADATA_FIELDS[name] for name in fields}
        tasks = with_fields(tasks, "metadata", paths, _BOOLEAN_FIELDS)
    return tasks if keep_document else tasks.drop("metadata")


def prefilter_by_metadata(tasks: DataFrame, token: str) -> DataFrame:
    """Keep tasks whose metadata may have ``token`` as a key or value, allowing false positives."""
    return (
        tasks
        if _is_staged(tasks)
        else tasks.filter(may_contain(F.col("metadata"), token))
    )


def nullify_unmatched_metadata(tasks: DataFrame, token: str) -> DataFrame:
    """Set ``metadata`` to null for the tasks that ``prefilter_by_metadata`` would drop."""
    if _is_staged(tasks):
        return tasks
    return tasks.withColumn(
        "metadata", F.when(may_contain(tasks.metadata, token), tasks.metadata)
    )


def _read_tasks_with_all_columns(run: Run) -> DataFrame:
    """Read the declared columns cast to their schema types, followed by any undeclared columns."""
    tasks = run.read_all_columns(TASKS)
    remaining = {name.lower(): F.col(quoted(name)) for name in tasks.columns}
    declared = {
        field.name: remaining.pop(field.name, F.lit(None)).cast(field.dataType)
        for field in StructType.fromDDL(TASKS.columns)
    }
    undeclared = {
        UNDECLARED_PREFIX + name: quoted(name)
        for name in tasks.columns
        if name.lower() in remaining
    }
    return project(tasks, **declared, **undeclared)


def stage_tasks(tasks: DataFrame) -> DataFrame:
    """Extract all ``METADATA_FIELDS`` into columns, keeping every row and the raw JSON."""
    return with_metadata(tasks, *METADATA_FIELDS, keep_document=True)


FULL_TASKS = Model("whole_tasks", _read_tasks_with_all_columns)
STG_TASKS = Model("stg_tasks", stage_tasks, (FULL_TASKS,))


def get_task_log(run: Run) -> DataFrame:
    """Return the staged tasks if they are materialised, otherwise the raw tasks."""
    return run.read(STG_TASKS if run.has_stored(STG_TASKS) else TASKS)


def get_full_task_log(run: Run) -> DataFrame:
    """Like ``get_task_log``, but always include the metadata JSON and any undeclared columns."""
    has_full_staged_log = (
        run.has_stored(STG_TASKS) and "metadata" in run.read(STG_TASKS).columns
    )
    return run.read(STG_TASKS if has_full_staged_log else FULL_TASKS)


def get_source_column_mapping(tasks: DataFrame) -> dict[str, str]:
    """Map each source column name to its name in the output of ``get_full_task_log``."""
    undeclared = [name for name in tasks.columns if name.startswith(UNDECLARED_PREFIX)]
    names = [*StructType.fromDDL(TASKS.columns).names, *undeclared]
    return {name.removeprefix(UNDECLARED_PREFIX): name for name in names}


def stg_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the task log with parsed metadata, for jobs that reuse materialised models.

    The table also retains the raw JSON. Column pruning skips it for jobs that do not need it.
    """
    return Run(spark, data_dir, settings).build(STG_TASKS).drop("metadata")


def _is_staged(tasks: DataFrame) -> bool:
    return METADATA_FIELDS.keys() <= set(tasks.columns)
