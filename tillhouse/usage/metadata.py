"""Task metadata for analysts: known fields flattened into columns, and counts of all JSON paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.operators.columns import project
from tillhouse.operators.flatten import count_paths
from tillhouse.operators.ordered import number_rows
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import TASKS

_TOP_LEVEL_FIELDS = (
    "memory",
    "enqueued",
    "updated_at",
    "replayed_by",
    "source",
    "unbillable_reason",
    "depth_parent_id",
    "is_test",
    "active",
    "child_fails",
    "billable",
    "execution_time",
    "replay_of",
    "created_at",
    "payload_hash",
    "is_premium",
    "external_id",
    "external_label",
    "replay_count",
)

# Maps each output column name to its JSON path in the metadata.
SCALAR_FIELDS = {name: name for name in _TOP_LEVEL_FIELDS} | {
    "metadata_id": "_id",
    "trigger_id": "trigger._id",
    "trigger_name": "trigger.trigger_name",
    "trigger_key": "trigger.trigger_key",
    "trigger_step_type": "trigger.step_type",
    "automation_id": "automation._id",
    "automation_name": "automation.automation_name",
    "automation_key": "automation.automation_key",
}


def flatten_metadata(tasks: DataFrame) -> DataFrame:
    """Extract known fields as string columns and add a consecutive ``row_id``, newest task first."""
    numbered = number_rows(tasks, [], [F.col("_id")], "row_id", descending=True)
    metadata = F.col("metadata")
    paths = SCALAR_FIELDS.values()
    parsed = project(
        numbered,
        "_id",
        "row_id",
        plain=documents.parse_json_paths(metadata, [*paths, "parents"]),
        as_written=documents.parse_json_paths(
            documents.with_numbers_quoted(metadata), paths
        ),
    )
    fields = {
        name: F.coalesce(f"as_written.{path}", f"plain.{path}")
        for name, path in SCALAR_FIELDS.items()
    }
    return project(
        parsed, parent_id="_id", row_id="row_id", **fields, parents="plain.parents"
    )


def task_metadata_flat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the known fields of every task's metadata as string columns."""
    run = Run(spark, data_dir, settings)
    return run.publish("task_metadata_flat", flatten_metadata(run.read(TASKS)))


def json_path_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the tasks containing each metadata JSON path, to detect schema drift."""
    run = Run(spark, data_dir, settings)
    path_counts = count_paths(run.read(TASKS), "metadata").withColumnsRenamed(
        {"documents": "task_count", "null_documents": "null_count"}
    )
    return run.publish("json_path_discovery", path_counts)
