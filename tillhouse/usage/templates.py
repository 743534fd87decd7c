"""Rank the app combinations that shops use most, as candidates for new templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.workflows import CHAIN_SEPARATOR
from tillhouse.operators.columns import project
from tillhouse.operators.ordered import concat_in_order
from tillhouse.operators.picking import top_per_key
from tillhouse.operators.slices import sort_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import STEPS, WORKFLOWS, live
from tillhouse.staging.steps import label_steps, position_order, execution_order


def build_app_chains(steps: DataFrame) -> DataFrame:
    """Return ``trigger_app`` and ``app_chain`` for each multi-step workflow with an input step."""
    app = F.col("integration_app")
    step_type = F.col("step_type")
    trigger_candidate = F.when(
        step_type == "input", F.struct(sort_key(position_order()), app)
    )
    chains = concat_in_order(
        steps.filter(app.isNotNull() & step_type.isin("input", "output")),
        ["workflow_id"],
        execution_order(),
        {"app_chain": app},
        CHAIN_SEPARATOR,
        totals={"steps": (F.sum, F.lit(1)), "trigger": (F.min, trigger_candidate)},
    )
    chains = chains.filter((F.col("steps") > 1) & F.isnotnull("trigger"))
    return project(
        chains, "workflow_id", "app_chain", trigger_app="trigger.integration_app"
    )


def top_app_chains(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    top: int = 10,
) -> DataFrame:
    """Rank the app chains of each trigger app by how many shops use them."""
    run = Run(spark, data_dir, settings)
    workflows = live(run.read(WORKFLOWS)).filter(F.isnotnull("uuid"))
    chain_counts = (
        build_app_chains(label_steps(live(run.read(STEPS)), settings))
        .join(project(workflows, "uuid", "enabled", workflow_id="_id"), "workflow_id")
        .groupBy("trigger_app", "app_chain")
        .agg(
            F.count_distinct("uuid").alias("shops"),
            F.count("*").alias("workflows"),
            F.count_if("enabled").alias("enabled_workflows"),
        )
    )
    order_by = [F.desc("shops"), F.desc("workflows"), "app_chain"]
    ranked = top_per_key(chain_counts, ["trigger_app"], order_by, top, "rank").select(
        "trigger_app", "rank", "app_chain", "shops", "workflows", "enabled_workflows"
    )
    return run.publish("top_app_chains", ranked)
