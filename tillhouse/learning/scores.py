"""Activation propensity and early churn risk scores for recent installs.

Both models train on older installs and score newer ones, reporting the outcome observed so far
alongside the score. Features use only data available at, or shortly after, install time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import parse_number
from tillhouse.functions.times import timestamp
from tillhouse.growth.lifecycle import get_lifecycle_events
from tillhouse.learning.classifier import predict_probability
from tillhouse.operators.columns import (
    alias_columns,
    project,
    union_by_name,
    with_fields,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import match_next_end
from tillhouse.operators.picking import first_per_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, MAIN_APP, Settings
from tillhouse.sources.tables import EVENTS, INSTALLS, PROFILES, live
from tillhouse.usage.workflow_stats import ENABLE_EVENTS, SAVE_EVENTS

# Installs within this many days before the run date are scored and excluded from training.
SCORED_DAYS = 180

FIRST_WEEK = timedelta(days=7)
CHURN_WINDOW = timedelta(days=30)

_CATEGORICAL_FEATURES = ("store_plan", "wizard_step", "source", "medium")


def build_install_features(installs: DataFrame) -> DataFrame:
    """Build features for store size and plan at install, wizard progress and install source."""
    analytics_paths = {
        "orders": "initial.orders_count",
        "gmv": "initial.orders_gmv",
        "store_plan": "initial.shopify_plan_name",
    }
    installs = with_fields(installs, "analytics", analytics_paths)
    installs = with_fields(installs, "wizard", {"wizard_step": "builder.step"})
    orders = parse_number(F.col("orders"))
    gmv = parse_number(F.col("gmv"))
    return project(
        installs,
        "_id",
        "uuid",
        "_created_at",
        "store_plan",
        "wizard_step",
        source=F.lower(F.trim("utm_source")),
        medium=F.lower(F.trim("utm_medium")),
        log_orders=_log_size(orders),
        log_gmv=_log_size(gmv),
        orders_unknown=orders.isNull().cast("double"),
        gmv_unknown=gmv.isNull().cast("double"),
    )


def build_activation_examples(
    installs: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    """Build labeled activation examples for shops that have a profile.

    Features come from the shop's first install and its event counts up to one week after it.
    """
    first_installs = first_per_key(live(installs), ["uuid"], ["_created_at", "_id"])
    events = events.withColumnRenamed("user_id", "uuid").withColumn(
        "kind", _classify_event()
    )
    count_exprs = {
        event_type: F.count_if(F.col("kind") == event_type)
        for event_type in _event_type_conditions()
    }
    early_event_counts = (
        join_lookup(
            events, first_installs.select("uuid", "_created_at"), "uuid", "inner"
        )
        .filter(F.col("ts") <= F.col("_created_at") + F.lit(FIRST_WEEK))
        .select("uuid", "id", "kind")
        .distinct()
        .groupBy("uuid")
        .agg(*alias_columns(**count_exprs))
    )
    labels = project(
        profiles, uuid="id", is_activated=F.isnotnull("apps_main_activatedat")
    )
    return (
        build_install_features(first_installs)
        .join(labels, "uuid")
        .join(early_event_counts, "uuid", "left")
        .withColumns(
            {event_type: _log_size(F.col(event_type)) for event_type in count_exprs}
        )
    )


def build_churn_examples(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Build a labeled churn example per install, with flags for the shop's prior event types.

    Events are aggregated to the earliest timestamp per shop and type, and the label comes from an
    as-of match. This avoids a many-to-many join between a shop's installs and events.
    """
    installs = live(installs).filter(F.isnotnull("uuid"))
    events = events.withColumn("kind", _classify_event())
    first_ts_exprs = {
        event_type: F.min(F.when(F.col("kind") == event_type, F.col("ts")))
        for event_type in _event_type_conditions()
    }
    history = events.groupBy(F.col("user_id").alias("uuid")).agg(
        *alias_columns(**first_ts_exprs)
    )
    uninstall_events = get_lifecycle_events(events).filter(
        F.col("is_end") & (F.col("handle") == MAIN_APP)
    )
    install_events = project(
        installs, user_id="uuid", ts="_created_at", is_start=F.lit(True)
    )
    labels = project(
        match_next_end(
            union_by_name([install_events, uninstall_events]), ["user_id"]
        ).filter("is_start"),
        uuid="user_id",
        _created_at="ts",
        churned=null_to_false(F.col("next_end") <= F.col("ts") + F.lit(CHURN_WINDOW)),
    )
    prior_event_flags = {
        c: null_to_false(F.col(c) < F.col("_created_at")).cast("double")
        for c in first_ts_exprs
    }
    examples = join_lookup(
        build_install_features(installs), history, "uuid"
    ).withColumns(prior_event_flags)
    return join_lookup(examples, labels, ["uuid", "_created_at"])


def activation_propensity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Predict the activation probability of each recent shop, as a lead score for sales."""
    run = Run(spark, data_dir, settings)
    examples = build_activation_examples(
        run.read(INSTALLS), run.read(PROFILES), run.read(EVENTS)
    )
    is_recent = F.col("_created_at") >= timestamp(settings.days_ago(scored_days))
    scored = _score_examples(
        examples, "is_activated", train_on=~is_recent, apply_to=is_recent
    )
    scores = scored.select(
        F.col("uuid").alias("shop_subdomain"), "is_activated", "probability"
    )
    return run.publish("activation_propensity", scores)


def install_churn_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Predict the 30-day churn probability of each recent install.

    Only installs with a complete 30-day window are used. To avoid label leakage, the training
    period ends early enough that all its labels were known before the first scored install.
    """
    run = Run(spark, data_dir, settings)
    created_at = F.col("_created_at")
    scoring_start = settings.days_ago(scored_days)
    installs = run.read(INSTALLS).filter(
        created_at < timestamp(settings.day - CHURN_WINDOW)
    )
    scored = _score_examples(
        build_churn_examples(installs, run.read(EVENTS)),
        "churned",
        train_on=created_at
        < timestamp(scoring_start - CHURN_WINDOW - timedelta(days=1)),
        apply_to=created_at >= timestamp(scoring_start),
    )
    scores = scored.select(F.col("_id").alias("install_id"), "churned", "probability")
    return run.publish("install_churn_risk", scores)


def _score_examples(
    examples: DataFrame, label_col: str, *, train_on: Column, apply_to: Column
) -> DataFrame:
    numeric_cols = [name for name, dtype in examples.dtypes if dtype == "double"]
    return predict_probability(
        examples,
        label_col,
        numeric_cols,
        _CATEGORICAL_FEATURES,
        train_on=train_on,
        apply_to=apply_to,
    )


def _log_size(size: Column) -> Column:
    """Log-scale sizes, which span many orders of magnitude. Nulls and negatives map to zero."""
    return F.log1p(F.least(F.greatest(size, F.lit(0)), F.lit(1e18)))


def _event_type_conditions() -> dict[str, Column]:
    """Return the condition for each event type used by the models, in order of precedence."""
    event, source = F.col("event"), F.col("source")
    return {
        "sibling_events": (source == "lifecycle") & (F.col("handle") != MAIN_APP),
        "installs": event == "install",
        "uninstalls": event == "uninstall",
        "step_picks": event == "step_pick",
        "saves": event.isin(*SAVE_EVENTS),
        "trial_runs": event == "trial_run",
        "switch_ons": event.isin(*ENABLE_EVENTS),
        "other_workflow_events": source == "workflow",
        "other_flow_events": source == "flow",
    }


def _classify_event() -> Column:
    return F.coalesce(
        *[
            F.when(condition, event_type)
            for event_type, condition in _event_type_conditions().items()
        ]
    )
