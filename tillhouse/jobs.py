"""Registry of all jobs, keyed by name.

A job is a function that takes a SparkSession, the raw table directory and optional ``Settings``,
and returns a DataFrame.
"""

from __future__ import annotations

from tillhouse.facts import customers, merchants, suite, weekly
from tillhouse.facts import installs as install_facts
from tillhouse.facts import workflows as workflow_facts
from tillhouse.growth import attribution, cohorts, conversion, lifecycle, visitors
from tillhouse.learning import scores, segments
from tillhouse.marts import charges, shop_onboarding, shop_store, shop_workflows
from tillhouse.marts import shops as shop_mart
from tillhouse.marts import workflows as workflow_marts
from tillhouse.plans import closing, file_load, incremental, reports, warehouse
from tillhouse.quality import audits, freshness
from tillhouse.revenue import audits as ledger_audits
from tillhouse.revenue import booking, trends, trials
from tillhouse.revenue import payouts as payout_values
from tillhouse.sources import lookups, payouts
from tillhouse.staging import (
    billing,
    installs,
    notes,
    rates,
    shops,
    steps,
    suite_users,
    workflows,
)
from tillhouse.staging import tasks as staged_tasks
from tillhouse.streaming import events as event_streams
from tillhouse.streaming import installs as install_streams
from tillhouse.streaming import tasks as task_streams
from tillhouse.usage import (
    estimates,
    lineage,
    metadata,
    tasks,
    templates,
    transfers,
    workflow_stats,
)

JOBS_BY_SUBJECT = {
    "Warehouse": (
        warehouse.warehouse_build,
        warehouse.warehouse_data_tests,
        reports.publish_reports,
        closing.daily_close,
        file_load.load_files,
        incremental.load_new_tasks,
        incremental.load_changed_workflows,
    ),
    "Sources": (lookups.lookup_load, payouts.payout_export_load),
    "Staging": (
        rates.currency_conversion_rates,
        suite_users.stg_suite_users,
        suite_users.suite_app_flags,
        suite_users.apps_used_lists,
        shops.stg_shops,
        notes.shop_meta_union,
        installs.shop_install_lookup,
        billing.stg_billing_accounts,
        billing.stg_shop_entitlements,
        workflows.stg_workflows,
        steps.stg_workflow_steps,
        steps.workflow_step_labels,
        staged_tasks.stg_tasks,
    ),
    "Marts": (
        charges.charges_mart,
        workflow_marts.workflow_steps_mart,
        workflow_marts.workflows_mart,
        workflow_marts.workflow_chains,
        shop_mart.shops_mart,
        shop_store.shop_store_profile,
        shop_store.shop_gmv_vs_cohort,
        shop_store.shop_support_terms,
        shop_onboarding.shop_activation,
        shop_onboarding.shop_funnel_progress,
        shop_onboarding.shop_funnel_steps,
        shop_workflows.shop_workflow_counts,
        shop_workflows.shop_integration_apps,
        shop_workflows.shop_first_workflow,
        shop_workflows.shop_app_pairs,
    ),
    "Facts": (
        merchants.merchant_facts,
        merchants.merchant_facts_by_shop,
        weekly.weekly_funnel_snapshot,
        workflow_facts.workflow_facts,
        suite.suite_facts,
        install_facts.install_billing_wide,
        install_facts.install_analytics_wide,
        install_facts.install_entitlements,
        install_facts.install_notes,
        install_facts.launch_sessions,
        install_facts.mixed_time_parse,
        install_facts.groomed_install_export,
        install_facts.json_flatten_columns,
        customers.customer_workflows,
        customers.customer_steps,
        customers.customer_charges,
    ),
    "Usage": (
        tasks.task_billing_flags,
        tasks.workflow_runs,
        tasks.event_funnel_phase,
        metadata.task_metadata_flat,
        metadata.json_path_discovery,
        workflow_stats.workflow_run_stats,
        workflow_stats.step_run_stats,
        workflow_stats.workflow_engagement,
        workflow_stats.workflow_activity,
        transfers.workflow_data_moved,
        templates.top_app_chains,
        lineage.task_run_trees,
        lineage.task_replay_chains,
        estimates.approx_rolling_activity,
        estimates.approx_execution_quantiles,
    ),
    "Revenue": (
        booking.daily_revenue_snapshot,
        booking.custom_app_daily_revenue,
        booking.revenue_ledger_repair,
        ledger_audits.ledger_gaps,
        ledger_audits.usage_reconciliation,
        ledger_audits.duplicate_charges,
        trends.daily_arr_series,
        trends.monthly_revenue_movements,
        trials.trial_conversion,
        payout_values.payout_ltv,
    ),
    "Growth": (
        attribution.first_touch_attribution,
        attribution.install_sources,
        attribution.revenue_by_install_source,
        visitors.prefixed_first_visit,
        visitors.url_parameter_decode,
        visitors.visitor_identity_clusters,
        lifecycle.install_sessions,
        lifecycle.weekly_churn,
        lifecycle.daily_installed_base,
        cohorts.cohort_funnel_conversion,
        cohorts.cohort_retention,
        conversion.activation_drivers,
        conversion.suite_cross_sell,
    ),
    "Quality": (
        freshness.source_freshness,
        audits.dq_not_null,
        audits.dq_unique,
        audits.dq_relationships,
        audits.dq_orphan_percent,
        audits.dq_boolean_both_values,
        audits.dq_accepted_values,
    ),
    "Streaming": (
        event_streams.stream_event_ingest,
        event_streams.stream_funnel_progress,
        event_streams.stream_quick_uninstalls,
        task_streams.stream_daily_usage,
        task_streams.stream_activation,
        install_streams.stream_shop_upsert,
    ),
    "Learning": (
        scores.activation_propensity,
        scores.install_churn_risk,
        segments.shop_usage_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
