"""Raw source tables and their declared schemas.

Timestamps are in UTC. A shop is identified by its subdomain, named ``uuid`` in the app tables and
``user_id`` in the tracking tables. JSON documents are stored as string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.relations import Source

# Columns added by the loader: the soft-delete flag and the load time in epoch milliseconds.
LOADER_PREFIX = "__hevo"
DELETED = "__hevo__marked_deleted"
LOADED_AT = "__hevo__loaded_at"

_LOADER_COLUMNS = f"{DELETED} boolean, {LOADED_AT} bigint"

INSTALLS = Source(
    "shop_installs",
    f"""_id string, uuid string, _created_at timestamp_ntz, provider string, status string,
    shopify string, billing string, analytics string, wizard string,
    entitlements array<struct<name: string, value: string, status: string>>,
    meta array<struct<name: string, value: string>>,
    utm_source string, utm_campaign string, utm_medium string, referer string,
    scopes string, oauth_account string, shop_group string, {_LOADER_COLUMNS}""",
)

WORKFLOWS = Source(
    "workflows",
    f"""_id string, uuid string, created_at timestamp_ntz, updated_at timestamp_ntz,
    created_by string, name string, description string, workflow_key string, tags array<string>,
    is_premium boolean, enabled boolean, template string, setup string, {_LOADER_COLUMNS}""",
)

STEPS = Source(
    "workflow_steps",
    f"""_id string, automation string, trigger_type string, weight int, app string, entity string,
    action_name string, operation_id string, trigger_key string, trigger_name string,
    metadata string, created_at timestamp_ntz, _created_at timestamp_ntz, {_LOADER_COLUMNS}""",
)

TASKS = Source(
    "workflow_tasks",
    f"""_id string, uuid string, _created_at timestamp_ntz, status string, metadata string,
    {_LOADER_COLUMNS}""",
)

TRANSFERS = Source(
    "task_transfers",
    "transfer_id bigint, task_id string, records bigint, sent_at timestamp_ntz",
)

CHARGES = Source(
    "usage_charges",
    f"""_id string, uuid string, merchant_id string, subscription_id string, billed_count bigint,
    billed_amount double, created_at timestamp_ntz, {LOADED_AT} bigint""",
)

LEDGER = Source(
    "revenue_ledger",
    """id bigint, dt date, user_id string, uuid string,
    daily_plan_revenue double, daily_usage_revenue double, inc_amount double""",
)

PROFILES = Source(
    "app_users",
    """id string, uuid string, createdat timestamp_ntz, updatedat timestamp_ntz,
    uuid_ts timestamp_ntz, received_at timestamp_ntz,
    analytics_gmv double, analytics_orders bigint, analytics_currency string,
    shopify_createdat timestamp_ntz, shopify_inactiveat timestamp_ntz,
    shopify_planname string, shopify_plandisplayname string, support_lastreplyat timestamp_ntz,
    apps_main_uninstalledat timestamp_ntz, apps_main_activatedat date, apps_main_appsused string,
    apps_main_reviewrequestedat timestamp_ntz, apps_main_reviewedat timestamp_ntz""",
    columns_per_app="apps_{app}_isactive boolean, apps_{app}_installedat timestamp_ntz",
)

EVENTS = Source(
    "app_events",
    """id string, user_id string, source string, event string, handle string, workflow_id string,
    ts timestamp_ntz, received_at timestamp_ntz""",
)

PAGE_VIEWS = Source(
    "page_views",
    """id string, anonymous_id string, user_id string, ts timestamp_ntz,
    context_campaign_source string, context_campaign_name string, context_campaign_medium string,
    context_campaign_content string, context_page_referrer string, context_page_url string""",
)

RATES = Source(
    "currency_rates",
    "base_currency_id string, quote_currency_id string, rate_date date, rate double",
)

_FILE_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
LOOKUP_LINES = Source("lookup_lines", _FILE_LINES_SCHEMA, files_setting="lookup_dir")
PAYOUT_LINES = Source("payout_lines", _FILE_LINES_SCHEMA, files_setting="payout_dir")


def live(rows: DataFrame) -> DataFrame:
    """Keep rows whose soft-delete flag is false. A null flag counts as neither live nor deleted."""
    return rows.filter(F.col(DELETED) == F.lit(False))
