"""Per-run job configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

MAIN_APP = "main"

# The other apps in the suite, in priority order for shop acquisition attribution.
RELATED_APPS = (
    "blog",
    "gate",
    "upload",
    "options",
    "money",
    "parcel",
    "page",
    "survey",
    "bundle",
)

# Integrations available only on higher-tier plans.
PRO_APPS = (
    "sms",
    "email",
    "custom",
    "segment",
    "hubspot",
    "salesforce",
    "twilio",
    "odoo",
    "recharge",
    "recharge_legacy",
    "api",
    "webhook",
    "json_webhook",
    "quickbooks",
    "gorgias",
    "ftp",
    "image",
    "openai",
    "chatgpt",
    "shipstation",
    "airtable",
    "data",
    "dalle",
    "square",
    "klaviyo",
    "webrequest",
)

# Utility apps that only pass data between workflow steps.
UTILITY_APPS = ("transform", "filter", "loop", "delay", "logs", "iterator")

# App name substrings that mark a workflow as a primary use case (PUC).
PUC_KEYWORDS = ("googlesheets", "recharge", "options", "parcel", "openai", "slack")

# Store plans of shops that still exist but are no longer active.
INACTIVE_PLANS = ("frozen", "fraudulent", "paused", "dormant", "cancelled")


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock, so equal settings give equal results.

    Attributes:
        as_of: Logical run time, as a naive UTC datetime. Staging models exclude records created
            at or after it, and trailing windows and snapshots are anchored to its date.
        time_zone: Business time zone. Columns ending in ``_pt`` are in this zone.
        out_dir: Directory for output tables. If unset, jobs that must write data use a new
            scratch directory, and reports remain lazy views.
        lookup_dir, payout_dir: CSV directories for the manually maintained lookups and the payout
            exports. If unset, jobs read the tables of raw lines ingested from those files.
        line_end: Line separator for those files. A line feed also handles Windows (CRLF) files.
        landing_dir: Directory of the raw tables that streaming jobs read, if different from that
            of the other raw tables.
        use_stored: Read upstream models from ``out_dir`` when materialized there, instead of
            recomputing them. This is much cheaper, but only as fresh as their last build.
        activation_tasks: Number of billable tasks required for a shop to count as activated.
        range_rows: Maximum rows in a partition of an upserted table before it is split.
            This bounds the number of rows rewritten for a single changed key.
        period: Partition granularity of the quick uninstalls stream: 'day', 'week' or 'month'. A
            batch rewrites only affected partitions; longer periods suit low-volume feeds.
        stream_interval: Trigger interval for streaming jobs, such as '1 minute'.
            If unset, the job processes all available files and stops.
        admin_url, recordings_url: Per-shop URL templates; ``{shop}`` is the shop's subdomain.
    """

    as_of: datetime = datetime(2025, 6, 30)
    time_zone: str = "America/Los_Angeles"
    out_dir: str | None = None
    lookup_dir: str | None = None
    payout_dir: str | None = None
    line_end: str = "\n"
    landing_dir: str | None = None
    use_stored: bool = False
    activation_tasks: int = 50
    range_rows: int = 250_000
    period: str = "day"
    stream_interval: str | None = None
    sibling_apps: tuple[str, ...] = RELATED_APPS
    pro_apps: tuple[str, ...] = PRO_APPS
    glue_apps: tuple[str, ...] = UTILITY_APPS
    puc_keywords: tuple[str, ...] = PUC_KEYWORDS
    zombie_plans: tuple[str, ...] = INACTIVE_PLANS
    admin_url: str = "https://admin.product.example/shops/{shop}"
    recordings_url: str = "https://recordings.product.example/sessions?user_id={shop}"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a naive time in UTC")

    @property
    def day(self) -> date:
        """The UTC date of the run."""
        return self.as_of.date()

    @property
    def apps(self) -> tuple[str, ...]:
        """All apps in the suite, starting with the main app."""
        return (MAIN_APP, *self.sibling_apps)

    def days_ago(self, days: int) -> date:
        """Return the start date of a trailing window of ``days`` days, which begins at midnight."""
        return self.day - timedelta(days=days)


DEFAULT_SETTINGS = Settings()
