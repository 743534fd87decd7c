"""Synthetic raw test tables with ties, duplicates, nulls and other edge cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.made_up import FUNNEL_CSV_LINES, make_csv_rows, write_tables
from tillhouse import Settings
from tillhouse.sources.tables import DELETED, LOADED_AT


class EdgeCaseTableGenerator:
    """Samples each column from a few edge-case values, skewing a third of the rows to one shop."""

    SHOPS = (
        *"abcdefghijkl",
        "A",
        " a",
        "ä",
        "\uffee",
        "📦",
        "",
        None,
        "staff",
        "custom",
        "both",
    )

    # Timestamps near the cutoff, the trailing window boundaries and both DST transitions.
    EDGES = (
        "2023-06-29 12:00",
        "2024-03-10 02:30",
        "2024-03-10 10:00",
        "2024-11-03 08:30",
        "2024-11-03 09:10",
        "2025-01-01 00:00",
        "2025-04-01 00:00",
        "2025-05-31 00:00",
        "2025-06-01 00:00",
        "2025-06-01 07:00",
        "2025-06-23 00:00",
        "2025-06-29 00:00",
        "2025-06-30 00:00",
        "2025-07-01 08:00",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        views = [{"id": f"{n:04d}", **self.view()} for n in range(150)]
        charges = [self.charge() for _ in range(300)]
        events = [self.event() for _ in range(400)]
        tables = dict(
            shop_installs=[self.install() for _ in range(150)],
            workflows=[self.workflow() for _ in range(80)],
            workflow_steps=[self.step() for _ in range(600)],
            workflow_tasks=[self.task(task_id) for task_id in range(1, 1001)],
            usage_charges=charges + charges[:20] + charges[:5],
            revenue_ledger=[self.booking() for _ in range(300)],
            app_users=[
                self.profile(shop)
                for shop in (*filter(None, self.SHOPS), "hot", *"tuvwxyz")
            ],
            app_events=events
            + [{**event, "received_at": self.time()} for event in events[:80]],
            page_views=views + views[:30],
            currency_rates=[self.rate() for _ in range(40)],
            payout_lines=make_csv_rows(
                may=[self.payout() for _ in range(200)], june=["", " "]
            ),
            lookup_lines=make_csv_rows(
                staff_subdomains=["staff ", "", " staff", '"both",surplus', ","],
                custom_apps=[
                    "custom, 1.50, 2024-01-01,",
                    "custom, 2.255, 2025-06-30, 2025-06-30",
                    "both, 3, 2023-01-01, 2025-06-29",
                    "a, much, 2024-02-30, 2025-12-01",
                    "undated",
                    ", 1, 2024-01-01,",
                ],
                funnel_steps=[
                    *FUNNEL_CSV_LINES,
                    "Again,draft,5,workflow",
                    "Unordered,rename,soon,flow",
                ],
                unrelated=["ignored"],
            ),
            task_transfers=[self.transfer() for _ in range(600)],
        )
        for install in tables["shop_installs"][:16:2]:
            install["billing"] = self.trial()
        return write_tables(output_dir, **tables)

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return (
            common_value if self.random.random() < 0.85 else self.one_of(*rare_values)
        )

    def shop(self):
        return "hot" if self.random.random() < 1 / 3 else self.one_of(*self.SHOPS)

    def id_below(self, limit: int) -> str:
        return f"{self.random.randrange(limit):04d}"

    def flag(self):
        return self.one_of(True, True, False, None)

    def time(self) -> datetime:
        jitter = timedelta(seconds=self.one_of(0, 0, 0, -0.000001, 0.000001, 59))
        return datetime.fromisoformat(self.one_of(*self.EDGES)) + jitter

    def number(self):
        return self.one_of(
            0, 7, 29.99, "14.50", -2.5, 0.004, 100, 999_999_999.5, "", "on request"
        )

    def millis(self):
        return self.one_of(
            1751241600000, 1751241599999, "1730624400000", 1760000000000, "soon"
        )

    def iso_time(self):
        utc_offset = self.one_of("", "Z", "-05:00", "+05:30")
        return self.mostly(
            self.time().isoformat() + utc_offset, "", "never", "2025-02-30T00:00:00"
        )

    def some(self, **fields):
        """Return the fields as a dict, randomly omitting some and setting others to null."""
        return {
            k: self.mostly(v, v, None)
            for k, v in fields.items()
            if self.random.random() < 0.93
        }

    def document(self, **fields):
        text = json.dumps(self.some(**fields), separators=(",", ":"))
        return self.mostly(
            text, text, None, text[:-1], text[: len(text) // 2], "", "[1]", "{}"
        )

    def several(self, make_item):
        return self.mostly(
            [self.mostly(make_item(), None) for _ in range(self.one_of(0, 1, 1, 4))],
            None,
        )

    def loaded(self) -> dict:
        loaded_at = (self.time() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        return {
            DELETED: self.mostly(False, True, None),
            LOADED_AT: loaded_at,
            "uuid": self.shop(),
        }

    def install(self) -> dict:
        return self.loaded() | {
            "_created_at": self.time(),
            "provider": self.mostly("shopify", "direct", "assistant", None),
            "status": self.mostly(
                self.one_of("active", "uninstalled"), "banned", "Active", None
            ),
            "shopify": self.document(
                name=self.one_of("Shop", 'The "Shop"'),
                plan_name=self.mostly(
                    self.one_of("basic", "frozen"), "staff", "affiliate"
                ),
                currency=self.one_of("USD", "EUR", "GBP", "usd", "XXX"),
                country="US",
                created_at=self.iso_time(),
                updated_at=self.one_of(
                    self.iso_time(), self.millis(), -1, "1730624400123456789"
                ),
            ),
            "billing": self.billing(),
            "analytics": self.document(
                initial=self.some(
                    orders_count=self.one_of(3, "4"), orders_gmv=self.number()
                ),
                orders=self.mostly(
                    self.some(count=5, gmv=self.number()), "unknown", [1]
                ),
            ),
            "wizard": self.document(
                builder=self.some(step=self.one_of("complete", "Complete", "")),
                Tours=self.several(
                    lambda: self.some(name="é", seen=self.flag(), tags=[[], [1]])
                ),
                **{"team-size": 2, "Team": {"size": "big"}, "it's": {}},
            ),
            "entitlements": self.several(
                lambda: {
                    "name": self.one_of("support", "price_per_action", None),
                    "value": self.one_of("csm", "CSM", "0.01", None),
                }
            ),
            "meta": self.several(
                lambda: {
                    "name": self.mostly("launchsessiondate", "note", None),
                    "value": self.mostly(
                        str(self.time().date()), "tbd", "2025-01-02T03:04:05", None
                    ),
                }
            ),
            "utm_source": self.one_of("News", " news ", "", None),
            "utm_campaign": self.one_of("spring", None),
            "utm_medium": self.one_of("email", None),
            "referer": self.one_of("https://elsewhere.example", None),
        }

    def billing(self):
        numeric_fields = (
            "days_complete",
            "percent_used",
            "used",
            "balance_used",
            "balance_remaining",
        )
        plan = self.some(
            id=self.one_of("p1", 17),
            interval=self.one_of("annual", "monthly", None),
            start=self.millis(),
            trial_ends=self.millis(),
            updated_at=self.iso_time(),
            billing_on=self.one_of("2025-07-01T00:00:00", "2025-07-01", ""),
            automation=self.some(count=self.number(), status="ok"),
            **{name: self.number() for name in numeric_fields},
        )
        return self.document(
            plan_name="basic",
            plan_price=self.number(),
            plan_interval=self.one_of("annual", "Annual"),
            plan_start=self.millis(),
            method=self.some(
                name=self.one_of("shopify", "chargebee", "Cash"), shopify_id=2**60
            ),
            overage=self.some(last_count=self.number(), bucket_end=self.millis()),
            plan=plan,
        )

    def trial(self):
        end_date = datetime.fromisoformat(
            self.one_of("2025-02-24", "2025-02-27", "2025-05-31")
        )
        end_millis = (end_date - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        ) - self.one_of(0, 1)
        plan = self.some(
            trial_ends=end_millis, trial_days=self.one_of(7, "7.0", 14, 1.5)
        )
        return self.document(plan_name="basic", plan_price=self.number(), plan=plan)

    def workflow(self) -> dict:
        auto_created_template = "shopify/order/send_order_report_card_email"
        return self.loaded() | {
            "created_at": self.mostly(self.time(), None),
            "updated_at": self.mostly(self.time(), None),
            "created_by": self.one_of("someone@ourstaff.example", "OURSTAFF", None),
            "name": self.one_of("Tag orders", "在庫", None),
            "tags": self.several(lambda: "tag"),
            "is_premium": self.flag(),
            "enabled": self.flag(),
            "template": self.mostly(
                self.one_of("", "t", "T"), None, auto_created_template
            ),
        }

    def step(self) -> dict:
        return self.loaded() | {
            "automation": self.mostly(
                self.one_of("0001", self.id_below(90), self.id_below(90)), None
            ),
            "trigger_type": self.mostly(
                self.one_of("input", "output"), "Input", "", None
            ),
            "weight": self.one_of(0, 0, 1, 2, 10, -1, None),
            "app": self.mostly(
                self.one_of("sms", "filter", "Slack", "shop"), "SMS", "", None
            ),
            "entity": self.one_of("order", "", None),
            "action_name": self.one_of("created", "", None),
            "operation_id": self.one_of(
                None, None, "", "order", "order_order_x", "reorder_x"
            ),
            "trigger_key": self.one_of("key", "", None),
            "trigger_name": self.one_of("In: x", "OIn: ut: y", None),
            "metadata": self.document(description=self.one_of("", "Does a • thing", 5)),
            "created_at": self.mostly(self.time(), None),
            "_created_at": self.mostly(self.time(), None),
        }

    def task(self, task_id: int) -> dict:
        def pick_related_task_id() -> str:
            return self.one_of(
                f"{task_id - 1:04d}", f"{task_id - 1:04d}", "0002", self.id_below(1100)
            )

        reason = self.mostly(None, "unbilled_automation_entitlement", "trial")
        return self.loaded() | {
            "_created_at": self.mostly(self.time(), self.time(), None),
            "status": self.mostly(
                self.one_of("success", "fail", "stop"), "ready", "skip", None
            ),
            "metadata": self.document(
                trigger=self.some(
                    _id=self.id_below(50),
                    step_type=self.mostly("input", "output", "Input"),
                    trigger_key=self.one_of("sms", "SMS"),
                ),
                automation=self.some(_id=self.id_below(90), automation_name="input"),
                parents=self.several(lambda: self.some(task_id=pick_related_task_id())),
                depth_parent_id=self.mostly(
                    pick_related_task_id(), None, None, None, f"{task_id:04d}"
                ),
                replay_of=self.one_of(None, pick_related_task_id()),
                execution_time=self.mostly(
                    self.random.randrange(900), "12", -5, 1.5, "slow"
                ),
                unbillable_reason=reason,
                is_test=self.one_of(True, False, False, "true", 1),
                active=self.one_of(False, "no"),
                child_fails=0,
                Memory=1,
                memory=self.one_of(2, None),
            ),
        }

    def transfer(self) -> dict:
        return {
            "task_id": self.mostly(
                self.one_of(self.id_below(30), self.id_below(1100)), None
            ),
            "records": self.one_of(1, 1, 250, 0, -1, None),
            "sent_at": self.one_of("2025-06-01 00:00", "2025-06-01 00:01", None),
        }

    def charge(self) -> dict:
        return self.loaded() | {
            "merchant_id": self.mostly(
                self.one_of(self.id_below(8), self.id_below(150)), None
            ),
            "billed_amount": self.one_of(0.1, 0.2, 2.55, 0.0, -3.0, None),
            "created_at": self.time(),
        }

    def booking(self) -> dict:
        start_date = self.one_of(
            date(2025, 2, 25), date(2025, 3, 28), date(2025, 5, 28), date(2025, 6, 27)
        )
        return {
            "dt": start_date + timedelta(days=self.random.randrange(4)),
            "user_id": self.mostly(self.id_below(14), "custom-app-custom"),
            "uuid": self.one_of(*"abcdefgh", "hot", None),
            "daily_plan_revenue": self.one_of(1.0, 1.0, 29.99 / 30, 0.0, None),
            "daily_usage_revenue": self.one_of(0.0, 0.3, None),
            "inc_amount": self.one_of(1.0, 1.3, 0.7),
        }

    def profile(self, user_id: str) -> dict:
        timestamp_columns = [
            "createdat",
            "updatedat",
            "uuid_ts",
            "support_lastreplyat",
            "apps_main_reviewedat",
        ]
        timestamp_columns += [
            "apps_main_uninstalledat",
            *(f"apps_{app}_installedat" for app in Settings().apps),
        ]
        return {
            "id": user_id,
            "uuid": self.one_of(user_id, user_id, self.shop(), None),
            "received_at": self.time(),
            "analytics_gmv": self.one_of(1500.0, 3000.0, 3000.01, None),
            "analytics_currency": self.one_of("USD", "EUR", "eur", None),
            "shopify_planname": self.one_of("basic", "unlimited", None),
            "apps_main_activatedat": self.one_of(self.time().date(), None),
            "apps_main_appsused": self.one_of(
                "sms,filter,sms,filter", "loop", "b,,A, loop", "", None
            ),
            **{name: self.one_of(self.time(), None) for name in timestamp_columns},
            **{f"apps_{app}_isactive": self.flag() for app in Settings().apps},
        }

    def event(self) -> dict:
        events_by_source = {
            "lifecycle": ("install", "uninstall"),
            "flow": ("step_pick", "builder_draft", "builder_store", "rename"),
            "workflow": ("draft", "draft", "switch_on", "rename"),
        }
        source = self.one_of("lifecycle", "lifecycle", "lifecycle", "flow", "workflow")
        return {
            "id": self.id_below(350),
            "user_id": self.shop(),
            "source": source,
            "event": self.mostly(
                self.one_of(*events_by_source[source]), "INSTALL", "builder_store", None
            ),
            "handle": self.mostly("main", "blog", None),
            "workflow_id": self.one_of(self.id_below(90), None),
            "ts": self.time(),
            "received_at": self.time(),
        }

    def view(self) -> dict:
        path = self.one_of(
            "/Apps/Main/Install", f"/workflows/{self.id_below(20)}", "/workflows/"
        )
        query = self.one_of(
            "",
            "?q=a%2Bb+c%20d&flag&=x&q=",
            "?q=caf%C3%A9&q=%F0%9F%93%A6&r=x%3D1=2?3",
            "?q=100%&q=%zz&q=bad%FF&q=%C3&q=%+1",
            "?q=undefined&q=%75ndefined&q=%EF%BF%BD&q=%2520",
            "#top?q=1",
            "/workflows/0001?q=1#x&y=2",
        )
        host = self.one_of("https://app.product.example", "https://www.product.example")
        return {
            "anonymous_id": self.mostly(self.id_below(90), "a", None),
            "user_id": self.one_of(self.shop(), self.one_of(*self.SHOPS), None),
            "ts": self.time(),
            "context_campaign_source": self.one_of("Ads", "", " ", None),
            "context_campaign_name": self.one_of("summer", "", None),
            "context_campaign_medium": self.one_of("cpc", None),
            "context_page_referrer": self.one_of(
                "https://www.search.example/?q=apps.market.example",
                "www.search.example",
                "",
                None,
            ),
            "context_page_url": self.mostly(host + path + query, None),
        }

    def rate(self) -> dict:
        return {
            "base_currency_id": self.mostly("USD", "usd", "EUR"),
            "quote_currency_id": self.one_of("EUR", "GBP", "eur", "USD"),
            "rate_date": self.one_of("2024-07-01", "2025-06-26", "2025-06-27"),
            "rate": self.one_of(0.5, 2.0, None),
        }

    def payout(self) -> str:
        timestamp = f"{self.time():%Y-%m-%d %H:%M:%S}"
        fields = [
            "2025-05",
            self.mostly(
                self.one_of("", '"Plan, monthly"', '"the ""big"" plan"'), '"left open'
            ),
            self.mostly(f"{self.shop()}.shops.example", "", '""', '"a.shops.example"'),
            "US",
            self.mostly(
                f"{timestamp} UTC",
                timestamp,
                "",
                "pending",
                "2025-02-30 00:00:00 UTC",
                f" {timestamp}",
            ),
            "recurring",
            "main",
            self.mostly(
                self.one_of("14.50", "-9", '"0.10"'),
                "",
                "n/a",
                '"1,204.00"',
                "1e3",
                " 1",
            ),
            "0.43",
        ]
        return ",".join(fields[: self.mostly(9, 8, 8, 7, 1)])
