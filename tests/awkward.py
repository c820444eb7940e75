"""Generate small source tables that cover edge cases. All names and texts are synthetic.

Values are drawn from small pools, so nulls, ties, duplicates, orphaned foreign keys and timestamps
within a microsecond of a boundary are all common. One user and one conversation are hot keys.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallymart.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tallymart.sources.schemas import MESSAGE_IMAGE, SUBSCRIPTION_IMAGE
from tests.support import at

# Period boundaries, month ends, and a timestamp in New York's DST gap.
BOUNDARY_TIMES = [
    at(text)
    for text in (
        "2025-01-01",
        "2025-08-31 09:00",
        "2025-11-30",
        "2026-01-01",
        "2026-03-08 02:30",
        "2026-04-20",
        "2026-05-01",
        "2026-06-01",
        "2026-06-29 14:00",
        "2026-06-30 13:00",
        "2026-06-30 14:00",
    )
]
SPANS = [timedelta(), MINUTE, 5 * MINUTE, 10 * MINUTE, 30 * MINUTE, HOUR, DAY]

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "é", "～", "\U0001f600"]
MODELS = ["swift", "Swift", "sage", "owl", ""]
PLANS = ["plan_free", "plan_basic", "plan_ultra", "plan_trial"]
RATINGS = ["1", "2", "3", "4", "5", "5", " 4", "five", "", "٣", "05"]
TOKEN_COUNTS = [0, 0, 1, 7, 40, 300, 900, -1, 2**31 - 1]
BLANK_LOGS = [None, None, "", " \t\r\n"]
NON_BLANK_LOGS = ["timed out", "false", " ", "\x0b", " x "]


class _RowGenerator(random.Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def pick(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def parent(self, rows: list[dict]) -> dict:
        """Pick a parent row: the first about a third of the time, occasionally a missing one."""
        missing_parent = {"id": "unknown", "created_at": None}
        return self.choices([rows[0], missing_parent, self.choice(rows)], [7, 1, 12])[0]

    def near(self, base_time: datetime | None = None) -> datetime:
        jitter = self.choice([0, 0, 1, -1]) * MICROSECOND
        offset = self.choice([1, 1, -1]) * self.choice(SPANS)
        return (base_time or self.choice(BOUNDARY_TIMES)) + offset + jitter

    def ids(self, prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)] + EDGE_CASE_IDS

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6) + [self.choice(rows)] * 20
        return self.sample(rows, len(rows))

    def subscription(self, subscription_id: str, users: list[dict]) -> dict:
        start = self.near()
        term_end = start + self.choice([0, 1, 89, 90, 91, 92, 365, 546, 547, -3]) * DAY
        return {
            "id": subscription_id,
            "user_id": self.maybe(self.parent(users)["id"]),
            "plan_id": self.pick([*PLANS, *PLANS, "PLAN_BASIC", "plan_gone"]),
            "start_time": self.maybe(start),
            "end_time": self.pick(
                [term_end, max(self.near(), self.near()), self.near(start)]
            ),
            "active_status": self.pick(["Active", "Expired", "Expired", "expired"]),
        }

    def message(
        self, message_id: str, conversations: list[dict], failure_at: datetime | None
    ) -> dict:
        conversation = self.parent(conversations)
        failed = failure_at or self.random() < 0.3
        typical_tokens = 0 if failed else self.randint(1, 500)
        sent_at = self.pick([self.near(), self.near(conversation["created_at"])])
        return {
            "id": message_id,
            "conversation_id": self.maybe(conversation["id"]),
            "model_id": self.pick([*MODELS, *MODELS, "unlisted"]),
            "prompt_text": self.pick(["", "two\nlines", "\U0001f600" * 3]),
            "prompt_tokens": self.pick(TOKEN_COUNTS),
            "completion_tokens": self.choice(
                [typical_tokens] * 3 + [self.pick(TOKEN_COUNTS)]
            ),
            "error_log": self.choice(NON_BLANK_LOGS if failed else BLANK_LOGS),
            "attachment_log": self.choice(NON_BLANK_LOGS + BLANK_LOGS),
            "output_file_log": self.choice(NON_BLANK_LOGS + BLANK_LOGS),
            "created_at": failure_at or sent_at,
            "is_error": bool(failed),
        }

    def review(self, review_id: str, foreign_key: str, parents: list[dict]) -> dict:
        parent = self.parent(parents)
        return {
            "id": review_id,
            foreign_key: self.maybe(parent["id"]),
            "rating": self.pick(RATINGS),
            "category": self.pick(["wrong", "Wrong", "slow", ""]),
            "created_at": self.maybe(self.near(parent["created_at"])),
        }

    def snapshot(self, model_id: str, day: date) -> dict:
        prices = [
            None,
            Decimal(0),
            Decimal("0.000001"),
            Decimal("0.25"),
            Decimal("9999.999999"),
        ]
        updated_at = (
            datetime(day.year, day.month, day.day)
            - self.choice([0, 0, 1, 30, 200]) * DAY
        )
        return {
            "id": model_id,
            "snapshot_date": day,
            "provider": self.pick(["north", "North"]),
            "prompt_price_per_1k": self.choice(prices),
            "completion_price_per_1k": self.choice(
                [None, *[Decimal("0.5")] * 2, prices[2]]
            ),
            "max_context_window": self.pick([0, 340, 1000]),
            "updated_at": self.maybe(self.near(updated_at)),
        }

    def changes(
        self, rows: list[dict], image_columns: list[str], time_col: str
    ) -> list[dict]:
        """Generate CDC events: inserts for most rows, then some updates, deletes and re-inserts."""
        events = [("insert", row) for row in rows if self.random() < 0.95]
        for _ in range(len(rows) // 2):
            row, column = self.choice([rows[0], *self.choices(rows, k=2)]), self.choice(
                image_columns[1:]
            )
            updated_row = self.choice([row, {**row, column: self.choice(rows)[column]}])
            op = self.choice(["update", "update", "delete", "insert"])
            events.append((op, {"id": row["id"]} if op == "delete" else updated_row))
        return self.redelivered(
            [
                {
                    "lsn": 2**53 + i,
                    "op": op,
                    "committed_at": self.near(row.get(time_col)),
                }
                | {column: row.get(column) for column in image_columns}
                for i, (op, row) in enumerate(events)
            ]
        )

    def feed_record(self, change: dict) -> dict:
        row_image = {column: change[column] for column in MESSAGE_IMAGE}
        payload = json.dumps(row_image, default=lambda ts: f"{ts.isoformat()}Z")
        source_tables = [
            "messages",
            "messages",
            "users",
            "user_subscriptions",
            "Messages",
            "a/b=c",
            "",
        ]
        return change | {
            "source_table": self.choice(source_tables),
            "payload": self.pick([payload, payload, payload, payload[:-9], "", "[]"]),
        }

    def log_row(self) -> dict:
        start = self.choice(BOUNDARY_TIMES) - self.choice([0, 2]) * HOUR
        return {
            "proc_name": self.choice(
                ["load_users", "load_users", "load_facts", "Load_Facts"]
            ),
            "status": self.choice(
                ["RUNNING", "RUNNING", "SUCCESS", "SUCCESS", "FAILED", "failed"]
            ),
            "start_time": start,
            "end_time": self.maybe(self.near(start)),
            "rows_affected": self.pick(TOKEN_COUNTS),
            "error_message": self.pick(EDGE_CASE_IDS),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table. The output is deterministic for a given seed."""
    gen = _RowGenerator(seed)
    users = [
        {"id": user_id, "created_at": gen.maybe(gen.near())}
        for user_id in gen.ids("u", 30)
    ]
    conversations = [
        {
            "id": conversation_id,
            "user_id": gen.maybe(gen.parent(users)["id"]),
            "created_at": gen.maybe(min(gen.near(), gen.near())),
        }
        for conversation_id in gen.ids("c", 60)
    ]
    conversations[0] |= {"user_id": users[0]["id"], "created_at": BOUNDARY_TIMES[0]}
    subscriptions = [
        gen.subscription(subscription_id, users[:-3])
        for subscription_id in gen.ids("s", 380)
    ]
    outage_times = [
        at("2026-06-30 13:50") + gen.randint(0, 600) * SECOND for _ in range(140)
    ]
    messages = [
        gen.message(message_id, conversations, None) for message_id in gen.ids("m", 700)
    ]
    messages += [
        gen.message(f"e{i}", conversations, ts) for i, ts in enumerate(outage_times)
    ]
    reviews = [
        gen.review(review_id, "message_id", messages[::3])
        for review_id in gen.ids("r", 400)
    ]
    snapshot_dates = sorted(
        {ts.date() + offset * DAY for ts in BOUNDARY_TIMES[1:] for offset in (0, 1)}
    )
    snapshots = [
        gen.snapshot(model_id, day)
        for day in snapshot_dates
        for model_id in gen.sample(MODELS, 3)
    ]
    message_changes = gen.changes(messages, list(MESSAGE_IMAGE), "created_at")
    plan_terms = zip(PLANS, ["Free", "Basic", "Ultra", "Trial"], [900, 3000, None, 0])
    return {
        "app_users": users,
        "app_reviews": [
            gen.review(review_id, "user_id", users) for review_id in gen.ids("v", 80)
        ],
        "chat_conversations": conversations,
        "chat_messages": gen.redelivered(messages[:20] + messages[40:]),
        "message_reviews": gen.redelivered(reviews),
        "user_subscriptions": subscriptions,
        "subscription_plans": [
            {"id": plan_id, "plan_type": plan_type, "monthly_token_limit": limit}
            for plan_id, plan_type, limit in plan_terms
        ],
        "model_snapshots": gen.redelivered(snapshots),
        "message_changes": message_changes,
        "subscription_changes": gen.changes(
            subscriptions, list(SUBSCRIPTION_IMAGE), "start_time"
        ),
        "change_feed": gen.redelivered(
            [
                gen.feed_record(row | {"lsn": i})
                for i, row in enumerate(message_changes[:150])
            ]
        ),
        "load_logs": gen.redelivered([gen.log_row() for _ in range(110)]),
    }
