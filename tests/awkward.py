"""Generate small extracts full of edge cases. All names, addresses and malformed lines are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common.
Each feed is skewed, with one hot key accounting for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerfold.banking.feeds import ACCOUNTS, ADULT_AGE, CUSTOMERS, FEEDS, TRANSACTIONS
from ledgerfold.functions.utc import instant
from ledgerfold.plans.extract import TODAY
from tests.support import make_arrow_table

_BOUNDARY_TIMESTAMPS = [
    *(
        instant(day)
        for day in (
            "2023-12-01",
            "2024-02-01",
            "2024-03-01",
            "2024-04-01",
            "2024-05-01",
            "2024-06-01",
        )
    ),
    *(instant(time) for time in ("2024-03-08T09:55", "2024-06-23T18:00", "2024-06-28")),
]
_OFFSETS = [
    *(timedelta(microseconds=offset) for offset in (0, 0, 0, -1, 1)),
    *(timedelta(minutes=offset) for offset in (-2, 4, 5, 10)),
    *(timedelta(hours=offset) for offset in (48, 72, 168)),
    timedelta(hours=168, microseconds=1),
]
_MALFORMED_LINES = [
    "",
    "   ",
    "[]",
    "null",
    "7",
    '{"op_type":"I"',
    '{"op_type":"I"} {"op_type":"U"}',
    "connection lost",
]
_FILE_NAMES = [
    "a.json",
    "A.json",
    "b c.json",
    "d+e%20.json",
    "_f.json",
    "g=h:1.json",
    "ü.json.gz",
]
_ARCHIVE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)
_EVENT_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
        "props": pa.string(),
    }
)


class _RandomDataGenerator:
    def __init__(self, seed: int, breaks_fail_rules: bool):
        self.random = random.Random(seed)
        self.breaks_fail_rules = breaks_fail_rules

    def pick(self, *options):
        return self.random.choice(options)

    def key(self, max_key: int) -> int | None:
        return self.random.choices(
            [1, None, self.random.randint(2, max_key)], [6, 1, 12]
        )[0]

    def moment(self) -> datetime:
        return self.pick(*_BOUNDARY_TIMESTAMPS) + self.pick(*_OFFSETS)

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def money(self, *amounts: str) -> Decimal | None:
        return self.maybe(Decimal(self.pick(*amounts)))

    def record(self, feed) -> dict:
        return {
            CUSTOMERS: self._customer,
            ACCOUNTS: self._account,
            TRANSACTIONS: self._transaction,
        }[feed]()

    def _customer(self) -> dict:
        key = self.key(25)
        alternate_id = self.random.randint(1, 400)
        boundary_dob = TODAY - ADULT_AGE + timedelta(days=self.breaks_fail_rules)
        return {
            "customer_id": key,
            "first_name": self.pick(
                "Ana", " Ana ", "ana", "\tAna", "Éva", "😀", "Ａ", "", None
            ),
            "last_name": self.pick("Test", "Test ", 'O\'"Quote"\n', None),
            "email": self.maybe(
                self.pick(
                    *[f"u{key}@x.example", f" U{key}@X.example "] * 3,
                    f"{alternate_id}@y",
                    "none",
                )
            ),
            "phone": self.pick(
                f"({key}) 555-0100",
                f"{key}5550100",
                f"999 0000 {alternate_id}",
                "123456",
                "n/a",
                None,
            ),
            "address": self.pick("1 Road", "2 Road ", "", None),
            "date_of_birth": self.maybe(
                self.pick(
                    *[date(1950, 2, 28)] * 4, boundary_dob, TODAY + timedelta(days=1)
                )
            ),
            "created_date": self.maybe(instant("1969-12-31T23:59:59.999999")),
            "updated_date": self.maybe(self.moment()),
        }

    def _account(self) -> dict:
        key = self.key(60)
        return {
            "account_id": key,
            "customer_id": self.key(28),
            "account_type": self.pick(
                "SAVINGS", " savings", "Checking", "BUSINESS\t", None
            ),
            "account_number": self.maybe(
                self.pick(f"AC{key}", f" AC{key} ", f"AC{key}", "AC2", "")
            ),
            "balance": self.money(
                "0.00", "-0.50", "9999.99", "10000.00", "50000.00", "100000.00", "0.01"
            ),
            "status": self.pick(
                "ACTIVE", " active ", "Active", "ACTIVE", "CLOSED", "frozen", None
            ),
            "opened_date": self.pick(
                date(2024, 3, 31), date(2024, 4, 1), date(2010, 1, 1), None
            ),
            "closed_date": self.pick(None, None, date(2024, 5, 5)),
        }

    def _transaction(self) -> dict:
        payee = f"AC{self.random.randint(1, 70)}"
        return {
            "transaction_id": self.key(150),
            "account_id": self.key(66),
            "transaction_type": self.pick(
                "DEPOSIT",
                "WITHDRAWAL",
                " withdrawal ",
                "Transfer",
                "TRANSFER",
                "FEE",
                None,
            ),
            "amount": self.money(
                "0.00",
                "-20.00",
                "0.01",
                "250.00",
                "499.99",
                "500.00",
                "9999999999999.99",
            ),
            "transaction_date": self.maybe(self.moment()),
            "description": self.pick(
                f"Transfer to {payee}",
                f" Transfer to {payee} ",
                "Transfer to ",
                " x ",
                None,
            ),
            "merchant": self.pick(
                f"Shop {self.random.randint(1, 14)}", " shop 1 ", "Café", " ", None
            ),
            "status": self.pick(
                "PENDING", " pending", "POSTED", "Posted ", "FAILED", "reversed", None
            ),
        }

    def change(self, feed) -> dict:
        op_ts = self.moment()
        allow_null_op_ts = feed is not CUSTOMERS or self.breaks_fail_rules
        return self.record(feed) | {
            "op_type": self.pick(*"IIIIIUUUUDD", "i", " U", None),
            "op_ts": self.maybe(op_ts) if allow_null_op_ts else op_ts,
            "source_ts": self.pick(
                op_ts, op_ts, op_ts + timedelta(milliseconds=5), None
            ),
        }

    def raw(self, feed, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            rescued_data = self.pick(
                '{"amount":"$1,234.50","channel":""}',
                '{"amount":12.5,"channel":7}',
                '{"amount":"-3.123","Channel":"web"}',
                '{"amount":"+5","transaction_date":"29/02/2024 23:59:59"}',
                '{"amount":"-7","transaction_date":"31/02/2024 10:00:00"}',
                '{"channel":"we',
                *[None] * 4,
            )
            lineage = {
                "_file_name": f"load-{self.random.randint(1, 40)}",
                "_load_timestamp": self.moment(),
            }
            rows += [
                self.change(feed) | lineage | {"_rescued_data": rescued_data}
            ] * self.pick(1, 1, 1, 2)
        return rows

    def archive(self, feed, count: int) -> list[dict]:
        lines = []
        for line_no in range(1, count + 1):
            file_index = self.random.randrange(len(_FILE_NAMES))
            fields = self.change(feed) | {
                "score": self.pick(1, 2.5, None),
                "Status": "twin",
                "unset": None,
            }
            if (fields.get("date_of_birth") or TODAY) > TODAY:
                # These files are also processed with a later run date, when this customer would count as a minor.
                fields["date_of_birth"] = date(2024, 8, 1)
            if file_index > 2:
                fields |= {
                    "score": self.pick(3, "high"),
                    "tags": [1, {"a": "b"}],
                    "a.b": self.pick(True, False),
                }
            if self.random.random() < 0.1:
                fields[self.pick(feed.key, "source_ts")] = self.pick(
                    "ID-17", "0000-00-00", "92233720368547758080"
                )
            body = (
                self.pick(*_MALFORMED_LINES)
                if self.random.random() < 0.1
                else json.dumps(fields, default=self._text)
            )
            arrived_at = _BOUNDARY_TIMESTAMPS[file_index] + timedelta(
                days=self.pick(0, 40)
            )
            lines.append(
                {
                    "file_name": _FILE_NAMES[file_index],
                    "line_no": line_no,
                    "arrived_at": arrived_at,
                    "body": body,
                }
            )
        return lines

    def _text(self, value):
        if isinstance(value, datetime):
            local_ts = value.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
            return self.pick(
                value.isoformat(), local_ts.isoformat(), str(value.replace(tzinfo=None))
            )
        return (
            self.pick(float(value), str(value))
            if isinstance(value, Decimal)
            else str(value)
        )

    def event(self) -> dict:
        return {
            "event_id": self.pick(1, 2),
            "ts": self.maybe(self.moment().replace(tzinfo=None)),
            "user_id": self.key(12),
            "event_type": self.pick("error", "Error", "click", "view", None),
            "value": self.pick(1.5, -2.0, float("nan"), float("inf"), None),
            "props": self.pick("{}", None),
        }


def write_extract(
    output_dir: Path, seed: int, size: int = 100, breaks_fail_rules: bool = False
) -> str:
    """Write every table of a synthetic extract as Parquet. A size of 0 produces empty tables."""
    generator = _RandomDataGenerator(seed, breaks_fail_rules)
    tables = {
        "customer_backfill": make_arrow_table(
            _RandomDataGenerator(seed, True).raw(CUSTOMERS, size), CUSTOMERS.raw_schema
        ),
        "events": pa.Table.from_pylist(
            [generator.event() for _ in range(4 * size)], _EVENT_SCHEMA
        ),
    }
    for feed, weight in zip(FEEDS, (2, 4, 12)):
        keys = [{feed.key: key} for key in range(1, size * weight // 8) if key % 5]
        tables[f"{feed.entity}_cdc"] = make_arrow_table(
            generator.raw(feed, weight * size), feed.raw_schema
        )
        tables[f"{feed.entity}_json"] = pa.Table.from_pylist(
            generator.archive(feed, weight * size), _ARCHIVE_SCHEMA
        )
        tables[f"source_{feed.name}"] = make_arrow_table(
            [generator.record(feed) | key for key in keys], feed.record
        )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
