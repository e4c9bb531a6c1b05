"""Small contest tables built row by row for tests.

All ids, names and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from podium.sources.tables import (
    ACCOUNTS_SCHEMA,
    BANNED_IDS_SCHEMA,
    GAME_EVENTS_SCHEMA,
    PRIZE_SCHEDULE_SCHEMA,
    UPLOAD_FILES_SCHEMA,
)

UTC = timezone.utc
START = datetime(2025, 9, 23, 16, tzinfo=UTC)
END = datetime(2025, 9, 29, 16, tzinfo=UTC)
MID = datetime(2025, 9, 24, tzinfo=UTC)
CUTOFF = datetime(2025, 9, 13)
OLD = datetime(2025, 8, 1)


def direct(x):
    return json.dumps({"output": {"points": {"amount": x}}})


def nested(x):
    return json.dumps({"output": {"rewards": {"points": {"amount": x}}}})


def both(x, y):
    return json.dumps({"output": {"points": {"amount": x}, "rewards": {"points": {"amount": y}}}})


def items(*rarities):
    return json.dumps({"output": [{"itemId": f"it{i}", "rarity": r} for i, r in enumerate(rarities)]})


def events(spark, rows):
    """Rows of (user_id, name, payload) or (user_id, name, payload, created_at[, received_at])."""
    out = []
    for i, r in enumerate(rows):
        user_id, name, payload = r[:3]
        created = r[3] if len(r) > 3 else MID
        received = r[4] if len(r) > 4 else (created or MID) + timedelta(seconds=2)
        out.append((1000 + i, user_id, created, name, payload, "ios", received))
    return spark.createDataFrame(out, GAME_EVENTS_SCHEMA)


def accounts(spark, rows):
    """Rows of (user_id, username, created_at[, updated_at])."""
    out = [(r[0], r[1], r[2], r[3] if len(r) > 3 else datetime(2025, 9, 1, tzinfo=UTC)) for r in rows]
    return spark.createDataFrame(out, ACCOUNTS_SCHEMA)


def bans(spark, ids):
    return spark.createDataFrame(
        [(i + 1, v, datetime(2025, 1, 1, tzinfo=UTC), "support") for i, v in enumerate(ids)], BANNED_IDS_SCHEMA
    )


def prize_rows(spark, rows):
    """Rows of (place, tokens, usd) as text, numbered from line 2."""
    return spark.createDataFrame([(i + 2, *r) for i, r in enumerate(rows)], PRIZE_SCHEDULE_SCHEMA)


def uploads(spark, files):
    """Rows of (path, content)."""
    return spark.createDataFrame(
        [(i + 1, p, datetime(2025, 10, 1, tzinfo=UTC), c) for i, (p, c) in enumerate(files)], UPLOAD_FILES_SCHEMA
    )


def dec(x) -> Decimal:
    return Decimal(str(x))
