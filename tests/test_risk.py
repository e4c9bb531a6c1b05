"""The ban risk model learns a pattern that separates banned players, on rows built for it."""

import random
from datetime import timedelta

from podium.operators import risk
from podium.rules import DEFAULT_RULES

from . import builders as b


def test_model_separates_a_learnable_pattern(spark):
    rng = random.Random(3)
    rows, banned = [], []
    # Made-up players: the "cheaters" draw far more and get rarity 2 every time.
    for p in range(300):
        cheater = p % 10 == 0
        user = f"u{p}"
        if cheater:
            banned.append(user)
        for k in range(rng.randint(3, 8) * (4 if cheater else 1)):
            when = b.MID + timedelta(minutes=rng.randint(0, 3000))
            if cheater or rng.random() < 0.3:
                rows.append((user, "SpendLootAction", b.items(*([2] * 10 if cheater else [rng.randint(0, 4)])), when))
            else:
                rows.append((user, "ClaimQuestAction", b.direct(rng.randint(1, 100)), when))
    rows += [(None, "ClaimQuestAction", b.direct(1)), ("u1", "LoginAction", "{bad"), ("u2", None, None), ("nameless", None, None, None)]  # odd rows
    events = b.events(spark, rows)
    accounts = b.accounts(spark, [(f"u{p}", f"name {p}", b.OLD) for p in range(200)])
    scored, auc = risk.ban_risk(events, accounts, b.bans(spark, banned).selectExpr("userid as user_id"), DEFAULT_RULES)
    assert auc > 0.9
    out = scored.collect()
    assert {r["user_id"] for r in out}.isdisjoint(banned)
    assert len(out) == 301 - len(banned)
    assert all(0.0 <= r["risk"] <= 1.0 for r in out)
