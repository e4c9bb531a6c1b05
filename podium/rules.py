"""Contest parameters.

One frozen object carries every constant of a contest run: the scoring
window, which event types score and how, who is eligible, how many players are
published and how prizes are paid. Every operator takes its parameters from
here, so a new contest is a new ``ContestRules`` rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from decimal import Decimal

UTC = timezone.utc


@dataclass(frozen=True)
class ContestRules:
    # Scoring window on the event creation time, start inclusive, end exclusive.
    start: datetime = datetime(2025, 9, 23, 16, 0, tzinfo=UTC)
    end: datetime = datetime(2025, 9, 29, 16, 0, tzinfo=UTC)
    # Event names that earn points and that draw items, compared exactly.
    reward_types: tuple[str, ...] = ("ClaimQuestAction", "UnlockQuestAction")
    draw_types: tuple[str, ...] = ("SpendLootAction",)
    # JSON paths whose amounts are added up for a reward event.
    amount_paths: tuple[str, ...] = ("$.output.points.amount", "$.output.rewards.points.amount")
    # Where a draw event keeps its items, and which item value is a bonus item.
    items_path: str = "$.output"
    item_field: str = "rarity"
    item_value: int = 2
    # Each bonus item adds this fraction of the points to the score.
    bonus_step: Decimal = Decimal("0.10")
    # Accounts must be created strictly before this zoneless wall-clock time.
    created_before: datetime = datetime(2025, 9, 13, 0, 0)
    # Ids starting with this prefix, in any letter case, are not eligible.
    excluded_prefix: str = "line"
    # Usernames that mean "no name chosen"; the id is shown instead.
    placeholder_names: tuple[str, ...] = ("Hidden Hero",)
    # Published leaderboard size, displayed report size and paid places.
    top_n: int = 3000
    display_n: int = 3000
    paid_ranks: int = 1000
    # Advertised USD value of one prize token.
    usd_rate: Decimal = Decimal("0.031")
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("start and end must be zoned datetimes")
        if not self.start < self.end:
            raise ValueError("the scoring window must have start < end")
        if set(self.reward_types) & set(self.draw_types):
            raise ValueError("reward_types and draw_types must be disjoint")
        if not self.reward_types and not self.draw_types:
            raise ValueError("at least one scoring event type is required")
        if self.created_before.tzinfo is not None:
            raise ValueError("created_before is a zoneless wall-clock time")
        for name in ("top_n", "display_n", "paid_ranks"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if not isinstance(self.bonus_step, Decimal) or not isinstance(self.usd_rate, Decimal):
            raise TypeError("bonus_step and usd_rate must be Decimal so that scores stay exact")

    @property
    def scoring_types(self) -> tuple[str, ...]:
        return self.reward_types + self.draw_types

    def with_window(self, start: datetime, end: datetime) -> "ContestRules":
        return replace(self, start=start, end=end)


DEFAULT_RULES = ContestRules()
