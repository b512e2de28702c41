"""Settlement against a plain sequential model, on whole tables."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pytest

from farebox.operators.transitions import CardState, Finished

COMPARED = ("accepted", "reason", "card_id", "trip_id", "fare_id", "fare_amount", "is_transfer",
            "boarding_time", "disembarking_time", "new_balance")


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def test_previous_trip_of_a_card_that_never_pauses():
    # 20 trips a second: 108,000 lie in the window at the end.  Every tenth ends an hour later than the others.
    card, step, began = CardState(), 50_000, time.monotonic()
    length = lambda i: 3_600_000_000 if i % 10 == 0 else 60_000_000
    for i in range(120_000):
        previous = card.previous_trip(i * step)
        assert (previous and previous.trip_id) == (None if i == 0 else (i - 1) // 10 * 10)
        card.add_finished(Finished(i * step, i * step + length(i), i, 1, "g"))
    assert time.monotonic() - began < 60
    assert len(CardState.from_json(card.to_json()).ahead) == 108_001
