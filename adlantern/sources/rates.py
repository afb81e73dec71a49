"""Stored exchange rates, used as a fallback when the rate service fails and never replaced by older rates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.sources.responses import parse_exchange_rates, rate_snapshots
from adlantern.sources.tables import StoredTable

RATE_COLUMNS = "base_currency string, target_currency string, rate double, date date"


class EffectiveRates:
    """Rates from the latest valid response, or the stored rates if they are newer or no response is valid."""

    def __init__(self, responses: DataFrame, table: StoredTable | None):
        self._responses = responses
        self._stored = table.snapshot() if table and table.exists() else None

    def rows(self, iso_only: bool = True) -> DataFrame:
        """Return the effective rates. Non-ISO currency codes are only available from a fresh response."""
        if self._stored and (
            not self._answered_at or self._answered_at < self._stored_at
        ):
            return self._stored.read()
        return parse_exchange_rates(self._responses, iso_only=iso_only)

    def notes(self) -> dict[str, str]:
        """Return the metadata to store with the rates, so that an older response can't overwrite them."""
        return {"fetched_at": max(self._answered_at, self._stored_at)}

    @cached_property
    def _answered_at(self) -> str:
        """Fetch timestamp of the latest valid response as a sortable string; empty if there is none."""
        return (
            rate_snapshots(self._responses)
            .agg(F.max("fetched_at").cast("string"))
            .first()[0]
            or ""
        )

    @property
    def _stored_at(self) -> str:
        return self._stored.notes().get("fetched_at", "") if self._stored else ""


def refresh_exchange_rates(responses: DataFrame, table: StoredTable) -> DataFrame:
    """Overwrite the stored rates with the effective rates, dropping currencies the service no longer quotes."""
    rates = EffectiveRates(responses, table)
    table.replace(rates.rows(), **rates.notes())
    return table.read()
