"""Run settings shared by every job.

The defaults are the business rules of the priority-delivery dashboard:
which clients and categories form the cohort, which task statuses count as
a delivery attempt, the local-time offset of the source logs and the
overnight break removed from working turnaround.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, field

# Session setting and environment variable that name the reporting date; without either it is today.
RUN_DATE_CONF = "spark.tatlens.runDate"
RUN_DATE_ENV = "TATLENS_RUN_DATE"

# Client codes of the priority marketplace channels that form the cohort.
ALLOWED_CLIENTS = ("MP-OTC", "MP-MARG", "PE", "MP")
# Business-to-business order categories that never enter the cohort.
EXCLUDED_CATEGORIES = ("B2B_CD", "B2B2B_CD")
# Last-mile task statuses that count as a delivery attempt.
ATTEMPT_STATUSES = ("UNFINISHED", "POSTPONED", "CANCELLED", "COMPLETED")
COMPLETED_STATUS = "COMPLETED"
# Monthly user types reported as new users; every other value is an old user.
NEW_USER_TYPES = ("New User", "Placed_but_not_fulfilled")
# Order source of the child-order system.
CHILD_ORDER_SOURCE = "PRODUCT_OMS"
# Child-order system rollup flag whose draft and teleconsult flags are used.
NEW_OMS_FLAG = "New_OMS"
# Charge and compensation entry types of the child-order system.
EXPRESS_CHARGE = "EXPRESS_CHARGE"
BREACH_COMPENSATION = "PRIORITY_DELIVERY_BREACH"
# Item fulfilability value that means the item is in stock.
IN_STOCK = "IN_STOCK"
# Wallet transaction reason code and text of a priority guarantee payout.
GUARANTEE_REASON = 3
GUARANTEE_PHRASE = "Priority Delivery Guarantee against order"
# Shipment status of an address that failed verification.
VERIFY_STATUS = "VERIFY"
# Retailer labels.
FRANCHISE_RETAILER = "Franchise Retailer"
INCLINIC_PHARMACY = "InClinic Pharmacy"
OTHER_RETAILER = "Others"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run.  ``cutoff`` is the first day inside the window."""

    run_date: _dt.date = field(default_factory=_dt.date.today)
    lookback_days: int = 60
    local_offset_minutes: int = 330
    overnight_minutes: int = 600
    allowed_clients: tuple[str, ...] = ALLOWED_CLIENTS
    excluded_categories: tuple[str, ...] = EXCLUDED_CATEGORIES
    attempt_statuses: tuple[str, ...] = ATTEMPT_STATUSES
    completed_status: str = COMPLETED_STATUS

    @property
    def cutoff(self) -> _dt.date:
        return self.run_date - _dt.timedelta(days=self.lookback_days)

    @property
    def cutoff_ts(self) -> _dt.datetime:
        return _dt.datetime.combine(self.cutoff, _dt.time())

    @property
    def run_ts(self) -> _dt.datetime:
        return _dt.datetime.combine(self.run_date, _dt.time())


def run_config(spark=None, run_date: _dt.date | str | None = None, **overrides) -> RunConfig:
    """Build the run settings: explicit date, else the session setting, the environment variable, or today."""
    if run_date is None and spark is not None:
        run_date = spark.conf.get(RUN_DATE_CONF, None)
    if run_date is None:
        run_date = os.environ.get(RUN_DATE_ENV) or _dt.date.today()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return RunConfig(run_date=run_date, **overrides)
