"""tatlens: priority-delivery SLA analytics on Spark DataFrames.

The library turns raw order, shipment, task-log, warehouse, wallet and
order-system tables into the priority-delivery fact table and the reports
built on it.  Every job is a plain function from DataFrames (or a folder of
source tables) to a DataFrame, so Catalyst plans the whole job at once.
"""

from tatlens.config import RunConfig, run_config

__all__ = ["RunConfig", "run_config"]
