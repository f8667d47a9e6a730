"""Reusable table operators, independent of column names."""

from emporium.operators.calendar import date_spine, open_periods
from emporium.operators.ranking import latest_per_key, top_n_per_group, top_share
from emporium.operators.running import running_totals
from emporium.operators.versions import number_runs

__all__ = ["date_spine", "latest_per_key", "number_runs", "open_periods", "running_totals",
           "top_n_per_group", "top_share"]
