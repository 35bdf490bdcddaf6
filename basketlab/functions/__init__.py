"""Reusable column expressions."""

from basketlab.functions.calendar import (clip_week, dataset_week, days_between, seconds_between,
                                          week_split_label)
from basketlab.functions.ranking import minmax_by_group, stable, top_k

__all__ = ["clip_week", "dataset_week", "days_between", "seconds_between", "week_split_label",
           "minmax_by_group", "stable", "top_k"]
