"""Column functions: exact decimal rounding, stay buckets, missing values, tokens, name folding."""

from lodgeflow.functions.exact import percent_of, round_div, weighted_share
from lodgeflow.functions.values import is_missing, is_present, stay_period

__all__ = ["is_missing", "is_present", "percent_of", "round_div", "stay_period", "weighted_share"]
