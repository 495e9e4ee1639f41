"""The holdout period, excluded from training and used to evaluate predictive models."""

from datetime import date

HOLDOUT_START = date(2024, 7, 1)
HOLDOUT_MONTHS = 6
