"""Models trained on warehouse data. Predictive models report metrics on a holdout set."""
