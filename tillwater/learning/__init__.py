"""Models trained on the shop's tables. Predictive models are evaluated on a later holdout set."""
