"""Multi-step jobs: the billing-event fold, the attribute migration and batch publishing."""
