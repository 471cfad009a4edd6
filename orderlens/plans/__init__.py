"""The order jobs: the shop's cleaning, enrichment, validation, reporting and staging steps."""
