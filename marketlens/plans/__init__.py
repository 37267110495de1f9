"""The business plans: star schema, saved reports, RFM, delivery analyses, dashboard extracts and stored loads."""
