"""Courier settlement on Spark: from raw delivery feeds to the monthly payout ledger."""
