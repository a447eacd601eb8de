"""Batch jobs that load the warehouse: staging, the detail layer, the ledger and end-to-end runs."""
