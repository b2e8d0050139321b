"""Data quality audits for landing files, raw events and warehouse tables."""
