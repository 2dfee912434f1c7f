"""Audits of the raw plant tables and of signal ingestion."""
