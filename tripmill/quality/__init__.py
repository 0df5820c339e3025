"""Data quality: declarative checks, quarantine, reconciliation and audits."""
