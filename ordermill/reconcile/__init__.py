"""Source-to-warehouse reconciliation checks and data loss audits."""
