"""Database-style enforcement of declared constraints: checks, audits, deletes and repairs."""
