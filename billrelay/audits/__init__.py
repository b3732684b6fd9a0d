"""Read-only audits that detect records the jobs would drop, duplicate or deliver incorrectly."""
