"""Output sinks: atomically updated tables and scratch space on shared storage."""
