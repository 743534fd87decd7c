"""The revenue ledger: daily bookings, repair, audits and trends, and payout lifetime values."""
