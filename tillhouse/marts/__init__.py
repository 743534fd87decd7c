"""Data marts: wide, analyst-facing tables for shops, workflows, steps and charges."""
