"""Fact tables and exports at install, user profile and weekly grain."""
