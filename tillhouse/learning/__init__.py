"""Spark MLlib models that complement the rule-based flags and plans."""
