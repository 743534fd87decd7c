"""Spark jobs that build a merchant data warehouse from the raw data of a suite of shop apps."""

from tillhouse.relations import Model, Run, Source
from tillhouse.settings import Settings
from tillhouse.sinks.table import attach

__all__ = ["Model", "Run", "Settings", "Source", "attach"]
