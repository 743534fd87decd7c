"""Staging models: raw records filtered, typed and renamed, one model per business entity."""
