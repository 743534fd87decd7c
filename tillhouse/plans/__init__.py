"""Multi-step pipelines that refresh stored tables: the warehouse build and incremental loads."""
