"""ETL pipelines that compose sources, operators and sinks to build the lakehouse."""
