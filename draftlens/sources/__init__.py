"""Reading tables and payloads, validating and unpacking payloads, writing
and reading back tables, the stage-one ingest jobs and the keyed store."""
