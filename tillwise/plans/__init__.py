"""Jobs over a folder of tables: each reads its inputs, composes operators and
returns (and where the job's purpose is to persist, writes) its result."""
