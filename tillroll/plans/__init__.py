"""Jobs: each function takes (spark, base) where ``base`` is the folder of input tables,
reads what it needs, and returns the result DataFrame. Parameters have product defaults
and can be overridden by keyword. Where a job's result can be stated in SQL, the module
carries that SQL as a constant named after the job (used by the tests as an oracle)."""
