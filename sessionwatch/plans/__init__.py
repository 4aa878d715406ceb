"""The named jobs, each a function of (spark, data_dir) returning a DataFrame,
with reference SQL that states what many of them return."""
