"""Column expressions that never raise on any input value, so a bad row cannot fail a job."""
