"""SQL fragments shared by the statements of results: resolved loans and the default label."""

RESOLVED_SQL = "loan_status IN ('Fully Paid', 'Charged Off', 'Default')"
DEFAULT_SQL = "CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 ELSE 0 END"
