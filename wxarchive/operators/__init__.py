"""DataFrame operators: filters, joins, audits and reports."""
