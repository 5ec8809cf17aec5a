"""Data quality checks that detect input errors before they reach a report."""
