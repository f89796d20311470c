"""DataFrame operators: cleaning, enrichment, marts, quality checks, dashboard, diagnostics."""
