"""Named jobs and the reports, measures, diagnostics and models they run."""
