"""DataFrame-to-DataFrame operators of the survey triage jobs."""
