"""Track changes to legacy accounts across the initial export and the follow-up exports."""
