"""Analyses: DataFrame functions per subject, plus jobs that run them on a table folder."""
