"""Readers and writers for cohort files, the probability log and submissions."""
