"""Report definitions and the jobs that build them from source tables and publish them as files."""
