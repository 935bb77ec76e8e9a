"""Composed jobs: the dashboard, the analyst and one runnable function per job."""
