"""End-to-end jobs that read input paths and write an output directory. Each has a CLI subcommand."""

from linework.jobs.files import JobFiles

__all__ = ["JobFiles"]
